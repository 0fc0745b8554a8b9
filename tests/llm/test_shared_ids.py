"""Merged crawls can contain duplicate or null IDs, so each record must be evaluated on its own content."""

import pytest

from tablewright.llm.decontamination import LeakSearchConfig, decontaminate
from tablewright.llm.embeddings import group_similar_embeddings
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm import brute_force
from tests.support import assert_rows_equal, table_to_rows


@pytest.fixture
def near_copies(stored_texts) -> tuple[str, str]:
    """Return two texts whose SimHash fingerprints have a Hamming distance of 1 to 3."""
    original = max(stored_texts, key=len)
    original_hash = brute_force.fingerprint(original)
    variants = (f"{original} {text[:200]}" for text in stored_texts)
    return original, next(
        text
        for text in variants
        if 1 <= (brute_force.fingerprint(text) ^ original_hash).bit_count() <= 3
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=40)]
)
def test_decontaminate_keeps_clean_documents_with_shared_ids(corpus, table, search):
    # Synthetic benchmark items.
    items = [
        f"What is {number} times the square of {number + 1}?" for number in range(4)
    ]
    clean_rows = [(1, "clean"), (1, None), (None, "also clean"), (None, None)]
    docs_df = corpus(
        clean_rows + [(doc_id, item) for doc_id in (1, None) for item in items]
    )
    benchmark_df = table("item_id long, text string", *enumerate(items))
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, search), table_to_rows(corpus(clean_rows))
    )


def test_remove_repeats_only_modifies_documents_containing_the_span(
    corpus, stored_texts
):
    first, second, third = sorted(stored_texts, key=len)[100:103]
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (2, second + third),
        (2, None),
        (3, third),
        (None, first),
    ]
    assert_rows_equal(
        remove_repeats(corpus(rows)), brute_force.remove_repeated_spans(rows, 50)
    )


def test_shared_id_does_not_merge_simhash_groups(corpus, near_copies):
    original, variant = near_copies
    expected = [(1, original), (2, "quite another text"), (None, "and a third one")]
    docs_df = corpus([*expected, (2, variant), (3, "Quite another text")])
    assert_rows_equal(drop_near_duplicates(docs_df), table_to_rows(corpus(expected)))


def test_near_duplicate_with_null_id_is_grouped(corpus, near_copies):
    groups_df = simhash_groups(
        corpus([*zip([1, None], near_copies), (None, "all by itself")])
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(1, 1), (None, 1), (None, None)]
    )


def test_shared_id_does_not_merge_embedding_groups(table):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [0.1, 1.0])]
    groups_df = group_similar_embeddings(
        table("vec_id long, embedding array<double>", *rows)
    )
    assert_rows_equal(
        groups_df,
        [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 2, True), (3, 1, 2, False)],
    )
