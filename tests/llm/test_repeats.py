from dataclasses import replace
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import repeats
from tablewright.llm.ragged import Ragged
from tablewright.llm.repeats import ShardSizes, remove_repeats
from tablewright.llm.run_length_index import RunLengthIndex
from tests.llm import brute_force
from tests.support import assert_rows_equal


def passages_strategy(alphabet: str):
    return st.lists(
        st.text(alphabet, max_size=60).map(str.encode), min_size=1, max_size=5
    )


@settings(max_examples=150)
@given(passages_strategy("ab\x00"), passages_strategy("ab\x00é"), st.integers(1, 9))
def test_matching_statistics_match_brute_force(references, queries, limit):
    index = RunLengthIndex(Ragged.from_bytes(references), limit)
    lengths, pointers = index.matching_statistics(Ragged.from_bytes(queries))
    suffixes = [
        query[start : start + limit] for query in queries for start in range(len(query))
    ]
    for suffix, length, passage_idx in zip(
        suffixes, lengths, index.passages_at(pointers), strict=True
    ):
        assert length == max(
            size
            for size in range(len(suffix) + 1)
            if any(suffix[:size] in text for text in references)
        )
        assert not length or suffix[:length] in references[passage_idx]


def test_duplicate_passages_add_few_index_runs(stored_texts):
    single_index, repeated_index = (
        RunLengthIndex(Ragged.from_bytes([stored_texts[0].encode()] * copies), 50)
        for copies in (1, 40)
    )
    assert len(repeated_index.symbol) <= len(single_index.symbol) + 2


def test_remove_repeats_handles_edge_case_documents(corpus, odd_rows, stored_texts):
    shared = "é" * 10 + "0123456789" * 3
    edge_cases = [
        f"<{shared}>",
        f"[{shared}]",
        f"({shared[:-1]})",
        shared[:20],
        shared[20:],
        shared * 2,
        "a" * 70,
    ]
    rows = [*odd_rows, *enumerate([*edge_cases, stored_texts[150]], 500)]
    assert_rows_equal(
        remove_repeats(corpus(rows)), brute_force.remove_repeated_spans(rows, 50)
    )


def make_anchor_collision_rows() -> list[tuple]:
    """Generate texts over a two-letter alphabet so most anchors collide. About a third share one passage."""
    rng = Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 250))) for _ in range(45)]
    return [
        (rng.randint(-(2**63), 2**63 - 1), text + texts[-1] * (len(text) % 3 == 0))
        for text in texts
    ]


def test_remove_repeats_handles_small_shards_and_skew(corpus, many_slices):
    result = remove_repeats(
        corpus(make_anchor_collision_rows()),
        14,
        ShardSizes(stretch_bytes=100, block_bytes=1500),
    )
    assert_rows_equal(
        result, brute_force.remove_repeated_spans(make_anchor_collision_rows(), 14)
    )


def test_remove_repeats_handles_hash_collisions(corpus, monkeypatch):
    route = repeats._Router.route
    monkeypatch.setattr(
        repeats._Router,
        "route",
        lambda self, rows: route(replace(self, keys_per_bucket=30_011), rows),
    )
    assert_rows_equal(
        remove_repeats(corpus(make_anchor_collision_rows()), 16),
        brute_force.remove_repeated_spans(make_anchor_collision_rows(), 16),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, "x" * 60), (2, "y" * 60)]]
)
def test_remove_repeats_handles_input_without_shared_spans(corpus, rows):
    assert_rows_equal(
        remove_repeats(corpus(rows)), brute_force.remove_repeated_spans(rows, 50)
    )
