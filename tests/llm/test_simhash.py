from itertools import combinations
from random import Random

import pytest

from tablewright.llm.graph import connected_components
from tablewright.llm.simhash import (
    drop_near_duplicates,
    link_near_duplicates,
    simhash_groups,
)
from tablewright.llm.skew import join_skewed
from tests.llm import brute_force
from tests.support import assert_rows_equal, table_to_rows


def cluster_near_duplicates(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return brute_force.components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_simhash_groups_match_pairwise_comparison(corpus, odd_rows, stored_texts):
    longest = max(stored_texts, key=len)
    rows = [
        *odd_rows,
        (900, longest),
        (901, f"{longest} more"),
        (902, f"Another start {longest.upper()}"),
    ]
    fingerprints = {doc_id: brute_force.fingerprint(text) for doc_id, text in rows}
    groups = cluster_near_duplicates(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    ) | {None: -3}
    assert groups[901] == groups[900]
    assert_rows_equal(
        simhash_groups(corpus(rows)),
        [
            (key, to_signed_int64(fingerprints[key]), groups[key])
            for key in fingerprints
        ],
    )


def test_splitting_oversized_buckets_preserves_components(table, many_slices):
    rng, values = Random(1), set()
    for centre in (rng.getrandbits(64) for _ in range(3)):
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            for _ in range(150)
        }
    fingerprints = {to_signed_int64(value): value for value in values}
    nodes_df = table("fingerprint long", *zip(fingerprints))
    expected = [
        (node, root)
        for node, root in cluster_near_duplicates(fingerprints).items()
        if node != root
    ]
    assert_rows_equal(
        connected_components(
            link_near_duplicates(nodes_df, max_distance=3, bucket_rows=40)
        ),
        expected,
    )


def test_long_path_forms_single_component(table, many_slices):
    nodes = Random(2).sample(range(1000), 60)
    edges_df = table(
        "node long, parent long",
        *[(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(node, min(nodes)) for node in nodes if node != min(nodes)],
    )


def test_skewed_join_keeps_hot_cold_and_null_keys(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id > 2 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        join_skewed(df, lookup_df, "key"),
        table_to_rows(df.join(lookup_df, "key", "left")),
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], []),
        (
            [(2, "A b  c d"), (1, "a b c d"), (3, "other"), (5, None), (4, " ")],
            [1, 3, 4],
        ),
    ],
)
def test_drop_near_duplicates_keeps_one_document_per_group(corpus, rows, kept):
    deduplicated_df = drop_near_duplicates(corpus(rows))
    assert deduplicated_df.columns == corpus([]).columns
    assert sorted(row[0] for row in table_to_rows(deduplicated_df)) == kept
