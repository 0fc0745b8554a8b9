import math

import numpy as np
import pytest

from tablewright.llm import embeddings
from tablewright.llm.embeddings import CellIndexConfig, group_similar_embeddings
from tests.llm import brute_force
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, content string"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def as_rows(vectors: np.ndarray) -> list[tuple]:
    return [(vec_id, vector, "extra") for vec_id, vector in enumerate(vectors.tolist())]


def test_skewed_clusters_with_small_blocks_match_brute_force(
    table, many_slices, monkeypatch
):
    monkeypatch.setattr(embeddings, "PRODUCTS_AT_ONCE", 300)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))
    vectors = centroids[np.maximum(0, rng.integers(-30, 60, 400))] + rng.normal(
        0, 0.2, (400, 16)
    )
    vectors = rng.permutation(np.vstack([vectors, np.repeat(vectors[:3], 20, axis=0)]))
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = brute_force.components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, int(adjacency[node].sum()) - 1, root, node == root)
        for node, root in components.items()
    ]
    assert_rows_equal(
        group_similar_embeddings(
            table(SCHEMA, *as_rows(vectors)), index=CellIndexConfig(12, block_rows=32)
        ),
        expected,
    )


def test_recall_of_pairs_just_above_threshold(table):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.901, 0.899], 1500)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    groups = group_similar_embeddings(
        table(SCHEMA, *as_rows(vectors)), index=CellIndexConfig(sample_values=64 * 1000)
    )
    degrees = groups.orderBy("vec_id").toArrow()["n_links"].to_numpy()
    assert degrees[:1500].mean() >= 0.97 and not degrees[1500:3000].any()


def test_finds_all_edges_in_large_near_duplicate_cluster(table):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(12_000, 64)))
    vectors[:4000] = l2_normalize(
        vectors[0] + 0.1 * l2_normalize(rng.normal(size=(4000, 64)))
    )
    expected = np.concatenate(
        [(block @ vectors.T >= 0.9).sum(axis=1) - 1 for block in np.split(vectors, 12)]
    )
    groups = (
        group_similar_embeddings(table(SCHEMA, *as_rows(vectors)))
        .orderBy("vec_id")
        .toArrow()
    )
    np.testing.assert_array_equal(groups["n_links"], expected)
    np.testing.assert_array_equal(
        groups["component_id"], [0] * 4000 + list(range(4000, 12_000))
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.99), (64, 0.4), (8, -0.5)])
def test_edges_across_cell_boundaries_match_brute_force(table, width, threshold):
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(800, width)))
    adjacency = vectors @ vectors.T >= threshold
    components = brute_force.components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, int(adjacency[node].sum()) - 1, root, node == root)
        for node, root in components.items()
    ]
    index_config = CellIndexConfig(probes=1, block_rows=24)
    assert_rows_equal(
        group_similar_embeddings(
            table(SCHEMA, *as_rows(vectors)), threshold, index_config
        ),
        expected,
    )


def test_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    valid_vectors = {
        20: [1e300, 1e300],
        21: [1e-300, 1.1e-300],
        22: [1.0, 1.0, 0.0],
        23: [-1.0, -1.0],
        None: [1.0, 1.0],
    }
    rows = [
        (*row, None)
        for row in [
            *enumerate(invalid_vectors),
            *valid_vectors.items(),
            (23, valid_vectors[23]),
        ]
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert_rows_equal(group_similar_embeddings(table(SCHEMA, *rows)), expected)


def test_empty_table(table):
    assert_rows_equal(group_similar_embeddings(table(SCHEMA)), [])
