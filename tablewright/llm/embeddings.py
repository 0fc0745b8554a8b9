"""Embedding deduplication using spherical k-means cells and blocked cosine similarity within and across cells.

The clustering follows Abbas et al. 2023, "SemDeDup". Each vector is assigned to its nearest cell and is also compared
with every other cell, unless a distance bound proves that the cell contains no match. The clustering therefore affects
only performance, never the result. Without well-separated clusters, little can be pruned and the cost is quadratic in
the number of vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    explode_outer,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.batches import to_matrix
from tablewright.llm.graph import label_components, contract_to_stars
from tablewright.llm.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from tablewright.llm.skew import join_skewed
from tablewright.storage import checkpoint

PRODUCTS_AT_ONCE = 2**20


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for partitioning vectors into cells and blocks.

    For n vectors there are about 2 * sqrt(n) cells, whose centroids are fitted in ``iterations`` steps on a sample of
    at most ``sample_values`` vector elements in total. For each vector, cells are pruned by their radius and by their
    boundaries with its ``probes`` nearest cells. Small cells are combined, and large ones split, into blocks of up to
    about ``block_rows`` rows, and each block pair is an independent unit of work. Larger blocks use more memory per
    task but replicate each vector fewer times in the shuffle. None of these settings changes which vectors match.
    """

    probes: int = 5
    sample_values: int = 2**24
    iterations: int = 8
    block_rows: int = 8192


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Group rows by ``embedding`` similarity and return their ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. The smallest id in
    each connected component becomes the component id and is kept. Identical vectors are always linked, including those
    in duplicate rows. Vectors of different dimensions are never linked, nor are those that are null, all zero, contain
    a null or non-finite element, or have no id. Different vectors that share an id are grouped independently.
    """
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = rows.withColumn("content", when(_is_valid_vector(), _embedding_hash()))
    id_hashes = checkpoint(rows.select("vec_id", "content"))
    # Checkpoint to make the generated node ids stable before they are read. The result does not depend on their order.
    distinct = checkpoint(
        rows.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("name"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    matches = checkpoint(
        _compare_in_cells(distinct, fit_centroids(distinct, index), threshold, index)
    )
    nodes = (
        distinct.select("node", "name", "content", (col("copies") - 1).alias("links"))
        .unionByName(matches.select("node", "links"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("name").alias("name"),
            F.max("content").alias("content"),
            F.sum("links").alias("links"),
        )
    )
    labelled_nodes = label_components(
        nodes, matches.filter("parent < node").select("node", "parent")
    )
    component_id = coalesce("component_id", "vec_id")
    return join_skewed(id_hashes, checkpoint(labelled_nodes), "content").select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def fit_centroids(distinct: DataFrame, index: CellIndexConfig) -> np.ndarray:
    """Fit spherical k-means on a deterministic sample that is independent of row order and partitioning."""
    count, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return np.ones((1, 1), np.float32)
    sample_size = max(1, index.sample_values // width)
    sample_df = distinct.filter(
        pmod(xxhash64("content"), lit(count)) < sample_size
    ).select("content", "embedding")
    sample = _to_unit_vectors(
        sample_df.orderBy("content")
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks(),
        width,
    )
    centroids = sample[: 2 * isqrt(count)].copy()
    for _ in range(index.iterations):
        assignments = np.concatenate(
            [
                cosines.argmax(axis=1)
                for cosines in _batched_dot_products(sample, centroids)
            ]
        )
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _is_valid_vector() -> Column:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _embedding_hash() -> Column:
    """Return a 128-bit hash of the embedding, used to group duplicates and join back without shuffling the vectors."""
    return concat_ws(
        "-", *[F.hex(xxhash64(lit(seed), "embedding")) for seed in range(2)]
    )


def _compare_in_cells(
    distinct: DataFrame, centroids: np.ndarray, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Return each matched vector's link count (``links``) and smallest reachable id (``parent``) per block pair."""

    def compare_block_pair(key: tuple, rows: pa.Table) -> pa.Table:
        _, low, high = (scalar.as_py() for scalar in key)
        return _link_blocks(rows.combine_chunks().to_batches()[0], low, high, threshold)

    return (
        _assign_blocks(distinct, centroids, threshold, index)
        # The arrays are never empty, but a plain explode would evaluate the routing UDF a second time to check that.
        .withColumns({"other": explode_outer("others"), "width": F.size("embedding")})
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("others", "other")
        .groupBy("width", "low", "high")
        .applyInArrow(compare_block_pair, "node long, links long, parent long")
    )


def _assign_blocks(
    distinct: DataFrame, centroids: np.ndarray, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Assign each vector to one ``block`` and list in ``others`` all blocks that may hold a match, including its own."""

    @arrow_udf("cell long, cosine float")
    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        cosine_batches = _batched_dot_products(
            _to_unit_vectors(embeddings, centroids.shape[1]), centroids
        )
        columns = zip(
            *[(batch.argmax(axis=1), batch.max(axis=1)) for batch in cosine_batches]
        )
        return pa.StructArray.from_arrays(
            [np.concatenate(column) for column in columns], ["cell", "cosine"]
        )

    assigned_df = checkpoint(
        distinct.select(
            "node", "copies", "embedding", find_nearest_cell("embedding").alias("home")
        )
    )
    cell_sizes = np.zeros(len(centroids), np.int64)
    min_cosines = np.ones(len(centroids))
    # Safe to collect: there is at most one row per centroid.
    for cell, size, min_cosine in (
        assigned_df.groupBy("home.cell")
        .agg(F.count("*"), F.min("home.cosine"))
        .collect()
    ):
        cell_sizes[cell], min_cosines[cell] = size, min_cosine
    # Use smaller blocks for small tables, so that there is about one block pair per shuffle partition.
    min_blocks = isqrt(
        2 * int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    cell_bins, block_counts = _pack_cells(
        centroids, cell_sizes, min(index.block_rows, cell_sizes.sum() // min_blocks + 1)
    )
    block_offsets = lengths_to_offsets(block_counts)
    block_bins = np.repeat(np.arange(len(block_counts)), block_counts)
    cells_by_bin = np.argsort(cell_bins)
    bin_starts = lengths_to_offsets(np.bincount(cell_bins))[:-1]

    @arrow_udf("block long, others array<long>")
    def route_to_blocks(
        embeddings: pa.Array, cells: pa.Array, salts: pa.Array
    ) -> pa.Array:
        vector_bins = cell_bins[cells.to_numpy()]
        candidate_blocks = []
        for cosines in _batched_dot_products(
            _to_unit_vectors(embeddings, centroids.shape[1]), centroids
        ):
            cell_mask = _candidate_cell_mask(
                cosines, centroids, min_cosines, threshold, index.probes
            )
            block_mask = np.logical_or.reduceat(
                cell_mask[:, cells_by_bin], bin_starts, axis=1
            )[:, block_bins]
            candidate_blocks.append(
                Ragged(
                    np.nonzero(block_mask)[1],
                    lengths_to_offsets(block_mask.sum(axis=1)),
                ).to_lists()
            )
        block_ids = (
            block_offsets[vector_bins] + salts.to_numpy() % block_counts[vector_bins]
        )
        return pa.StructArray.from_arrays(
            [block_ids, pa.concat_arrays(candidate_blocks)], ["block", "others"]
        )

    routed_df = assigned_df.withColumn(
        "route", route_to_blocks("embedding", "home.cell", xxhash64("node"))
    )
    return routed_df.select("node", "copies", "embedding", "route.*")


def _pack_cells(
    centroids: np.ndarray, cell_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the cells and return each cell's bin and each bin's block count.

    A bin holds either one large cell or neighbouring cells that fit in a single block.
    """
    cell_bins = np.empty(len(centroids), np.int64)
    block_counts = []
    remaining = np.arange(len(centroids))
    while len(remaining):
        remaining = remaining[
            np.argsort(centroids[remaining] @ -centroids[remaining[0]])
        ]
        packed, remaining = np.split(
            remaining, [next(bounded_slices(cell_sizes[remaining], block_rows)).stop]
        )
        cell_bins[packed] = len(block_counts)
        block_counts.append(-(-cell_sizes[packed].sum() // block_rows))
    return cell_bins, np.array(block_counts)


def _candidate_cell_mask(
    cosines: np.ndarray,
    centroids: np.ndarray,
    min_cosines: np.ndarray,
    threshold: float,
    probes: int,
) -> np.ndarray:
    """Return a mask of the cells that may contain a match for each vector, given its ``cosines`` to the centroids.

    A cell's members have a similarity of at least ``min_cosines`` to its centroid, and lie on its side of the boundary
    with every other cell. A vector that is further from either region than the threshold allows cannot match them.
    """
    tolerance = _rounding_tolerance(centroids.shape[1])
    max_angle = np.arccos(np.clip(threshold - tolerance, -1, 1))
    max_distance = float(2 * np.sin(max_angle / 2))
    radii = np.arccos(np.clip(min_cosines - tolerance, -1, 1))
    is_candidate = cosines >= np.cos(np.minimum(radii + max_angle, np.pi)) - tolerance
    probes = min(probes, len(centroids))
    for probe in np.argpartition(cosines, -probes)[:, len(centroids) - probes :].T:
        margin = np.take_along_axis(cosines, probe[:, None], axis=1) - cosines
        is_candidate &= (
            margin
            <= max_distance
            * np.sqrt(2 + tolerance - 2 * centroids[probe] @ centroids.T)
            + tolerance
        )
    return is_candidate


def _link_blocks(
    rows: pa.RecordBatch, low: int, high: int, threshold: float
) -> pa.Table:
    rows = rows.sort_by("node")
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy().astype(np.float64)
    link_counts = np.zeros(len(rows))
    parents = np.arange(len(rows))
    for left, right, is_match in _find_similar_pairs(rows, low, high, threshold):
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        # Skip pairs that are already connected, which is almost all of them in a dense cluster.
        left_idx, right_idx = np.nonzero(
            is_match & (parents[left, None] != parents[right])
        )
        children, roots = contract_to_stars(
            parents[left[left_idx]], parents[right[right_idx]]
        )
        parents[children] = roots
        parents = parents[parents]
    return pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "parent": nodes[parents]}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    rows: pa.RecordBatch, low: int, high: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of left row indices, right row indices and a mask of the pairs that meet the threshold.

    If ``low`` equals ``high``, the block is compared with itself. A single-precision prefilter drops the vectors that
    cannot have a match in the batch, and the rest are verified in double precision.
    """
    vectors = _rescale_vectors(to_matrix(rows["embedding"]).astype(np.float64))
    norms = np.linalg.norm(vectors, axis=1)
    block_ids = rows["block"].to_numpy()
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)
    cutoff = threshold - _rounding_tolerance(vectors.shape[1])
    low_idx = np.flatnonzero(block_ids == low)
    high_idx = np.flatnonzero(block_ids == high)
    high_vectors = unit_vectors[high_idx]
    batch_size = max(1, PRODUCTS_AT_ONCE // max(1, len(high_idx)))
    for start in range(0, len(low_idx), batch_size):
        batch_idx = low_idx[start : start + batch_size]
        offset = start if low == high else 0
        is_candidate = unit_vectors[batch_idx] @ high_vectors[offset:].T >= cutoff
        if low == high:
            is_candidate[:, : len(batch_idx)] &= batch_idx[:, None] < batch_idx
        left = batch_idx[is_candidate.any(axis=1)]
        right = high_idx[offset:][is_candidate.any(axis=0)]
        if len(left):
            is_match = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
                >= threshold
            )
            yield left, right, (
                is_match & (left[:, None] < right) if low == high else is_match
            )


def _rounding_tolerance(width: int) -> float:
    """Return eight times the worst-case rounding error of a single-precision dot product of two unit vectors."""
    return (width + 2) * 2.0**-21


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Zero-pad embeddings to ``width`` and L2-normalise them. Single precision is sufficient for choosing cells."""
    unit_vectors = np.empty((len(embeddings), width), np.float32)
    batch_size = max(1, PRODUCTS_AT_ONCE // width)
    for start in range(0, len(embeddings), batch_size):
        batch = embeddings[start : start + batch_size]
        lengths = batch.value_lengths().to_numpy()
        vectors = np.zeros((len(batch), width))
        vectors.ravel()[
            concat_ranges(np.arange(len(batch)) * width, lengths)
        ] = batch.flatten().to_numpy()
        vectors = _rescale_vectors(vectors)
        unit_vectors[start : start + batch_size] = vectors / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
    return unit_vectors


def _batched_dot_products(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = max(1, PRODUCTS_AT_ONCE // len(centroids))
    return (
        vectors[start : start + batch_size] @ centroids.T
        for start in range(0, len(vectors), batch_size)
    )
