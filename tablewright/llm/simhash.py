"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and pivot distance tables.

By the triangle inequality, two fingerprints within Hamming distance ``d`` differ by at most ``d`` in their distance
to any third one. Each fingerprint gets a vector of distances to fixed pivots. Pairs that differ by more than ``d`` for
any pivot are pruned, and the remaining candidates are verified (Micó, Oncina and Vidal 1994). To distribute the search
without missing a pair, fingerprints are first assigned to small buckets so that any two within ``d`` bits share one.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    map_from_arrays,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from tablewright.functions.columns import literal
from tablewright.llm.graph import LINK_SCHEMA, label_components, contract_to_stars
from tablewright.llm.ragged import (
    bounded_slices,
    random_odd_multipliers,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from tablewright.llm.skew import join_skewed
from tablewright.llm.texts import text_version, sanitised_text, drop_versions
from tablewright.operators.joins import join_lookup
from tablewright.storage import checkpoint

BITS = 64
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = "\t\n\v\f\r"
PIVOT_MULTIPLIERS = random_odd_multipliers(8, 32)
MAX_BUCKET_ROWS = 2048
ROWS_AT_ONCE, PAIRS_AT_ONCE = 200_000, 500_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Fingerprints are linked when they differ in at most ``max_distance`` bits, and every such link is found. Documents
    without words, including null texts, have fingerprint zero and are linked like any other. Duplicate rows are
    reported once, and different texts sharing an id are grouped independently. A row with a null id joins a component
    but cannot supply its ``component_id``. ``bucket_rows`` affects only the execution plan.
    """
    return _assign_components(
        compute_fingerprints(docs, shingle_words), max_distance, bucket_rows
    ).drop("version")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each :func:`simhash_groups` component, plus rows with a null id."""
    groups = _assign_components(
        compute_fingerprints(docs, shingle_words), max_distance, MAX_BUCKET_ROWS
    )
    return drop_versions(docs, groups.filter("doc_id != component_id"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a ``fingerprint`` per ``doc_id`` and ``version``: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is a single shingle.
    """
    normalised = translate(
        sanitised_text(),
        CAPITALS + WHITE_SPACE,
        CAPITALS.lower() + " " * len(WHITE_SPACE),
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_version().alias("version"),
        array_remove(split(normalised, " "), "").alias("words"),
    )
    num_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    word_cols = [f"word_{offset}" for offset in range(shingle_words)]
    shifted = [
        F.slice("words", offset + 1, num_shingles).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    hashes = texts.select(
        "doc_id", "version", inline_outer(arrays_zip(*shifted))
    ).select(
        "doc_id",
        "version",
        when(col(word_cols[0]).isNull(), 0)
        .otherwise(xxhash64(concat_ws(" ", *word_cols)))
        .alias("hash"),
    )

    # Each sum packs two bit counters, one in each half of a long. Shingles are aggregated before the shuffle.
    half = BITS // 2
    packed_counts = [
        expr(f"sum(shiftright(hash, {bit}) & {2**half + 1}) AS tally_{bit}")
        for bit in range(half)
    ]
    bit_counts = [f"(tally_{bit} & {2**half - 1})" for bit in range(half)]
    bit_counts += [f"shiftright(tally_{bit}, {half})" for bit in range(half)]
    majority = " | ".join(
        f"shiftleft(bigint(2 * {count} > shingles), {bit})"
        for bit, count in enumerate(bit_counts)
    )
    aggregated = hashes.groupBy("doc_id", "version").agg(
        F.count("*").alias("shingles"), *packed_counts
    )
    return aggregated.select("doc_id", "version", expr(majority).alias("fingerprint"))


def link_near_duplicates(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, ["mask", "bits"], ROWS_AT_ONCE):
            buckets = np.cumsum(
                run_start_mask(batch["mask"].to_numpy(), batch["bits"].to_numpy())
            )
            fingerprints = batch["fingerprint"].to_numpy()
            for left, right in find_near_pairs(
                fingerprints.view(np.uint64), buckets, max_distance
            ):
                yield pa.record_batch(
                    list(contract_to_stars(fingerprints[left], fingerprints[right])),
                    ["node", "parent"],
                )

    # A total order makes task retries deterministic, so downstream stages never mix two spanning forests.
    bucketed = _assign_bounded_buckets(nodes, max_distance, bucket_rows).repartition(
        "mask", "bits"
    )
    return bucketed.sortWithinPartitions("mask", "bits", "fingerprint").mapInArrow(
        find_links, LINK_SCHEMA
    )


def find_near_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within ``max_distance``, in bounded batches."""
    # Sort by bucket and distance to the first pivot, so each row's candidates directly follow it.
    sort_keys = buckets * (BITS + max_distance + 1) + np.bitwise_count(
        fingerprints ^ PIVOT_MULTIPLIERS[0]
    )
    order = np.argsort(sort_keys)
    sort_keys, fingerprints = sort_keys[order], fingerprints[order]
    pivot_distances = [
        np.bitwise_count(fingerprints ^ pivot).view(np.int8)
        for pivot in PIVOT_MULTIPLIERS[1:]
    ]
    rows = np.arange(len(fingerprints))
    num_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - rows - 1
    )
    for batch in bounded_slices(num_candidates, PAIRS_AT_ONCE):
        left = np.repeat(rows[batch], num_candidates[batch])
        right = concat_ranges(rows[batch] + 1, num_candidates[batch])
        for distances in pivot_distances:
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        is_near = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield order[left[is_near]], order[right[is_near]]


def _assign_components(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Add ``component_id``. The graph has one node per distinct fingerprint, so duplicates do not increase its size."""
    fingerprints = checkpoint(fingerprints)
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("name"))
    )
    links = link_near_duplicates(nodes, max_distance, bucket_rows)
    components = label_components(nodes.withColumnRenamed("fingerprint", "node"), links)
    labels = checkpoint(
        components.select(col("node").alias("fingerprint"), "component_id")
    )
    return join_skewed(fingerprints, labels, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def _assign_bounded_buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Replicate fingerprints into buckets of at most ``bucket_rows`` rows, keyed by ``mask`` and the masked ``bits``.

    If the unmasked bits are split into ``max_distance + 1`` bands, a near-duplicate pair agrees on at least one band.
    Oversized buckets are split recursively, so tasks stay small even for a huge corpus or near-duplicate cluster.
    """
    if bucket_rows < 2**max_distance:
        raise ValueError(
            f"Buckets need room for {2**max_distance} fingerprints, which may all be near each other"
        )
    bounded_dfs, masks, pending = [], {0}, nodes.withColumn("mask", lit(0).cast("long"))
    while True:
        refined = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        mask_lookup = map_from_arrays(
            literal(list(refined)), literal(list(refined.values()))
        ).cast("map<long, array<long>>")
        pending = pending.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        pending = pending.withColumn("bits", expr("fingerprint & mask"))
        oversized = checkpoint(
            pending.groupBy("mask", "bits").count().filter(col("count") > bucket_rows)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, bounded_dfs, pending)
        joined = checkpoint(join_lookup(pending, oversized, ["mask", "bits"]))
        bounded_dfs.append(joined.filter("count IS NULL").drop("count"))
        pending = joined.filter("count IS NOT NULL")


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unmasked bits into ``num_bands`` bands and return ``mask`` extended by each, as signed 64-bit integers."""
    free_bits = [
        1 << bit if bit < BITS - 1 else -(1 << bit)
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[band::num_bands]) for band in range(num_bands)]
