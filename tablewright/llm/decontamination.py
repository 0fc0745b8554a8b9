"""Find and remove documents that contain a benchmark item, verbatim or with a few words changed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.edit_index import EditIndex
from tablewright.llm.texts import (
    annotate,
    temp_column_name,
    text_version,
    sanitised_text,
    drop_versions,
)
from tablewright.storage import checkpoint

CHUNK_BYTES = 2**20
LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for fuzzy matching of benchmark items.

    ``edit_share`` is the maximum edit distance as a fraction of an item's word count, and ``recall`` is the target
    recall at that distance. Only about ``index_bytes`` of items are sent to the executors at once, so a larger
    benchmark requires multiple passes.
    """

    edit_share: float = 0.15
    recall: float = 0.97
    index_bytes: int = 2**22


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum word-level ``edits`` for each item found anywhere in a document.

    Words are runs of letters and digits; case, punctuation and whitespace are ignored. Exact matches are always found,
    and every candidate pair is verified. Null texts and items without words never match. Duplicate input rows produce
    duplicate pairs. The documents are not shuffled.
    """
    return _find_leaks_by_version(
        docs, _split_benchmark(benchmark, config), config
    ).drop("version")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, matched ``item_ids`` and minimum ``edits``."""
    leaks = find_leaks(docs, benchmark, config).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    return leaks.groupBy("doc_id").agg(
        F.min("edits").isNotNull().alias("contaminated"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns and keeping rows with null text.

    Each row is evaluated on its own text, regardless of its ID. If the benchmark fits in a single index, this is a
    filter that scans the corpus once, with no join or shuffle.
    """
    shards = _split_benchmark(benchmark, config)
    if len(shards) > 1:
        return drop_versions(docs, _find_leaks_by_version(docs, shards, config))
    leaks_col = temp_column_name(docs, "leaks")
    return (
        _annotate_leaks(docs, shards[0], config, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _split_benchmark(benchmark: DataFrame, config: LeakSearchConfig) -> list[DataFrame]:
    """Hash-partition the benchmark items into enough shards for each to fit in one index."""
    if not 0 <= config.edit_share < 0.5 or not 0 < config.recall <= 1:
        raise ValueError(
            "The share of edits must be below one half, and the recall between 0 and 1"
        )
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitised_text().alias("text")
    )
    num_shards = (
        ceil(
            items.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0]
            / config.index_bytes
        )
        or 1
    )
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == i)
        for i in range(num_shards)
    ]


def _find_leaks_by_version(
    docs: DataFrame, shards: Sequence[DataFrame], config: LeakSearchConfig
) -> DataFrame:
    """Find leaks per document version. With multiple shards, checkpoint each pass before building the next index."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_version().alias("version"),
        "text",
    )
    leak_dfs = (
        _annotate_leaks(texts, shard, config, "leaks").select(
            "doc_id", "version", inline("leaks")
        )
        for shard in shards
    )
    return (
        next(leak_dfs)
        if len(shards) == 1
        else reduce(DataFrame.unionByName, map(checkpoint, leak_dfs))
    )


def _annotate_leaks(
    docs: DataFrame, shard: DataFrame, config: LeakSearchConfig, output_col: str
) -> DataFrame:
    items = shard.toArrow()
    index = EditIndex(items["text"].combine_chunks(), config.edit_share, config.recall)
    item_ids = items["item_id"].to_pylist()

    def search_batch(texts: pa.Array) -> list[pa.Array]:
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_idx, edits in index.search(texts):
            leaks[text_idx].append((item_ids[item_idx], edits))
        return [pa.array(leaks, LEAKS_TYPE)]

    return annotate(
        docs,
        search_batch,
        f"{output_col} array<struct<item_id: long, edits: int>>",
        CHUNK_BYTES,
    )
