"""Store a corpus as a single stream of token ids, ordered by ``doc_id`` and split into grammar-compressed shards.

A store is a directory with two Parquet tables, so it works on any storage that Spark can commit to:

``shards``
    One row per shard of whole documents: the Re-Pair ``rules``, their expansion ``rule_lengths`` and the remaining
    ``sequence`` as packed binaries, the ids and lengths of its documents, and its offset in its partition (``part``).
``parts``
    The stream offset of each write task's partition. This table is written last, so it marks the store as complete.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.functions.columns import as_schema
from tablewright.llm.grammar import Grammar
from tablewright.llm.ragged import Ragged, bounded_slices, lengths_to_offsets
from tablewright.llm.texts import text_chunks, sanitised_text
from tablewright.llm.token_ids import TextEncoder
from tablewright.sources.tables import inline_table

SHARD_SCHEMA = (
    "part int, offset long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet int, width int, rules binary, rule_lengths binary, sequence binary"
)
PART_SCHEMA = "part int, part_start long, part_end long"
# A reader holds one row group in memory. Shards are large rows, so the writer must check sizes after every row.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}
CHUNK_BYTES = 2**22


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_ids: int = 2**19
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write a store to the new directory ``path``.

    Null and empty texts encode to just ``end_id``. Rows with a null ``doc_id`` come first, and rows that share one are
    all kept, in deterministic order. A shard has at most ``shard_ids`` tokens, unless it is a single longer document.
    """
    spark = docs.sparkSession
    # Python workers keep their copy of a broadcast between tasks, so the encoder's word cache is reused too.
    worker_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    schema = to_arrow_schema(as_schema(SHARD_SCHEMA))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunks(batch["text"], CHUNK_BYTES)
        ):
            encoded = encoder.encode(rows["text"])
            encoded = Ragged(
                np.insert(encoded.values, encoded.offsets[1:], end_id),
                lengths_to_offsets(encoded.lengths + 1),
            )
            for shard in bounded_slices(encoded.lengths, shard_ids):
                ids = encoded[shard]
                location = {
                    "part": partition_id,
                    "offset": offset,
                    "n_ids": len(ids.values),
                }
                doc_info = {
                    "doc_ids": rows["doc_id"][shard].to_pylist(),
                    "doc_lengths": ids.lengths,
                }
                yield pa.RecordBatch.from_pylist(
                    [location | doc_info | Grammar.compress(ids.values).to_columns()],
                    schema,
                )
                offset += len(ids.values)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compress, SHARD_SCHEMA)
    )
    shards.write.options(**WRITE_OPTIONS).parquet(f"{path}/shards")

    sizes = sorted(
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .sum("n_ids")
        .collect()
    )
    ends = accumulate(size for _, size in sizes)
    partitions = [
        (partition_id, end - size, end)
        for (partition_id, size), end in zip(sizes, ends)
    ]
    inline_table(spark, partitions, PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids = Ragged(
                Grammar.from_columns(shard).expand(0, shard["n_ids"]),
                lengths_to_offsets(shard["doc_lengths"]),
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            starts = shard["start"] + ids.offsets[:-1]
            columns = [doc_ids, starts, ids.lengths, ids.to_binary().cast(pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    shards = _read_shards_with_offsets(spark, path, spark.read.parquet(f"{path}/parts"))
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only that range."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(0, start - shard["start"])
            local_stop = min(shard["n_ids"], stop - shard["start"])
            ids = (
                Grammar.from_columns(shard)
                .expand(local_start, max(local_start, local_stop))
                .astype(np.int32)
            )
            yield pa.record_batch(
                [[shard["start"] + local_start], [ids]], ["start", "ids"]
            )

    partitions = spark.read.parquet(f"{path}/parts").where(
        (col("part_start") < stop) & (col("part_end") > start)
    )
    shards = _read_shards_with_offsets(spark, path, partitions)
    in_range = (col("start") < stop) & (col("start") + col("n_ids") > start)
    # Literal bounds allow predicate pushdown, so the scan skips the files of all other partitions.
    in_partitions = col("part").between(
        *partitions.agg(F.min("part"), F.max("part")).first()
    )
    return shards.where(in_partitions & in_range).mapInArrow(
        decode, "start long, ids array<int>"
    )


def _read_shards_with_offsets(
    spark: SparkSession, path: str, partitions: DataFrame
) -> DataFrame:
    """Read shards with their ``start`` offsets. ``partitions`` is safe to broadcast, with one row per write task."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    return shards.join(broadcast(partitions), "part").withColumn(
        "start", col("part_start") + col("offset")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
