"""Helpers for creating streaming sources and running streaming queries to completion."""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tablewright.functions.columns import column
from tablewright.sources.tables import Source
from tablewright.storage import make_session_temp_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def resolve_stream_source(
    spark: SparkSession,
    source: Source,
    read: Callable[[DataStreamReader, str], DataFrame],
    files_per_batch: int,
) -> DataFrame:
    """Return a streaming DataFrame unchanged, or stream files from a landing directory using ``read``."""
    if isinstance(source, DataFrame):
        return source
    return read(
        spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        ),
        source,
    )


def replay(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
    time: str | None = None,
) -> DataFrame:
    """Stream a Parquet table in roughly ``num_batches`` micro-batches to backfill a streaming job.

    If ``time`` names a timestamp column, batches are in chronological order. The table is copied to temporary files
    only if ``time`` is set or it has fewer files than batches; otherwise it is read in place.
    """
    df = spark.read.parquet(path).select(*columns)
    if time is not None or len(df.inputFiles()) < num_batches:
        path = make_session_temp_path(spark, "replay")
        _write_replay_batches(df, path, num_batches, time)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, output: str) -> dict[str, int | None]:
    """Process all available data, checkpointing under ``output``.

    Reports ``last_batch``: the zero-based ID of the last batch this call processed, or None if there was no new data.
    """
    query = (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    batch_ids = [
        progress.batchId
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    return {"last_batch": max(batch_ids, default=None)}


def _write_replay_batches(
    df: DataFrame, folder: str, num_batches: int, time: str | None
) -> None:
    if time is None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        return
    epoch_seconds = zeroifnull(unix_seconds(column(time).cast("timestamp")))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(epoch_seconds.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    # The file stream source processes files in the order they were written.
    for start, end in pairwise([-math.inf, *boundaries, math.inf]):
        df.filter((epoch_seconds > start) & (epoch_seconds <= end)).write.parquet(
            folder, mode="append"
        )
