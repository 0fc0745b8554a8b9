"""Incremental word counts over a stream of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.operators.profile import word_count
from tablewright.plans.outcome import JobResult
from tablewright.plans.words.counting import MIN_COUNT
from tablewright.sources.merge_table import MergeTable
from tablewright.sources.tables import Source, table_path
from tablewright.storage import make_unique_path, require_disjoint_paths
from tablewright.streaming.feeds import (
    FILES_PER_BATCH,
    run_available_now,
    resolve_stream_source,
    replay,
)


def keep_word_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    min_count: int = MIN_COUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Update word counts from new text files. Words below ``min_count`` are stored too, as they may reach it later."""
    require_disjoint_paths(spark, source, output)
    lines = resolve_stream_source(
        spark,
        source,
        lambda reader, path: reader.text(path).toDF("line_text"),
        files_per_batch,
    )
    counts = MergeTable(
        spark,
        f"{output}/counts",
        "word STRING, occurrences BIGINT",
        ["word"],
        {"occurrences": F.sum("occurrences")},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.upsert(word_count(batch_df, "line_text", min_count=1), batch_id)

    report = run_available_now(lines.writeStream.foreachBatch(process_batch), output)
    return JobResult(counts.read().filter(col("occurrences") >= min_count), report)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored lines through :func:`keep_word_counts` and return the words seen at least three times."""
    lines = replay(spark, table_path(data_dir, "text_lines"), ["line_text"])
    return keep_word_counts(spark, lines, make_unique_path(spark, "word-stream")).table
