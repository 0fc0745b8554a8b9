"""Word count over a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profile
from tablewright.plans.outcome import JobResult
from tablewright.sources.files import scan_text, sink_text
from tablewright.sources.tables import Source, read_input, read_table
from tablewright.storage import checkpoint, make_unique_path, require_disjoint_paths

MIN_COUNT = 3


def count_words(
    spark: SparkSession,
    source: Source,
    output: str,
    min_count: int = MIN_COUNT,
    files: int = 1,
) -> JobResult:
    """Count words in text files and write a "word count" line for each with at least ``min_count`` occurrences.

    Words contain no spaces, so the lines can be parsed back. Increase ``files`` if the vocabulary is too large for
    one output file.
    """
    require_disjoint_paths(spark, source, output)
    counts = checkpoint(
        profile.word_count(read_input(spark, source, scan_text), "line_text", min_count)
    )
    sink_text(counts, output, "%s %d", files)
    return JobResult(counts)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each word that occurs at least three times."""
    return count_words(
        spark,
        read_table(spark, data_dir, "text_lines"),
        make_unique_path(spark, "word-counts"),
    ).table
