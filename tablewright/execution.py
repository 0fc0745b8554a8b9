"""Execution helpers for caching, concurrent Spark jobs and bounded collects."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Ensure at least ``min_partitions`` partitions (default: one per core) before expensive per-row work.

    Input that already has enough partitions is not shuffled.
    """
    min_partitions = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions, up to ``max_workers`` at a time, and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` rather than truncate if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows
