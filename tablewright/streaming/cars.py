"""Streaming job that maintains a car model catalog from a drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct

from tablewright.operators.ordering import dedupe_first
from tablewright.plans.cars.listings import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    parse_listings,
)
from tablewright.plans.outcome import JobResult
from tablewright.sources.drop_folder import watch_folder
from tablewright.sources.merge_table import MergeTable
from tablewright.sources.tables import Source, table_path
from tablewright.storage import make_unique_path, list_files, require_disjoint_paths
from tablewright.streaming.feeds import (
    FILES_PER_BATCH,
    run_available_now,
    resolve_stream_source,
    replay,
)

ARRIVAL_ORDER = ("arrived_at", "file_name", "record_no")


def keep_catalog(
    spark: SparkSession,
    source: Source,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Keep the earliest record for each car model. A late record with an earlier ``arrived_at`` replaces it.

    The file stream skips names starting with ``_`` or ``.``; these files are reported as ``unread_files``.
    """
    require_disjoint_paths(spark, source, output)
    files_df = resolve_stream_source(spark, source, watch_folder, files_per_batch)
    catalog = MergeTable(
        spark,
        f"{output}/catalog",
        f"{LISTING_SCHEMA}, arrived_at TIMESTAMP_NTZ, file_name STRING, record_no INT",
        ["car_model"],
        {
            name: min_by(name, struct(*ARRIVAL_ORDER))
            for name in (*LISTING_COLUMNS, *ARRIVAL_ORDER)
        },
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog.upsert(
            dedupe_first(parse_listings(batch_df), ["car_model"], ARRIVAL_ORDER),
            batch_id,
        )

    report = run_available_now(files_df.writeStream.foreachBatch(upsert_batch), output)
    if isinstance(source, str) and (
        hidden_files := [
            file.name for file in list_files(spark, source) if file.is_hidden
        ]
    ):
        report["unread_files"] = sorted(hidden_files)
    return JobResult(catalog.read().select(*LISTING_COLUMNS, "file_name"), report)


def stream_cars_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored price lists through :func:`keep_catalog` and return the resulting catalog."""
    files_df = replay(spark, table_path(data_dir, "car_files"))
    return keep_catalog(spark, files_df, make_unique_path(spark, "car-stream")).table
