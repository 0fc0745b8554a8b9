"""Incremental upserts into the car model catalog, batched by arrival month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, min_by, struct, year

from tablewright.operators.ordering import dedupe_first
from tablewright.plans.cars.listings import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    parse_listings,
    read_car_files,
)
from tablewright.plans.outcome import JobResult
from tablewright.sources.drop_folder import get_record_sort_keys, list_folder
from tablewright.sources.files import sink_parquet
from tablewright.sources.merge_table import MergeTable
from tablewright.sources.tables import Source, read_input
from tablewright.storage import (
    make_unique_path,
    list_names,
    require_disjoint_paths,
    scratch_folder,
)

SORT_KEY_TYPE = (
    "STRUCT<month: STRING, format: BIGINT, file_name: STRING, record_no: INT>"
)
CATALOG_SCHEMA = f"{LISTING_SCHEMA}, listings BIGINT, first_month STRING, last_month STRING, place {SORT_KEY_TYPE}"


def open_catalog(spark: SparkSession, path: str) -> MergeTable:
    """Open the catalog, which keeps each model's first record by the sort key ``place`` and sums its listing counts."""
    merge_exprs = {
        name: min_by(name, "place")
        for name in (*LISTING_COLUMNS, "first_month", "place")
        if name != "car_model"
    }
    merge_exprs |= {"listings": F.sum("listings"), "last_month": F.max("last_month")}
    return MergeTable(spark, path, CATALOG_SCHEMA, ["car_model"], merge_exprs)


def merge_new_months(
    spark: SparkSession, source: Source, catalog: str, through: str | None = None
) -> JobResult:
    """Upsert all unprocessed files into the catalog, in one batch per arrival month, oldest first.

    Each batch is stored with a manifest of its files, so later runs pick up late-arriving files and the rest of a
    partially loaded month, and any sequence of runs gives the same catalog. Months after ``through`` (yyyy-MM) are
    left for a later run.
    """
    require_disjoint_paths(spark, source, catalog)
    table = open_catalog(spark, catalog)
    last_version = table.last_version() or 0
    files_df = _find_unprocessed_files(
        read_input(spark, source, list_folder), f"{catalog}/files", last_version
    )
    files_df = files_df.withColumn(
        "batch", format_string("%04d-%02d", year("arrived_at"), F.month("arrived_at"))
    )
    if through is not None:
        files_df = files_df.filter(col("batch") <= through)

    # Parse all new files in a single pass and stage the result partitioned by month.
    with scratch_folder(spark, "car-batches") as staging_dir:
        manifest_df = files_df.select("batch", "file_name")
        staged_df = _build_monthly_batches(files_df).unionByName(
            manifest_df, allowMissingColumns=True
        )
        staged_df.write.partitionBy("batch").parquet(staging_dir)
        pending_months = [
            name.removeprefix("batch=")
            for name in list_names(spark, staging_dir)
            if name.startswith("batch=")
        ]
        for version, month in enumerate(pending_months, last_version + 1):
            batch_df = spark.read.schema(f"{CATALOG_SCHEMA}, file_name STRING").parquet(
                f"{staging_dir}/batch={month}"
            )
            sink_parquet(
                batch_df.select("file_name").dropna(),
                f"{catalog}/files/version={version}",
            )
            table.upsert(
                batch_df.filter("file_name IS NULL"),
                version,
                compact=month == pending_months[-1],
            )
    return JobResult(table.read().drop("place"), {"months_applied": pending_months})


def cars_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after :func:`merge_new_months` has applied every month."""
    return merge_new_months(
        spark, read_car_files(spark, data_dir), make_unique_path(spark, "car-catalog")
    ).table


def _find_unprocessed_files(
    files_df: DataFrame, manifest_path: str, last_version: int
) -> DataFrame:
    """Return files not listed in any committed batch's manifest. Files older than the earliest one are never read."""
    if not last_version:
        return files_df
    processed_df = files_df.sparkSession.read.parquet(manifest_path).filter(
        col("version") <= last_version
    )
    earliest_arrival = (
        files_df.join(processed_df, "file_name", "left_anti")
        .agg(F.min("arrived_at").cast("string"))
        .first()[0]
    )
    recent_df = files_df.filter(
        col("arrived_at")
        >= lit(earliest_arrival).cast(files_df.schema["arrived_at"].dataType)
    )
    return recent_df.join(processed_df, "file_name", "left_anti")


def _build_monthly_batches(files_df: DataFrame) -> DataFrame:
    """Build one catalog row per ``batch`` and model, using only that month's new files."""
    listings_df = parse_listings(files_df.select("file_name", "body", "batch"))
    listings_df = listings_df.withColumn(
        "place", struct("batch", *get_record_sort_keys()).cast(SORT_KEY_TYPE)
    )
    deduped_df = dedupe_first(
        listings_df, ["batch", "car_model"], ["place"], copies="listings"
    )
    return deduped_df.selectExpr(
        "batch",
        *LISTING_COLUMNS,
        "listings",
        "batch AS first_month",
        "batch AS last_month",
        "place",
    )
