"""Ingestion, validation and consolidation of price lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    nullif,
    when,
    zeroifnull,
)

from tablewright.execution import spread
from tablewright.functions.columns import as_schema, column
from tablewright.functions.scalars import round_half_even
from tablewright.functions.text import parse_field
from tablewright.operators.ordering import dedupe_first
from tablewright.plans.outcome import JobResult
from tablewright.sources.drop_folder import (
    get_record_sort_keys,
    list_folder,
    read_records,
    split_records,
)
from tablewright.sources.files import scan_parquet, sink_parquet
from tablewright.sources.tables import Source, read_input, read_table
from tablewright.storage import checkpoint, make_unique_path, require_disjoint_paths

LISTING_SCHEMA = "car_model STRING, year_of_manufacture INT, price DOUBLE, fuel STRING"
LISTING_COLUMNS = ("car_model", "year_of_manufacture", "price", "fuel")
PRICE_DECIMALS = {"price": 2}


def read_car_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_files")


def parse_listings(files_df: DataFrame) -> DataFrame:
    """Parse the well-formed records in the given files and round prices to cents."""
    return read_records(spread(files_df), LISTING_SCHEMA).withColumn(
        "price", round_half_even("price", 2)
    )


def consolidate_files(
    spark: SparkSession,
    source: Source,
    staging: str,
    schema: str = LISTING_SCHEMA,
    keys: Sequence[str] = ("car_model",),
    order: Sequence[str] = (),
    digits: Mapping[str, int] = PRICE_DECIMALS,
    row_tag: str = "row",
) -> JobResult:
    """Deduplicate the records in a drop folder by ``keys`` (car model by default) and stage them as Parquet.

    The first record per key is kept, sorting by the ``order`` columns and then by position in the folder. Columns in
    ``digits`` are rounded.
    """
    require_disjoint_paths(spark, source, staging)
    records_df = read_records(
        spread(read_input(spark, source, list_folder).select("file_name", "body")),
        schema,
        row_tag,
    )
    rounded_df = records_df.withColumns(
        {name: round_half_even(name, decimals) for name, decimals in digits.items()}
    )
    deduped_df = dedupe_first(
        rounded_df, keys, [*order, *get_record_sort_keys()], copies="_records"
    )
    output_df = checkpoint(
        deduped_df.select(*map(column, as_schema(schema).names), "_records")
    )
    rows_before, rows_after = output_df.agg(
        zeroifnull(F.sum("_records")), count("*")
    ).first()
    sink_parquet(output_df.drop("_records"), staging)
    return JobResult(
        scan_parquet(spark, staging),
        {"rows_before": rows_before, "rows_after": rows_after},
    )


def audit_files(spark: SparkSession, source: Source, quarantine: str) -> JobResult:
    """Compute data quality counts per file, and quarantine records that are malformed or have invalid numbers."""
    require_disjoint_paths(spark, source, quarantine)
    files_df = spread(
        read_input(spark, source, list_folder).select("file_name", "body")
    )
    raw_fields = [
        (nullif(col("fields")[field.name], lit("")), field.dataType)
        for field in as_schema(LISTING_SCHEMA)
    ]
    has_parse_error = greatest(
        *[
            text.isNotNull() & parse_field(text, data_type).isNull()
            for text, data_type in raw_fields
        ]
    )
    reason = when(col("broken"), "broken").when(has_parse_error, "bad_number")
    # Valid records are only counted, so a single scan of the files produces a small table that feeds both outputs.
    audit_df = checkpoint(
        split_records(files_df, LISTING_SCHEMA)
        .withColumns(
            {
                "reason": reason,
                "has_gap": greatest(*[text.isNull() for text, _ in raw_fields]),
            }
        )
        .withColumn("rejected", when(col("reason").isNotNull(), col("raw")))
        .groupBy("file_name", "file_format", "broken", "has_gap", "reason", "rejected")
        .agg(count("*").alias("copies"))
    )
    rejected_df = audit_df.filter("reason IS NOT NULL").selectExpr(
        "file_name", "reason", "rejected AS record", "copies"
    )
    sink_parquet(rejected_df, quarantine)
    metric_conditions = {
        "records": "NOT broken",
        "broken": "broken",
        "bad_numbers": "reason = 'bad_number'",
        "incomplete": "has_gap AND NOT broken",
    }
    count_exprs = [
        expr(f"sum(if({condition}, copies, 0))").alias(name)
        for name, condition in metric_conditions.items()
    ]
    return JobResult(audit_df.groupBy("file_name", "file_format").agg(*count_exprs))


def cars_mixed_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all well-formed price list records with their file name, position and format."""
    return read_records(
        spread(read_car_files(spark, data_dir).select("file_name", "body")),
        LISTING_SCHEMA,
    )


def cars_consolidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per car model, as staged by :func:`consolidate_files`."""
    return consolidate_files(
        spark, read_car_files(spark, data_dir), make_unique_path(spark, "car-models")
    ).table


def cars_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-file counts from :func:`audit_files`."""
    return audit_files(
        spark,
        read_car_files(spark, data_dir),
        make_unique_path(spark, "car-quarantine"),
    ).table
