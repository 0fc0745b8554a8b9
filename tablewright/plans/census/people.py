"""Census file parsing, numeric feature expansion and bias checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from tablewright.execution import run_concurrently, spread
from tablewright.functions.columns import numeric_columns
from tablewright.operators.features import pairwise_products
from tablewright.operators.joins import join_full_outer
from tablewright.operators.profile import describe, group_mean, missing_counts
from tablewright.operators.projection import (
    cast_by_type,
    drop_missing_rows,
    filter_range,
    trim_strings,
)
from tablewright.plans.contest import CANDIDATE_MODELS, best_classifier
from tablewright.plans.outcome import JobResult
from tablewright.sources.files import (
    parse_csv_lines,
    scan_csv,
    scan_text,
    sink_csv,
    sink_parquet,
)
from tablewright.sources.tables import Source, inline_table, read_input, read_table
from tablewright.storage import (
    make_unique_path,
    require_disjoint_paths,
    make_session_temp_path,
)

# Fields are listed in CSV column order.
CENSUS_SCHEMA = (
    "age INT, workclass STRING, fnlwgt DOUBLE, education STRING, education_num DOUBLE, marital_status STRING, "
    "occupation STRING, relationship STRING, race STRING, sex STRING, capital_gain DOUBLE, capital_loss DOUBLE, "
    "hours_per_week DOUBLE, native_country STRING, income STRING"
)
# National statistics for men and women by marital status.
MARITAL_STATISTICS = (
    ("Never-married", 47.35, 41.81),
    ("Married-AF-spouse", 67.54, 68.33),
    ("Widowed", 3.58, 11.61),
    ("Divorced", 10.82, 15.09),
)
MARITAL_STATISTICS_SCHEMA = (
    "marital_status_statistics STRING, male DOUBLE, female DOUBLE"
)
INCOME_LABELS = ("<=50K", ">50K")
MIN_PARTITIONS = 8
SUMMARY_AGE_RANGE = (30, 50)


def read_people(
    spark: SparkSession,
    source: Source,
    partitions: int | None = None,
    fields: str = CENSUS_SCHEMA,
) -> DataFrame:
    """Parse each non-blank line into a row, truncating doubles to integers and trimming strings.

    The input is repartitioned into ``partitions`` partitions. The default is 8, or the input's current partition count
    if that is higher.
    """
    lines_df = read_input(spark, source, scan_text)
    lines_df = (
        spread(lines_df, MIN_PARTITIONS)
        if partitions is None
        else lines_df.repartition(partitions)
    )
    people_df = parse_csv_lines(lines_df, "line_text", fields)
    return trim_strings(
        cast_by_type(people_df, DoubleType, "int"), exclude=lines_df.columns
    )


def drop_incomplete_records(people_df: DataFrame) -> DataFrame:
    return drop_missing_rows(people_df.drop("file_name"))


def with_pairwise_products(people_df: DataFrame) -> DataFrame:
    return pairwise_products(people_df, numeric_columns(people_df), with_self=True)


def mean_by_group(
    complete_df: DataFrame,
    group_col: str = "marital_status",
    measure: str = "capital_gain",
) -> DataFrame:
    return group_mean(
        complete_df, [group_col], measure, count="people", mean=f"average_{measure}"
    )


def expand_and_enrich(
    spark: SparkSession,
    source: Source,
    output: str,
    partitions: int | None = None,
    fields: str = CENSUS_SCHEMA,
    key: str = "marital_status",
    measure: str = "capital_gain",
    dimension: Source | None = None,
    dimension_key: str = "marital_status_statistics",
) -> JobResult:
    """Drop incomplete records, add pairwise products of numeric columns, outer-join a dimension table and write CSV.

    The default dimension holds national statistics by marital status. The result goes to ``<output>/people`` and the
    mean of ``measure`` per ``key`` to ``<output>/<measure>``. The input is parsed once, using the schema ``fields``,
    into a staging table shared by the missing-value audit, the means and the result.
    """
    require_disjoint_paths(spark, source, output)
    parsed_df = read_people(spark, source, partitions, fields).drop("file_name")
    people_df = sink_parquet(parsed_df, make_session_temp_path(spark, "census"))
    complete_df = drop_incomplete_records(people_df)
    if dimension is None:
        dimension = inline_table(spark, MARITAL_STATISTICS, MARITAL_STATISTICS_SCHEMA)
    enriched_df = join_full_outer(
        with_pairwise_products(complete_df),
        read_input(spark, dimension, scan_csv),
        key,
        dimension_key,
    )
    audit_rows, _, _ = run_concurrently(
        spark,
        [
            missing_counts(people_df).collect,
            lambda: sink_csv(
                mean_by_group(complete_df, key, measure), f"{output}/{measure}"
            ),
            lambda: sink_csv(enriched_df, f"{output}/people"),
        ],
    )
    return JobResult(
        enriched_df,
        {
            "records": audit_rows[0].n_rows,
            "missing": {row.column_name: row.missing for row in audit_rows},
        },
    )


def census_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and 15 typed fields for every non-blank line."""
    return read_people(spark, read_table(spark, data_dir, "census_lines"))


def census_expand_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched records from :func:`expand_and_enrich`."""
    return expand_and_enrich(
        spark,
        read_table(spark, data_dir, "census_lines"),
        make_unique_path(spark, "people"),
    ).table


def census_gain_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean capital gain of complete records per marital status, as a bias check."""
    return mean_by_group(drop_incomplete_records(census_typed_scan(spark, data_dir)))


def census_age_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of numeric columns and their products over complete records for ages 30 to 50."""
    filtered_df = filter_range(
        drop_incomplete_records(census_typed_scan(spark, data_dir)),
        "age",
        *SUMMARY_AGE_RANGE,
    )
    return describe(with_pairwise_products(filtered_df))


def census_income_model_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a known income, with three classifiers' out-of-fold predictions and the best model's prediction."""
    lines_df = read_table(spark, data_dir, "census_lines").selectExpr(
        "line_text", "line_text AS line"
    )
    people_df = read_people(spark, lines_df).filter(col("income").isin(*INCOME_LABELS))
    scored_df = best_classifier(spark, people_df, "income", exclude=["line"]).table
    result_cols = (
        "fold",
        *[f"{name}_prediction" for name in CANDIDATE_MODELS],
        "best_model",
        "prediction",
        "test_accuracy",
    )
    return scored_df.selectExpr("line AS line_text", "income", *result_cols)
