"""Streaming imputation for heart exams."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.repair import (
    apply_imputation,
    load_imputation_rules,
    save_imputation_rules,
)
from tablewright.plans.heart.exams import KEY
from tablewright.plans.heart.preparation import fit_feature_repairs
from tablewright.plans.outcome import JobResult
from tablewright.sources.files import scan_csv
from tablewright.sources.tables import Source, read_input, table_path
from tablewright.storage import make_unique_path, require_disjoint_paths
from tablewright.streaming.feeds import (
    FILES_PER_BATCH,
    run_available_now,
    resolve_stream_source,
    replay,
)

EXAM_SCHEMA = "row_id BIGINT, fbs INT, exang INT, cp INT, slope INT, trestbps DOUBLE, thaldur DOUBLE, oldpeak DOUBLE"
REPAIRED_COLUMNS = ("fbs", "exang", "cp", "slope", "trestbps", "thaldur", "oldpeak")


def learn_repairs(spark: SparkSession, source: Source, statistics: str) -> JobResult:
    """Fit imputation rules (modes and means) on historical exams and save them for use on new exams."""
    require_disjoint_paths(spark, source, statistics)
    rules = fit_feature_repairs(read_input(spark, source, scan_csv), REPAIRED_COLUMNS)
    return JobResult(
        save_imputation_rules(spark, rules, statistics),
        {"fills": {rule.name: rule.fill for rule in rules}},
    )


def repair_arrivals(
    spark: SparkSession,
    source: Source,
    statistics: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Apply saved imputation rules to exams in new Parquet files and append each exam to a table exactly once."""
    require_disjoint_paths(spark, source, output)
    exams = resolve_stream_source(
        spark,
        source,
        lambda reader, path: reader.schema(EXAM_SCHEMA).parquet(path),
        files_per_batch,
    )
    imputed = apply_imputation(exams, load_imputation_rules(spark, statistics))
    report = run_available_now(
        imputed.writeStream.format("parquet").option("path", f"{output}/exams"), output
    )
    return JobResult(
        spark.read.schema(imputed.schema).parquet(f"{output}/exams"), report
    )


def stream_heart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation rules on all stored exams, replay the exams through :func:`repair_arrivals` and return the result."""
    exams_path = table_path(data_dir, "heart_exams")
    output_dir = make_unique_path(spark, "exam-stream")
    learn_repairs(spark, exams_path, f"{output_dir}/statistics")
    return repair_arrivals(
        spark,
        replay(spark, exams_path, [KEY, *REPAIRED_COLUMNS]),
        f"{output_dir}/statistics",
        output_dir,
    ).table
