"""Data quality audits and cleaning for the full heart exam export."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, zeroifnull

from tablewright.execution import run_concurrently
from tablewright.functions.columns import column, numeric_columns, require_columns
from tablewright.operators.charts import (
    box_stats,
    histogram_from_frequencies,
    qq_line,
    qq_normal,
)
from tablewright.operators.features import log_columns
from tablewright.operators.frequencies import QUARTILES, Distribution
from tablewright.operators.ordering import first_rows
from tablewright.operators.profile import missing_counts
from tablewright.operators.projection import SPARSITY_THRESHOLD, drop_sparse_columns
from tablewright.operators.repair import (
    ImputationRule,
    Valid,
    apply_imputation,
    fit_iqr_imputation,
    fit_mode_imputation_from_frequencies,
    audit_imputed_cells,
    impute_frequencies,
)
from tablewright.plans.heart.exams import (
    DOMAINS,
    FILE,
    KEY,
    LABEL,
    MEASURE_COLUMNS,
    read_exams,
)
from tablewright.plans.outcome import JobResult, collect_records
from tablewright.sources.files import scan_csv, sink_csv
from tablewright.sources.tables import Source, inline_table, read_input
from tablewright.storage import make_unique_path, require_disjoint_paths

PREVIEW_ROWS = 899
HISTOGRAM_BINS = 10


def clean_and_profile(
    spark: SparkSession,
    source: Source,
    output: str,
    domains: Mapping[str, Collection[int]] = DOMAINS,
    measures: Sequence[str] = MEASURE_COLUMNS,
    ids: Sequence[str] = (KEY, FILE),
    sparse_above: float = SPARSITY_THRESHOLD,
) -> JobResult:
    """Drop sparse columns, impute invalid codes and outliers, write CSV output and profile the numeric columns.

    Values outside a column's ``domains`` entry are replaced with the mode. In ``measures``, values outside the IQR
    fences are replaced with the mean of the inliers. The input is scanned twice: once to compute value frequencies,
    from which the imputation rules and the profile are derived, and once to write the output.
    """
    require_disjoint_paths(spark, source, output)
    df = _cast_numeric_columns(
        read_input(spark, source, scan_csv), [*domains, *measures]
    )
    numeric_names = numeric_columns(df, exclude=ids)
    raw_dist = Distribution.of(df, numeric_names)
    missing_rate = expr("try_divide(sum(if(value IS NULL, n, 0)), sum(n))")
    missing_rates, rules = run_concurrently(
        spark,
        [
            raw_dist.frequencies.groupBy("column_name").agg(missing_rate).collect,
            lambda: _fit(raw_dist, domains, measures),
        ],
    )
    sparse_columns = sorted(
        name for name, rate in missing_rates if (rate or 0) > sparse_above
    )
    retained_dist = raw_dist.only(
        [name for name in numeric_names if name not in sparse_columns]
    )

    non_numeric_names = [
        name for name in df.columns if name not in [*numeric_names, *ids]
    ]
    cleaned_df = drop_sparse_columns(
        apply_imputation(df, rules).drop(*sparse_columns),
        sparse_above,
        non_numeric_names,
    )
    _, imputed_dist = run_concurrently(
        spark,
        [
            lambda: sink_csv(cleaned_df, output),
            lambda: Distribution.from_frequencies(
                impute_frequencies(retained_dist.frequencies, rules)
            ),
        ],
    )
    return JobResult(
        imputed_dist.describe(),
        {"dropped_columns": sorted(set(df.columns) - set(cleaned_df.columns))},
    )


def log_normality_report(
    spark: SparkSession,
    source: Source,
    output: str,
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> JobResult:
    """Impute outliers, write the table with log-transformed measures and assess their normality.

    A measure is log-transformed only if all its values are positive after imputation. The result table holds the
    quartiles and normal Q-Q line of the log values; their histograms and box plot statistics are also reported.
    """
    require_disjoint_paths(spark, source, output)
    df = _cast_numeric_columns(read_input(spark, source, scan_csv), measures)
    raw_dist = Distribution.of(df, measures)
    rules = fit_iqr_imputation(raw_dist)
    positive_columns, log_dist = _log_transform_measures(
        impute_frequencies(raw_dist.frequencies, rules), measures
    )
    _, histograms, box_plots = run_concurrently(
        spark,
        [
            lambda: sink_csv(
                log_columns(apply_imputation(df, rules), positive_columns), output
            ),
            lambda: collect_records(
                histogram_from_frequencies(log_dist.frequencies, HISTOGRAM_BINS)
            ),
            lambda: collect_records(box_stats(log_dist)),
        ],
    )

    quartiles = {
        stats["column_name"]: [stats[name] for name in QUARTILES] for stats in box_plots
    }
    summary_df = inline_table(
        spark,
        [
            (
                name,
                name in positive_columns,
                *quartiles.get(name, [None] * len(QUARTILES)),
            )
            for name in measures
        ],
        "column_name STRING, all_positive BOOLEAN, log_q1 DOUBLE, log_median DOUBLE, log_q3 DOUBLE",
    )
    qq_lines_df = qq_line(log_dist).filter("r IS NOT NULL")
    qq_lines_df = qq_lines_df.selectExpr(
        "column_name", "slope AS qq_slope", "intercept AS qq_intercept", "r AS qq_r"
    )
    return JobResult(
        summary_df.join(qq_lines_df, "column_name", "left"),
        {"log_histograms": histograms, "log_boxes": box_plots},
    )


def heart_clean_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each numeric column retained by :func:`clean_and_profile`."""
    return clean_and_profile(
        spark, read_exams(spark, data_dir), make_unique_path(spark, "cleaned-exams")
    ).table


def heart_log_normality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`log_normality_report` results, one row per measure."""
    return log_normality_report(
        spark, read_exams(spark, data_dir), make_unique_path(spark, "log-exams")
    ).table


def heart_measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of each measure after outlier imputation."""
    return histogram_from_frequencies(
        _impute_measure_outliers(read_exams(spark, data_dir)).frequencies,
        HISTOGRAM_BINS,
    )


def heart_measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's box plot after outlier imputation, which narrows the IQR and exposes new outliers."""
    return box_stats(_impute_measure_outliers(read_exams(spark, data_dir))).drop(
        "distinct_values"
    )


def heart_measure_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's normal Q-Q plot after outlier imputation, downsampled to 100 points."""
    return qq_normal(_impute_measure_outliers(read_exams(spark, data_dir)))


def heart_log_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a normal Q-Q plot of the log of each measure that is strictly positive after outlier imputation."""
    raw_dist = Distribution.of(read_exams(spark, data_dir), MEASURE_COLUMNS)
    return qq_normal(
        _log_transform_measures(
            impute_frequencies(raw_dist.frequencies, fit_iqr_imputation(raw_dist)),
            MEASURE_COLUMNS,
        )[1]
    )


def heart_repaired_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell changed by invalid-code or outlier imputation, with the reason and its old and new values."""
    exams = read_exams(spark, data_dir)
    return audit_imputed_cells(
        exams,
        KEY,
        _fit(
            Distribution.of(exams, [*DOMAINS, *MEASURE_COLUMNS]),
            DOMAINS,
            MEASURE_COLUMNS,
        ),
    )


def heart_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and flag columns that exceed the sparsity threshold."""
    counts_df = missing_counts(read_exams(spark, data_dir))
    return counts_df.withColumn(
        "too_sparse", zeroifnull("missing_share") > SPARSITY_THRESHOLD
    )


def heart_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the first rows in input order."""
    preview_df = read_exams(spark, data_dir).select(
        KEY, FILE, "age", "sex", "cp", LABEL
    )
    return first_rows(preview_df, PREVIEW_ROWS, [KEY]).select(
        KEY, "row_no", *preview_df.columns[1:]
    )


def _impute_measure_outliers(exams: DataFrame) -> Distribution:
    raw_dist = Distribution.of(exams, MEASURE_COLUMNS)
    return Distribution.from_frequencies(
        impute_frequencies(raw_dist.frequencies, fit_iqr_imputation(raw_dist))
    )


def _log_transform_measures(
    frequencies: DataFrame, measures: Sequence[str]
) -> tuple[list[str], Distribution]:
    """Return the names of the strictly positive measures and the distribution of their log values."""
    is_positive = dict(
        frequencies.groupBy("column_name")
        .agg(expr("every(n = 0 OR zeroifnull(value) > 0)"))
        .collect()
    )
    positive_columns = [name for name in measures if is_positive[name]]
    return positive_columns, Distribution.from_frequencies(
        frequencies.filter(col("column_name").isin(positive_columns))
        .groupBy("column_name", log("value").alias("value"))
        .agg(F.sum("n").alias("n"))
    )


def _fit(
    raw_dist: Distribution,
    domains: Mapping[str, Collection[int]],
    measures: Sequence[str],
) -> list[ImputationRule]:
    valid_codes = {name: Valid(tuple(codes)) for name, codes in domains.items()}
    mode_rules, iqr_rules = run_concurrently(
        raw_dist.sliced.sparkSession,
        [
            lambda: fit_mode_imputation_from_frequencies(
                raw_dist.only(list(domains)).frequencies, valid_codes
            ),
            lambda: fit_iqr_imputation(raw_dist.only(measures)),
        ],
    )
    return mode_rules + iqr_rules


def _cast_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast any non-numeric ``columns`` to double, turning unparseable values into nulls.

    A single non-numeric value makes CSV schema inference read the whole column as strings.
    """
    require_columns(df.columns, columns)
    numeric_names = numeric_columns(df)
    return df.withColumns(
        {
            name: column(name).try_cast("double")
            for name in columns
            if name not in numeric_names
        }
    )
