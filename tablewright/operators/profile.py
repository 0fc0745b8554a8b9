"""Column profiling counts and statistics. Each operator scans the table once, regardless of the number of columns.

Results are in long format, with one row per ``column_name`` and, if ``by`` is given, per group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    when,
)

from tablewright.functions.columns import (
    as_double,
    as_double_sql,
    column,
    literal,
    literal_sql,
    numeric_columns,
    present,
    nan_to_null_sql,
    quote,
    row_weight,
)
from tablewright.functions.scalars import round_half_even
from tablewright.functions.text import tokenize
from tablewright.operators.frequencies import (
    SUMMARY_STATISTICS,
    QUARTILES,
    Distribution,
    frequency_table,
    modal_value,
    quantile,
)

CONTINUOUS_MIN_DISTINCT = 100
SKEWNESS_THRESHOLD = 0.5
# KLL sketches of this size have a rank error below 0.04% with 99% confidence (Karnin, Lang and Liberty, 2016).
QUANTILE_SKETCH_SIZE = 2**13
# HyperLogLog sketches with 2**14 registers have a relative standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named SQL aggregates ``build_aggs(column)`` for all columns in one pass, one row per column."""

    def build_stats_struct(name: str) -> str:
        fields = ", ".join(
            f"{agg_sql} AS {quote(alias)}"
            for alias, agg_sql in build_aggs(name).items()
        )
        return f"struct({literal_sql(name)} AS column_name, {fields})"

    group_cols = [column(name) for name in by]
    stats_df = df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(map(build_stats_struct, columns))}) AS _columns")
    )
    return stats_df.select(*group_cols, inline("_columns"))


def missing_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the table's dimensions and each column's counts of missing and non-missing values."""
    columns = df.columns if columns is None else list(columns)
    counts = expr(
        f"array({', '.join(f'count({nan_to_null_sql(df, name)})' for name in columns)})"
    )
    group_cols = [column(name) for name in by]
    missing_count = col("n_rows") - col("present")
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            map_from_arrays(literal(columns), counts).alias("_counts"),
        )
        .select(
            *group_cols, "n_rows", explode("_counts").alias("column_name", "present")
        )
        .select(
            *group_cols,
            "column_name",
            "n_rows",
            lit(len(df.columns)).alias("n_columns"),
            "present",
            missing_count.alias("missing"),
            try_divide(missing_count, "n_rows").alias("missing_share"),
            (missing_count > 0).alias("any_missing"),
        )
    )


def missing_shares(df: DataFrame, by: Sequence[str] = (), digits: int = 2) -> DataFrame:
    """Return each column's rounded fraction of missing values, omitting columns where it rounds to 0."""
    return _filter_nonzero_shares(missing_counts(df, by=by), by, digits)


def missing_shares_from_frequencies(
    frequencies: DataFrame, by: Sequence[str] = (), digits: int = 2
) -> DataFrame:
    """Compute :func:`missing_shares` from a precomputed frequency table."""
    share = expr("try_divide(sum(if(value IS NULL, n, 0)), sum(n)) AS missing_share")
    return _filter_nonzero_shares(
        frequencies.groupBy(*map(column, by), "column_name").agg(share), by, digits
    )


def column_moments(
    df: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and bias-corrected skewness, optionally filtered by ``where``."""

    def build_moment_aggs(name: str) -> dict[str, str]:
        value_sql = as_double_sql(name)
        n = f"double(count({value_sql}))"
        has_variance = f"min({value_sql}) < max({value_sql})"
        return {
            "n": f"count({value_sql})",
            "mean": f"avg({value_sql})",
            "sd": f"CASE WHEN {has_variance} THEN stddev_samp({value_sql}) WHEN {n} > 1 THEN 0 END",
            "min_value": f"min({value_sql})",
            "max_value": f"max({value_sql})",
            "skewness": f"if({has_variance} AND {n} > 2, skewness({value_sql}) * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)",
        }

    return aggregate_columns(
        df if where is None else df.filter(where), columns, build_moment_aggs
    )


def all_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check, for each column, whether all values are non-missing and greater than 0."""
    return aggregate_columns(
        df,
        columns,
        lambda name: {"all_positive": f"every(({as_double_sql(name)} > 0) IS TRUE)"},
    )


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count: str = "n",
    mean: str = "mean",
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's row count and mean of non-missing values. Null keys form their own group."""
    weight_expr = row_weight(weight)
    value_expr = as_double(value_col)
    weighted_mean = F.sum(weight_expr * value_expr) / F.sum(
        when(value_expr.isNotNull(), weight_expr)
    )
    return df.groupBy(*map(column, keys)).agg(
        F.sum(weight_expr).alias(count), weighted_mean.alias(mean)
    )


def value_counts(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each non-missing value of a column."""
    non_missing_df = df.withColumn(name, present(df, name)).filter(
        column(name).isNotNull()
    )
    return non_missing_df.groupBy(*map(column, [*by, name])).agg(
        F.count("*").alias("n")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of non-missing values for columns of any type."""
    grouped = frequency_table(df, columns, value_type="string").groupBy("column_name")
    return grouped.agg(F.count("value").alias("distinct_values"))


def word_count(df: DataFrame, text_col: str, min_count: int = 3) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` that appears at least ``min_count`` times; see :func:`tokenize`."""
    counts = (
        df.select(explode(tokenize(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") >= min_count)


def column_modes(
    df: DataFrame, columns: Sequence[str], value_type: str = "string"
) -> DataFrame:
    """Return each column's non-missing mode (the smallest on ties), its frequency and the exact distinct count."""
    return (
        frequency_table(df, columns, value_type=value_type)
        .groupBy("column_name")
        .agg(
            modal_value().alias("mode_value"),
            expr("max(if(value IS NULL, 0, n))").alias("mode_count"),
            F.count("value").alias("distinct_values"),
        )
    )


def category_counts(
    frequencies: DataFrame, by: Sequence[str] = (), below: int = CONTINUOUS_MIN_DISTINCT
) -> DataFrame:
    """Filter a frequency table to the columns with fewer than ``below`` distinct values within a group."""
    window = Window.partitionBy(*map(column, by), "column_name")
    # The first `below` values are enough to check a group's cardinality, so no task shuffles more than that per group.
    limited_df = (
        frequencies.filter(col("value").isNotNull())
        .withColumn("_place", row_number().over(window.orderBy("value")))
        .filter(col("_place") <= below)
    )
    low_cardinality_df = limited_df.withColumn(
        "_distinct", F.count("*").over(window)
    ).filter(col("_distinct") < below)
    return low_cardinality_df.select(
        *map(column, by), "column_name", col("value").alias("category"), "n"
    )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the non-missing count ``n`` and exact, linearly interpolated quantiles.

    ``probabilities`` maps each output column name to its quantile probability.
    """
    quantile_exprs = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return Distribution.of(df, columns, by).aggregate(
        F.sum("present").alias("n"), *quantile_exprs
    )


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles. Defaults to all numeric columns."""
    return Distribution.of(
        df, numeric_columns(df, exclude=by) if columns is None else columns, by
    ).describe()


def profile(
    distribution: Distribution, continuous_min_distinct: int = CONTINUOUS_MIN_DISTINCT
) -> DataFrame:
    """Return summary statistics, missing fraction, distinct count and variable type (categorical or continuous)."""
    var_type = when(
        col("distinct_values") >= continuous_min_distinct, "Continuous"
    ).otherwise("Categorical")
    return distribution.summary().select(
        *map(column, distribution.keys),
        *SUMMARY_STATISTICS,
        "missing_share",
        "distinct_values",
        var_type.alias("var_type"),
    )


def fill_by_skew(
    distribution: Distribution, limit: float = SKEWNESS_THRESHOLD, digits: int = 1
) -> DataFrame:
    """Return the summary with a ``fill_method`` and ``fill_value`` for imputation.

    Uses the rounded mean if absolute skewness is below ``limit``, and the median otherwise.
    """
    is_symmetric = F.abs("skewness") < limit
    return distribution.summary().withColumns(
        {
            "fill_method": when(is_symmetric, "mean").otherwise("median"),
            "fill_value": when(is_symmetric, round_half_even("mean", digits)).otherwise(
                col("median")
            ),
        }
    )


def approximate_quartiles_sql(value_sql: str) -> dict[str, str]:
    """Build SQL aggregates for ``q1``, ``median`` and ``q3`` of a double expression from one mergeable KLL sketch.

    Each quartile is an observed value, with no interpolation.
    """
    sketch = f"kll_sketch_agg_double({value_sql}, {QUANTILE_SKETCH_SIZE})"
    return {
        name: f"if(count({value_sql}) > 0, kll_sketch_get_quantile_double({sketch}, {literal_sql(probability)}), NULL)"
        for name, probability in QUARTILES.items()
    }


def approximate_distinct_sql(value_sql: str) -> str:
    """Build a SQL aggregate for the approximate distinct count of non-null values."""
    # Hash the values first because the HLL sketch does not support doubles and ignores empty strings.
    return f"hll_sketch_estimate(hll_sketch_agg(nvl2({value_sql}, xxhash64({value_sql}), NULL), {SKETCH_BITS}))"


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns with approximate quartiles and distinct counts. Shuffles one small sketch per task and column."""

    def build_profile_aggs(name: str) -> dict[str, str]:
        value_sql = quote(name)
        return {
            "n": f"count({value_sql})",
            "missing_share": f"try_divide(count(*) - count({value_sql}), count(*))",
            "mean": f"avg({value_sql})",
            "min_value": f"min({value_sql})",
            "max_value": f"max({value_sql})",
            **approximate_quartiles_sql(value_sql),
            "distinct_values": approximate_distinct_sql(value_sql),
        }

    return aggregate_columns(
        df.withColumns({name: as_double(name) for name in columns}),
        columns,
        build_profile_aggs,
    )


def _filter_nonzero_shares(
    shares: DataFrame, by: Sequence[str], digits: int
) -> DataFrame:
    share = round_half_even("missing_share", digits).alias("missing_share")
    return shares.select(*map(column, by), "column_name", share).filter(
        "missing_share > 0"
    )
