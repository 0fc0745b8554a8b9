"""Aggregations for histograms, box plots, scatter plots and Q-Q plots, computed without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tablewright.functions.columns import as_double, column, row_weight
from tablewright.functions.normal import normal_quantile, plotting_position
from tablewright.functions.scalars import equal_width_bin
from tablewright.operators.frequencies import QUARTILES, Distribution, melt
from tablewright.operators.joins import join_null_safe, join_lookup
from tablewright.operators.repair import FENCE_TOLERANCE
from tablewright.storage import checkpoint

# Number of ranks that qq_line sums directly in each tail. Past these, the first omitted Euler-Maclaurin term is ~1e-12.
QQ_TAIL_RANKS = 1000


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins over each column's range, returning ``bin``, ``lo``, ``hi`` and ``n``.

    Empty bins are included. A constant column has one bin, and an all-null column has none.
    """
    return histogram_from_frequencies(
        melt(df, columns, by).withColumn("n", lit(1)), bins, by
    )


def histogram_from_frequencies(
    frequencies_df: DataFrame, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a :func:`histogram` from an existing frequency table."""
    keys = [*by, "column_name"]
    group_cols = [column(name) for name in keys]
    values_df = frequencies_df.filter(col("value").isNotNull())
    bounds_df = checkpoint(
        values_df.groupBy(*group_cols).agg(
            F.min("value").alias("least"), F.max("value").alias("most")
        )
    )
    binned_df = join_lookup(values_df, bounds_df, keys).withColumn(
        "bin", equal_width_bin("value", "least", "most", bins)
    )
    empty_bins_df = bounds_df.selectExpr(
        "*", f"explode(sequence(0, if(most > least, {bins - 1}, 0))) AS bin", "0 AS n"
    )
    grouped = empty_bins_df.unionByName(binned_df, allowMissingColumns=True).groupBy(
        *group_cols, "least", "most", "bin"
    )
    return grouped.agg(
        expr(f"least + bin * (most - least) / {bins}").alias("lo"),
        expr(f"least + (bin + 1) * (most - least) / {bins}").alias("hi"),
        F.sum("n").alias("n"),
    ).drop("least", "most")


def box_stats(distribution: Distribution, k: float = 1.5) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within ``k`` IQRs of the box) and the outlier count."""
    summary_cols = [*map(column, distribution.keys), "n", "distinct_values", *QUARTILES]
    summary_df = checkpoint(
        distribution.summary().filter("n > 0").select(*summary_cols)
    )
    values_df = distribution.frequencies.filter(
        col("value").isNotNull()
    ).withColumnRenamed("n", "cells")
    fence_offset = k * (col("q3") - col("q1")) + FENCE_TOLERANCE
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        join_lookup(values_df, summary_df, distribution.keys)
        .groupBy(*summary_cols)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_lo"),
            F.max(when(is_inlier, col("value"))).alias("whisker_hi"),
            F.sum(when(is_inlier, 0).otherwise(col("cells"))).alias("outliers"),
        )
    )


def joint_density(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    bins: int = 25,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a 2D histogram per column pair, counting all points (``n``) and those with y > x (``above_diagonal``)."""
    return scatter_grids(df, pairs, bins, by).drop("x_mid", "y_mid")


def scatter_grids(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    bins: int = 25,
    by: Sequence[str] = (),
    tolerance: float = 0,
    weight: str | None = None,
) -> DataFrame:
    """Compute :func:`joint_density` with the bin centres ``x_mid`` and ``y_mid``.

    ``tolerance`` is passed to ``equal_width_bin``.
    """
    keys = [*by, "x_column", "y_column"]
    group_cols = [column(name) for name in keys]
    pair_structs = [
        struct(
            lit(x).alias("x_column"),
            lit(y).alias("y_column"),
            as_double(x).alias("x"),
            as_double(y).alias("y"),
        )
        for x, y in pairs
    ]
    points_df = df.select(
        *map(column, by), inline(array(*pair_structs)), row_weight(weight).alias("n")
    )
    points_df = points_df.filter("x IS NOT NULL AND y IS NOT NULL")
    bound_exprs = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xy"
        for agg in ("min", "max")
    ]
    bin_cols = [
        equal_width_bin(axis, f"min_{axis}", f"max_{axis}", bins, tolerance).alias(
            f"{axis}_bin"
        )
        for axis in "xy"
    ]
    centres = [
        f"min_{axis} + ({axis}_bin + 0.5D) * (max_{axis} - min_{axis}) / {bins} AS {axis}_mid"
        for axis in "xy"
    ]
    return (
        join_lookup(
            points_df,
            checkpoint(points_df.groupBy(*group_cols).agg(*bound_exprs)),
            keys,
        )
        .groupBy(*group_cols, "min_x", "max_x", "min_y", "max_y", *bin_cols)
        .agg(
            F.sum("n").alias("n"), expr("sum(if(y > x, n, 0))").alias("above_diagonal")
        )
        .select(
            *group_cols, "x_bin", "y_bin", *map(expr, centres), "n", "above_diagonal"
        )
    )


def qq_line(distribution: Distribution) -> DataFrame:
    """Fit a least-squares line, with correlation ``r``, to each column's sorted values against normal quantiles.

    Tied values occupy consecutive ranks, so the fit needs only the sum and sum of squares of the quantiles in each
    rank range. In the tails, where quantiles change quickly, these are summed rank by rank. Elsewhere the
    Euler-Maclaurin formula derives them from the range's endpoints, to within rounding error. The fit therefore
    covers all ranks, but its cost scales with the number of distinct values and is unaffected by data skew.
    """
    group_cols = [column(name) for name in distribution.keys]
    rank_ranges_df = (
        distribution.ranked()
        .filter("present > 0")
        .withColumns(
            {
                "first": expr("present_before + 1"),
                "last": expr("present_before + present"),
                "inner_first": expr(f"greatest(present_before, {QQ_TAIL_RANKS}) + 1"),
                "inner_last": expr(
                    f"least(present_before + present, present_total - {QQ_TAIL_RANKS})"
                ),
                "deviation": expr("value - mass_total / present_total"),
            }
        )
    )

    def build_tail_terms_sql(first: str, last: str) -> str:
        return f"transform(if({first} <= {last}, sequence({first}, {last}), array()), rank -> array(double(rank), 0))"

    # Each term is [rank, sign]. The sign is 0 for a tail rank, and -1 or 1 for the start or end of the interior range.
    terms = (
        build_tail_terms_sql("first", f"least(last, {QQ_TAIL_RANKS})"),
        "if(inner_first <= inner_last, array(array(inner_first - 0.5D, -1), array(inner_last + 0.5D, 1)), array())",
        build_tail_terms_sql("greatest(inner_first, inner_last + 1)", "last"),
    )
    sums_df = (
        rank_ranges_df.selectExpr(
            "*", f"posexplode(concat({', '.join(terms)})) AS (term_no, term)"
        )
        .withColumn("p", plotting_position(col("term")[0], col("present_total")))
        .withColumn("z", normal_quantile("p"))
        .withColumn(
            "density",
            expr("(present_total + 0.365D) * exp(-z * z / 2) / sqrt(2 * pi())"),
        )
        .withColumns(
            {
                "z_sum": expr(
                    "if(term[1] = 0, z, -term[1] * (density + 1 / (24 * density)))"
                ),
                "square_sum": expr(
                    "if(term[1] = 0, z * z, term[1] * (term[0] - z * density - z / (12 * density)))"
                ),
            }
        )
        .groupBy(*group_cols)
        .agg(
            expr("max(mass_total / present_total) AS intercept"),
            expr("nullif(sum(square_sum), 0) AS szz"),
            expr("if(min(value) < max(value), sum(deviation * z_sum), 0) AS szy"),
            expr(
                "if(min(value) < max(value), sum(if(term_no = 0, present, 0) * pow(deviation, 2)), NULL) AS syy"
            ),
        )
    )
    # The quantiles are symmetric about 0, so the intercept equals the mean.
    return sums_df.select(
        *group_cols,
        expr("szy / szz AS slope"),
        "intercept",
        expr("szy / sqrt(szz * syy) AS r"),
    )


def qq_normal(distribution: Distribution, num_points: int = 100) -> DataFrame:
    """Compute normal Q-Q plot points at evenly spaced ranks, with the ``fitted`` value from :func:`qq_line`.

    Columns with fewer than two non-null values are omitted.
    """
    num_intervals = num_points - 1

    def build_point_index_sql(rank: str) -> str:
        return f"least((({rank}) * {num_intervals} + present_total - 2) DIV (present_total - 1), {num_points})"

    points_df = (
        distribution.ranked()
        .filter("present > 0 AND present_total > 1")
        .withColumn("first", expr(build_point_index_sql("present_before")))
        .withColumn("beyond", expr(build_point_index_sql("present_before + present")))
        .withColumn(
            "point_no",
            expr(
                "explode(if(first < beyond, sequence(int(first), int(beyond) - 1), NULL))"
            ),
        )
        .withColumn(
            "value_rank",
            expr(f"1 + point_no * (present_total - 1) DIV {num_intervals}"),
        )
        .withColumn(
            "probability", plotting_position(col("value_rank"), col("present_total"))
        )
        .withColumn("normal_quantile", normal_quantile("probability"))
    )
    fitted = expr("intercept + slope * normal_quantile").alias("fitted")
    return join_null_safe(points_df, qq_line(distribution), distribution.keys).select(
        *map(column, distribution.keys),
        "point_no",
        "value_rank",
        "value",
        "normal_quantile",
        fitted,
    )
