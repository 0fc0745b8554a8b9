"""Linear regression and LOWESS trend lines."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, when

from tablewright.functions.columns import as_double, column
from tablewright.operators.frequencies import (
    Distribution,
    frequency_table,
    mean_value,
    quantile,
)
from tablewright.operators.joins import join_lookup, table_bytes
from tablewright.storage import checkpoint

# Each task computes kernel weights for about this many pairs of x values, in chunks that fit in the CPU cache.
PAIRS_PER_TASK = 2**28
KERNEL_BLOCK_CELLS = 2**14
AGGREGATE_COLUMNS = ("_rows", "_mean", "_weight", "_weighted")


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line to the ``n`` rows that have both values, reporting ``r``, ``r2`` and standard errors."""
    group_cols = [column(name) for name in by]
    pairs_df = df.select(
        *group_cols, as_double(x).alias("_x"), as_double(y).alias("_y")
    )
    # Rounding error can give a constant column a tiny variance, so detect constants by comparing min and max.
    pair_filter = "FILTER (WHERE _x IS NOT NULL AND _y IS NOT NULL)"
    stats_df = pairs_df.groupBy(*group_cols).agg(
        F.expr("regr_count(_y, _x) AS n"),
        F.expr("regr_avgx(_y, _x) AS mean_x"),
        F.expr("regr_avgy(_y, _x) AS mean_y"),
        F.expr(
            f"if(min(_x) {pair_filter} < max(_x) {pair_filter}, regr_sxx(_y, _x), NULL) AS sxx"
        ),
        F.expr(
            f"if(min(_y) {pair_filter} < max(_y) {pair_filter}, regr_sxy(_y, _x), 0) AS sxy"
        ),
        F.expr(
            f"if(min(_y) {pair_filter} < max(_y) {pair_filter}, regr_syy(_y, _x), 0) AS syy"
        ),
    )
    residual_variance = "if(n > 2, greatest(syy - sxy * sxy / sxx, 0) / (n - 2), NULL)"
    return stats_df.select(
        *group_cols,
        "n",
        F.expr("sxy / sxx AS slope"),
        F.expr("mean_y - sxy / sxx * mean_x AS intercept"),
        F.expr("try_divide(sxy, sqrt(sxx * syy)) AS r"),
        F.expr("try_divide(sxy * sxy, sxx * syy) AS r2"),
        F.expr(f"sqrt({residual_variance} / sxx) AS slope_se"),
        F.expr(
            f"sqrt({residual_variance} * (1 / n + mean_x * mean_x / sxx)) AS intercept_se"
        ),
    )


def lowess_trend(
    df: DataFrame,
    x: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
    span: Fraction | float = Fraction(2, 3),
    robust_iterations: int = 3,
    weight: str | None = None,
) -> DataFrame:
    """Fit robust LOWESS curves (Cleveland, 1979), returning ``fitted`` per group, ``column_name`` and distinct ``x``.

    The input is not sampled. Rows with equal ``x`` affect a local regression only through their weighted sums, so the
    input is scanned once and each iteration works on its frequency table. The regressions run on executors, one task
    per curve and block of ``x``. The cost is quadratic in a curve's number of distinct ``x`` values, so binning ``x``
    more coarsely reduces it.
    """
    keys = [*by, "column_name"]
    group_cols = [column(name) for name in keys]
    valid_df = df.filter(as_double(x).isNotNull()).withColumn("_x", column(x))
    freq_df = checkpoint(
        frequency_table(valid_df, columns, [*by, "_x"], weight=weight).filter(
            col("value").isNotNull()
        )
    )
    n_points = count("*").over(Window.partitionBy(*group_cols))
    initial_cols = {
        "_blocks": least(n_points, ceil(n_points * n_points / PAIRS_PER_TASK)),
        "_final": lit(None).cast("double"),
    }
    curves_df = _fit_curves(
        _aggregate_points(freq_df, [*keys, "_x"], lit(1.0)).withColumns(initial_cols),
        keys,
        span,
    )
    size_bytes = curves_df.agg(table_bytes(curves_df)).first()[0]

    residual = F.abs(col("value") - col("fitted"))
    bisquare = when(
        residual < 6 * col("scale"), (1 - (residual / (6 * col("scale"))) ** 2) ** 2
    ).otherwise(0.0)
    # A curve with a median absolute residual of zero has converged and is not refitted.
    converged_fit = when(col("scale") == 0, col("fitted")).alias("_final")
    for _ in range(robust_iterations):
        joined_df = join_lookup(freq_df, curves_df, [*keys, "_x"], size_bytes)
        residuals_df = joined_df.groupBy(*group_cols, residual.alias("value")).agg(
            F.sum("n").alias("n")
        )
        scales_df = Distribution.from_frequencies(residuals_df, by).aggregate(
            quantile(0.5).alias("scale")
        )
        sums_df = _aggregate_points(
            join_lookup(joined_df, scales_df, keys, size_bytes),
            [*keys, "_x", "_blocks", converged_fit],
            bisquare,
        )
        curves_df = _fit_curves(sums_df, keys, span)
    return curves_df.select(*group_cols, col("_x").alias(x), "fitted")


def _aggregate_points(
    freq_df: DataFrame, keys: list[Column | str], robustness_weight: Column
) -> DataFrame:
    weight = col("n") * robustness_weight
    aggregates = F.sum("n"), mean_value(), F.sum(weight), F.sum(weight * col("value"))
    return freq_df.groupBy(*map(column, keys)).agg(
        *[expr.alias(name) for expr, name in zip(aggregates, AGGREGATE_COLUMNS)]
    )


def _fit_curves(
    sums_df: DataFrame, keys: list[str], span: Fraction | float
) -> DataFrame:
    """Compute ``fitted`` for every curve and ``_x``. Each curve's sums are replicated across ``_blocks`` tasks."""
    passthrough_cols = [*keys, "_x", "_blocks"]

    def fit_block(curve: pa.Table) -> pa.Table:
        curve = curve.sort_by("_x")
        block_indices = np.array_split(
            np.arange(len(curve)), curve["_blocks"][0].as_py()
        )[curve["_block"][0].as_py()]
        fitted = curve["_final"].take(block_indices)
        if fitted.null_count:
            arrays = [
                curve[name].cast(pa.float64(), safe=False).to_numpy()
                for name in ("_x", *AGGREGATE_COLUMNS)
            ]
            fitted = pa.array(_smooth_curve(*arrays, block_indices, span))
        return (
            curve.select(passthrough_cols)
            .take(block_indices)
            .append_column("fitted", fitted)
        )

    blocks_df = sums_df.withColumn(
        "_block", F.expr("explode(sequence(0, _blocks - 1))")
    )
    schema = sums_df.select(
        *map(column, passthrough_cols), col("_final").alias("fitted")
    ).schema
    return checkpoint(
        blocks_df.groupBy(*map(column, keys), "_block").applyInArrow(fit_block, schema)
    )


def _smooth_curve(
    x: np.ndarray,
    counts: np.ndarray,
    fallback_means: np.ndarray,
    weights: np.ndarray,
    weighted_sums: np.ndarray,
    indices: np.ndarray,
    span: Fraction | float,
) -> np.ndarray:
    """Return a curve's fitted values at the given ``indices`` into its sorted ``x``."""
    bandwidths = _compute_bandwidths(
        x, counts, max(math.floor(span * int(counts.sum())), 1)
    )
    chunks = np.array_split(
        indices,
        min(len(indices), math.ceil(len(indices) * len(x) / KERNEL_BLOCK_CELLS)),
    )
    fitted = np.concatenate(
        [
            _fit_local_regressions(
                x - x[chunk, None], bandwidths[chunk, None], weights, weighted_sums
            )
            for chunk in chunks
        ]
    )
    return np.where(np.isnan(fitted), fallback_means[indices], fitted)


def _compute_bandwidths(x: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return the distance from each ``x`` to its ``k``-th nearest row.

    Of all intervals that contain ``k`` rows, only the two centred closest to ``x`` need to be checked.
    """
    cumulative_counts = np.cumsum(counts)
    ends = np.searchsorted(cumulative_counts, cumulative_counts - counts + k)
    starts = x[ends < len(x)]
    ends = x[ends[ends < len(x)]]
    next_interval = np.searchsorted((starts + ends) / 2, x)
    closest = np.clip([next_interval - 1, next_interval], 0, len(starts) - 1)
    return np.maximum(x - starts[closest], ends[closest] - x).min(axis=0)


def _fit_local_regressions(
    offsets: np.ndarray,
    bandwidths: np.ndarray,
    weights: np.ndarray,
    weighted_sums: np.ndarray,
) -> np.ndarray:
    """Fit a tricube-weighted line per row of ``offsets`` and return its value at offset 0.

    The result is NaN where fewer than two ``x`` values have nonzero weight.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled_dist = np.abs(offsets) / bandwidths
        kernel_base = np.where(
            scaled_dist < 1, 1 - scaled_dist * scaled_dist * scaled_dist, 0
        )
        kernel = kernel_base * kernel_base * kernel_base
        local_weights = kernel * weights
        local_sums = kernel * weighted_sums
        total_weight = local_weights.sum(axis=1, keepdims=True)
        mean_offset = (local_weights * offsets).sum(
            axis=1, keepdims=True
        ) / total_weight
        mean_y = local_sums.sum(axis=1, keepdims=True) / total_weight
        centred_x = offsets - mean_offset
        slope = (centred_x * (local_sums - local_weights * mean_y)).sum(axis=1) / (
            local_weights * centred_x**2
        ).sum(axis=1)
    return np.where(
        np.count_nonzero(local_weights, axis=1) > 1,
        mean_y[:, 0] - slope * mean_offset[:, 0],
        np.nan,
    )
