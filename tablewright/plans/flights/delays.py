"""Flight delay analysis by origin airport and time of day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.columns import as_double_sql
from tablewright.functions.scalars import (
    clamp,
    hhmm_to_hours,
    hhmm_to_minutes,
    log1p_nonnegative,
)
from tablewright.operators.charts import qq_normal, scatter_grids
from tablewright.operators.frequencies import Distribution
from tablewright.operators.ordering import sort_rows
from tablewright.operators.profile import (
    approximate_distinct_sql,
    approximate_quartiles_sql,
    group_mean,
    quantiles,
)
from tablewright.operators.trends import linear_trend, lowess_trend
from tablewright.plans.flights.profiles import BINS
from tablewright.plans.flights.reports import (
    DELAY_COLUMNS,
    MONTH_KEY,
    read_flights,
    with_speed,
)

# Converting minutes to fractional hours is inexact, so a time on a bin edge could fall into the previous bin.
BIN_EDGE_TOLERANCE = 1e-9
DELAY_SERIES = ("delay", "log_delay")


def delay_by_origin(flights_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rank origin airports by ascending mean departure delay."""
    means_df = group_mean(
        flights_df,
        ["origin"],
        "dep_delay",
        count="n_flights",
        mean="mean_dep_delay",
        weight=weight,
    )
    return sort_rows(means_df, ["mean_dep_delay", "origin"])


def fit_delay_curves(
    flights_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Fit LOWESS curves of arrival delay ('delay') and its logarithm ('log_delay') against scheduled ``dep_minute``."""
    points_df = _with_delay_series(flights_df).withColumn(
        "dep_minute", hhmm_to_minutes("crs_dep_time").cast("int")
    )
    curves_df = lowess_trend(points_df, "dep_minute", DELAY_SERIES, by, weight=weight)
    return curves_df.withColumnRenamed("column_name", "series")


def delay_time_grids(flights_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute monthly 2D histograms of each delay series against scheduled departure time in decimal hours."""
    points_df = _with_delay_series(flights_df).withColumn(
        "hour", hhmm_to_hours("crs_dep_time")
    )
    grids_df = scatter_grids(
        points_df,
        [("hour", name) for name in DELAY_SERIES],
        BINS,
        MONTH_KEY,
        BIN_EDGE_TOLERANCE,
        weight,
    )
    return grids_df.withColumnRenamed("y_column", "series").drop(
        "x_column", "above_diagonal"
    )


def airtime_trend(flights_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return linear_trend(flights_df, "distance", "air_time", by).drop("r")


def flights_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, mean departure delay and delay rank for each origin airport."""
    return delay_by_origin(read_flights(spark, data_dir))


def flights_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of departure delay, arrival delay and speed per airport, regardless of data skew."""
    flights_df = with_speed(read_flights(spark, data_dir)).filter("origin IS NOT NULL")
    quartiles_df = quantiles(flights_df, [*DELAY_COLUMNS, "speed"], by=["origin"])
    return quartiles_df.filter("n > 0").withColumnRenamed("column_name", "measure")


def flights_approx_origin_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quartiles and distinct aircraft counts per month and airport using sketches."""
    delay_sql = as_double_sql("arr_delay")
    aggregates = {
        "n": f"count({delay_sql})",
        **approximate_quartiles_sql(delay_sql),
        "aircraft": approximate_distinct_sql("tail_number"),
    }
    grouped_flights = (
        read_flights(spark, data_dir)
        .filter("origin IS NOT NULL")
        .groupBy(*MONTH_KEY, "origin")
    )
    return grouped_flights.agg(
        *[expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    )


def flights_delay_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal Q-Q plot of arrival delay, downsampled to 100 points."""
    qq_df = qq_normal(Distribution.of(read_flights(spark, data_dir), ["arr_delay"]))
    return qq_df.drop("column_name").withColumnRenamed("value", "arr_delay")


def flights_delay_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`fit_delay_curves` on all reports combined."""
    return fit_delay_curves(read_flights(spark, data_dir))


def flights_delay_time_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`delay_time_grids` on all reports."""
    return delay_time_grids(read_flights(spark, data_dir))


def flights_airtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of air time on distance, with standard errors."""
    return airtime_trend(read_flights(spark, data_dir))


def _with_delay_series(flights_df: DataFrame) -> DataFrame:
    return flights_df.withColumns(
        dict(
            zip(
                DELAY_SERIES, [clamp("arr_delay", lo=0), log1p_nonnegative("arr_delay")]
            )
        )
    )
