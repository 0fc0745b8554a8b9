"""Traffic and delay metrics per route, or per any other segment of a trips table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, when

from tablewright.execution import run_concurrently
from tablewright.functions.columns import column, literal_sql, quote
from tablewright.functions.scalars import clamp, equal_width_bin
from tablewright.operators.charts import scatter_grids
from tablewright.operators.joins import join_null_safe, join_lookup
from tablewright.plans.flights.profiles import BINS
from tablewright.plans.flights.reports import MONTH_KEY, read_flights
from tablewright.plans.outcome import JobResult
from tablewright.sources.files import scan_csv, sink_parquet
from tablewright.sources.tables import Source, read_input
from tablewright.storage import checkpoint, require_disjoint_paths


@dataclass(frozen=True)
class SegmentColumns:
    """Column names for a trip's period, segment, weekday, day of month, and start and end delays."""

    period: Sequence[str] = MONTH_KEY
    segment: Sequence[str] = ("origin", "dest")
    weekday: str = "day_of_week"
    day: str = "day_of_month"
    start_delay: str = "dep_delay"
    end_delay: str = "arr_delay"

    @property
    def keys(self) -> list[str]:
        return [*self.period, *self.segment]

    @property
    def delays(self) -> tuple[str, str]:
        return self.start_delay, self.end_delay


def filter_segments(
    trips: DataFrame,
    chosen: Sequence[Sequence],
    roles: SegmentColumns = SegmentColumns(),
) -> DataFrame:
    """Filter trips to the ``chosen`` segments, e.g. ``(origin, dest)`` pairs. Return all trips if none are given."""
    if not chosen:
        return trips
    # Predicate pushdown works on individual columns, but not on combinations of columns.
    pushdown_filters = [
        column(name).isin(*values)
        for name, values in zip(roles.segment, zip(*chosen), strict=True)
    ]
    segments_sql = ", ".join(
        literal_sql([str(value) for value in segment]) for segment in chosen
    )
    columns_sql = ", ".join(f"string({quote(name)})" for name in roles.segment)
    return trips.filter(reduce(and_, pushdown_filters)).filter(
        f"array({columns_sql}) IN ({segments_sql})"
    )


def segment_report(
    trips: DataFrame, roles: SegmentColumns = SegmentColumns()
) -> DataFrame:
    """Aggregate trip counts by weekday and day, mean delays and delay histograms per period and segment.

    Negative delays are clamped to zero, and ``lost_time`` counts trips whose delay increased en route. Bin edges
    differ by segment, so the first pass computes the min and max delays and the second counts trips per bin. Both
    passes are aggregations, so high-volume segments do not cause data skew.
    """
    cleaned_df = _clean_trips(trips, roles)
    group_columns = [column(name) for name in roles.keys]
    bounds = {
        f"{agg}_{name}": F.expr(f"{agg}({quote(name)})")
        for name in roles.delays
        for agg in ("min", "max")
    }
    mean_columns = [f"mean_{name}" for name in roles.delays]
    bin_columns = [f"{name}_bins" for name in roles.delays]
    traffic_df = checkpoint(
        cleaned_df.groupBy(*group_columns).agg(
            count("*").alias("n_flights"),
            _count_by_value(roles.weekday, range(1, 8)).alias("weekday_counts"),
            _count_by_value(roles.day, range(1, 32)).alias("day_counts"),
            *[
                avg(column(name)).alias(mean_column)
                for name, mean_column in zip(roles.delays, mean_columns)
            ],
            count_if(column(roles.end_delay) > column(roles.start_delay)).alias(
                "lost_time"
            ),
            *[expr.alias(name) for name, expr in bounds.items()],
        )
    )
    bin_counts = [
        when(count(column(name)) > 0, _count_by_value(name, range(BINS)))
        for name in roles.delays
    ]
    histograms_df = (
        join_lookup(
            cleaned_df,
            traffic_df.select(*group_columns, *map(column, bounds)),
            roles.keys,
        )
        .withColumns(
            {
                name: equal_width_bin(name, f"min_{name}", f"max_{name}", BINS)
                for name in roles.delays
            }
        )
        .groupBy(*group_columns)
        .agg(*[expr.alias(name) for expr, name in zip(bin_counts, bin_columns)])
    )
    output_columns = (
        "n_flights",
        "weekday_counts",
        "day_counts",
        *mean_columns,
        *bin_columns,
        "lost_time",
    )
    return join_null_safe(traffic_df, histograms_df, roles.keys).select(
        *group_columns, *map(column, output_columns)
    )


def segment_grids(
    trips: DataFrame,
    roles: SegmentColumns = SegmentColumns(),
    weight: str | None = None,
) -> DataFrame:
    """Compute a 2D histogram of start delay versus end delay per period and segment."""
    grids_df = scatter_grids(
        _clean_trips(trips, roles), [roles.delays], BINS, roles.keys, weight=weight
    )
    return grids_df.drop("x_column", "y_column")


def compare_segments(
    spark: SparkSession,
    source: Source,
    output: str,
    chosen: Sequence[str] = (),
    roles: SegmentColumns = SegmentColumns(),
) -> JobResult:
    """Write traffic, delay histograms and delay grids for all routes, or the ``origin/dest`` routes in ``chosen``.

    The tables are written as Parquet to ``<output>/traffic`` and ``<output>/grids``. The result contains the grids.
    """
    require_disjoint_paths(spark, source, output)
    trips = filter_segments(
        read_input(spark, source, scan_csv),
        [segment.split("/") for segment in chosen],
        roles,
    )

    def build_and_write(name: str, build) -> DataFrame:
        return sink_parquet(build(trips, roles), f"{output}/{name}")

    builders = {"grids": segment_grids, "traffic": segment_report}
    return JobResult(
        run_concurrently(
            spark, [partial(build_and_write, *item) for item in builders.items()]
        )[0]
    )


def flights_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`segment_report` for each route and month."""
    return segment_report(read_flights(spark, data_dir))


def flights_route_delay_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`segment_grids` for each route and month."""
    return segment_grids(read_flights(spark, data_dir))


def _clean_trips(trips: DataFrame, roles: SegmentColumns) -> DataFrame:
    """Drop trips with a null in any segment column and clamp negative delays to zero."""
    valid_df = trips.filter(
        reduce(and_, [column(name).isNotNull() for name in roles.segment])
    )
    return valid_df.withColumns({name: clamp(name, lo=0) for name in roles.delays})


def _count_by_value(column_name: str, values: range) -> Column:
    """Build an aggregate expression that returns an array of row counts, one for each of ``values``."""
    return F.expr(
        f"array({', '.join(f'count_if({quote(column_name)} = {value})' for value in values)})"
    )
