"""End-to-end monthly flight study that writes one table per chart."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, posexplode, zeroifnull
from pyspark.sql.types import ArrayType

from tablewright.execution import run_concurrently
from tablewright.functions.columns import (
    as_schema,
    columns_of_type,
    numeric_columns,
    text_columns,
)
from tablewright.functions.scalars import hhmm_to_hours, log1p_nonnegative
from tablewright.operators.charts import histogram_from_frequencies, scatter_grids
from tablewright.operators.frequencies import Distribution, melt
from tablewright.operators.ordering import union_all
from tablewright.operators.profile import (
    category_counts,
    missing_shares,
    missing_shares_from_frequencies,
    profile,
)
from tablewright.operators.projection import rename_columns, select_columns
from tablewright.operators.sampling import sample_n
from tablewright.plans.flights.delays import (
    airtime_trend,
    delay_by_origin,
    fit_delay_curves,
    delay_time_grids,
)
from tablewright.plans.flights.exports import (
    EXPLORATION_ROWS,
    EXPLORATION_SEED,
    COLUMN_ALIASES,
    STUDY_SCHEMA,
    scan_months,
)
from tablewright.plans.flights.profiles import (
    BINS,
    HISTOGRAM_COLUMNS,
    SCATTER_PAIRS,
    compute_continuous_box_stats,
    monthly_distribution,
)
from tablewright.plans.flights.reports import (
    DELAY_COLUMNS,
    KEY,
    MONTH_KEY,
    read_flights,
    suspect_records,
    with_derived_features,
    with_speed,
)
from tablewright.plans.flights.routes import (
    filter_segments,
    segment_grids,
    segment_report,
)
from tablewright.plans.outcome import JobResult
from tablewright.sources.files import sink_parquet, make_staged_reader
from tablewright.sources.tables import Source, read_input
from tablewright.storage import checkpoint, make_unique_path, require_disjoint_paths

ROUTE = ("origin", "dest")
AXES = ("x_column", "y_column")
CELL = ("x_bin", "y_bin")


class ChartSpec(NamedTuple):
    """A chart's DataFrame builder and the key columns that identify each series and each point within it."""

    build: Callable[[], DataFrame]
    series: Sequence[str] = ("column_name",)
    point: Sequence[str] = ()


def run_study(
    spark: SparkSession,
    source: Source,
    output: str,
    sample_rows: int = EXPLORATION_ROWS,
    seed: int = EXPLORATION_SEED,
    routes: Sequence[str] = (),
) -> JobResult:
    """Profile flights by month, fit delay trends, compare routes and write the data for each chart.

    Each chart is computed from the full dataset and written as Parquet to ``<output>/<name>``. A random sample with
    derived features and the suspect records are also written, for row-level inspection. The result holds all chart
    data in one long-format table. Pass ``routes`` as ``origin/dest`` strings to filter the route charts.
    """
    require_disjoint_paths(spark, source, output)
    selected_df = select_columns(
        read_input(spark, source, make_staged_reader(scan_months)),
        as_schema(STUDY_SCHEMA).names,
    )
    flights = rename_columns(selected_df, COLUMN_ALIASES)
    derived_columns = {f"log_{name}": log1p_nonnegative(name) for name in DELAY_COLUMNS}
    derived_columns["decimal_dep_time"] = hhmm_to_hours("crs_dep_time")
    # Nearly all charts can be derived from per-column frequencies or from counts pre-aggregated by these groupings.
    groupings = [
        ("origin", "dest", *DELAY_COLUMNS),
        ("crs_dep_time", "arr_delay"),
        ("distance", "air_time"),
    ]
    scans = [
        partial(monthly_distribution, with_speed(flights).withColumns(derived_columns))
    ]
    scans += [
        partial(checkpoint, flights.groupBy(*MONTH_KEY, *columns).count())
        for columns in groupings
    ]
    monthly_dist, route_counts, time_counts, distance_counts = run_concurrently(
        spark, scans
    )

    route_pairs = [route.split("/") for route in routes]
    charts = {
        "delay_trend": ChartSpec(
            lambda: fit_delay_curves(time_counts, MONTH_KEY, "count"),
            ["series"],
            ["dep_minute"],
        ),
        "delay_time_grids": ChartSpec(
            lambda: delay_time_grids(time_counts, "count"), ["series"], CELL
        ),
        "routes": ChartSpec(
            lambda: segment_report(filter_segments(flights, route_pairs)), ROUTE
        ),
        "route_grids": ChartSpec(
            lambda: segment_grids(
                filter_segments(route_counts, route_pairs), weight="count"
            ),
            ROUTE,
            CELL,
        ),
        "profile": ChartSpec(lambda: profile(monthly_dist)),
        "missing_shares": ChartSpec(
            lambda: _compute_missing_rates(flights, monthly_dist)
        ),
        "category_counts": ChartSpec(
            lambda: category_counts(monthly_dist.frequencies, MONTH_KEY),
            point=["category"],
        ),
        "box_plots": ChartSpec(lambda: compute_continuous_box_stats(monthly_dist)),
        "histograms": ChartSpec(
            lambda: histogram_from_frequencies(
                monthly_dist.only(HISTOGRAM_COLUMNS).frequencies, BINS, MONTH_KEY
            ),
            point=["bin"],
        ),
        "scatter_density": ChartSpec(
            lambda: _build_scatter_grids(route_counts, time_counts, distance_counts),
            AXES,
            CELL,
        ),
        "airtime_trend": ChartSpec(
            lambda: airtime_trend(flights, MONTH_KEY), series=()
        ),
        "delay_by_origin": ChartSpec(
            lambda: delay_by_origin(route_counts, "count"), ["origin"]
        ),
    }
    row_level_builders = {
        "sample": lambda: with_derived_features(
            sample_n(flights, sample_rows, KEY, seed, _count_reports(monthly_dist))
        ),
        "suspect_records": lambda: suspect_records(flights),
    }

    def build_and_write(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return sink_parquet(build(), f"{output}/{name}")

    builders = {
        name: chart.build for name, chart in charts.items()
    } | row_level_builders
    written_dfs = run_concurrently(
        spark,
        [partial(build_and_write, name, build) for name, build in builders.items()],
    )
    long_dfs = [
        _to_long_format(name, chart, df)
        for (name, chart), df in zip(charts.items(), written_dfs)
    ]
    return JobResult(union_all(long_dfs), {"published": list(builders)})


def flights_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`run_study` results, keyed by ``chart``, month, ``series``, ``point`` and ``statistic``."""
    return run_study(
        spark, read_flights(spark, data_dir), make_unique_path(spark, "flight-study")
    ).table


def _count_reports(monthly_dist: Distribution) -> int:
    return (
        monthly_dist.only(["distance"])
        .frequencies.agg(zeroifnull(F.sum("n")))
        .first()[0]
    )


def _build_scatter_grids(*count_dfs: DataFrame) -> DataFrame:
    grid_dfs = [
        scatter_grids(df, [pair], BINS, MONTH_KEY, weight="count")
        for df, pair in zip(count_dfs, SCATTER_PAIRS)
    ]
    return union_all(grid_dfs)


def _compute_missing_rates(flights: DataFrame, monthly_dist: Distribution) -> DataFrame:
    """Compute monthly missing-value rates, reusing the numeric frequencies so only string columns are scanned."""
    numeric_rates_df = missing_shares_from_frequencies(
        monthly_dist.only(flights.columns).frequencies, MONTH_KEY
    )
    return numeric_rates_df.unionByName(
        missing_shares(flights.select(*MONTH_KEY, *text_columns(flights)), MONTH_KEY)
    )


def _to_long_format(chart_name: str, chart: ChartSpec, df: DataFrame) -> DataFrame:
    """Unpivot chart data to one row per value. Array elements use their zero-based index as ``point``."""
    month_columns = [name for name in MONTH_KEY if name in df.columns]
    stat_columns = numeric_columns(
        df, exclude=[*month_columns, *chart.series, *chart.point]
    )
    labels = {
        "chart": lit(chart_name),
        "series": concat_ws("/", *chart.series),
        "point": concat_ws("/", *chart.point),
    }
    labelled_df = df.withColumns(labels)
    keys = ["chart", *month_columns, "series"]
    long_dfs = [melt(labelled_df, stat_columns, keep=[*keys, "point"])]
    for array_column in columns_of_type(df, ArrayType):
        exploded_df = labelled_df.select(
            *keys, posexplode(array_column).alias("point", array_column)
        )
        long_dfs.append(
            melt(
                exploded_df.withColumn("point", col("point").cast("string")),
                [array_column],
                [*keys, "point"],
            )
        )
    return union_all(long_dfs).withColumnRenamed("column_name", "statistic")
