"""Sampling, CSV export and CSV ingestion for the flights table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from tablewright.operators.ordering import sort_rows
from tablewright.operators.projection import nan_to_null, rename_columns
from tablewright.operators.sampling import sample_fraction, sample_n
from tablewright.plans.flights.reports import KEY, MONTH_KEY, read_flights
from tablewright.plans.outcome import JobResult, collect_records
from tablewright.sources.files import (
    scan_csv,
    scan_csv_columns,
    scan_csv_typed,
    sink_csv,
)
from tablewright.sources.tables import Source, read_input
from tablewright.storage import (
    exists,
    make_unique_path,
    list_names,
    require_disjoint_paths,
)

EXPLORATION_ROWS = 100_000
EXPLORATION_SEED = 1

# The key and the 29 columns that the flight study needs from the much wider monthly files.
STUDY_SCHEMA = (
    "row_id BIGINT, flight_year INT, flight_month INT, day_of_month INT, day_of_week INT, reporting_airline STRING, "
    "flight_number INT, tail_number STRING, origin STRING, dest STRING, crs_dep_time INT, dep_time DOUBLE, "
    "dep_delay DOUBLE, taxi_out DOUBLE, taxi_in DOUBLE, crs_arr_time INT, arr_time DOUBLE, arr_delay DOUBLE, "
    "cancelled DOUBLE, cancellation_code STRING, diverted DOUBLE, crs_elapsed_time DOUBLE, "
    "actual_elapsed_time DOUBLE, air_time DOUBLE, distance DOUBLE, carrier_delay DOUBLE, weather_delay DOUBLE, "
    "nas_delay DOUBLE, security_delay DOUBLE, late_aircraft_delay DOUBLE"
)
COLUMN_ALIASES = {
    "reporting_airline": "unique_carrier",
    "flight_number": "flight_num",
    "tail_number": "tail_num",
}


def export_sample(
    spark: SparkSession,
    source: Source,
    output: str,
    fraction: float = 0.01,
    seed: int = 42,
    key: str = KEY,
    single_file: bool = True,
) -> JobResult:
    """Export a reproducible sample as headerless CSV and, optionally, as a single CSV file with a header.

    The headerless output directory ``<output>/sample`` must not already exist. A single task rewrites it to
    ``<output>/single_file``, so disable ``single_file`` for samples too large to inspect manually. CSV input is
    read as strings, without schema inference. Pass an empty ``key`` if the input has no unique column.
    """
    require_disjoint_paths(spark, source, output)
    sample_df = sample_fraction(
        read_input(spark, source, partial(scan_csv, infer=False)), fraction, key, seed
    )
    # Rebalance to avoid writing one small file per input split.
    sink_csv(
        sample_df.hint("rebalance"),
        f"{output}/sample",
        header=False,
        mode="errorifexists",
    )
    exported_df = scan_csv_typed(
        spark, f"{output}/sample", sample_df.schema, multiline=True
    )
    if single_file:
        sink_csv(exported_df, f"{output}/single_file", files=1)
    return JobResult(exported_df)


def export_sorted(
    spark: SparkSession,
    source: Source,
    output: str,
    by: str = "dep_delay",
    key: str = KEY,
) -> JobResult:
    """Sort and number rows by a column, missing values last, and write CSV files named in sort order."""
    require_disjoint_paths(spark, source, output)
    sorted_df = sort_rows(read_input(spark, source, scan_csv), [by, key])
    sink_csv(sorted_df, output)
    return JobResult(sorted_df)


def export_months(flights: DataFrame, folder: str) -> None:
    """Write CSV files with headers, partitioned by month. Each file retains all input columns.

    Rebalancing produces a few evenly sized files per month, which also helps readers that cannot split files.
    """
    year_month = format_string("%04d-%02d", *MONTH_KEY)
    sink_csv(
        flights.withColumn("delivery", year_month).hint("rebalance", "delivery"),
        folder,
        folders=["delivery"],
    )


def scan_months(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """Read the study columns from all monthly batches in ``folder``, each a CSV file or a directory of CSV files."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    batch_names = [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]
    return scan_csv_columns(
        spark, [f"{folder}/{name}" for name in batch_names], STUDY_SCHEMA, multiline
    )


def load_months(spark: SparkSession, folder: str, multiline: bool = False) -> JobResult:
    """Load the study columns from monthly CSV batches, apply column aliases and report row counts per month."""
    flights = rename_columns(scan_months(spark, folder, multiline), COLUMN_ALIASES)
    return JobResult(
        flights,
        {"rows_per_month": collect_records(flights.groupBy(*MONTH_KEY).count())},
    )


def flights_csv_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flights to monthly CSV files and read the study columns back with :func:`load_months`."""
    export_dir = make_unique_path(spark, "monthly-flights")
    export_months(read_flights(spark, data_dir), export_dir)
    return load_months(spark, export_dir, multiline=True).table


def flights_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% sample of flight records, read back from the output of :func:`export_sample`."""
    exported_df = export_sample(
        spark, read_flights(spark, data_dir), make_unique_path(spark, "flight-sample")
    ).table
    return exported_df.select(
        KEY, "flight_month", "origin", "dest", "dep_delay", "arr_delay"
    )


def flights_fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly 100,000 flight records for exploratory analysis."""
    flights = read_flights(spark, data_dir).select(
        KEY, "flight_month", "origin", "dest", "arr_delay"
    )
    return nan_to_null(sample_n(flights, EXPLORATION_ROWS, KEY, EXPLORATION_SEED))


def flights_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sort position by departure delay, as written by :func:`export_sorted`."""
    sorted_df = export_sorted(
        spark, read_flights(spark, data_dir), make_unique_path(spark, "sorted-flights")
    ).table
    return nan_to_null(sorted_df.select(KEY, "sort_position", "origin", "dep_delay"))
