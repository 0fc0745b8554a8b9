"""Flight on-time performance records: table reader, derived features and row-level queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tablewright.functions.columns import numeric_columns
from tablewright.functions.scalars import (
    clamp,
    hhmm_to_hours,
    log1p_nonnegative,
    map_values,
    rate_per_hour,
)
from tablewright.operators.ordering import dedupe_first, top_k
from tablewright.operators.projection import nan_to_null
from tablewright.sources.tables import read_table

KEY = "row_id"
MONTH_KEY = ("flight_year", "flight_month")
# The natural key of a flight, and the ingestion order of its records.
FLIGHT_KEY = (
    *MONTH_KEY,
    "day_of_month",
    "reporting_airline",
    "flight_number",
    "origin",
)
INGESTION_ORDER = ("loaded_at", KEY)
DELAY_COLUMNS = ("dep_delay", "arr_delay")
DERIVED_NUMERIC_COLUMNS = (
    *DELAY_COLUMNS,
    "log_dep_delay",
    "log_arr_delay",
    "decimal_dep_time",
    "speed",
)

WEEKDAYS = dict(
    enumerate(
        ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"),
        start=1,
    )
)
# Air time (minutes) and speed (mph) thresholds above which a record is flagged for review.
LONG_AIR_TIME = 500
MAX_PLAUSIBLE_SPEED = 650
TOP_DELAYS_LIMIT = 100


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def get_measure_columns(flights: DataFrame) -> list[str]:
    return numeric_columns(flights, exclude=[KEY])


def with_speed(flights: DataFrame) -> DataFrame:
    """Add the average ``speed`` in miles per hour."""
    return flights.withColumn("speed", rate_per_hour("distance", "air_time"))


def with_derived_features(flights: DataFrame) -> DataFrame:
    """Clamp negative delays to zero and add weekday names, log delays, decimal departure time and speed."""
    return with_speed(flights).withColumns(
        {
            "weekday": map_values("day_of_week", WEEKDAYS),
            **{name: clamp(name, lo=0) for name in DELAY_COLUMNS},
            **{f"log_{name}": log1p_nonnegative(name) for name in DELAY_COLUMNS},
            "decimal_dep_time": hhmm_to_hours("crs_dep_time"),
        }
    )


def suspect_records(flights: DataFrame) -> DataFrame:
    """Return records with an unusually long air time or an implausible speed."""
    speed_df = nan_to_null(
        with_speed(flights.select(KEY, "origin", "dest", "distance", "air_time"))
    )
    anomaly_flags = {
        "long_air_time": zeroifnull("air_time") > LONG_AIR_TIME,
        "too_fast": zeroifnull("speed") > MAX_PLAUSIBLE_SPEED,
    }
    return speed_df.withColumns(anomaly_flags).filter("long_air_time OR too_fast")


def flights_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features computed by :func:`with_derived_features` for each flight record."""
    return with_derived_features(read_flights(spark, data_dir)).select(
        KEY, "weekday", *DERIVED_NUMERIC_COLUMNS
    )


def flights_suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight records flagged by :func:`suspect_records`."""
    return suspect_records(read_flights(spark, data_dir))


def flights_top_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 flight records with the longest arrival delays."""
    output_columns = (
        "reporting_airline",
        "flight_number",
        "origin",
        "dest",
        "arr_delay",
    )
    top_delays_df = top_k(
        read_flights(spark, data_dir).select(KEY, *output_columns),
        "arr_delay",
        TOP_DELAYS_LIMIT,
        tiebreak=KEY,
    )
    return top_delays_df.select(KEY, col("sort_position").cast("int"), *output_columns)


def flights_keep_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights, keeping the first ingested record. ``reports`` holds each flight's record count."""
    output_columns = (*FLIGHT_KEY, "dest", "arr_delay")
    flights = nan_to_null(
        read_flights(spark, data_dir).select(*INGESTION_ORDER, *output_columns)
    )
    return dedupe_first(flights, FLIGHT_KEY, INGESTION_ORDER, copies="reports").drop(
        "loaded_at"
    )
