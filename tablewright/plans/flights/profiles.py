"""Column profiles and distributions of the flights table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tablewright.operators.charts import box_stats, histogram, joint_density
from tablewright.operators.frequencies import Distribution, frequency_table
from tablewright.operators.profile import (
    CONTINUOUS_MIN_DISTINCT,
    approximate_profile,
    category_counts,
    column_moments,
    distinct_counts,
    fill_by_skew,
    missing_shares,
    profile,
    value_counts,
)
from tablewright.operators.projection import filter_rows, select_by_type
from tablewright.plans.flights.reports import (
    DELAY_COLUMNS,
    DERIVED_NUMERIC_COLUMNS,
    MONTH_KEY,
    MAX_PLAUSIBLE_SPEED,
    get_measure_columns,
    read_flights,
    with_derived_features,
    with_speed,
)

BINS = 25
HISTOGRAM_COLUMNS = ("crs_dep_time", *DELAY_COLUMNS)
SCATTER_PAIRS = (
    ("dep_delay", "arr_delay"),
    ("crs_dep_time", "arr_delay"),
    ("distance", "air_time"),
)


def monthly_distribution(flights: DataFrame) -> Distribution:
    return Distribution.of(flights, get_measure_columns(flights), by=MONTH_KEY)


def compute_continuous_box_stats(distribution: Distribution) -> DataFrame:
    """Compute box plot statistics for speed and for columns with enough distinct values to be continuous."""
    is_continuous = (col("distinct_values") >= CONTINUOUS_MIN_DISTINCT) | (
        col("column_name") == "speed"
    )
    return box_stats(distribution).filter(is_continuous).drop("distinct_values")


def flights_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each numeric column per month."""
    return profile(monthly_distribution(read_flights(spark, data_dir)))


def flights_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast profile of the numeric columns and speed, using approximate quartiles and distinct counts."""
    flights = with_speed(read_flights(spark, data_dir))
    return approximate_profile(flights, get_measure_columns(flights))


def flights_missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value rates per month and column, omitting negligible rates."""
    return missing_shares(read_flights(spark, data_dir), by=MONTH_KEY)


def flights_moments_and_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments of each numeric column and choose an imputation value based on its skewness."""
    flights = read_flights(spark, data_dir)
    imputation_df = fill_by_skew(Distribution.of(flights, get_measure_columns(flights)))
    return imputation_df.select(
        "column_name",
        "n",
        "mean",
        "sd",
        "positive_mean",
        "skewness",
        "fill_method",
        "fill_value",
    )


def flights_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly value counts for each low-cardinality (categorical) numeric column."""
    flights = read_flights(spark, data_dir)
    return category_counts(
        frequency_table(flights, get_measure_columns(flights), by=MONTH_KEY),
        by=MONTH_KEY,
    )


def flights_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of airlines, aircraft, airports, cities and cancellation codes."""
    strings_df = select_by_type(read_flights(spark, data_dir), StringType)
    return distinct_counts(strings_df, strings_df.columns)


def flights_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight records by month and weekday name."""
    return value_counts(
        with_derived_features(read_flights(spark, data_dir)), "weekday", by=MONTH_KEY
    )


def flights_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute derived feature moments for records with a plausible speed, to show how log transforms reduce skew."""
    plausible_df = filter_rows(
        with_derived_features(read_flights(spark, data_dir)),
        f"speed <= {MAX_PLAUSIBLE_SPEED}",
    )
    return column_moments(plausible_df, DERIVED_NUMERIC_COLUMNS)


def flights_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly histograms of scheduled departure time, departure delay and arrival delay."""
    return histogram(
        read_flights(spark, data_dir), HISTOGRAM_COLUMNS, BINS, by=MONTH_KEY
    )


def flights_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly box plot statistics for speed and the continuous columns."""
    return compute_continuous_box_stats(
        monthly_distribution(with_speed(read_flights(spark, data_dir)))
    )


def flights_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram over all flight records for each pair in ``SCATTER_PAIRS``."""
    return joint_density(read_flights(spark, data_dir), SCATTER_PAIRS, BINS)
