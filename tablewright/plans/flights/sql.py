"""DuckDB equivalents of the deterministic flight queries that can be expressed in SQL."""

from tablewright.plans.flights.exports import COLUMN_ALIASES, STUDY_SCHEMA
from tablewright.plans.flights.profiles import HISTOGRAM_COLUMNS, SCATTER_PAIRS
from tablewright.plans.flights.reports import (
    DERIVED_NUMERIC_COLUMNS,
    FLIGHT_KEY,
    MONTH_KEY,
    WEEKDAYS,
)
from tablewright.plans.sql_parts import (
    SUMMARY_STATS,
    QUARTILES,
    bin_index_sql,
    box_plots,
    cells,
    grid_cells_sql,
    round_half_even_sql,
    histograms,
    numbers,
    count_by_value_sql,
)

_COLUMN_TYPES = dict(field.split() for field in STUDY_SCHEMA.split(", "))
_NUMERIC_COLUMNS = [
    name for name, dtype in _COLUMN_TYPES.items() if dtype in ("INT", "DOUBLE")
]
_STRING_COLUMNS = [name for name, dtype in _COLUMN_TYPES.items() if dtype == "STRING"]

REPORTS_CTE = f"""
reports AS (
  SELECT *, distance / (nullif(air_time, 0) / 60) AS speed
  FROM (SELECT * REPLACE ({numbers(*(name for name, dtype in _COLUMN_TYPES.items() if dtype == "DOUBLE"))}) FROM flights))
"""
DEDUPLICATED_REPORTS = f"""
SELECT *, count(*) OVER (PARTITION BY {", ".join(FLIGHT_KEY)}) AS reports FROM reports
QUALIFY row_number() OVER (PARTITION BY {", ".join(FLIGHT_KEY)} ORDER BY loaded_at, row_id) = 1
"""
_CLAMPED_DELAYS = """
SELECT * REPLACE (if(dep_delay < 0, 0, dep_delay) AS dep_delay, if(arr_delay < 0, 0, arr_delay) AS arr_delay)
FROM reports
"""

FLIGHTS_DERIVED_FEATURES = f"""
WITH {REPORTS_CTE}
SELECT row_id, if(day_of_week BETWEEN 1 AND 7, {list(WEEKDAYS.values())}[day_of_week], day_of_week::TEXT) AS weekday,
       dep_delay, arr_delay, ln(1 + dep_delay) AS log_dep_delay, ln(1 + arr_delay) AS log_arr_delay,
       floor(crs_dep_time / 100) + crs_dep_time % 100 / 60 AS decimal_dep_time, speed
FROM ({_CLAMPED_DELAYS})
"""

FLIGHTS_SUSPECT_RECORDS = f"""
WITH {REPORTS_CTE}
SELECT row_id, origin, dest, distance, air_time, speed,
       (air_time > 500) IS TRUE AS long_air_time, (speed > 650) IS TRUE AS too_fast
FROM reports WHERE air_time > 500 OR speed > 650
"""

FLIGHTS_TOP_DELAYS = f"""
WITH {REPORTS_CTE}
SELECT row_id, row_number() OVER (ORDER BY arr_delay DESC, row_id)::INTEGER AS sort_position,
       reporting_airline, flight_number, origin, dest, arr_delay
FROM reports WHERE arr_delay IS NOT NULL QUALIFY sort_position <= 100
"""

FLIGHTS_KEEP_FIRST_REPORT = f"""
WITH {REPORTS_CTE} SELECT row_id, {", ".join(FLIGHT_KEY)}, dest, arr_delay, reports FROM ({DEDUPLICATED_REPORTS})
"""

FLIGHTS_MONTHLY_PROFILE = f"""
SELECT flight_year, flight_month, column_name, {SUMMARY_STATS}, 1 - count(v) / count(*) AS missing_share,
       count(DISTINCT v) AS distinct_values, if(count(DISTINCT v) >= 100, 'Continuous', 'Categorical') AS var_type
FROM ({cells("flights", _NUMERIC_COLUMNS, MONTH_KEY)}) GROUP BY 1, 2, 3
"""

FLIGHTS_MISSING_SHARES = f"""
WITH {REPORTS_CTE},
gaps AS (SELECT flight_year AS y, flight_month AS m, avg((COLUMNS(* EXCLUDE (speed)) IS NULL)::INTEGER)
         FROM reports GROUP BY 1, 2)
SELECT y AS flight_year, m AS flight_month, column_name, {round_half_even_sql("share", 2)} AS missing_share
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (y, m)) INTO NAME column_name VALUE share)
WHERE missing_share > 0
"""

FLIGHTS_MOMENTS_AND_SKEW = f"""
SELECT * EXCLUDE (middle), if(abs(skewness) < 0.5, 'mean', 'median') AS fill_method,
       if(abs(skewness) < 0.5, {round_half_even_sql("mean", 1)}, middle) AS fill_value
FROM (SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, avg(v) FILTER (v > 0) AS positive_mean,
             CASE WHEN min(v) < max(v) THEN skewness(v) END AS skewness, median(v) AS middle
      FROM ({cells("flights", _NUMERIC_COLUMNS)}) GROUP BY 1)
"""

FLIGHTS_VALUE_COUNTS = f"""
SELECT flight_year, flight_month, column_name, v AS category, count(*) AS n
FROM ({cells("flights", _NUMERIC_COLUMNS, MONTH_KEY)}) WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4
QUALIFY count(*) OVER (PARTITION BY flight_year, flight_month, column_name) < 100
"""

FLIGHTS_DISTINCT_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values FROM flights"
    for name in [*_STRING_COLUMNS, "origin_city"]
)

FLIGHTS_WEEKDAY_COUNTS = f"""
SELECT flight_year, flight_month, weekday, count(*) AS n
FROM flights JOIN ({FLIGHTS_DERIVED_FEATURES}) USING (row_id) WHERE weekday IS NOT NULL GROUP BY ALL
"""

FLIGHTS_FEATURE_MOMENTS = f"""
WITH plausible AS (SELECT * FROM ({FLIGHTS_DERIVED_FEATURES}) WHERE speed <= 650)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min_value, max(v) AS max_value,
       skewness(v) AS skewness
FROM ({cells("plausible", DERIVED_NUMERIC_COLUMNS)}) GROUP BY 1
"""

FLIGHTS_HISTOGRAMS = histograms(
    cells("flights", HISTOGRAM_COLUMNS, MONTH_KEY), [*MONTH_KEY, "column_name"], bins=25
)

FLIGHTS_BOX_STATS = box_plots(
    f"WITH {REPORTS_CTE} {cells('reports', [*_NUMERIC_COLUMNS, 'speed'], MONTH_KEY)}",
    [*MONTH_KEY, "column_name"],
    having="count(DISTINCT v) >= 100 OR column_name = 'speed'",
)

_SCATTER_POINTS = " UNION ALL ".join(
    f"SELECT '{x}' AS x_column, '{y}' AS y_column, {x}::DOUBLE AS x, {y} AS y FROM reports"
    for x, y in SCATTER_PAIRS
)
FLIGHTS_SCATTER_DENSITY = f"""
WITH {REPORTS_CTE},
placed AS (
  SELECT *, {bin_index_sql("x", "min(x) OVER w", "max(x) OVER w")} AS x_bin,
         {bin_index_sql("y", "min(y) OVER w", "max(y) OVER w")} AS y_bin
  FROM ({_SCATTER_POINTS}) WHERE x IS NOT NULL AND y IS NOT NULL WINDOW w AS (PARTITION BY x_column, y_column))
SELECT x_column, y_column, x_bin, y_bin, count(*) AS n, count(*) FILTER (y > x) AS above_diagonal
FROM placed GROUP BY ALL
"""

_DELAYS_BY_DEP_TIME = """
SELECT flight_year, flight_month, floor(crs_dep_time / 100) + crs_dep_time % 100 / 60 AS x,
       unnest(['delay', 'log_delay']) AS series, unnest([greatest(arr_delay, 0), ln(1 + greatest(arr_delay, 0))]) AS y
FROM reports WHERE arr_delay IS NOT NULL
"""
FLIGHTS_DELAY_TIME_GRIDS = f"""
WITH {REPORTS_CTE}
SELECT flight_year, flight_month, series, x_bin, y_bin, x_mid, y_mid, count(*) AS n
FROM ({grid_cells_sql(_DELAYS_BY_DEP_TIME, "flight_year, flight_month, series", slack=1e-9)}) GROUP BY ALL
"""

_ROUTE_DELAYS = """
SELECT flight_year, flight_month, origin, dest, greatest(dep_delay, 0) AS x, greatest(arr_delay, 0) AS y
FROM reports WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
"""
FLIGHTS_ROUTE_DELAY_GRIDS = f"""
WITH {REPORTS_CTE}
SELECT flight_year, flight_month, origin, dest, x_bin, y_bin, x_mid, y_mid, count(*) AS n,
       count(*) FILTER (y > x) AS above_diagonal
FROM ({grid_cells_sql(_ROUTE_DELAYS, "flight_year, flight_month, origin, dest")}) GROUP BY ALL
"""

FLIGHTS_DELAY_BY_ORIGIN = f"""
WITH {REPORTS_CTE}
SELECT origin, count(*) AS n_flights, avg(dep_delay) AS mean_dep_delay,
       row_number() OVER (ORDER BY avg(dep_delay) NULLS LAST, origin NULLS LAST) AS sort_position
FROM reports GROUP BY origin
"""

FLIGHTS_DELAY_QUANTILES = f"""
WITH {REPORTS_CTE}
SELECT origin, column_name AS measure, count(*) AS n, {QUARTILES}
FROM ({cells("reports", ["dep_delay", "arr_delay", "speed"], ["origin"])})
WHERE origin IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
"""

FLIGHTS_AIRTIME_TREND = f"""
WITH {REPORTS_CTE},
points AS (
  SELECT distance AS x, air_time AS y, regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept
  FROM reports WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT n, slope, intercept, r2, sqrt(s2 / sxx) AS slope_se, sqrt(s2 * (1 / n + mean_x ^ 2 / sxx)) AS intercept_se
FROM (SELECT count(*) AS n, min(slope) AS slope, min(intercept) AS intercept, corr(y, x) ^ 2 AS r2, avg(x) AS mean_x,
             regr_sxx(y, x) AS sxx, sum((y - intercept - slope * x) ^ 2) / (count(*) - 2) AS s2
      FROM points)
"""

FLIGHTS_ROUTE_REPORT = f"""
WITH {REPORTS_CTE},
binned AS (
  SELECT *, {bin_index_sql("dep_delay", "min(dep_delay) OVER w", "max(dep_delay) OVER w")} AS dep_bin,
         {bin_index_sql("arr_delay", "min(arr_delay) OVER w", "max(arr_delay) OVER w")} AS arr_bin
  FROM ({_CLAMPED_DELAYS}) WHERE origin IS NOT NULL AND dest IS NOT NULL
  WINDOW w AS (PARTITION BY flight_year, flight_month, origin, dest))
SELECT flight_year, flight_month, origin, dest, count(*) AS n_flights,
       {count_by_value_sql("day_of_week", range(1, 8))} AS weekday_counts, {count_by_value_sql("day_of_month", range(1, 32))} AS day_counts,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay,
       CASE WHEN count(dep_bin) > 0 THEN {count_by_value_sql("dep_bin", range(25))} END AS dep_delay_bins,
       CASE WHEN count(arr_bin) > 0 THEN {count_by_value_sql("arr_bin", range(25))} END AS arr_delay_bins,
       count(*) FILTER (arr_delay > dep_delay) AS lost_time
FROM binned GROUP BY 1, 2, 3, 4
"""

_CSV_ROUND_TRIP_COLUMNS = [
    (f"nullif({name}, '')" if name in _STRING_COLUMNS else name)
    + f" AS {COLUMN_ALIASES.get(name, name)}"
    for name in _COLUMN_TYPES
]
FLIGHTS_CSV_COLUMN_SUBSET = (
    f"WITH {REPORTS_CTE} SELECT {', '.join(_CSV_ROUND_TRIP_COLUMNS)} FROM reports"
)

FLIGHTS_SORTED_EXPORT = f"""
WITH {REPORTS_CTE}
SELECT row_id, row_number() OVER (ORDER BY dep_delay NULLS LAST, row_id) AS sort_position, origin, dep_delay
FROM reports
"""
