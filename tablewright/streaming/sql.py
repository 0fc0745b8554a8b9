"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from tablewright.plans.cars.sql import build_dedup_query
from tablewright.plans.flights.sql import DEDUPLICATED_REPORTS, REPORTS_CTE
from tablewright.plans.heart.sql import ALL_EXAMS, impute_domain_sql, impute_mean_sql
from tablewright.plans.words.sql import WORD_COUNT

STREAM_WORD_COUNT = WORD_COUNT

STREAM_CARS_CATALOG = build_dedup_query(
    "arrived_at, file_name, record_no", ", file_name"
)

STREAM_FLIGHTS_DAILY_DELAYS = f"""
WITH {REPORTS_CTE}
SELECT flight_year, flight_month, day_of_month, origin, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, avg(dep_delay) AS mean_dep_delay
FROM ({DEDUPLICATED_REPORTS}) GROUP BY ALL
"""

STREAM_HEART_REPAIR = f"""
WITH exams AS ({ALL_EXAMS})
SELECT row_id, {impute_domain_sql(["fbs", "exang", "cp", "slope"])}, {impute_mean_sql(["trestbps", "thaldur"])},
       {impute_mean_sql(["oldpeak"], "BETWEEN 0 AND 4")}
FROM exams
"""
