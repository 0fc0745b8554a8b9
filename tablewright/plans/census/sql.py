"""DuckDB reference SQL for the census queries. Assumes the input has no quoted fields."""

from itertools import combinations_with_replacement

from tablewright.plans.census.people import CENSUS_SCHEMA, MARITAL_STATISTICS
from tablewright.plans.sql_parts import SUMMARY_STATS, cells

_COLUMN_TYPES = dict(field.split() for field in CENSUS_SCHEMA.split(", "))
_PARSERS = {
    "INT": r"CASE WHEN regexp_full_match({0}, '\s*[+-]?\d+\s*') THEN TRY_CAST({0} AS INTEGER) END",
    "DOUBLE": "TRY_CAST(trunc(TRY_CAST({0} AS DOUBLE)) AS INTEGER)",
    "STRING": "trim(nullif({0}, ''), ' ')",
}
_PARSED_COLUMNS = [
    f"{_PARSERS[data_type].format(f'f[{index}]')} AS {name}"
    for index, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
]
_NUMERIC_COLUMNS = [
    name for name, data_type in _COLUMN_TYPES.items() if data_type != "STRING"
]
_PRODUCTS = {
    f"{a}_x_{b}": f"{a}::BIGINT * {b}"
    for a, b in combinations_with_replacement(_NUMERIC_COLUMNS, 2)
}

CENSUS_TYPED_SCAN = f"""
SELECT file_name, {", ".join(_PARSED_COLUMNS)}
FROM (SELECT file_name, string_split(line_text, ',') AS f FROM census_lines WHERE trim(line_text, ' ') <> '')
"""

_EXPANDED = f"""
SELECT * EXCLUDE (file_name), {", ".join(f"{product} AS {name}" for name, product in _PRODUCTS.items())}
FROM ({CENSUS_TYPED_SCAN})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _COLUMN_TYPES)}
"""

CENSUS_EXPAND_AND_ENRICH = f"""
SELECT people.*, marital_status_statistics, male::DOUBLE AS male, female::DOUBLE AS female
FROM ({_EXPANDED}) people
FULL JOIN (VALUES {", ".join(map(str, MARITAL_STATISTICS))}) statistics(marital_status_statistics, male, female)
  ON marital_status = marital_status_statistics
"""

CENSUS_GAIN_BY_MARITAL_STATUS = f"""
SELECT marital_status, count(*) AS people, avg(capital_gain) AS average_capital_gain FROM ({_EXPANDED}) GROUP BY 1
"""

CENSUS_AGE_RANGE_SUMMARY = f"""
WITH kept AS (SELECT * FROM ({_EXPANDED}) WHERE age BETWEEN 30 AND 50)
SELECT column_name, {SUMMARY_STATS} FROM ({cells("kept", [*_NUMERIC_COLUMNS, *_PRODUCTS])}) GROUP BY 1
"""
