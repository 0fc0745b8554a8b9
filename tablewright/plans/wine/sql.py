"""DuckDB SQL for the wine queries with deterministic results."""

from itertools import combinations

from tablewright.plans.sql_parts import SUMMARY_STATS, cells, number, numbers

_MEASURE_COLUMNS = (
    "alcohol",
    "malic_acid",
    "ash",
    "acl",
    "mg",
    "phenols",
    "flavanoids",
    "nonflavanoid_phenols",
    "proanth",
    "color_int",
    "hue",
    "od",
    "proline",
)
_MEASURES_NOT_NULL = " AND ".join(
    f"{number(name)} IS NOT NULL" for name in _MEASURE_COLUMNS
)


def _build_outlier_filter_cte(step: int, name: str) -> str:
    return f"""
    step{step + 1} AS (
      SELECT * FROM step{step}
      QUALIFY min({name}) OVER () = max({name}) OVER ()
           OR abs({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER () - 3 < 0.01)"""


def _minmax_scale_sql(name: str) -> str:
    lo, hi = (
        f"{agg}({number(name)}) FILTER (wine IS NOT NULL) OVER ()"
        for agg in ("min", "max")
    )
    return f"({number(name)} - {lo}) / if({hi} = {lo}, 1, {hi} - {lo}) AS {name}"


WINE_CLEAN_OUTLIERS = f"""
WITH step0 AS (SELECT * FROM wine_samples WHERE wine IS NOT NULL AND {_MEASURES_NOT_NULL}),
{",".join(_build_outlier_filter_cte(step, name) for step, name in enumerate(_MEASURE_COLUMNS))}
SELECT * FROM step{len(_MEASURE_COLUMNS)}
"""

WINE_SUMMARY_BY_CLASS = f"""
SELECT wine, column_name, {SUMMARY_STATS} FROM ({cells("wine_samples", _MEASURE_COLUMNS, ["wine"])}) GROUP BY 1, 2
"""

WINE_PAIRWISE_FEATURES = f"""
SELECT row_id, wine, {", ".join(f"greatest({a}, {b}) AS max_{a}_{b}" for a, b in combinations(_MEASURE_COLUMNS, 2))},
       {", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in combinations(_MEASURE_COLUMNS, 2))}
FROM (SELECT row_id, wine, {numbers(*_MEASURE_COLUMNS)} FROM wine_samples)
"""

WINE_MINMAX_SCALE = f"SELECT row_id, wine, {', '.join(map(_minmax_scale_sql, _MEASURE_COLUMNS))} FROM wine_samples"

WINE_LOG_POSITIVE_COLUMNS = f"""
SELECT row_id, 'log_' || column_name AS feature, ln(v) AS log_value
FROM (SELECT * FROM ({cells("wine_samples", _MEASURE_COLUMNS, ["row_id"])} WHERE {_MEASURES_NOT_NULL})
      QUALIFY min(v) OVER (PARTITION BY column_name) > 0)
"""

WINE_ATTACH_FEATURES = f"""
SELECT row_id, wine, CASE WHEN {_MEASURES_NOT_NULL} THEN [{", ".join(map(number, _MEASURE_COLUMNS))}] END AS measures
FROM wine_samples WHERE wine IS NOT NULL OR {_MEASURES_NOT_NULL}
"""

WINE_DATABASE_LOAD = f"""
SELECT * REPLACE ({numbers(*(name for name in _MEASURE_COLUMNS if name not in ("mg", "proline")))}) FROM wine_samples
"""
