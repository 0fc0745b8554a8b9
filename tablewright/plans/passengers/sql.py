"""DuckDB equivalents of the deterministic passenger queries."""

from itertools import combinations

from tablewright.plans.sql_parts import number, numbers

_NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
_CATEGORICAL_COLUMNS = ("sex", "ticket", "cabin", "embarked")
_STRING_COLUMNS = ("full_name", *_CATEGORICAL_COLUMNS)


def _format_columns(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(
        template.format(name=name, number=number(name)) for name in columns
    )


_VOCABULARIES_CTE = (
    "train AS (SELECT * FROM passengers WHERE survived IS NOT NULL), "
    + _format_columns(
        """{name}_codes AS (
      SELECT {name} AS known, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS code
      FROM train WHERE {name} IS NOT NULL GROUP BY {name})""",
        _CATEGORICAL_COLUMNS,
    )
)
_PASSENGERS_WITH_CODES = "passengers " + _format_columns(
    "LEFT JOIN {name}_codes ON {name} = {name}_codes.known", _CATEGORICAL_COLUMNS, " "
)

PASSENGERS_CSV_INFERRED_SCAN = f"""
SELECT * REPLACE ({numbers("age", "fare")}, {_format_columns("nullif({name}, '') AS {name}", _STRING_COLUMNS)}) FROM passengers
"""

PASSENGERS_COLUMN_MODES = _format_columns(
    """SELECT '{name}' AS column_name, first({name} ORDER BY n DESC, {name}) AS mode_value,
              coalesce(max(n), 0) AS mode_count, count(*) AS distinct_values
       FROM (SELECT {name}, count(*) AS n FROM passengers WHERE {name} IS NOT NULL GROUP BY 1)""",
    _STRING_COLUMNS,
    " UNION ALL ",
)

_LABEL_ENCODE_TEMPLATE = "CASE WHEN {name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 END AS {name}_encoded"
PASSENGERS_LABEL_ENCODE = f"SELECT passenger_id, {_format_columns(_LABEL_ENCODE_TEMPLATE, _STRING_COLUMNS)} FROM passengers"

PASSENGERS_FREQUENCY_INDEX = f"""
WITH {_VOCABULARIES_CTE}
SELECT passenger_id,
       {_format_columns("coalesce({name}_codes.code, (SELECT count(*) FROM {name}_codes)) AS {name}_index", _CATEGORICAL_COLUMNS)}
FROM {_PASSENGERS_WITH_CODES}
"""

PASSENGERS_FITTED_IMPUTATION = f"""
WITH {_VOCABULARIES_CTE}
SELECT passenger_id, {_format_columns("coalesce({number}, (SELECT avg({number}) FROM train)) AS {name}", _NUMERIC_COLUMNS)},
       {_format_columns("coalesce({name}_codes.known, (SELECT known FROM {name}_codes WHERE code = 0)) AS {name}", _CATEGORICAL_COLUMNS)}
FROM {_PASSENGERS_WITH_CODES}
"""

PASSENGERS_FEATURE_VECTORS = f"""
WITH {_VOCABULARIES_CTE},
filled AS (
  SELECT passenger_id, survived,
         {_format_columns("coalesce({number}, (SELECT avg({number}) FROM train), 0) AS {name}", _NUMERIC_COLUMNS)},
         {_format_columns("coalesce({name}_codes.code, 0) AS {name}", _CATEGORICAL_COLUMNS)}
  FROM {_PASSENGERS_WITH_CODES})
SELECT passenger_id, survived,
       [{", ".join(f"{a} * {b}" for a, b in combinations(_NUMERIC_COLUMNS, 2))}, {", ".join(_NUMERIC_COLUMNS)},
        {_format_columns("{name} * {name}", _NUMERIC_COLUMNS)}, {", ".join(_CATEGORICAL_COLUMNS)}] AS features
FROM filled
"""
