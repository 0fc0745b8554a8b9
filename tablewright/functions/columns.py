"""Helpers for column names, types and missing values (null, or NaN in a floating-point column).

Every operation on a ``Column`` is a call into the JVM. To reduce that overhead on wide tables, operators that repeat
an expression for each column build it as a SQL string with the ``*_sql`` helpers and pass it in a single call.
"""

import re
from collections.abc import Collection, Iterable
from numbers import Integral, Real
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nanvl
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

FLOATING_TYPES = (FloatType, DoubleType)


def quote(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces, brackets and asterisks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal_sql(value: Any) -> str:
    """Format None, a number or a string as a SQL literal. Lists become arrays and tuples become structs."""
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"double('{float(value)}')"
    if isinstance(value, (list, tuple)):
        return f"{'array' if isinstance(value, list) else 'struct'}({', '.join(map(literal_sql, value))})"
    text = str(value)
    # Parsing of quotes, backslashes and ${...} depends on session config, so hex-encode strings with special characters.
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w .-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def literal(value: Any) -> Column:
    return expr(literal_sql(value))


def isin_sql(expression: str, values: Collection) -> str:
    return (
        f"{expression} IN ({', '.join(map(literal_sql, values))})"
        if values
        else "false"
    )


def column(name: Column | str) -> Column:
    """Return the column with this literal name. ``Column`` inputs are returned unchanged."""
    return expr(quote(name)) if isinstance(name, str) else name


def as_double(value: Column | str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    if isinstance(value, str):
        return expr(as_double_sql(value))
    return nanvl(value.cast("double"), lit(None))


def as_double_sql(name: str) -> str:
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def row_weight(weight_col: str | None) -> Column:
    """Return each row's frequency weight: ``weight_col`` for pre-aggregated data, otherwise 1."""
    return lit(1) if weight_col is None else column(weight_col)


def present(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, preserving the column's data type."""
    return expr(nan_to_null_sql(df, name))


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    return (
        f"nanvl({quote(name)}, NULL)"
        if isinstance(df.schema[name].dataType, FLOATING_TYPES)
        else quote(name)
    )


def columns_of_type(
    df: DataFrame,
    data_type: type[DataType] | tuple[type[DataType], ...],
    exclude: Collection[str] = (),
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, StringType, exclude)


def require_columns(
    available: Collection[str], required: Iterable[str], source_name: str = "the table"
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"Columns absent from {source_name}: {', '.join(missing)}")


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
