"""Column expressions for tokenizing and parsing strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, split, when
from pyspark.sql.types import DataType, StringType

from tablewright.functions.columns import FLOATING_TYPES, column

DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
PERCENTAGE_PATTERN = r"\((\d+(?:\.\d+)?)%"


def tokenize(line: Column | str) -> Column:
    """Split a line on single spaces, preserving case, punctuation and empty tokens."""
    return split(column(line), " ")


def extract_percent(text: Column | str) -> Column:
    """Extract the first number directly between ``(`` and ``%``, or return null if there is no match."""
    return regexp_extract(column(text), PERCENTAGE_PATTERN, 1).try_cast("double")


def parse_field(text: Column | str, data_type: DataType) -> Column:
    """Parse a raw string field as ``data_type``, returning null if it is empty or unparsable.

    Strings are not trimmed. Unlike Spark's cast, this does not accept ``NaN``, ``Infinity`` or ``1d`` as numbers.
    """
    text = column(text)
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    value = text.try_cast(data_type)
    if isinstance(data_type, FLOATING_TYPES):
        return when((F.abs(value) < math.inf) & text.rlike(DECIMAL_PATTERN), value)
    return value
