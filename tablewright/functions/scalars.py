"""Scalar expressions for arithmetic, time conversion, value mapping and binning. Missing inputs always return null."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    log1p,
    pmod,
    rint,
    sqrt,
    try_divide,
    when,
)

from tablewright.functions.columns import as_double, column


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round with NumPy semantics: scale in double precision, round half to even, and scale back."""
    factor = 10.0**digits
    return rint(as_double(value) * factor) / factor


def clamp(
    value: Column | str, lo: float | None = None, hi: float | None = None
) -> Column:
    """Clamp a value to ``[lo, hi]``. Unlike ``greatest``, this preserves nulls."""
    number = clamped = as_double(value)
    if lo is not None:
        clamped = when(number < lo, float(lo)).otherwise(clamped)
    if hi is not None:
        clamped = when(number > hi, float(hi)).otherwise(clamped)
    return clamped


def power_feature(value: Column | str, exponent: float) -> Column:
    """Raise a value to ``exponent``. Return null where undefined, e.g. for the square root of a negative number."""
    number = as_double(value)
    return as_double(sqrt(number) if exponent == 0.5 else F.pow(number, exponent))


def log1p_nonnegative(value: Column | str) -> Column:
    """Compute ``ln(1 + max(0, value))``."""
    return log1p(clamp(value, lo=0))


def hhmm_to_minutes(hhmm: Column | str) -> Column:
    """Convert a numeric HHMM time to minutes since midnight, e.g. 1430 to 870."""
    number = as_double(hhmm)
    return 60 * floor(number / 100) + pmod(number, 100)


def hhmm_to_hours(hhmm: Column | str) -> Column:
    """Convert a numeric HHMM time to decimal hours, e.g. 1430 to 14.5."""
    number = as_double(hhmm)
    return floor(number / 100) + pmod(number, 100) / 60


def rate_per_hour(amount: Column | str, minutes: Column | str) -> Column:
    """Compute an hourly rate, such as a speed. Return null when ``minutes`` is zero."""
    return try_divide(as_double(amount), as_double(minutes) / 60)


def map_values(code: Column | str, labels: Mapping[Any, str]) -> Column:
    """Map codes to labels. Unmapped codes are returned as strings."""
    code = column(code)
    return coalesce(
        *[when(code == key, label) for key, label in labels.items()],
        code.cast("string"),
    )


def bin_values(
    value: Column | str,
    edges: Sequence[float],
    labels: Sequence[Any] | None = None,
    outside: Literal["null", "nearest"] = "null",
) -> Column:
    """Return a value's bin label, or its zero-based bin index if no labels are given.

    Bins include their lower edge and exclude their upper edge; end ``edges`` with infinity for an unbounded last bin.
    Out-of-range values return null, or are assigned to the first or last bin with ``outside="nearest"``.
    """
    labels = range(len(edges) - 1) if labels is None else labels
    if len(edges) < 2 or any(lo >= hi for lo, hi in zip(edges, edges[1:])):
        raise ValueError("Bins need at least two edges, in rising order")
    if len(labels) != len(edges) - 1:
        raise ValueError(f"{len(edges)} edges need {len(edges) - 1} labels")
    if outside not in ("null", "nearest"):
        raise ValueError(f"outside must be 'null' or 'nearest', not {outside!r}")
    underflow_label, overflow_label = (
        (labels[0], labels[-1]) if outside == "nearest" else (None, None)
    )
    number = as_double(value)
    binned = when(number < edges[0], underflow_label)
    for edge, label in zip(edges[1:], labels):
        binned = binned.when(number < edge, label)
    return binned.when(number.isNotNull(), overflow_label)


def equal_width_bin(
    value: Column | str,
    lo: Column | str,
    hi: Column | str,
    num_bins: int,
    tolerance: float = 0,
) -> Column:
    """Return the zero-based index of a value's equal-width bin over the inclusive range ``[lo, hi]``, or 0 if ``lo == hi``.

    Values within ``tolerance`` bin widths below an edge are treated as on it, to absorb rounding error in derived values.
    """
    number = as_double(value)
    lo = column(lo)
    hi = column(hi)
    bin_index = least(
        floor(num_bins * (number - lo) / (hi - lo) + tolerance), lit(num_bins - 1)
    )
    return when(number.isNull(), None).when(hi > lo, bin_index).otherwise(0).cast("int")
