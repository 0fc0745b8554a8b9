"""The standard normal quantile function (inverse CDF) as a column expression."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tablewright.functions.columns import literal_sql, quote

# Numerator and denominator coefficients, highest degree first, of the three rational approximations in Wichura (1988),
# "Algorithm AS 241: The percentage points of the normal distribution". Accurate to about 16 digits.
CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
NEAR_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def normal_quantile(col_name: str) -> Column:
    """Compute the standard normal quantile of a probability column. Values must be strictly between 0 and 1."""
    offset = f"({quote(col_name)} - 0.5D)"
    tail_arg = f"sqrt(-ln(least({quote(col_name)}, 1 - {quote(col_name)})))"
    return expr(
        f"CASE WHEN abs({offset}) <= 0.425D THEN {offset} * {_rational_function_sql(CENTRAL_COEFFICIENTS, f'(0.180625D - {offset} * {offset})')} "
        f"WHEN {tail_arg} <= 5 THEN signum({offset}) * {_rational_function_sql(NEAR_TAIL_COEFFICIENTS, f'({tail_arg} - 1.6D)')} "
        f"ELSE signum({offset}) * {_rational_function_sql(FAR_TAIL_COEFFICIENTS, f'({tail_arg} - 5)')} END"
    )


def plotting_position(rank: Column, sample_size: Column) -> Column:
    """Estimate the median of the ``rank``-th uniform order statistic for ``sample_size`` values (Filliben, 1975)."""
    max_position = F.pow(0.5, 1.0 / sample_size)
    return (
        when(rank == sample_size, max_position)
        .when(rank == 1, 1.0 - max_position)
        .otherwise((rank - 0.3175) / (sample_size + 0.365))
    )


def _rational_function_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    numerator, denominator = (
        reduce(lambda acc, coeff: f"({acc} * {x} + {coeff})", map(literal_sql, coeffs))
        for coeffs in polynomials
    )
    return f"{numerator} / {denominator}"
