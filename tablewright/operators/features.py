"""Feature engineering for numeric columns."""

from collections.abc import Callable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log, udf, xxhash64
from pyspark.sql.types import ByteType, DataType, IntegerType, ShortType

from tablewright.functions.columns import (
    as_double,
    as_double_sql,
    columns_of_type,
    literal_sql,
    present,
    quote,
)
from tablewright.functions.draws import random_bits, standard_normals
from tablewright.operators.profile import all_positive


def product_names(
    columns: Sequence[str], with_self: bool = False
) -> dict[str, tuple[str, str]]:
    """Map the output name ``a_x_b`` to its input columns for every unordered pair, in column order."""
    pairs = (
        combinations_with_replacement(columns, 2)
        if with_self
        else combinations(columns, 2)
    )
    return {f"{a}_x_{b}": (a, b) for a, b in pairs}


def square_names(columns: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {f"{name}_squared": (name, name) for name in columns}


def maximum_names(columns: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {f"max_{a}_{b}": (a, b) for a, b in combinations(columns, 2)}


def pairwise_products(
    df: DataFrame, columns: Sequence[str], with_self: bool = False
) -> DataFrame:
    """Add ``a_x_b`` for every pair of columns, including ``a_x_a`` if ``with_self`` is set."""
    return _add_products(df, product_names(columns, with_self))


def square_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_squared``."""
    return _add_products(df, square_names(columns))


def pairwise_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``max_a_b`` for every pair of columns, ignoring missing values."""
    pairs = maximum_names(columns).items()
    return df.withColumns(
        {
            name: expr(f"greatest({as_double_sql(a)}, {as_double_sql(b)})")
            for name, (a, b) in pairs
        }
    )


def log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the natural logarithm of each column as ``log_<column>``."""
    return df.withColumns({f"log_{name}": log(as_double(name)) for name in columns})


def log_positive_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``log_<column>`` only for columns that are strictly positive and have no missing values."""
    return log_columns(
        df,
        [
            name
            for name, is_positive in all_positive(df, columns).collect()
            if is_positive
        ],
    )


def perturb_features(
    df: DataFrame,
    columns: Sequence[str],
    stddev: float,
    num_trials: int,
    key: str,
    seed: int,
) -> DataFrame:
    """Replicate each row once per ``trial`` (numbered from 1) and add independent Gaussian noise to ``columns``."""
    trials_df = (
        df.withColumn("_bits", random_bits(key, seed, "noise"))
        .withColumn("trial", expr(f"explode(sequence(1, {num_trials}))"))
        .withColumn(
            "_noise", standard_normals(xxhash64("_bits", "trial"), len(columns))
        )
    )
    noisy_cols = {
        name: expr(f"{as_double_sql(name)} + {literal_sql(stddev)} * _noise[{i}]")
        for i, name in enumerate(columns)
    }
    return trials_df.withColumns(noisy_cols).drop("_bits", "_noise")


def apply_function(
    df: DataFrame,
    func: Callable,
    columns: Sequence[str],
    output_col: str,
    return_type: DataType | str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to ``columns`` as an Arrow-optimized Python UDF.

    Missing values are passed as ``None``. ``return_type`` is required because a wrong type would silently corrupt
    the results.
    """
    if not return_type:
        raise ValueError(f"Declare the result type of {output_col}")
    return df.withColumn(
        output_col,
        udf(func, return_type, useArrow=True)(*[present(df, name) for name in columns]),
    )


def _add_products(df: DataFrame, products: dict[str, tuple[str, str]]) -> DataFrame:
    """Add product columns, casting integers of up to 32 bits to bigint for exact results and other types to double."""
    int_cols = columns_of_type(df, (ByteType, ShortType, IntegerType))

    def cast_operand(name: str) -> str:
        return f"bigint({quote(name)})" if name in int_cols else as_double_sql(name)

    return df.withColumns(
        {
            name: expr(f"{cast_operand(a)} * {cast_operand(b)}")
            for name, (a, b) in products.items()
        }
    )
