"""Selecting, renaming, casting and filtering. Column names are treated literally, including special characters."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, trim
from pyspark.sql.types import DataType

from tablewright.functions.columns import (
    FLOATING_TYPES,
    column,
    columns_of_type,
    present,
    quote,
    require_columns,
    text_columns,
)
from tablewright.operators.profile import missing_counts

SPARSITY_THRESHOLD = 0.95


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df.columns, columns)
    return df.selectExpr(*map(quote, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike Spark's built-in method, this raises if a column does not exist."""
    require_columns(df.columns, mapping)
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def select_by_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> DataFrame:
    return select_columns(df, columns_of_type(df, data_type, exclude))


def cast_by_type(
    df: DataFrame,
    source_type: type[DataType] | tuple[type[DataType], ...],
    target_type: str,
) -> DataFrame:
    """Cast all ``source_type`` columns to ``target_type``. Casts to integer truncate; failed casts return null."""
    return df.withColumns(
        {
            name: column(name).try_cast(target_type)
            for name in columns_of_type(df, source_type)
        }
    )


def trim_strings(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Trim leading and trailing spaces, but not tabs, from every string column."""
    return df.withColumns(
        {name: trim(column(name)) for name in text_columns(df, exclude)}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: present(df, name) for name in columns_of_type(df, FLOATING_TYPES)}
    )


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter by a Column or SQL predicate, treating NaN as null instead of as the largest number.

    Matching rows are returned unchanged. Where the predicate rejects nulls in a column, its NaN rows are dropped
    first so that the plain comparison can be pushed down to the scan.
    """
    float_cols = columns_of_type(df, FLOATING_TYPES)
    null_rejecting_cols = [
        name
        for name in float_cols
        if name in str(predicate) and _rejects_null(df, name, predicate)
    ]
    prefiltered_df = drop_missing_rows(df, null_rejecting_cols).withColumn(
        "_unchanged", struct("*")
    )
    nan_to_null_exprs = {
        name: present(df, name)
        for name in float_cols
        if name not in null_rejecting_cols
    }
    return (
        prefiltered_df.withColumns(nan_to_null_exprs)
        .filter(predicate)
        .select("_unchanged.*")
    )


def filter_range(df: DataFrame, name: str, lo: float, hi: float) -> DataFrame:
    """Keep rows whose value is between ``lo`` and ``hi``, inclusive."""
    return df.filter(column(name).between(lo, hi))


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN. Unlike ``dropna``, this pushes null checks down to the file or database scan."""
    float_cols = columns_of_type(df, FLOATING_TYPES)
    conditions = [
        f"{quote(name)} IS NOT NULL"
        + (f" AND NOT isnan({quote(name)})" if name in float_cols else "")
        for name in (df.columns if columns is None else columns)
    ]
    return df.filter(" AND ".join(conditions)) if conditions else df


def drop_sparse_columns(
    df: DataFrame,
    threshold: float = SPARSITY_THRESHOLD,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop any of ``columns`` (all by default) whose fraction of missing values is strictly above ``threshold``."""
    if columns is not None and not columns:
        return df
    sparse_cols_df = missing_counts(df, columns).filter(
        col("missing_share") > threshold
    )
    return df.drop(*[row.column_name for row in sparse_cols_df.collect()])


def _rejects_null(df: DataFrame, name: str, predicate: Column | str) -> bool:
    """Return whether the optimizer can prove, without running a job, that the predicate rejects nulls in a column."""
    probe_df = (
        nan_to_null(df)
        .withColumn(name, lit(None).cast(df.schema[name].dataType))
        .filter(predicate)
    )
    return (
        not df.isStreaming
        and probe_df._jdf.queryExecution().optimizedPlan().maxRows().contains(0)
    )
