"""Sorting, limits, unions and deduplication. DataFrames are unordered, so callers pass the sort order explicitly."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, lit, min_by, row_number, struct

from tablewright.functions.columns import column, present
from tablewright.operators.joins import can_broadcast, join_null_safe
from tablewright.operators.ranks import (
    add_row_numbers,
    add_range_partition_ids,
    add_running_totals,
)
from tablewright.storage import checkpoint

# For limits up to this size, each task computes a local top-N and only those rows are merged.
SMALL_LIMIT = 1000


def sort_rows(
    df: DataFrame, by: Sequence[str], position_col: str = "sort_position"
) -> DataFrame:
    """Sort ascending with missing values last, and number the rows from 1."""
    return add_row_numbers(
        df, [present(df, name).asc_nulls_last() for name in by], position_col
    )


def first_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    position_col: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. ``order_by`` must not produce ties."""
    order_by = [column(sort_key) for sort_key in order_by]
    if n > SMALL_LIMIT:
        return add_row_numbers(df, order_by, position_col).filter(
            column(position_col) <= n
        )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(
            position_col, row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    )


def top_k(
    df: DataFrame, by: str, k: int, tiebreak: str, position_col: str = "sort_position"
) -> DataFrame:
    """Return the ``k`` rows with the highest non-missing ``by``, numbered from 1.

    Ties are broken by ascending ``tiebreak``.
    """
    non_missing_df = df.filter(present(df, by).isNotNull())
    return first_rows(non_missing_df, k, [column(by).desc(), tiebreak], position_col)


def drop_last_rows(
    df: DataFrame, n: int, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Drop the ``n`` rows with the highest ``order_by``, overall or per group. ``order_by`` must be a unique column.

    Only the keys of those rows are shuffled. If they are too large to broadcast, the table is shuffled once and
    checkpointed so that later passes do not repeat the shuffle; select the columns you need first.
    """
    keys_df = df.select(*map(column, [*by, order_by]))
    descending = column(order_by).desc()
    if n > SMALL_LIMIT:
        partitioned_df = add_range_partition_ids(
            keys_df.withColumn("_rows", lit(1)), [*by, descending]
        )
        keys_to_drop = add_running_totals(
            partitioned_df, by, descending, ["_rows"]
        ).filter(col("_rows_before") < n)
    else:
        reverse_rank = row_number().over(
            Window.partitionBy(*map(column, by)).orderBy(descending)
        )
        keys_to_drop = keys_df.withColumn("_from_end", reverse_rank).filter(
            col("_from_end") <= n
        )
    keys_to_drop = checkpoint(keys_to_drop.select(*map(column, keys_df.columns)))
    if can_broadcast(keys_to_drop):
        return join_null_safe(df, broadcast(keys_to_drop), keys_df.columns, "left_anti")
    return checkpoint(
        join_null_safe(df, keys_to_drop.hint("merge"), keys_df.columns, "left_anti")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    copies: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row by ``order_by``. Null keys compare equal.

    If given, ``copies`` names an output column holding each key's original row count.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of the duplicate count.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    sort_struct = struct(
        *[column(sort_key).alias(f"term{i}") for i, sort_key in enumerate(order_by)]
    )
    deduped_df = df.groupBy(*map(column, keys)).agg(
        min_by(struct(*value_cols), sort_struct).alias("_first"),
        count("*").alias("_copies"),
    )
    output_cols = [
        column(name) if name in keys else col("_first")[name].alias(name)
        for name in df.columns
    ]
    return deduped_df.select(
        *output_cols, *([col("_copies").alias(copies)] if copies else [])
    )
