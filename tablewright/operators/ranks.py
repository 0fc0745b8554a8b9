"""Row numbers and running totals without a window over an entire table or group.

Rows are range-partitioned by the sort order into partitions of roughly equal size, so a large group spans many
partitions. Each partition is processed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tablewright.functions.columns import column, literal
from tablewright.operators.joins import join_null_safe
from tablewright.storage import checkpoint

SLICE_COLUMN = "_slice"
# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def add_range_partition_ids(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Checkpoint a DataFrame and, if it has multiple partitions, range-partition it and add each row's partition ID.

    The second checkpoint keeps the sampled range boundaries stable across later actions and retries.
    """
    checkpointed_df = checkpoint(df)
    if checkpointed_df.rdd.getNumPartitions() <= 1:
        return checkpointed_df
    return checkpoint(
        checkpointed_df.repartitionByRange(*map(column, order_by)).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column | str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``, the group total.

    ``df`` must come from :func:`add_range_partition_ids`, partitioned on ``by`` followed by ``order_by``.
    """
    if SLICE_COLUMN not in df.columns:
        return df.withColumns(_window_totals(by, order_by, weight_cols))

    global_totals = {
        f"_{name}": total
        for name, total in _window_totals(by, SLICE_COLUMN, weight_cols).items()
    }
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets_df = (
        df.groupBy(*map(column, by), SLICE_COLUMN)
        .agg(*[F.sum(column(name)).alias(name) for name in weight_cols])
        .withColumns(
            {
                **global_totals,
                "_slices": count("*").over(Window.partitionBy(*map(column, by))),
            }
        )
        .filter("_slices > 1")
        .drop("_slices", *weight_cols)
    )
    totals = _window_totals([*by, SLICE_COLUMN], order_by, weight_cols)
    for name in weight_cols:
        totals[f"{name}_before"] += zeroifnull(column(f"_{name}_before"))
        totals[f"{name}_total"] = coalesce(
            column(f"_{name}_total"), totals[f"{name}_total"]
        )
    return (
        join_null_safe(df, broadcast(offsets_df), [*by, SLICE_COLUMN], "left")
        .withColumns(totals)
        .drop(SLICE_COLUMN, *global_totals)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order, with one shuffle. The output partitions follow the same order."""
    order_by = [column(sort_key) for sort_key in order_by]
    local_row_number = (
        monotonically_increasing_id().bitwiseAND(2**POSITION_BITS - 1) + 1
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = checkpoint(
        sorted_df.withColumns(
            {SLICE_COLUMN: spark_partition_id(), output_col: local_row_number}
        )
    )

    num_partitions = numbered_df.rdd.getNumPartitions()
    row_counts = (
        dict(numbered_df.groupBy(SLICE_COLUMN).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (row_counts.get(partition_id, 0) for partition_id in range(num_partitions)),
            initial=0,
        )
    )
    return numbered_df.withColumn(
        output_col, column(output_col) + literal(offsets)[col(SLICE_COLUMN)]
    ).drop(SLICE_COLUMN)


def _window_totals(
    by: Sequence[str], order_by: Column | str, weight_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*map(column, by)).orderBy(column(order_by))
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": zeroifnull(F.sum(column(name)).over(frame))
        for name in weight_cols
        for suffix, frame in frames.items()
    }
