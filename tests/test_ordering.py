import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tablewright.operators import joins, ordering
from tablewright.operators.ranks import (
    SLICE_COLUMN,
    add_range_partition_ids,
    add_running_totals,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_running_totals_split_skewed_group_across_partitions(spark, many_slices):
    rng = np.random.default_rng(0)
    groups = rng.choice(["a", "hot", "hot", "hot", None, "z"], 600)
    pdf = pd.DataFrame({"g": groups, "at": range(600), "w": rng.integers(0, 9, 600)})
    df = add_range_partition_ids(spark.createDataFrame(pdf), ["g", "at"])
    assert df.where("g = 'hot'").select(SLICE_COLUMN).distinct().count() > 2

    by_group = pdf.groupby("g", dropna=False).w
    expected = pdf.assign(
        before=by_group.cumsum() - pdf.w, total=by_group.transform("sum")
    )
    assert_rows_equal(
        add_running_totals(df, ["g"], "at", ["w"]),
        list(expected.itertuples(index=False, name=None)),
    )


def test_sort_treats_null_and_nan_as_equal_and_puts_them_last(table, many_slices):
    df = table(
        "id INT, v DOUBLE",
        (1, math.nan),
        (2, 5.0),
        (3, None),
        (4, -1.0),
        (5, 5.0),
        (6, math.nan),
    )
    sorted_df = ordering.sort_rows(df, ["v", "id"])
    assert [(row.id, row.sort_position) for row in sorted_df.collect()] == list(
        zip([4, 2, 5, 1, 3, 6], range(1, 7))
    )
    assert ordering.sort_rows(df.where("id > 9"), ["v"]).isEmpty()


@pytest.mark.parametrize("n", [3, ordering.SMALL_LIMIT + 5])
def test_first_rows_and_drop_last_rows_with_small_and_large_limits(
    spark, many_slices, n
):
    df = spark.range(3000).withColumn(
        "file", expr("CASE WHEN id < 2 THEN 0 WHEN id < 1500 THEN 1 END")
    )
    assert_rows_equal(
        ordering.first_rows(df.select("id"), n, [desc("id")]),
        [(2999 - i, i + 1) for i in range(n)],
    )
    remaining_df = ordering.drop_last_rows(df, n, "id", by=["file"]).select("id")
    assert_rows_equal(
        remaining_df, [(i,) for i in [*range(2, 1500 - n), *range(1500, 3000 - n)]]
    )
    assert ordering.drop_last_rows(df, n, "id").agg(
        F.max("id"), count("*")
    ).first() == (2999 - n, 3000 - n)


def test_drop_last_rows_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    remaining_df = ordering.drop_last_rows(
        spark.range(9).selectExpr("id", "id DIV 4 AS file"), 2, "id", by=["file"]
    )
    assert_rows_equal(remaining_df, [(0, 0), (1, 0), (4, 1), (5, 1)])


def test_top_k_skips_missing_values_and_breaks_ties(table):
    df = table(
        "id INT, v DOUBLE", (1, math.nan), (3, 7.0), (2, 7.0), (4, None), (5, 9.0)
    )
    assert_rows_equal(ordering.top_k(df, "v", 2, "id"), [(5, 9.0, 1), (2, 7.0, 2)])


def test_union_all_matches_columns_by_name(table):
    union_df = ordering.union_all(
        [table("a INT, b INT", (1, 2), (1, 2)), table("b INT, c INT", (3, 4))]
    )
    assert_rows_equal(union_df, [(1, 2, None), (1, 2, None), (None, 3, 4)])


def test_dedupe_keeps_entire_first_row_without_window_function(table):
    df = table(
        "k STRING, at INT, `v.x` INT",
        ("a", 2, 1),
        ("a", 1, None),
        (None, 5, 5),
        (None, 4, 4),
        ("A", 9, 9),
    )
    deduped_df = ordering.dedupe_first(df, ["k"], ["at"], copies="copies")
    assert_rows_equal(deduped_df, [("a", 1, None, 2), (None, 4, 4, 2), ("A", 9, 9, 1)])
    assert "partial_min_by" in get_physical_plan(
        deduped_df
    ) and "Window" not in get_physical_plan(deduped_df)
