import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tablewright.operators import joins
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(params=["broadcast", "salted"])
def strategy(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    return request.param


def test_lookup_join_broadcasts_only_within_size_threshold(spark, table, strategy):
    df = spark.range(900, numPartitions=6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    names_by_key = {7: "hot", 10: "cold", None: "null", -1: "unused"}
    joined_df = joins.join_lookup(
        df, table("k INT, name STRING", *names_by_key.items()), ["k"]
    )
    assert_rows_equal(
        joined_df, [(*row, names_by_key.get(row.k)) for row in df.collect()]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        strategy == "broadcast"
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(
    spark, table, monkeypatch, many_slices
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    skewed_df = spark.range(3200, numPartitions=32).selectExpr("id DIV 5000 AS k")
    joined_df = joins.join_lookup(
        skewed_df, table("k BIGINT, name STRING", (0, "hot")), ["k"]
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1200
    )


def test_string_and_array_sizes_count_toward_broadcast_threshold(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.can_broadcast(
        table("a STRING, b ARRAY<INT>", ("x", [1]), (None, None))
    )
    assert not joins.can_broadcast(table("a STRING, b STRING", ("x" * 2000, None)))
    assert not joins.can_broadcast(table("b ARRAY<INT>", ([1] * 2000,)))


def test_full_outer_join_matches_native_spark_join(table, strategy):
    left_df = table(
        "id INT, status STRING", (1, "a"), (1, "a"), (2, "A"), (3, None), (4, "twice")
    )
    right_df = table(
        "code STRING, v INT",
        ("a", 1),
        ("unused", 2),
        (None, 3),
        ("twice", 4),
        ("twice", 5),
    )
    expected = left_df.join(right_df, left_df.status == right_df.code, "full").collect()
    assert_rows_equal(
        joins.join_full_outer(left_df, right_df, "status", "code"),
        [tuple(row) for row in expected],
    )


def test_one_to_one_join_keeps_unmatched_rows_from_both_sides(table):
    joined_df = joins.join_one_to_one(
        table("id INT, a INT", (1, 1), (2, 2)),
        table("id INT, b INT", (3, 3), (2, 4)),
        "id",
    )
    assert_rows_equal(joined_df, [(1, 1, None), (2, 2, 4), (3, None, 3)])


@pytest.mark.parametrize("band_count", [0, 12, 3 * joins.MAX_INLINE_BANDS])
@pytest.mark.parametrize("key", [None, "sex"])
def test_band_join_matches_linear_search(table, band_count, key):
    rng = np.random.default_rng(band_count)
    bands = [
        (i, [0, 1, None][i % 3], lo, None if i % 11 == 5 else lo + int(width), i / 1000)
        for i, (lo, width) in enumerate(
            zip(rng.integers(15, 90, band_count).tolist(), rng.integers(-1, 9, 999))
        )
    ]
    people = [
        (sex, age)
        for sex in (0, 1, 9, None)
        for age in [*np.arange(10, 100, 1.5).tolist(), math.nan, None]
    ]

    def find_rate(sex, age):
        for _, band_sex, lo, hi, rate in bands:
            if (
                age is not None
                and lo <= age <= (hi or math.inf)
                and (key is None or sex == band_sex is not None)
            ):
                return rate
        return None

    people_df = table(
        "id INT, sex INT, age DOUBLE",
        *[(i, *person) for i, person in enumerate(people)]
    )
    bands_df = table(
        "band_id INT, sex INT, lo INT, hi INT, rate DOUBLE", *reversed(bands)
    )
    joined_df = joins.join_band(
        people_df, "age", bands_df, "found", key=key, priority="band_id"
    )
    assert_rows_equal(
        joined_df.select("id", "found"),
        [(i, find_rate(*person)) for i, person in enumerate(people)],
    )
