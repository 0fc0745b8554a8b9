import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from tablewright.operators import profile, projection
from tablewright.operators.frequencies import Distribution, frequency_table
from tests.support import assert_rows_equal, get_physical_plan

NAN = math.nan


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "skewed.x": np.where(rng.random(500) < 0.1, NAN, rng.exponential(5, 500)),
            "hot (value": np.where(rng.random(500) < 0.4, 0.25, rng.normal(size=500)),
            "far*off": 1e9 + rng.integers(0, 5, 500),
            "constant": 0.1,
            "pair": [1.0, 4.0, *[NAN] * 498],
            "single": [3.0, *[NAN] * 499],
            "empty": NAN,
        }
    )


def test_exact_statistics_match_pandas(spark, numbers, many_slices):
    stats = (
        Distribution.of(spark.createDataFrame(numbers), list(numbers))
        .summary()
        .toPandas()
        .set_index("column_name")
    )
    expected = numbers.describe().T.assign(
        missing=numbers.isna().mean(),
        distinct=numbers.nunique(),
        positive=numbers[numbers > 0].mean(),
        skew=(numbers - numbers.min()).skew().where(numbers.nunique() > 1),
    )
    np.testing.assert_allclose(
        stats.loc[expected.index].to_numpy(float),
        expected.to_numpy(),
        rtol=1e-9,
        atol=1e-6,
    )
    assert tuple(stats.loc["constant", ["mean", "sd"]]) == (0.1, 0)


def test_arbitrary_quantiles_per_group_match_pandas(spark, numbers, many_slices):
    pdf = numbers.assign(group=np.resize(["hot", "hot", None, "b"], 500))
    levels = {"least": 0, "low": 0.01, "third": 1 / 3, "most": 1}
    quantiles_df = profile.quantiles(
        spark.createDataFrame(pdf), ["skewed.x"], levels, by=["group"]
    )
    expected = [
        (
            None if pd.isna(group) else group,
            "skewed.x",
            int(values.count()),
            *values.quantile(list(levels.values())),
        )
        for group, values in pdf.groupby("group", dropna=False)["skewed.x"]
    ]
    assert_rows_equal(quantiles_df, expected)


def test_moments_match_pandas(spark, numbers):
    subset = numbers[numbers["hot (value"] > 0].drop(columns="far*off")
    stats_df = profile.column_moments(
        spark.createDataFrame(numbers), list(subset), where=col("`hot (value`") > 0
    )
    expected = subset.agg(["count", "mean", "std", "min", "max"]).T.assign(
        skew=subset.skew().where(subset.nunique() > 1)
    )
    np.testing.assert_allclose(
        stats_df.drop("column_name").toPandas().to_numpy(float),
        expected.to_numpy(),
        atol=1e-9,
    )


def test_profile_of_empty_table_still_lists_columns(table):
    empty_df = table("a DOUBLE, b STRING")
    assert_rows_equal(profile.describe(empty_df), [("a", 0, *[None] * 7)])
    assert_rows_equal(profile.column_modes(empty_df, ["b"]), [("b", None, 0, 0)])
    assert_rows_equal(
        profile.missing_counts(empty_df, ["a"]), [("a", 0, 2, 0, 0, None, False)]
    )
    assert_rows_equal(
        profile.approximate_profile(empty_df, ["a"]), [("a", 0, *[None] * 7, 0)]
    )


def test_modes_skip_nulls_and_break_ties_by_smallest_code_point(table):
    values = [None, None, None, "b", "b", "Z", "Z", "é", "é", ""]
    assert_rows_equal(
        profile.column_modes(table("t STRING", *[[value] for value in values]), ["t"]),
        [("t", "Z", 2, 4)],
    )


def test_counts_treat_nan_as_missing(table):
    df = table(
        "g STRING, v DOUBLE",
        ("a", 1.0),
        ("a", NAN),
        (None, 1.0),
        (None, 2.0),
        ("", None),
    )
    assert_rows_equal(profile.missing_shares(df), [("g", 0.4), ("v", 0.4)])
    assert_rows_equal(profile.value_counts(df, "v"), [(1.0, 2), (2.0, 1)])
    assert_rows_equal(
        profile.group_mean(df, ["g"], "v"),
        [("a", 2, 1.0), (None, 2, 1.5), ("", 1, None)],
    )
    assert_rows_equal(profile.all_positive(df, ["v"]), [("v", False)])


def test_category_cardinality_limit_is_exclusive(spark):
    df = spark.range(12, numPartitions=3).selectExpr(
        "id % 2 AS two", "id % 3 AS three", "id"
    )
    counts_df = profile.category_counts(frequency_table(df, df.columns), below=3)
    assert_rows_equal(counts_df, [("two", 0.0, 6), ("two", 1.0, 6)])
    assert "WindowGroupLimit" in get_physical_plan(counts_df)


def test_drop_sparse_columns_keeps_column_at_threshold(spark):
    df = spark.range(100).selectExpr(
        "if(id < 5, 1, NULL) AS `five.in`", "if(id < 4, 1, double('NaN')) AS `four.in`"
    )
    assert projection.drop_sparse_columns(df).columns == ["five.in"]


def test_columns_are_cast_trimmed_and_selected_by_type(table):
    df = table(
        "`a.x` DOUBLE, b STRING, c INT",
        (-2.9, " \tx ", 1),
        (3e9, "  ", 2),
        (NAN, None, 3),
    )
    cleaned_df = projection.trim_strings(projection.cast_by_type(df, DoubleType, "int"))
    assert_rows_equal(cleaned_df, [(-2, "\tx", 1), (None, "", 2), (None, None, 3)])
    assert projection.select_by_type(df, StringType).columns == ["b"]
    assert projection.rename_columns(df, {"a.x": "b", "b": "a"}).columns == [
        "b",
        "a",
        "c",
    ]
    with pytest.raises(ValueError, match="absent.*nope"):
        projection.select_columns(df, ["a.x", "nope"])


def test_filters_treat_nan_as_missing(table):
    df = table("v DOUBLE, t STRING", (NAN, "a"), (5.0, "a"), (9.0, None), (1.0, "b"))
    assert_rows_equal(projection.filter_rows(df, "v > 4 AND t IN ('a')"), [(5.0, "a")])
    assert_rows_equal(projection.filter_range(df, "v", 5, 9), [(5.0, "a"), (9.0, None)])
    assert_rows_equal(projection.drop_missing_rows(df), [(5.0, "a"), (1.0, "b")])


def test_filter_rows_preserves_original_values(table):
    df = table("`v.x` DOUBLE, other DOUBLE", (5.0, math.nan), (math.nan, 1.0))
    ((value, other),) = projection.filter_rows(df, "`v.x` > 4").collect()
    assert value == 5 and math.isnan(other)


@pytest.mark.parametrize(
    "predicate, kept, pushed",
    [
        ("v > 4", [1, 4], "GreaterThan(v,4.0)"),
        ("NOT v = 5 AND w IS NULL", [5], "Not(EqualTo(v,5.0))"),
        ("v > 4 OR w > 4", [1, 2, 4], ""),
        ("v IS NULL AND w IS NULL", [3, 6], ""),
    ],
)
def test_predicate_pushdown_on_double_columns(
    spark, table, tmp_path, predicate, kept, pushed
):
    rows = [
        (1, 5.0, 1.0),
        (2, NAN, 5.0),
        (3, NAN, NAN),
        (4, 5.0, NAN),
        (5, 1.0, NAN),
        (6, None, None),
    ]
    df = table("id INT, v DOUBLE, w DOUBLE", *rows)
    df.write.parquet(f"{tmp_path}/rows")
    for source_df in (df, spark.read.parquet(f"{tmp_path}/rows")):
        filtered_df = projection.filter_rows(source_df, predicate)
        assert_rows_equal(filtered_df.select("id"), list(zip(kept)))
    assert pushed in get_physical_plan(filtered_df)
