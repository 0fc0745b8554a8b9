import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import repair
from tablewright.operators.outliers import filter_zscore
from tests.support import assert_rows_equal

NAN = math.nan


@pytest.fixture
def repaired(table):
    """Return a helper that applies a repair operator to a single column, ``a.b``, and collects its values."""

    def apply_repair(operator, data_type, values, *args, **kwargs):
        df = table(f"`a.b` {data_type}", *[[value] for value in values])
        return [row[0] for row in operator(df, *args, **kwargs).collect()]

    return apply_repair


def test_impute_mode_excludes_missing_values_from_mode(repaired):
    assert repaired(repair.impute_mode, "double", [NAN, NAN, None, 5, 2], ["a.b"]) == [
        2,
        2,
        2,
        5,
        2,
    ]
    assert repaired(repair.impute_mode, "string", [None, "y", "x", "y"], ["a.b"]) == [
        "y",
        "y",
        "x",
        "y",
    ]
    assert (
        repaired(repair.impute_mode, "bigint", [None, 2**60 + 1], ["a.b"])
        == [2**60 + 1] * 2
    )


def test_repair_domain_excludes_invalid_codes_from_mode(repaired):
    assert repaired(
        repair.repair_domain, "int", [9, 9, 9, 7, 3, None], {"a.b": [3, 6, 7]}
    ) == [3, 3, 3, 7, 3, 3]
    assert (
        repaired(repair.repair_domain, "string", ["?", "?", "b"], {"a.b": "ab"})
        == ["b"] * 3
    )
    assert repaired(repair.repair_domain, "int", [9, None], {"a.b": [0, 1]}) == [
        None,
        None,
    ]


def test_repair_above_cap_preserves_values_below_cap(repaired):
    assert repaired(
        repair.repair_above_cap, "int", [22, 22, 22, -9, 1, 1, None], ["a.b"]
    ) == [1, 1, 1, -9, 1, 1, 1]


def test_impute_mean_does_not_truncate_for_integer_columns(repaired):
    assert repaired(repair.impute_mean, "int", [1, 2, None], ["a.b"]) == [1, 2, 1.5]
    assert repaired(repair.impute_mean, "double", [0, 0.5, NAN], ["a.b"], digits=1) == [
        0,
        0.5,
        0.2,
    ]


def test_range_repairs_impute_overall_or_inlier_mean(repaired):
    values = [0, 1, 4, 15, NAN]
    assert repaired(repair.repair_range, "double", values, "a.b", 0, 4) == [
        0,
        1,
        4,
        5,
        5,
    ]
    assert repaired(repair.repair_range_inliers, "double", values, "a.b", 0, 4) == [
        0,
        1,
        4,
        5 / 3,
        5 / 3,
    ]
    assert repaired(
        repair.repair_range_inliers, "double", values, "a.b", 0, 4, strict=True
    ) == [0, 1, 4, 1, 1]


def test_iqr_bounds_are_inclusive(repaired):
    valid = [0.1, 0.1, 0.1, 0.2, 0.3, 0.3, 0.3, 0.6]
    assert repaired(
        repair.repair_iqr, "double", [*valid, 0.61, None], ["a.b"]
    ) == pytest.approx([*valid, 0.25, 0.25])
    assert repaired(repair.repair_iqr, "double", [NAN, None], ["a.b"]) == [None, None]


def test_impute_by_skew_selects_mean_or_median(repaired):
    assert (
        repaired(repair.impute_by_skew, "double", [1, 2, 3, 4.25, None], ["a.b"])[-1]
        == 2.6
    )
    assert (
        repaired(repair.impute_by_skew, "double", [1, 2, 3, 50, None], ["a.b"])[-1]
        == 2.5
    )


def test_saved_imputation_rules_apply_to_new_data(spark, table, tmp_path):
    train_df = table("code INT, v DOUBLE", (2, 1.0), (2, 9.0), (1, NAN))
    rules = repair.fit_mode_imputation(
        train_df, {"code": repair.Valid((1, 2))}
    ) + repair.fit_mean_imputation(train_df, {"v": repair.Valid(hi=6)})
    repair.save_imputation_rules(spark, rules, str(tmp_path))
    new_df = table("code INT, v DOUBLE", (7, 7.0), (1, 6.0))
    assert_rows_equal(
        repair.apply_imputation(
            new_df, repair.load_imputation_rules(spark, str(tmp_path))
        ),
        [(2, 5.0), (1, 6.0)],
    )


@pytest.mark.parametrize(
    "order", [["x", "flat", "y", "wild", "tame"], ["wild", "tame", "y", "x", "flat"]]
)
def test_zscore_filter_recomputes_statistics_after_each_column(spark, order):
    rng = np.random.default_rng(2)
    x = rng.exponential(1, 3000)
    pdf = pd.DataFrame(
        {"id": range(3000), "x": x, "y": x**2 + rng.random(3000), "flat": 0.1}
    )
    pdf = pdf.assign(
        wild=np.where(x > 5, 1e6, rng.normal(size=3000)), tame=rng.random(3000)
    )
    pdf.loc[7, "y"] = NAN
    expected = pdf
    for name in order:
        if expected[name].nunique() > 1:
            expected = expected[
                (expected[name] - expected[name].mean()).abs() / expected[name].std()
                < 3.01
            ]
    assert_rows_equal(
        filter_zscore(spark.createDataFrame(pdf), order).select("id"),
        [(i,) for i in expected.id],
    )
