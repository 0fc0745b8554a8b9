import math

import numpy as np
import pytest

from tablewright.operators import charts, trends
from tablewright.operators.frequencies import Distribution
from tests import brute_force
from tests.support import assert_rows_equal

NAN = math.nan


def test_histogram_matches_numpy(table):
    values = [0.0, 0.0, 1.0, 2.5, 7.5, 10.0]
    df = table(
        "v DOUBLE, flat INT, empty DOUBLE",
        *[(value, 3, None) for value in [*values, NAN]],
    )
    counts, edges = np.histogram(values, 4)
    expected = [
        ("v", i, edges[i], edges[i + 1], int(count)) for i, count in enumerate(counts)
    ]
    assert_rows_equal(
        charts.histogram(df, df.columns, bins=4), [*expected, ("flat", 0, 3.0, 3.0, 7)]
    )


def test_box_plot_whiskers_exclude_outliers(table):
    df = table(
        "v DOUBLE, empty INT",
        *[(value, None) for value in [-9, 1, 1, 2, 2, 3, 3, 6, 7, NAN]],
    )
    assert_rows_equal(
        charts.box_stats(Distribution.of(df, df.columns)),
        [("v", 9, 6, 1.0, 2.0, 3.0, 1.0, 6.0, 2)],
    )


def test_joint_density_grid_ignores_points_with_missing_coordinates(table):
    df = table(
        "x DOUBLE, y DOUBLE", (0, 5), (4, 5), (10, 5), (10, 5), (99, NAN), (None, 99)
    )
    assert_rows_equal(
        charts.joint_density(df, [("x", "y")], bins=2),
        [("x", "y", 0, 0, 2, 2), ("x", "y", 1, 0, 2, 0)],
    )


@pytest.mark.parametrize(
    "size", [1, 2, 7, charts.QQ_TAIL_RANKS + 500, 2 * charts.QQ_TAIL_RANKS + 1, 60_000]
)
def test_qq_plot_matches_brute_force(table, many_slices, size):
    values = np.where(
        np.arange(size) % 3 == 0,
        1.0,
        np.random.default_rng(3).exponential(2, size).round(1),
    )
    distribution = Distribution.of(
        table("v DOUBLE", *[[value] for value in [*values, NAN]]), ["v"]
    )
    qq_df = charts.qq_normal(distribution).drop("column_name")
    assert_rows_equal(
        qq_df, brute_force.probability_plot(values) if size > 1 else [], tolerance=1e-11
    )
    correlation = (
        np.corrcoef(np.sort(values), brute_force.normal_scores(size))[0, 1]
        if size > 1
        else None
    )
    assert_rows_equal(
        charts.qq_line(distribution).select("r"), [(correlation,)], tolerance=1e-11
    )


def test_qq_line_has_zero_slope_for_constant_column(spark):
    line_df = charts.qq_line(
        Distribution.of(spark.range(5000).selectExpr("0.1D AS v"), ["v"])
    )
    assert_rows_equal(line_df, [("v", 0.0, 0.1, None)])


def test_linear_trend_handles_degenerate_inputs(table):
    points = {
        "same x": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "same y": [(1, 0.1), (2, 0.1), (4, 0.1)],
        "two": [(0, 1), (1, 3), (9, NAN)],
    }
    df = table(
        "g STRING, x DOUBLE, y DOUBLE",
        *[(name, *point) for name in points for point in points[name]],
    )
    assert_rows_equal(
        trends.linear_trend(df, "x", "y", by=["g"]),
        [
            ("same x", 3, *[None] * 6),
            ("same y", 3, 0.0, 0.1, None, None, 0.0, 0.0),
            ("two", 2, 2.0, 1.0, 1.0, 1.0, None, None),
        ],
    )


def test_lowess_matches_brute_force(table, many_slices, monkeypatch):
    monkeypatch.setattr(trends, "PAIRS_PER_TASK", 1000)
    rng = np.random.default_rng(4)
    x = rng.integers(0, 60, 400)
    groups = {
        "noisy": (x, np.sin(x / 9) + rng.standard_cauchy(400).round(1)),
        "one hot x": (
            np.where(np.arange(400) < 300, 5, x),
            rng.integers(0, 9, 400).astype(float),
        ),
        "no residuals": (x, np.zeros(400)),
        None: (np.array([3]), np.array([2.0])),
        **{str(i): (rng.random(40).argsort(), rng.normal(size=40)) for i in range(50)},
    }
    rows = [
        (name, *point)
        for name, (xs, ys) in groups.items()
        for point in zip(xs.tolist(), ys)
    ]
    actual_df = trends.lowess_trend(
        table(
            "g STRING, x INT, y DOUBLE", *rows, ("noisy", 99, NAN), ("noisy", None, 1)
        ),
        "x",
        ["y"],
        ["g"],
    )
    expected = [
        (name, "y", *point)
        for name in groups
        for point in brute_force.lowess(*groups[name]).items()
    ]
    assert_rows_equal(actual_df, expected, tolerance=1e-7)
