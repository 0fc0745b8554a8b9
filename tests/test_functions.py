import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType, StringType

from tablewright.functions import scalars
from tablewright.functions.draws import random_bits, standard_normals, uniform
from tablewright.functions.normal import normal_quantile
from tablewright.functions.text import extract_percent, parse_field, tokenize

NAN = math.nan


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression over column ``a.b``, whose name requires quoting."""

    def evaluate_expression(expression, data_type, values):
        return [
            row[0]
            for row in table(f"`a.b` {data_type}", *[[value] for value in values])
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_rounding_matches_numpy(evaluate):
    values = [1.015, 0.125, 0.135, -2.675, 5651.535, 1e15]
    assert evaluate(scalars.round_half_even("a.b", 2), "double", [*values, NAN]) == [
        *np.round(values, 2),
        None,
    ]


def test_clamping_returns_null_for_missing_values(evaluate):
    assert evaluate(
        scalars.clamp("a.b", 0, 4), "double", [-1, 0, 2.5, 9, NAN, None]
    ) == [0, 0, 2.5, 4, None, None]
    assert evaluate(
        scalars.log1p_nonnegative("a.b"), "double", [-5, math.e - 1, NAN]
    ) == [0, pytest.approx(1), None]


def test_power_feature(evaluate):
    assert evaluate(scalars.power_feature("a.b", 0.5), "int", [9, -9, None]) == [
        3,
        None,
        None,
    ]
    assert evaluate(scalars.power_feature("a.b", 2), "int", [77516]) == [77516**2]


def test_converts_hhmm_to_hours_and_minutes(evaluate):
    assert evaluate(scalars.hhmm_to_hours("a.b"), "int", [1430, 2400, 6, None]) == [
        14.5,
        24,
        0.1,
        None,
    ]
    assert evaluate(scalars.hhmm_to_minutes("a.b"), "double", [1430, NAN]) == [
        870,
        None,
    ]


def test_rate_per_hour_is_null_for_zero_minutes(evaluate):
    assert evaluate(scalars.rate_per_hour(lit(100), "a.b"), "double", [30, 0, NAN]) == [
        200,
        None,
        None,
    ]


def test_unmapped_values_pass_through_as_strings(evaluate):
    assert evaluate(scalars.map_values("a.b", {1: "Monday"}), "int", [1, 9, None]) == [
        "Monday",
        "9",
        None,
    ]


def test_bins_are_left_closed_right_open(evaluate):
    ages = [-1, 0, 17, 17.5, 24, 120, NAN, None]
    edges = [0, 17, 24, 120]
    assert evaluate(scalars.bin_values("a.b", edges), "double", ages) == [
        None,
        0,
        1,
        1,
        2,
        None,
        None,
        None,
    ]
    nearest_bin = scalars.bin_values("a.b", edges, labels="xyz", outside="nearest")
    assert evaluate(nearest_bin, "double", ages) == [*"xxyyzz", None, None]


@pytest.mark.parametrize(
    "arguments",
    [
        {"edges": [1]},
        {"edges": [2, 1]},
        {"edges": [1, 2], "labels": "ab"},
        {"edges": [1, 2], "outside": "?"},
    ],
)
def test_bin_values_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        scalars.bin_values("a", **arguments)


def test_tokenize_preserves_empty_strings_and_tabs(evaluate):
    assert evaluate(tokenize("a.b"), "string", ["", "a  b ", "a\tb"]) == [
        [""],
        ["a", "", "b", ""],
        ["a\tb"],
    ]


def test_extract_percent_matches_first_parenthesized_percentage(evaluate):
    texts = ["5% (12.6%) (3%)", "( 4%) (9%)", "(withheld)", None]
    assert evaluate(extract_percent("a.b"), "string", texts) == [12.6, 9, None, None]


def test_fields_are_parsed_strictly(evaluate):
    raw_values = [" 1.5", "-.5e1", "7.", "NaN", "Infinity", "1d", "1e999", "", "n/a"]
    assert evaluate(parse_field("a.b", DoubleType()), "string", raw_values) == [
        1.5,
        -5,
        7,
        *[None] * 6,
    ]
    assert evaluate(
        parse_field("a.b", IntegerType()), "string", [" 7", "7.5", "3000000000"]
    ) == [7, None, None]
    assert evaluate(parse_field("a.b", StringType()), "string", ["", " x "]) == [
        None,
        " x ",
    ]


def test_normal_quantiles_match_standard_library(evaluate):
    probabilities = [1e-14, 1e-10, 0.001, 0.074, 0.076, 0.5, 0.8, 0.99, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(probability) for probability in probabilities]
    assert evaluate(normal_quantile("a.b"), "double", probabilities) == pytest.approx(
        expected, rel=1e-13
    )


def test_random_values_depend_only_on_key_seed_and_purpose(spark):
    samples_pdf = (
        spark.range(20_000)
        .select(
            uniform("id", 1, "a").alias("draw"),
            uniform(col("id").cast("string"), 1, "a").alias("from_text"),
            uniform("id", 2, "a").alias("other_seed"),
            uniform("id", 1, "b").alias("other_purpose"),
            standard_normals(random_bits("id", 1, "c"), 2)[1].alias("normal"),
        )
        .toPandas()
    )
    assert samples_pdf.draw.equals(samples_pdf.from_text)
    assert (
        np.abs(np.sort(samples_pdf.draw) - np.linspace(0, 1, len(samples_pdf))).max()
        < 0.02
    )
    assert samples_pdf.corr().draw[["other_seed", "other_purpose"]].abs().max() < 0.03
    assert (samples_pdf.normal.mean(), samples_pdf.normal.std()) == pytest.approx(
        (0, 1), abs=0.03
    )
