import math

import pytest

from tablewright.operators import encoding, features, joins, scaling
from tests.support import assert_rows_equal

NAN = math.nan


def test_integer_products_do_not_overflow(table):
    df = table("`a.b` INT, c INT", (2**31 - 1, -77516))
    products = (
        features.pairwise_products(df, df.columns, with_self=True).first().asDict()
    )
    assert list(products)[2:] == ["a.b_x_a.b", "a.b_x_c", "c_x_c"]
    assert list(products.values())[2:] == [
        (2**31 - 1) ** 2,
        (2**31 - 1) * -77516,
        77516**2,
    ]


def test_pairwise_max_skips_missing_values_and_squares_propagate_them(table):
    df = table("a DOUBLE, b INT", (NAN, 1), (3.0, 2), (None, None))
    features_df = features.square_features(features.pairwise_max(df, ["a", "b"]), ["a"])
    assert_rows_equal(
        features_df.select("max_a_b", "a_squared"),
        [(1.0, None), (3.0, 9.0), (None, None)],
    )


def test_log_transform_skips_columns_with_zero_or_missing_values(table):
    df = table("fine DOUBLE, zero INT, gap DOUBLE", (1.0, 0, NAN), (math.e, 4, 4.0))
    assert_rows_equal(
        features.log_positive_columns(df, df.columns).drop(*df.columns),
        [(0.0,), (1.0,)],
    )


def test_udf_receives_none_for_missing_values_and_requires_return_type(table):
    df = table("a BIGINT, b DOUBLE", (2**60 + 1, NAN), (None, 1.5))
    actual_df = features.apply_function(
        df, lambda a, b: f"{a!r} {b!r}", ["a", "b"], "seen", "string"
    )
    assert_rows_equal(
        actual_df.select("seen").coalesce(1), [(f"{2**60 + 1} None",), ("None 1.5",)]
    )
    with pytest.raises(ValueError, match="result type"):
        features.apply_function(df, str, ["a"], "seen", None)


def test_minmax_scaling_fits_on_training_data_and_does_not_clip(table):
    schema = "`v.x` DOUBLE, flat INT, empty DOUBLE"
    params_df = scaling.minmax_fit(
        table(schema, (2.0, 5, None), (6.0, 5, NAN), (NAN, 5, None)),
        ["v.x", "flat", "empty"],
    )
    assert_rows_equal(
        params_df,
        [("v.x", 2.0, 6.0, 0.25), ("flat", 5.0, 5.0, 1.0), ("empty", None, None, None)],
    )
    assert_rows_equal(
        scaling.minmax_scale(table(schema, (10.0, 5, 1.0), (NAN, 7, 1.0)), params_df),
        [(2.0, 0.0, None), (None, 2.0, None)],
    )


def test_label_encoding_uses_code_point_order(table, many_slices):
    values = ["", "10", "9", "Z", "a", "\uffff", "\U0001f600"]
    encoded_df = encoding.label_encode(
        table(
            "`t.x` STRING, none STRING",
            *[(value, None) for value in [*values, "a", None]],
        )
    )
    expected = [(value, None, values.index(value), None) for value in [*values, "a"]]
    assert_rows_equal(encoded_df, [*expected, (None,) * 4])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_unseen_values_map_to_extra_index_or_mode(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    train_df = table(
        "t STRING", *[[value] for value in ["z", "z", "b", "a", None, None, None]]
    )
    vocabulary = encoding.Vocabulary.fit(train_df, ["t"], "frequency")
    test_df = table("t STRING", ["z"], ["a"], ["b"], ["new"], [None])
    assert_rows_equal(
        encoding.index_by_frequency(test_df, vocabulary),
        [("z", 0), ("a", 1), ("b", 2), ("new", 3), (None, 3)],
    )
    assert_rows_equal(
        encoding.impute_unseen(test_df, vocabulary), [(value,) for value in "zabzz"]
    )
