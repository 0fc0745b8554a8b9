"""Tests for end-to-end jobs on tables with custom column names."""

import math

import pandas as pd
import pytest

from tablewright.plans.cars.listings import consolidate_files
from tablewright.plans.census.people import (
    census_income_model_contest,
    census_typed_scan,
    expand_and_enrich,
)
from tablewright.plans.contest import best_classifier
from tablewright.plans.flights import routes
from tablewright.sources.tables import read_table
from tests.support import assert_rows_equal, get_physical_plan, settings


def test_consolidate_files_with_custom_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("sku,day,kg\nx,2,1.26\ny,1,2\n")
    (tmp_path / "in/b.xml").write_text(
        "<all><item><sku>x</sku><day>1</day><kg>3.14</kg></item></all>"
    )
    options = {
        "schema": "sku STRING, day INT, kg DOUBLE",
        "keys": ["sku"],
        "order": ["day"],
        "digits": {"kg": 1},
    }
    result = consolidate_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", row_tag="item", **options
    )
    assert_rows_equal(result.table, [("x", 1, 3.1), ("y", 1, 2.0)])


def test_expand_and_enrich_with_custom_dimension_table(spark, table, tmp_path):
    lines_df = table("line_text STRING", ["north, 3"], ["south,"])
    regions_df = table("name STRING, tax INT", ("north", 7), ("west", 9))
    options = {
        "fields": "region STRING, sales INT",
        "key": "region",
        "measure": "sales",
        "dimension_key": "name",
    }
    result = expand_and_enrich(
        spark, lines_df, str(tmp_path), dimension=regions_df, **options
    )
    assert_rows_equal(
        result.table, [("north", 3, 9, "north", 7), (None, None, None, "west", 9)]
    )


def test_compare_selected_segments_with_custom_columns(spark, table, tmp_path):
    trips = [
        ("a", "b", 1, 5, -3, 10),
        ("a", "b", 2, 5, 50, 0),
        ("b", "a", 1, 5, 0, 0),
        ("a", "a", 1, 5, 0, 0),
    ]
    table(
        "here STRING, there STRING, wd INT, d INT, off INT, `on.x` INT", *trips
    ).write.parquet(f"{tmp_path}/in")
    columns = routes.SegmentColumns((), ("here", "there"), "wd", "d", "off", "on.x")
    result = routes.compare_segments(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        ["a/b", "a/b", "b/a", "x/y"],
        columns,
    )
    expected = [
        ("a", "b", 0, 24, 1.0, 9.8, 1, 1),
        ("a", "b", 24, 0, 49.0, 0.2, 1, 0),
        ("b", "a", 0, 0, 0.0, 0.0, 1, 0),
    ]
    assert_rows_equal(result.table, expected)
    assert pd.read_parquet(tmp_path / "out/traffic").set_index(
        "here"
    ).lost_time.to_dict() == {"a": 1, "b": 0}
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_df = routes.filter_segments(
            spark.read.parquet(f"{tmp_path}/in"), ["ab", "ba"], columns
        )
        assert (
            "PushedFilters: [In(here, [a,b]), In(there, [a,b])]"
            in get_physical_plan(filtered_df)
        )


@pytest.fixture
def loans(spark):
    return spark.range(300, numPartitions=2).selectExpr(
        "id AS loan", "id % 10 AS debt", "int(id % 10 > 4) AS unpaid"
    )


def test_holdout_rows_do_not_leak_into_model_selection(spark, loans):
    options = {
        "label": "unpaid",
        "candidates": ["tree"],
        "key": "loan",
        "folds": 2,
        "test_share": 0.7,
    }
    baseline_result = best_classifier(spark, loans, **options)
    flipped_df = baseline_result.table.selectExpr(
        "loan", "debt", "if(fold IS NULL, 1 - unpaid, unpaid) AS unpaid"
    )
    flipped_result = best_classifier(spark, flipped_df, **options)
    assert (
        baseline_result.report["test_accuracy"],
        flipped_result.report["test_accuracy"],
    ) == (1, 0)
    assert baseline_result.report["cv_accuracy"] == flipped_result.report["cv_accuracy"]


def test_income_model_selection_reports_best_cross_validated_model(spark, small_data):
    scored_pdf = census_income_model_contest(spark, small_data).toPandas()
    assert (
        len(scored_pdf)
        == census_typed_scan(spark, small_data)
        .where("income IN ('<=50K', '>50K')")
        .count()
    )
    folds = scored_pdf.dropna(subset="fold")
    holdout = scored_pdf[scored_pdf.fold.isna()]
    models = ("logistic", "tree", "forest")
    scores = {
        name: (folds[f"{name}_prediction"] == folds.income)
        .groupby(folds.fold)
        .mean()
        .mean()
        for name in models
    }
    assert folds.notna().all(axis=None) and holdout.filter(
        like="_prediction"
    ).isna().all(axis=None)
    assert set(scored_pdf.best_model) == {max(scores, key=scores.get)} and set(
        folds.fold
    ) == set(range(5))
    assert set(scored_pdf.test_accuracy) == {
        (holdout.prediction == holdout.income).mean()
    }
    assert (
        0.78 - 1.5 / math.sqrt(len(scored_pdf))
        <= (scored_pdf.prediction == scored_pdf.income).mean()
        < 0.97
    )
