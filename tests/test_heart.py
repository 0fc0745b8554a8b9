"""Tests for heart exam jobs with no SQL equivalent, and for the output files and reports of those that have one."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.ml import classifiers
from tablewright.ml.classifiers import forest
from tablewright.plans.heart import cleaning, workflow
from tablewright.plans.heart.exams import MEASURE_COLUMNS, read_exams
from tablewright.plans.heart.sql import IMPUTED_MEASURES
from tests import brute_force
from tests.support import assert_rows_equal, table_to_rows, run_sql, read_pandas_table


def get_diagnosed_ids(data_dir: str, without_trailers: bool = False) -> list[int]:
    exams = read_pandas_table(data_dir, "heart_exams")
    if without_trailers:
        exams = exams[exams.groupby("file_id").row_id.rank(ascending=False) > 2]
    return sorted(exams.row_id[exams.target.isin([0, 1])])


def accuracy_on_test_rows(
    scored_pdf: pd.DataFrame, prediction_col: str = "prediction"
) -> float:
    """Return test accuracy, asserting that it is well above chance but not so high as to suggest label leakage."""
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    accuracy = (test_pdf[prediction_col] == test_pdf.target).mean()
    assert 0.72 - 1.5 / math.sqrt(len(test_pdf)) <= accuracy < 0.97
    return accuracy


def test_cleaning_reads_csv_with_custom_column_roles_and_overwrites_output(
    spark, tmp_path
):
    lines = [
        "id,flag,size (cm),note,unused",
        "1,1,10,a,",
        "2,7,11,b,",
        "3,,12,,",
        "4,0,900,d,",
        "5,1,oops,e,",
        "6,1,13,f,",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    column_roles = {
        "domains": {"flag": [0, 1]},
        "measures": ["size (cm)"],
        "ids": ["id"],
    }
    for _ in range(2):
        result = cleaning.clean_and_profile(
            spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", **column_roles
        )
    output_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("out/*.csv"))).fillna("")
    assert output_pdf.to_dict("list") == {
        "id": [1, 2, 3, 4, 5, 6],
        "flag": [1, 1, 1, 0, 1, 1],
        "size (cm)": [10, 11, 12, 11.5, 11.5, 13],
        "note": ["a", "b", "", "d", "e", "f"],
    }
    assert result.report == {"dropped_columns": ["unused"]}
    assert_rows_equal(
        result.table.select("column_name", "n", "median"),
        [("flag", 6, 1.0), ("size (cm)", 6, 11.5)],
    )


def test_log_normality_report_matches_numpy(spark, odd_data, tmp_path):
    result = cleaning.log_normality_report(
        spark, read_exams(spark, odd_data), str(tmp_path)
    )
    expected, histograms = [], {}
    for name, values in read_pandas_table(odd_data, "heart_exams")[
        list(MEASURE_COLUMNS)
    ].items():
        q1, q3 = values.quantile([0.25, 0.75])
        is_inlier = values.between(
            q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9
        )
        values = values.where(is_inlier, values[is_inlier].mean())
        if not (values > 0).all():
            expected.append((name, False, *[None] * 6))
            continue
        log_values = np.log(np.sort(values))
        scores = brute_force.normal_scores(len(values))
        qq_fit = (
            *np.polyfit(scores, log_values, 1),
            np.corrcoef(scores, log_values)[0, 1],
        )
        expected.append(
            (name, True, *np.quantile(log_values, [0.25, 0.5, 0.75]), *qq_fit)
        )
        histograms[name] = np.histogram(log_values, 10)[0].tolist()
    assert_rows_equal(result.table, expected)
    bin_counts = (
        pd.DataFrame(result.report["log_histograms"])
        .sort_values("bin")
        .groupby("column_name")
        .n.agg(list)
    )
    assert bin_counts.to_dict() == histograms
    output_pdf = pd.read_csv(next(tmp_path.glob("*.csv"))).filter(like="log_")
    assert list(output_pdf) == [f"log_{name}" for name in histograms]


def test_measure_qq_points_match_brute_force(spark, odd_data):
    imputed = (
        run_sql(IMPUTED_MEASURES, odd_data)
        .to_pandas()
        .dropna()
        .groupby("column_name")
        .v
    )
    expected = [
        (name, *point)
        for name, values in imputed
        for point in brute_force.probability_plot(values)
    ]
    assert_rows_equal(cleaning.heart_measure_qq_points(spark, odd_data), expected)


def test_log_qq_points_match_brute_force(spark, tiny_data):
    imputed = (
        run_sql(IMPUTED_MEASURES, tiny_data)
        .to_pandas()
        .dropna()
        .groupby("column_name")
        .v
    )
    log_values = {
        name: np.log(values) for name, values in imputed if (values > 0).all()
    }
    expected = [
        (name, *point)
        for name in log_values
        for point in brute_force.probability_plot(log_values[name])
    ]
    assert_rows_equal(cleaning.heart_log_qq_points(spark, tiny_data), expected)


def test_resumed_daily_run_skips_completed_stages_and_matches_full_run(
    spark, small_data, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(workflow, "train_classifier", raise_interrupt)
        workflow.daily_workflow(
            spark, read_exams(spark, small_data), str(tmp_path), "monday"
        )
    stage_files = set(tmp_path.glob("*/*.csv"))
    assert {path.parent.name for path in stage_files} == {
        "cleaned",
        "features_age_squared",
        "features_trestbps_sqrt",
    }

    resumed = workflow.daily_workflow(
        spark, "/input/is/not/read/again", str(tmp_path), "monday"
    )
    assert set(tmp_path.glob("*/*.csv")) == stage_files
    assert_rows_equal(
        resumed.table, table_to_rows(workflow.heart_daily_workflow(spark, small_data))
    )
    scored_pdf = resumed.table.toPandas()
    assert sorted(scored_pdf.row_id) == get_diagnosed_ids(
        small_data, without_trailers=True
    )
    model_names = ("linear_svm", "kernel_svm", "logistic")
    assert resumed.report["test_accuracy"] == {
        name: accuracy_on_test_rows(scored_pdf, f"{name}_prediction")
        for name in model_names
    }


@pytest.fixture
def kernel_partitions(monkeypatch) -> list[int]:
    """Record the row count of each kernel SVM training partition, with the size limit set to 500 rows."""
    partition_sizes = []
    original_fit = classifiers.Penalised._fit

    def fit_spy(self, dataset):
        if classifiers.MAPPED in dataset.columns:
            partition_sizes.extend(
                row["count"]
                for row in dataset.groupBy(spark_partition_id()).count().collect()
            )
        return original_fit(self, dataset)

    monkeypatch.setattr(classifiers.Penalised, "_fit", fit_spy)
    monkeypatch.setattr(classifiers, "KERNEL_PARTITION_BYTES", 500 * 256 * 8)
    return partition_sizes


def test_daily_kernel_svm_trains_on_bounded_partitions(
    spark, small_data, kernel_partitions
):
    scored_pdf = workflow.heart_daily_workflow(spark, small_data).toPandas()
    assert (
        max(kernel_partitions) <= 500
        and sum(kernel_partitions) == (scored_pdf.split == "train").sum()
    )
    accuracy_on_test_rows(scored_pdf, "kernel_svm_prediction")
