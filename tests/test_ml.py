import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import spark_partition_id

from tablewright.ml import classifiers
from tablewright.ml.classifiers import Task, get_classifier, train_classifier
from tablewright.ml.feature_sets import validate
from tablewright.ml.stages import (
    FourierFeatures,
    IndicatorEncoder,
    MeanImputer,
    assemble_features,
    column_stage,
)
from tests.support import assert_rows_equal, table_to_rows

POSITION_TASK = Task(["x.1", "y"], "inside")


@pytest.fixture(scope="module")
def disc(spark):
    """Return points labelled by whether they lie inside a disc, so the classes are not linearly separable."""
    x, y = np.random.default_rng(7).uniform(-1, 1, (2, 600))
    points_pdf = pd.DataFrame(
        {"id": range(600), "x.1": x, "y": y, "inside": (x**2 + y**2 < 0.6).astype(int)}
    )
    df = spark.createDataFrame(points_pdf).coalesce(2)
    return df.selectExpr(
        "*", "int(id % 2) AS fold", "if(id % 2 = 0, 'test', 'train') AS split"
    )


def test_feature_assembly_rejects_label_column_and_missing_values(table):
    df = table("a DOUBLE, b DOUBLE, label INT", (math.nan, None, 1))
    with pytest.raises(ValueError, match="cannot be a feature"):
        assemble_features(df, ["a", "label"], "label")
    with pytest.raises(ValueError, match="cannot be a feature"):
        Task(["a", "label"], "label")
    for name in "ab":
        with pytest.raises(SparkRuntimeException, match="feature is missing"):
            assemble_features(df, [name], "label").collect()


def test_mean_imputer_fills_all_missing_column_with_zero(table):
    df = table("a INT, b DOUBLE", (1, None), (2, math.nan), (None, None))
    assert_rows_equal(
        MeanImputer(["a", "b"]).fit(df).transform(df),
        [(1.0, 0.0), (2.0, 0.0), (1.5, 0.0)],
    )


def test_fourier_features_approximate_gaussian_kernel(disc):
    stage = FourierFeatures(
        inputCol="features", outputCol="mapped", waves=4000, gamma=0.7, seed=1
    )
    rows = stage.transform(
        assemble_features(disc.limit(20), POSITION_TASK.features, "inside")
    ).collect()
    points, mapped = (
        np.array([row[name] for row in rows]) for name in ("features", "mapped")
    )
    kernel = np.exp(-0.7 * ((points[:, None] - points) ** 2).sum(axis=2))
    np.testing.assert_allclose(mapped @ mapped.T, kernel, atol=0.05)


def test_only_kernel_svm_learns_nonlinear_boundary(disc):
    assert (
        validate(disc, POSITION_TASK, classifiers.kernel_svm(waves=32, max_iter=15))[1]
        > 0.9
    )
    assert validate(disc, POSITION_TASK, classifiers.linear_svm(max_iter=5))[1] < 0.75


def test_kernel_svm_caches_training_data_once_in_bounded_partitions(disc, monkeypatch):
    partition_sizes = []
    original_cached = classifiers.cached

    def cached_spy(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_cached(df)

    monkeypatch.setattr(classifiers, "cached", cached_spy)
    monkeypatch.setattr(classifiers, "KERNEL_PARTITION_BYTES", 100 * 64 * 8)
    train_classifier(
        disc.coalesce(1), POSITION_TASK, classifiers.kernel_svm(waves=32, max_iter=2)
    )
    assert partition_sizes == [100] * 6


@pytest.mark.parametrize("partition_rows", [100, 600])
def test_kernel_svm_on_shared_training_set_matches_standalone_fit_and_keeps_cache(
    disc, monkeypatch, partition_rows
):
    monkeypatch.setattr(classifiers, "KERNEL_PARTITION_BYTES", partition_rows * 64 * 8)
    svm = classifiers.kernel_svm(waves=32, max_iter=2)
    with classifiers.training_set(disc, POSITION_TASK) as training_set:
        shared_pdf = training_set.fit(svm).transform(disc).orderBy("id").toPandas()
        assert training_set.vectors.storageLevel.useMemory
    standalone_pdf = (
        train_classifier(disc, POSITION_TASK, svm)
        .transform(disc)
        .orderBy("id")
        .toPandas()
    )
    assert list(standalone_pdf.margin) == pytest.approx(
        list(shared_pdf.margin), abs=1e-9
    )


def test_classifier_supports_arbitrary_class_labels(table):
    df = table(
        "v DOUBLE, kind STRING",
        *[(float(v), "abc"[v // 10]) for v in range(30)],
        (5.0, "?"),
        (25.0, None),
    )
    model = train_classifier(
        df, Task(["v"], "kind", ["c", "a", "b"]), classifiers.multinomial()
    )
    assert (
        "".join(row.prediction for row in model.transform(df).collect())
        == "a" * 10 + "b" * 10 + "c" * 10 + "ac"
    )


def test_reloaded_model_matches_original_on_unseen_and_missing_values(table, tmp_path):
    schema = "id INT, `size.x` DOUBLE, count INT, colour STRING, label INT"
    train_df = table(
        schema,
        *[
            (i, float(i % 7), i % 3, "red" if i % 3 else "blue", int(i % 3 > 0))
            for i in range(60)
        ],
    )
    base_task = Task.from_schema(train_df, "label", exclude=["id"])
    task = Task(
        [*base_task.features, "odd"],
        "label",
        preparation=[*base_task.preparation, column_stage({"odd": "count % 2"})],
    )
    model = train_classifier(train_df, task, classifiers.forest(trees=5))
    model.save(str(tmp_path / "model"))

    new_df = table(
        schema,
        (1, None, 1, "green", None),
        (2, math.nan, 1, None, None),
        (3, None, 1, "red", None),
    )
    scores = table_to_rows(model.transform(new_df).select("probability"))
    assert len(set(scores)) == 1 and scores[0][0] > 0.5
    assert (
        table_to_rows(
            PipelineModel.load(str(tmp_path / "model"))
            .transform(new_df)
            .select("probability")
        )
        == scores
    )


def test_deep_tree_size_is_limited_only_by_max_rows(spark):
    noise_df = spark.range(6000).selectExpr(
        "id", *[f"rand({seed}) AS v{seed}" for seed in range(4)], "id % 2 AS label"
    )
    task = Task([f"v{seed}" for seed in range(4)], "label", key="id")
    unbounded, bounded = (
        train_classifier(noise_df, task, classifiers.forest(1, 20, max_rows=n))
        for n in (None, 100)
    )
    assert (
        get_classifier(unbounded).totalNumNodes > 2 * 512
        and get_classifier(unbounded).trees[0].depth == 20
    )
    assert get_classifier(bounded).totalNumNodes < 2 * 100


def test_large_training_set_grows_partition_size_before_partition_count(spark):
    def draw_sample(row_count: int):
        return classifiers.forest(max_rows=row_count).draw(
            spark.range(row_count).toDF(classifiers.ROW_KEY)
        )

    large_df = draw_sample(600_000)
    assert (large_df.count(), large_df.rdd.getNumPartitions()) == (600_000, 24)
    assert draw_sample(30_000).rdd.getNumPartitions() == 3
    assert classifiers.forest_partitions(10_000_000) == 40


def test_categories_are_nominal_and_unseen_values_fall_back_to_mode(table, tmp_path):
    df = table(
        "kind STRING, label STRING",
        *[("a", "yes")] * 5,
        *[("b", "no")] * 4,
        *[("c", "yes")] * 3,
    )
    model = train_classifier(
        df,
        Task.categorical(df, "label", ["no", "yes"]),
        classifiers.logistic(max_iter=5),
    )
    model.save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        table("kind STRING", *"abcz", [None])
    )
    assert [row.prediction for row in scored_df.collect()] == [
        "yes",
        "no",
        "yes",
        "yes",
        "yes",
    ]


def test_indicators_are_assembled_into_sparse_vectors(table):
    df = table(
        "n INT, `kind.x` STRING, void STRING",
        *[(n + 1, f"{n:02}", None) for n in range(20)],
    )
    encoded_df = IndicatorEncoder(["kind.x", "void"]).fit(df).transform(df)
    assembled_df = assemble_features(
        encoded_df, ["kind.x_indicators", "n", "void_indicators"], "label"
    )
    assert assembled_df.columns == [*encoded_df.columns, "features"]
    for row in assembled_df.collect():
        assert isinstance(row.features, SparseVector)
        assert row.features == SparseVector(22, {0: row.n, row.n: 1, 21: 1})
