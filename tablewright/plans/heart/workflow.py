"""The daily exam workflow: clean, stage feature tables, then train and score three models."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.execution import run_concurrently
from tablewright.ml.classifiers import (
    Task,
    kernel_svm,
    linear_svm,
    logistic,
    train_classifier,
)
from tablewright.ml.stages import MeanImputer
from tablewright.operators.metrics import accuracy
from tablewright.operators.sampling import split_random
from tablewright.plans.heart.exams import (
    KEY,
    LABEL,
    POWER_FEATURES,
    SEED,
    TEST_FRACTION,
    filter_diagnosed,
    load_exams,
    read_exams,
)
from tablewright.plans.heart.preparation import clean_with_rates, with_power_features
from tablewright.plans.outcome import JobResult
from tablewright.plans.restartable import Run
from tablewright.sources.tables import Source
from tablewright.storage import make_unique_path, require_disjoint_paths


def daily_workflow(
    spark: SparkSession,
    source: Source,
    work_folder: str,
    run_id: str | None = None,
    seed: int = SEED,
) -> JobResult:
    """Clean the exams, stage two feature tables as CSV, and train two SVMs and a logistic regression on them.

    An interrupted run resumes if restarted on the same day, or at any time with the same ``run_id``. Otherwise a
    new run starts and overwrites all staged tables.
    """
    require_disjoint_paths(spark, source, work_folder)
    run = Run.begin(spark, work_folder, run_id, settings=(date.today(), source, seed))
    models = {
        "linear_svm": ("age_squared", linear_svm()),
        "kernel_svm": ("age_squared", kernel_svm(seed=seed)),
        "logistic": ("trestbps_sqrt", logistic()),
    }
    cleaned_df = run.table(
        "cleaned", lambda: clean_with_rates(load_exams(spark, source)), as_csv=True
    )

    def stage_features(power_feature: str) -> DataFrame:
        power_spec = {power_feature: POWER_FEATURES[power_feature]}
        return run.table(
            f"features_{power_feature}",
            lambda: with_power_features(cleaned_df, power_spec),
            as_csv=True,
        )

    staged_dfs = run_concurrently(
        spark,
        [partial(stage_features, power_feature) for power_feature in POWER_FEATURES],
    )
    feature_tables = dict(zip(POWER_FEATURES, staged_dfs))

    def train_and_predict(model_name: str) -> DataFrame:
        power_feature, classifier = models[model_name]
        feature_cols = [
            name
            for name in feature_tables[power_feature].columns
            if name not in (KEY, LABEL)
        ]
        split_df = split_random(
            filter_diagnosed(feature_tables[power_feature]), TEST_FRACTION, KEY, seed
        )
        task = Task(feature_cols, LABEL, preparation=[MeanImputer(feature_cols)])
        scored_df = train_classifier(
            split_df.filter("split = 'train'"), task, classifier
        ).transform(split_df)
        return scored_df.select(
            KEY, LABEL, "split", col("prediction").alias(f"{model_name}_prediction")
        )

    prediction_dfs = run_concurrently(
        spark,
        [
            partial(run.table, f"predictions_{name}", partial(train_and_predict, name))
            for name in models
        ],
    )

    def compute_test_accuracies() -> dict[str, float | None]:
        return {
            name: accuracy(df.filter("split = 'test'"), LABEL, [f"{name}_prediction"])
            .first()
            .accuracy
            for name, df in zip(models, prediction_dfs)
        }

    joined_df = reduce(
        lambda acc, df: acc.join(df.drop(LABEL, "split"), KEY), prediction_dfs
    )
    report = {"test_accuracy": run.stage("accuracy", compute_test_accuracies)}
    run.finish()
    return JobResult(joined_df, report)


def heart_daily_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`daily_workflow` and return the three models' predictions for each diagnosed exam."""
    return daily_workflow(
        spark, read_exams(spark, data_dir), make_unique_path(spark, "daily-exams")
    ).table
