"""Multinomial logistic regression (softmax) models for wine classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.execution import spread
from tablewright.ml.classifiers import Task, multinomial, train_classifier
from tablewright.ml.feature_sets import compare_feature_sets, build_interaction_sets
from tablewright.ml.robustness import noise_robustness
from tablewright.operators.ordering import union_all
from tablewright.operators.projection import drop_missing_rows
from tablewright.operators.sampling import count_rows_by_class, split_exact
from tablewright.operators.scaling import minmax_fit, minmax_scale
from tablewright.plans.wine.samples import (
    KEY,
    LABEL,
    SEED,
    TEST_SHARE,
    measures_of,
    read_samples,
)
from tablewright.sources.tables import inline_table

WINE_CLASSES = (1, 2, 3)


def wine_multinomial_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled samples and predict class probabilities for every sample with no missing features."""
    samples = read_samples(spark, data_dir)
    task = Task(measures_of(samples), LABEL, WINE_CLASSES)
    complete_df = drop_missing_rows(samples, task.features)
    scaled_df = minmax_scale(
        complete_df,
        minmax_fit(complete_df.filter(col(LABEL).isin(*WINE_CLASSES)), task.features),
    )
    model = train_classifier(
        scaled_df, task, multinomial(max_iter=500, tolerance=1e-10)
    )
    probability_cols = [
        col("probabilities")[i].alias(f"p_{wine_class}")
        for i, wine_class in enumerate(WINE_CLASSES)
    ]
    return model.transform(scaled_df).select(
        KEY, LABEL, *probability_cols, "prediction"
    )


def wine_compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete samples with three feature sets and report each set's accuracy on the same 20% holdout."""
    scaled_df, task = _split_and_scale(read_samples(spark, data_dir), "validation")
    return union_all(
        [
            model.transform(scaled_df).select(
                KEY,
                lit(name).alias("feature_set"),
                LABEL,
                "split",
                "prediction",
                lit(accuracy).cast("double").alias("validation_accuracy"),
            )
            for name, (model, accuracy) in compare_feature_sets(
                scaled_df, build_interaction_sets(task), multinomial()
            ).items()
        ]
    )


def wine_noise_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for each of 50 noise trials, with the mean and its 95% confidence interval."""
    scaled_df, task = _split_and_scale(read_samples(spark, data_dir), "test")
    model = train_classifier(scaled_df.filter("split = 'train'"), task, multinomial())
    result = noise_robustness(
        model,
        spread(scaled_df.filter("split = 'test'")),
        task.features,
        LABEL,
        KEY,
        seed=SEED,
    )
    summary_stats = (
        result.clean_accuracy,
        result.mean_accuracy,
        result.std_error,
        *result.interval(),
    )
    return inline_table(
        spark,
        [
            (trial, result.test_rows, score, *summary_stats)
            for trial, score in enumerate(result.trial_accuracies, start=1)
        ],
        "trial INT, test_rows BIGINT, accuracy DOUBLE, clean_accuracy DOUBLE, mean_accuracy DOUBLE, "
        "std_error DOUBLE, ci_low DOUBLE, ci_high DOUBLE",
    )


def _split_and_scale(samples: DataFrame, holdout_name: str) -> tuple[DataFrame, Task]:
    """Drop incomplete samples, hold out 20%, and return the min-max scaled rows with their classification task.

    The scaling bounds and the task's classes come from the training split only.
    """
    measure_cols = measures_of(samples)
    split_df = split_exact(
        drop_missing_rows(samples), TEST_SHARE, KEY, SEED, held_out=holdout_name
    )
    train_df = split_df.filter("split = 'train'")
    return minmax_scale(split_df, minmax_fit(train_df, measure_cols)), Task(
        measure_cols, LABEL, list(count_rows_by_class(train_df, LABEL))
    )
