"""Single-feature predictors of heart disease, evaluated as baselines for the trained models."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.metrics import (
    accuracy,
    classification_report,
    confusion_matrix,
    promote_challenger,
    roc_auc,
    select_best_model,
)
from tablewright.plans.heart.exams import (
    FILE,
    FLAG_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    filter_diagnosed,
    read_exams,
)

# Exercise-induced angina is the established predictor; pain on exertion and relief after rest are the challengers.
CHAMPION = "exang"
CHALLENGERS = ("painexer", "relrest")


def heart_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of diagnosis vs. exercise-induced angina over all classes in either column."""
    return confusion_matrix(read_exams(spark, data_dir), LABEL, CHAMPION)


def heart_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for exercise-induced angina as a predictor of the diagnosis."""
    return classification_report(read_exams(spark, data_dir), LABEL, CHAMPION)


def heart_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each measure used as a disease score."""
    return roc_auc(
        read_exams(spark, data_dir), LABEL, MEASURE_COLUMNS
    ).withColumnRenamed("candidate", "score_column")


def heart_best_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flag's accuracy as a predictor of the diagnosis and mark the best one."""
    scores = accuracy(
        filter_diagnosed(read_exams(spark, data_dir)),
        LABEL,
        [name for name in FLAG_COLUMNS if name != LABEL],
    )
    return select_best_model(scores, "correct", tiebreak="candidate")


def heart_promote_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide per clinic file whether to promote a challenger, using exams whose label and predictors are all valid."""
    predictors = [CHAMPION, *CHALLENGERS]
    valid_df = read_exams(spark, data_dir).filter(
        " AND ".join(f"{name} IN (0, 1)" for name in [LABEL, *predictors])
    )
    return promote_challenger(
        accuracy(valid_df, LABEL, predictors, by=[FILE]),
        CHAMPION,
        CHALLENGERS,
        by=[FILE],
    )
