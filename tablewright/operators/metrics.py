"""Model evaluation metrics and model selection. All metrics are exact and computed from plain columns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tablewright.execution import collect_bounded
from tablewright.functions.columns import column, literal, present, quote
from tablewright.operators.frequencies import melt
from tablewright.operators.profile import aggregate_columns
from tablewright.operators.ranks import add_range_partition_ids, add_running_totals
from tablewright.sources.tables import inline_table
from tablewright.storage import checkpoint

MAX_MATRIX_CLASSES = 10_000


def accuracy(
    df: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count ``n``, ``correct`` count and ``accuracy`` for each ``candidate`` prediction column.

    Nulls count as incorrect.
    """
    counts = aggregate_columns(
        df,
        prediction_cols,
        lambda name: {
            "n": "count(*)",
            "correct": f"count_if({quote(name)} = {quote(label_col)})",
        },
        by,
    )
    return counts.withColumnRenamed("column_name", "candidate").withColumn(
        "accuracy", try_divide("correct", "n")
    )


def roc_auc(
    df: DataFrame, label_col: str, score_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ROC ``auc`` for each ``candidate`` score column, without binning.

    Tied scores get half credit. Rows with a missing score or a label other than 0 or 1 are ignored.
    """
    keys = [*by, "column_name"]
    group_cols = [column(name) for name in keys]
    labelled_df = df.filter(column(label_col).isin(0, 1)).withColumn(
        "_positive", column(label_col) == 1
    )
    long_df = melt(labelled_df, score_cols, [*by, "_positive"])
    if not by:
        candidates_df = inline_table(
            df.sparkSession, [[name] for name in score_cols], "column_name STRING"
        )
        long_df = long_df.unionByName(candidates_df, allowMissingColumns=True)
    counts = long_df.groupBy(*group_cols, "value").agg(
        expr("count(value) FILTER (WHERE _positive) AS ones"),
        expr("count(value) FILTER (WHERE NOT _positive) AS zeros"),
    )
    return (
        add_running_totals(
            add_range_partition_ids(counts, [*keys, "value"]), keys, "value", ["zeros"]
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(ones) AS positives"),
            expr("sum(zeros) AS negatives"),
            expr(
                "try_divide(sum(ones * (zeros_before + zeros / 2)), double(sum(ones)) * sum(zeros)) AS auc"
            ),
        )
        .withColumnRenamed("column_name", "candidate")
    )


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the count ``n`` for every pair of ``actual`` and ``predicted`` classes, including zero counts.

    Rows with a missing label or prediction are ignored.
    """
    counts = checkpoint(_confusion_counts(df, label_col, prediction_col))
    classes_df = counts.selectExpr(
        "explode(array(actual, predicted)) AS actual"
    ).distinct()
    classes = [
        row.actual
        for row in collect_bounded(
            classes_df, MAX_MATRIX_CLASSES, "classes in a confusion matrix"
        )
    ]
    zero_counts = classes_df.select(
        "actual", explode(literal(classes)).alias("predicted"), lit(0).alias("n")
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus 'macro avg', 'weighted avg' and 'accuracy' rows.

    Undefined metrics (0/0) are reported as 0.
    """
    class_metrics = (
        _confusion_counts(df, label_col, prediction_col)
        .selectExpr(
            "actual = predicted AS hit",
            "stack(2, actual, n, 0L, predicted, 0L, n) AS (class, truths, calls)",
        )
        .groupBy("class")
        .agg(
            *map(
                expr,
                [
                    "sum(truths) AS support",
                    "sum(calls) AS calls",
                    "sum(if(hit, truths, 0)) AS correct",
                ],
            )
        )
        .withColumns(
            {
                "precision_score": expr("zeroifnull(try_divide(correct, calls))"),
                "recall_score": expr("zeroifnull(try_divide(correct, support))"),
                "f1_score": expr("2 * correct / (calls + support)"),
            }
        )
    )
    # Every report row is a weighted mean over classes, and accuracy is recall weighted by support.
    weighted_df = class_metrics.selectExpr(
        "*",
        "stack(4, 0, string(class), 1L, 1, 'macro avg', 1L, 2, 'weighted avg', support, 3, 'accuracy', support) "
        "AS (kind, label, weight)",
    )
    means = [
        expr(
            f"sum(weight * if(kind = 3, recall_score, {metric})) / sum(weight) AS {metric}"
        )
        for metric in ("precision_score", "recall_score", "f1_score")
    ]
    return (
        weighted_df.groupBy("kind", "label")
        .agg(*means, F.sum("support").alias("support"))
        .drop("kind")
    )


def select_best_model(
    scores: DataFrame, score_col: str, tiebreak: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Flag the highest-scoring candidate as ``best``, breaking ties by the smallest ``tiebreak``.

    ``scores`` must have one row per candidate.
    """
    window = Window.partitionBy(*map(column, by)).orderBy(
        present(scores, score_col).desc(), column(tiebreak)
    )
    return scores.withColumn("best", row_number().over(window) == 1)


def promote_challenger(
    scores: DataFrame,
    champion: str,
    challengers: Sequence[str],
    tolerance: float = 0.01,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the ``winner`` of a champion/challenger comparison from the output of :func:`accuracy`.

    The most accurate challenger (the last listed on ties) replaces the champion unless its accuracy is lower by more
    than ``tolerance``. The comparison uses integer arithmetic, so a gap of exactly ``tolerance`` still promotes it.
    """
    max_gap = Fraction(str(tolerance))
    position = array_position(lit(list(challengers)), col("candidate"))
    candidate_struct = struct(
        "correct", position.alias("place"), "candidate", "accuracy"
    )
    comparison_df = scores.groupBy(*map(column, by)).agg(
        F.max("n").alias("n"),
        F.max(when(col("candidate") == champion, candidate_struct)).alias("holder"),
        F.max(when(position > 0, candidate_struct)).alias("rival"),
    )
    exceeds_tolerance = (
        col("holder.correct") - col("rival.correct")
    ) * max_gap.denominator > col("n") * max_gap.numerator
    return comparison_df.select(
        *map(column, by),
        "n",
        col("holder.accuracy").alias("champion_accuracy"),
        col("rival.candidate").alias("challenger"),
        col("rival.accuracy").alias("challenger_accuracy"),
        when(exceeds_tolerance, champion)
        .otherwise(col("rival.candidate"))
        .alias("winner"),
    )


def _confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    pair = array(present(df, label_col), present(df, prediction_col))
    pairs_df = df.select(pair[0].alias("actual"), pair[1].alias("predicted")).dropna()
    return pairs_df.groupBy("actual", "predicted").agg(count("*").alias("n"))
