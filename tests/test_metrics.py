import math

import numpy as np

from tablewright.operators import metrics
from tests import brute_force
from tests.support import assert_rows_equal


def test_auc_matches_brute_force_pairwise_count(table, many_slices):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 300)
    scores = np.where(
        rng.random(300) < 1 / 3, 0.5, (labels + rng.normal(size=300)).round(1)
    )
    rows = [
        (label, score, 1 if label else None)
        for label, score in zip(labels.tolist(), scores)
    ]
    df = table(
        "label INT, score DOUBLE, one_sided INT",
        *rows,
        (1, math.nan, None),
        (2, 9.0, 1),
        (None, 9.0, 1)
    )
    positives = int(labels.sum())
    assert_rows_equal(
        metrics.roc_auc(df, "label", ["score", "one_sided"]),
        [
            ("score", positives, 300 - positives, brute_force.auc(labels, scores)),
            ("one_sided", positives, 0, None),
        ],
    )
    assert_rows_equal(
        metrics.roc_auc(df.filter("label = 2"), "label", ["score"]),
        [("score", 0, 0, None)],
    )


def test_metrics_include_classes_seen_only_in_labels_or_predictions(table):
    df = table(
        "label STRING, guess STRING",
        ("a", "a"),
        ("a", "c"),
        ("b", "a"),
        ("a", "a"),
        ("d", None),
    )
    counts = {("a", "a"): 2, ("a", "c"): 1, ("b", "a"): 1}
    assert_rows_equal(
        metrics.confusion_matrix(df, "label", "guess"),
        [
            (actual, predicted, counts.get((actual, predicted), 0))
            for actual in "abc"
            for predicted in "abc"
        ],
    )
    expected_report = {
        "a": (2 / 3, 3),
        "b": (0.0, 1),
        "c": (0.0, 0),
        "macro avg": (2 / 9, 4),
        "weighted avg": (0.5, 4),
        "accuracy": (0.5, 4),
    }
    assert_rows_equal(
        metrics.classification_report(df, "label", "guess"),
        [
            (name, score, score, score, support)
            for name, (score, support) in expected_report.items()
        ],
    )


def test_metrics_handle_empty_input(table):
    empty_df = table("label INT, guess INT")
    assert metrics.confusion_matrix(empty_df, "label", "guess").isEmpty()
    assert metrics.classification_report(empty_df, "label", "guess").isEmpty()
    assert_rows_equal(
        metrics.accuracy(empty_df, "label", ["guess"]), [("guess", 0, 0, None)]
    )


def test_select_best_model_breaks_ties_alphabetically(table):
    df = table("label INT, b INT, a INT, c INT", (1, 1, 1, None), (0, 1, 9, 1))
    result_df = metrics.select_best_model(
        metrics.accuracy(df, "label", ["b", "a", "c"]), "accuracy", "candidate"
    )
    assert_rows_equal(
        result_df,
        [("a", 2, 1, 0.5, True), ("b", 2, 1, 0.5, False), ("c", 2, 0, 0.0, False)],
    )


def test_challenger_promotion_tolerance_is_inclusive(table):
    correct = {"exactly": (80, 79, 70), "further": (80, 70, 78), "tied": (50, 60, 60)}
    rows = [
        (case, name, 100, hits, hits / 100)
        for case in correct
        for name, hits in zip(["old", "z", "a"], correct[case])
    ]
    scores_df = table(
        "case STRING, candidate STRING, n BIGINT, correct BIGINT, accuracy DOUBLE",
        *rows
    )
    decisions_df = metrics.promote_challenger(scores_df, "old", ["z", "a"], by=["case"])
    assert_rows_equal(
        decisions_df.select("case", "winner"),
        [("exactly", "z"), ("further", "old"), ("tied", "a")],
    )
