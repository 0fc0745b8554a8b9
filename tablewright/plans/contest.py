"""Cross-validated classifier selection for any labelled table."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tablewright.execution import cached
from tablewright.functions.columns import column, quote, require_columns
from tablewright.ml.classifiers import (
    FOREST_ROWS_PER_PARTITION,
    VECTOR,
    Task,
    build_classifiers,
    train_classifier,
)
from tablewright.ml.tuning import Candidate, best_candidate, cross_validate
from tablewright.operators.metrics import accuracy, confusion_matrix
from tablewright.operators.ordering import union_all
from tablewright.operators.sampling import (
    assign_folds,
    count_rows_by_class,
    split_random,
)
from tablewright.plans.outcome import JobResult, collect_records
from tablewright.sources.files import scan_csv
from tablewright.sources.tables import Source, read_input
from tablewright.storage import checkpoint

CANDIDATE_MODELS = ("logistic", "tree", "forest")


def best_classifier(
    spark: SparkSession,
    source: Source,
    label: str,
    exclude: Sequence[str] = (),
    candidates: Sequence[str] = CANDIDATE_MODELS,
    key: str | None = None,
    folds: int = 5,
    test_share: float = 0.1,
    seed: int = 42,
) -> JobResult:
    """Compare classifiers by cross-validated accuracy, refit the best and evaluate it on a held-out test set.

    All numeric and string columns except the label, ``key`` and ``exclude`` are features: numeric columns are
    mean-imputed and strings are treated as categorical. Each labelled row is returned with its ``fold`` and every
    candidate's out-of-fold prediction (all null for test rows), plus the best model's ``prediction``. Without a unique
    ``key``, the splits are reproducible only for the same row order and partitioning.
    """
    input_df = read_input(spark, source, scan_csv)
    require_columns(input_df.columns, [label, *exclude])
    row_id = column(key) if key else monotonically_increasing_id()
    labelled_df = checkpoint(
        input_df.dropna(subset=[quote(label)]).withColumn("_row", row_id)
    )
    split_df = split_random(labelled_df, test_share, "_row", seed)
    train_df = checkpoint(
        assign_folds(split_df.filter("split = 'train'"), folds, "_row", seed)
    )
    class_sizes = count_rows_by_class(train_df, label)
    # Training runs hundreds of short passes, so coalesce to avoid the overhead of nearly empty partitions.
    train_df = train_df.coalesce(
        1 + sum(class_sizes.values()) // FOREST_ROWS_PER_PARTITION
    )
    task = Task.categorical(input_df, label, list(class_sizes), [*exclude, key])

    cv_candidates = [
        Candidate({"model": name}, classifier)
        for name, classifier in build_classifiers(candidates, seed).items()
    ]
    # Caching allows column pruning on each pass, whereas a checkpoint is always read as whole rows.
    with cached(
        train_df.drop(
            "_row", *[name for name in exclude if name not in (label, "fold")]
        )
    ) as cached_df:
        cv_results = cross_validate(
            cached_df, folds, task, cv_candidates, keep_models=True
        )
        best = best_candidate(cv_results)
        model = train_classifier(cached_df, task, best.classifier)

    prediction_cols = [f"{name}_prediction" for name in candidates]
    fold_dfs = [
        _predict_fold(train_df, fold, dict(zip(prediction_cols, cv_results)))
        for fold in range(folds)
    ]
    predictions_df = model.transform(
        checkpoint(union_all([*fold_dfs, split_df.filter("split = 'test'")]))
    )
    scored_df = checkpoint(
        predictions_df.select(
            *map(column, input_df.columns), "fold", *prediction_cols, "prediction"
        )
    )
    test_df = scored_df.filter("fold IS NULL")
    report = {
        "cv_accuracy": {
            name: result.score for name, result in zip(candidates, cv_results)
        },
        "best_model": best.settings["model"],
        "test_accuracy": accuracy(test_df, label, ["prediction"]).first().accuracy,
        "confusion_matrix": collect_records(
            confusion_matrix(test_df, label, "prediction")
        ),
    }
    scored_df = scored_df.withColumn("best_model", lit(report["best_model"]))
    return JobResult(
        scored_df.withColumn(
            "test_accuracy", lit(report["test_accuracy"]).cast("double")
        ),
        report,
        model,
    )


def _predict_fold(
    train_df: DataFrame, fold: int, cv_results: dict[str, Candidate]
) -> DataFrame:
    """Return a fold's rows with one prediction column per candidate. Shared preprocessing stages are applied once."""
    model_stages = {
        name: result.fold_models[fold].stages for name, result in cv_results.items()
    }
    *preprocessing, _, _ = next(iter(model_stages.values()))
    fold_df = (
        PipelineModel(preprocessing)
        .transform(train_df.filter(col("fold") == fold))
        .withColumn("_kept", col(VECTOR))
    )
    for name, stages in model_stages.items():
        fold_df = PipelineModel(stages[len(preprocessing) :]).transform(fold_df)
        fold_df = fold_df.withColumns({name: col("prediction"), VECTOR: col("_kept")})
    return fold_df.select(*map(column, train_df.columns), *model_stages)
