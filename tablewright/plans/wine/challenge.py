"""Champion/challenger workflow that compares two extended feature sets with the production model."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.execution import run_concurrently, spread
from tablewright.functions.columns import text_columns
from tablewright.ml.classifiers import Task, multinomial, train_classifier
from tablewright.ml.feature_sets import build_interaction_sets
from tablewright.ml.robustness import NOISE_SD, TRIALS, noise_robustness
from tablewright.operators.encoding import label_encode
from tablewright.operators.metrics import accuracy, promote_challenger
from tablewright.operators.outliers import filter_zscore
from tablewright.operators.profile import describe
from tablewright.operators.projection import drop_missing_rows
from tablewright.operators.sampling import count_rows_by_class, split_exact
from tablewright.plans.outcome import JobResult, collect_records
from tablewright.plans.restartable import Run
from tablewright.plans.wine.samples import (
    KEY,
    LABEL,
    SEED,
    TEST_SHARE,
    measures_of,
    read_samples,
    split_and_scale,
)
from tablewright.sources.files import sink_parquet
from tablewright.sources.keyed import scan_csv_keyed
from tablewright.sources.tables import Source, inline_table, read_input
from tablewright.storage import make_unique_path, require_disjoint_paths, scratch_folder

CHAMPION = "base"
SCORES_SCHEMA = "candidate STRING, n BIGINT, correct BIGINT, accuracy DOUBLE"
RESULT_SCHEMA = (
    "feature_set STRING, clean_rows BIGINT, test_rows BIGINT, validation_accuracy DOUBLE, chosen BOOLEAN, "
    "test_accuracy DOUBLE, noisy_accuracy DOUBLE"
)


@dataclass(frozen=True)
class ChallengeSettings:
    """Settings for key and label columns, holdout fractions, outlier filtering, promotion and the stress test."""

    key: str = KEY
    label: str = LABEL
    test_share: float = TEST_SHARE
    validation_share: float = TEST_SHARE
    max_z: float = 3
    z_tolerance: float = 0.01
    allowed_shortfall: float = 0.01
    noise_sd: float = NOISE_SD
    trials: int = TRIALS
    seed: int = SEED


def challenge_workflow(
    spark: SparkSession,
    source: Source,
    work_folder: str,
    run_id: str | None = None,
    settings: ChallengeSettings = ChallengeSettings(),
) -> JobResult:
    """Load, clean and scale samples, compare two feature sets with the baseline, and stress-test any new champion.

    Writes the raw, clean, train, test and scaling tables to ``work_folder``. An interrupted run resumes when
    restarted with the same settings or ``run_id``. Otherwise, a new run starts and overwrites the tables.
    """
    require_disjoint_paths(spark, source, work_folder)
    run = Run.begin(spark, work_folder, run_id, (source, settings))
    key = settings.key
    label = settings.label
    seed = settings.seed
    raw_df = run.table(
        "raw", lambda: read_input(spark, source, partial(scan_csv_keyed, key=key))
    )
    clean_df = run.table("clean", lambda: _clean(raw_df, settings))
    stages = {
        "summary": lambda: collect_records(describe(clean_df.drop(key))),
        "split": lambda: split_and_scale(
            spark, clean_df, work_folder, settings.test_share, seed, key, label
        ).report,
    }
    summary, row_counts = run_concurrently(
        spark, [partial(run.stage, *stage) for stage in stages.items()]
    )

    train_df, test_df = (
        spark.read.parquet(f"{work_folder}/{split}") for split in ("train", "test")
    )
    class_counts = count_rows_by_class(train_df, label)
    tasks = build_interaction_sets(
        Task(measures_of(clean_df, key, label), label, list(class_counts))
    )
    split_df = split_exact(
        train_df,
        settings.validation_share,
        key,
        seed,
        "validation",
        rows=sum(class_counts.values()),
    )
    scores = run_concurrently(
        spark,
        [
            partial(
                run.stage,
                f"train_{name}",
                partial(_evaluate_feature_set, split_df, name, tasks[name]),
            )
            for name in tasks
        ],
    )
    challengers = [name for name in tasks if name != CHAMPION]
    decision_df = promote_challenger(
        inline_table(spark, scores, SCORES_SCHEMA),
        CHAMPION,
        challengers,
        settings.allowed_shortfall,
    )
    winner = decision_df.first().winner
    stress_test = partial(
        _run_stress_test,
        train_df,
        test_df,
        tasks[winner],
        measures_of(raw_df, key, label),
        settings,
    )
    test_metrics = {} if winner == CHAMPION else run.stage("stress_test", stress_test)
    run.finish()

    rows = [
        (name, row_counts["rows"], row_counts["test_rows"], score, name == winner)
        + tuple(
            test_metrics.get(metric) if name == winner else None
            for metric in ("clean", "noisy")
        )
        for name, _, _, score in scores
    ]
    return JobResult(
        inline_table(spark, rows, RESULT_SCHEMA),
        {"summary": summary, "winner": winner, "test_accuracy": test_metrics},
    )


def wine_challenge_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`challenge_workflow` and return one row per feature set."""
    return challenge_workflow(
        spark, read_samples(spark, data_dir), make_unique_path(spark, "wine-challenge")
    ).table


def _clean(raw_df: DataFrame, settings: ChallengeSettings) -> DataFrame:
    feature_cols = measures_of(raw_df, settings.key, settings.label)
    inliers_df = filter_zscore(
        drop_missing_rows(raw_df), feature_cols, settings.max_z, settings.z_tolerance
    )
    return label_encode(
        inliers_df, text_columns(raw_df, exclude=[settings.key, settings.label])
    )


def _evaluate_feature_set(contest: DataFrame, name: str, task: Task) -> tuple:
    """Train on one feature set and return its validation score as a ``SCORES_SCHEMA`` row.

    Any derived features are staged in a temporary table that is deleted afterwards.
    """
    with scratch_folder(contest.sparkSession, f"features-{name}") as staging_dir:
        if task.preparation:
            contest = sink_parquet(
                PipelineModel(list(task.preparation)).transform(contest), staging_dir
            )
        model = train_classifier(
            contest.filter("split = 'train'"),
            replace(task, preparation=()),
            multinomial(),
        )
        score = accuracy(
            model.transform(contest.filter("split = 'validation'")),
            task.label,
            ["prediction"],
        ).first()
    return name, score.n, score.correct, score.accuracy


def _run_stress_test(
    train: DataFrame,
    test: DataFrame,
    task: Task,
    measures: list[str],
    settings: ChallengeSettings,
) -> dict:
    """Refit on the full training set, then compute test accuracy with and without noise added to ``measures``."""
    model = train_classifier(train, task, multinomial())
    noise_options = {
        "sd": settings.noise_sd,
        "trials": settings.trials,
        "seed": settings.seed,
    }
    result = noise_robustness(
        model, spread(test), measures, task.label, settings.key, **noise_options
    )
    return {
        "clean": result.clean_accuracy,
        "noisy": result.mean_accuracy,
        "noisy_interval": result.interval(),
    }
