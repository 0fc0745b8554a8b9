"""Compare a classifier's accuracy across feature sets."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.execution import run_concurrently
from tablewright.ml.classifiers import Task, train_classifier
from tablewright.ml.stages import PairwiseMaxima, PairwiseProducts
from tablewright.operators.features import maximum_names, product_names
from tablewright.operators.metrics import accuracy


def build_interaction_sets(task: Task) -> dict[str, Task]:
    """Return the original task ('base') and variants that add pairwise maxima ('max') or products ('product')."""
    columns = list(task.features)

    def extend_task(new_features: Iterable[str], stage: Transformer) -> Task:
        return replace(
            task,
            features=[*columns, *new_features],
            preparation=[*task.preparation, stage],
        )

    return {
        "base": task,
        "max": extend_task(maximum_names(columns), PairwiseMaxima(inputCols=columns)),
        "product": extend_task(
            product_names(columns), PairwiseProducts(inputCols=columns)
        ),
    }


def model_accuracy(
    model: PipelineModel, rows: DataFrame, label_col: str
) -> float | None:
    """Return the model's accuracy on ``rows``, or None if the input is empty."""
    return accuracy(model.transform(rows), label_col, ["prediction"]).first().accuracy


def validate(
    rows: DataFrame, task: Task, classifier: Estimator
) -> tuple[PipelineModel, float | None]:
    """Fit on rows where ``split`` is 'train' and return the model with its accuracy on the holdout rows."""
    is_training = col("split") == "train"
    model = train_classifier(rows.filter(is_training), task, classifier)
    return model, model_accuracy(model, rows.filter(~is_training), task.label)


def compare_feature_sets(
    rows: DataFrame, tasks: Mapping[str, Task], classifier: Estimator
) -> dict[str, tuple[PipelineModel, float | None]]:
    """Run :func:`validate` concurrently for each feature set, using the same split."""
    results = run_concurrently(
        rows.sparkSession,
        [partial(validate, rows, task, classifier) for task in tasks.values()],
    )
    return dict(zip(tasks, results))
