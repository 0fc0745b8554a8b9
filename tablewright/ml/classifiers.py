"""Classifier factories and helpers for training on plain DataFrame columns.

A :class:`Task` defines the features and label, and a factory such as :func:`logistic` builds the estimator. Training
returns a single ``PipelineModel`` that preprocesses raw rows and adds these non-vector columns:

* ``prediction``, one of the task's classes;
* ``probabilities``, in class order, and for binary tasks the ``probability`` of the second class;
* or ``margin`` instead of probabilities, for a support vector classifier.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from tablewright.execution import cached
from tablewright.functions.columns import column, numeric_columns, text_columns
from tablewright.ml.stages import (
    FeatureAssembler,
    FourierFeatures,
    FrequencyIndexer,
    IndicatorEncoder,
    MeanImputer,
    PairwiseProducts,
    Squares,
    Stage,
    param,
)
from tablewright.operators.features import product_names, square_names
from tablewright.operators.sampling import sample_n
from tablewright.storage import checkpoint

VECTOR = "_vector"
CLASS = "_class"
RAW = "_raw"
CHOICE = "_choice"
SHARES = "_shares"
STANDARDISED = "_standardised"
MAPPED = "_mapped"
ROW_KEY = "_row_key"
MARGIN_COLUMNS = {
    "featuresCol": VECTOR,
    "labelCol": CLASS,
    "rawPredictionCol": RAW,
    "predictionCol": CHOICE,
}
PROBABILITY_COLUMNS = {**MARGIN_COLUMNS, "probabilityCol": SHARES}

# Each partition emits statistics for every active node of a forest, so it needs this many rows to justify the overhead.
FOREST_ROWS_PER_PARTITION = 12_000
# Even then the statistics are larger than the data, so at this count partitions grow to full size before more are added.
SMALL_FOREST_PARTITIONS = 24
FULL_FOREST_PARTITION_ROWS = 250_000
# Size of the Fourier features that one kernel SVM task caches and reads in every iteration.
KERNEL_PARTITION_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Task:
    """A classification task: predict ``label``, one of ``classes``, from ``features`` after the ``preparation`` stages.

    The stages are refitted on the training rows for every fit, which prevents leakage from held-out rows. A unique
    ``key`` is required only by classifiers that sample the rows.
    """

    features: Sequence[str]
    label: str
    classes: Sequence = (0, 1)
    preparation: Sequence[Estimator | Transformer] = ()
    key: str | None = None

    def __post_init__(self):
        if self.label in self.features:
            raise ValueError(f"The label {self.label} cannot be a feature")

    @classmethod
    def from_schema(
        cls, df: DataFrame, label: str, exclude: Collection[str] = ()
    ) -> "Task":
        """Infer features by type: mean-impute numeric columns, add their products and squares, and index text."""
        num_cols = numeric_columns(df, [label, *exclude])
        text_cols = text_columns(df, [label, *exclude])
        features = [
            *product_names(num_cols),
            *num_cols,
            *square_names(num_cols),
            *[f"{name}_index" for name in text_cols],
        ]
        stages = [
            MeanImputer(num_cols),
            PairwiseProducts(inputCols=num_cols),
            Squares(inputCols=num_cols),
        ]
        return cls(
            features,
            label,
            preparation=[*stages, FrequencyIndexer(text_cols)] if text_cols else stages,
        )

    @classmethod
    def categorical(
        cls, df: DataFrame, label: str, classes: Sequence, exclude: Collection[str] = ()
    ) -> "Task":
        """Infer features by type: mean-impute numeric columns and one-hot encode text columns."""
        num_cols = numeric_columns(df, [label, *exclude])
        text_cols = text_columns(df, [label, *exclude])
        stages = [
            stage(cols)
            for stage, cols in [(MeanImputer, num_cols), (IndicatorEncoder, text_cols)]
            if cols
        ]
        return cls(
            [*num_cols, *[f"{name}_indicators" for name in text_cols]],
            label,
            classes,
            stages,
        )


@dataclass(frozen=True)
class TrainingSet:
    """A task's fitted preprocessing pipeline and preprocessed training rows, reusable across classifiers."""

    task: Task
    preparation: PipelineModel
    vectors: DataFrame
    _draws: dict[tuple[int, int], DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _drawing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def fit(self, classifier: Estimator) -> PipelineModel:
        if isinstance(classifier, Sampled):
            model = classifier.grower.fit(self._drawn_for(classifier))
        else:
            model = classifier.fit(self.vectors)
        return PipelineModel(
            [
                *self.preparation.stages,
                model,
                PredictionFormatter(classes=list(self.task.classes)),
            ]
        )

    def _drawn_for(self, classifier: "Sampled") -> DataFrame:
        """Return the classifier's sample, cached by row limit and seed so it is shuffled and checkpointed only once."""
        cache_key = classifier.max_rows, classifier.seed
        with self._drawing:
            if cache_key not in self._draws:
                self._draws[cache_key] = classifier.draw(self.vectors)
            return self._draws[cache_key]


@contextmanager
def training_set(
    train: DataFrame, task: Task, divide: Callable[[DataFrame], DataFrame] | None = None
) -> Iterator[TrainingSet]:
    """Preprocess the rows whose label is one of the task's classes, and cache them until the context exits.

    The input partitioning is preserved unless ``divide`` repartitions the rows before caching.
    """
    labelled_df = train.filter(column(task.label).isin(list(task.classes)))
    assembler = FeatureAssembler(
        inputCols=list(task.features), labelCol=task.label, outputCol=VECTOR
    )
    preprocessor = Pipeline(stages=[*task.preparation, assembler]).fit(labelled_df)
    class_index = array_position(lit(list(task.classes)), column(task.label)) - 1.0
    label_col = class_index.alias(
        CLASS, metadata={"ml_attr": {"type": "nominal", "num_vals": len(task.classes)}}
    )
    key_cols = [column(task.key).alias(ROW_KEY)] if task.key else []
    prepared_df = preprocessor.transform(labelled_df).select(
        VECTOR, label_col, *key_cols
    )
    with cached(divide(prepared_df) if divide else prepared_df) as vectors:
        yield TrainingSet(task, preprocessor, vectors)


def train_classifier(
    train: DataFrame, task: Task, classifier: Estimator
) -> PipelineModel:
    # No other classifier shares these rows, so repartition first to avoid also caching the larger input partitions.
    divide, estimator = (
        (classifier.divide, classifier.learner)
        if isinstance(classifier, Divided)
        else (None, classifier)
    )
    with training_set(train, task, divide) as prepared:
        return prepared.fit(estimator)


def get_classifier(model: PipelineModel) -> Transformer:
    """Return the fitted MLlib classifier from a trained pipeline, e.g. to inspect its coefficients or trees."""
    return model.stages[-2]


def logistic(
    c: float | None = None, max_iter: int = 100, tolerance: float = 1e-6
) -> Estimator:
    """Build a binary logistic regression, unregularised unless ``c`` is set (see :class:`Penalised`)."""
    return Penalised(
        LogisticRegression(
            family="binomial", maxIter=max_iter, tol=tolerance, **PROBABILITY_COLUMNS
        ),
        c,
    )


def multinomial(
    c: float | None = 1.0, max_iter: int = 100, tolerance: float = 1e-6
) -> Estimator:
    """Build a softmax regression with one weight vector per class."""
    softmax = LogisticRegression(
        family="multinomial", maxIter=max_iter, tol=tolerance, **PROBABILITY_COLUMNS
    )
    return Penalised(softmax, c)


def tree(depth: int = 5, seed: int = 0, max_rows: int | None = None) -> Estimator:
    """Build a Gini decision tree that trains on all rows or a sample of ``max_rows`` (see :class:`Sampled`)."""
    estimator = DecisionTreeClassifier(maxDepth=depth, seed=seed, **PROBABILITY_COLUMNS)
    return estimator if max_rows is None else Sampled(estimator, max_rows, seed)


def forest(
    trees: int = 20, depth: int = 5, seed: int = 0, max_rows: int | None = None
) -> Estimator:
    """Build a random forest that trains on all rows or a sample of ``max_rows`` (see :class:`Sampled`)."""
    # For deep forests, cache each row's node ids to avoid sending all trees to the tasks at every level.
    estimator = _LazyRandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        cacheNodeIds=depth > 8,
        **PROBABILITY_COLUMNS,
    )
    if depth > estimator.getCheckpointInterval():
        # Tasks still include the splits of all levels since the last checkpoint, and deep levels have the most nodes.
        estimator.setCheckpointInterval(3)
    return estimator if max_rows is None else Sampled(estimator, max_rows, seed)


def linear_svm(
    c: float | None = None, max_iter: int = 100, tolerance: float = 1e-6
) -> Estimator:
    """Build a linear classifier that minimises hinge loss."""
    return Penalised(LinearSVC(maxIter=max_iter, tol=tolerance, **MARGIN_COLUMNS), c)


def kernel_svm(
    c: float = 1.0,
    gamma: float | None = None,
    waves: int = 128,
    max_iter: int = 100,
    tolerance: float = 1e-6,
    seed: int = 0,
) -> Estimator:
    """Build an approximate Gaussian (RBF) kernel SVM on standardised inputs.

    An exact kernel SVM compares all pairs of rows. This fits a linear SVM on random Fourier features instead, so cost
    scales linearly with the row count and no sampling is needed.
    """
    pipeline = Pipeline(
        stages=[
            StandardScaler(withMean=True, inputCol=VECTOR, outputCol=STANDARDISED),
            FourierFeatures(
                inputCol=STANDARDISED,
                outputCol=MAPPED,
                waves=waves,
                gamma=gamma,
                seed=seed,
            ),
            Penalised(
                LinearSVC(
                    maxIter=max_iter,
                    tol=tolerance,
                    **{**MARGIN_COLUMNS, "featuresCol": MAPPED},
                ),
                c,
            ),
        ]
    )
    # Each row expands to two doubles per frequency, far above the on-disk size that determined the input partitioning.
    return Divided(pipeline, max(1, KERNEL_PARTITION_BYTES // (16 * waves)))


def build_classifiers(names: Sequence[str], seed: int = 0) -> dict[str, Estimator]:
    """Build the named classifiers with default settings, keyed by factory name."""
    seeded_factories = {
        factory.__name__: partial(factory, seed=seed)
        for factory in (tree, forest, kernel_svm)
    }
    factories = {
        factory.__name__: factory for factory in (logistic, multinomial, linear_svm)
    } | seeded_factories
    if unknown := set(names) - factories.keys():
        raise ValueError(
            f"There is no classifier {min(unknown)}; choose from {', '.join(factories)}"
        )
    return {name: factories[name]() for name in names}


def forest_partitions(rows: int) -> int:
    """Return the partition count for training trees. Shuffle size scales with this count, not with the row count."""
    capped_partitions = min(
        math.ceil(rows / FOREST_ROWS_PER_PARTITION), SMALL_FOREST_PARTITIONS
    )
    return max(1, capped_partitions, math.ceil(rows / FULL_FOREST_PARTITION_ROWS))


class Sampled(Estimator):
    """Fits trees on at most ``max_rows`` labelled rows, sampled by the hash of the task's key.

    A deep tree grows with its training set and must fit in memory, so sampling bounds its size. The sample is also
    partitioned and sorted by key, which makes the model independent of the input partitioning and the core count.
    """

    def __init__(self, estimator: Estimator, max_rows: int, seed: int):
        super().__init__()
        self.grower = estimator
        self.max_rows = max_rows
        self.seed = seed

    def draw(self, dataset: DataFrame) -> DataFrame:
        if ROW_KEY not in dataset.columns:
            raise ValueError("Drawing the training rows needs a task with a key")
        n_rows = dataset.count()
        n_partitions = forest_partitions(min(n_rows, self.max_rows))
        sampled_df = sample_n(dataset, self.max_rows, ROW_KEY, self.seed, n_rows)
        return checkpoint(
            sampled_df.repartition(n_partitions, ROW_KEY).sortWithinPartitions(ROW_KEY)
        )

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self.grower.fit(self.draw(dataset))


class Divided(Estimator):
    """Fits on all rows, first repartitioning them evenly if any partition exceeds ``partition_rows``."""

    def __init__(self, estimator: Estimator, partition_rows: int):
        super().__init__()
        self.learner = estimator
        self.partition_rows = partition_rows

    def divide(self, dataset: DataFrame) -> DataFrame:
        partition_sizes = dataset.groupBy(spark_partition_id()).count()
        n_rows, max_size, n_partitions = partition_sizes.agg(
            F.sum("count"), F.max("count"), count("*")
        ).first()
        if not n_rows or max_size <= self.partition_rows:
            return dataset
        repartitioned_df = dataset.repartition(
            max(n_partitions, math.ceil(n_rows / self.partition_rows))
        )
        # Row order after a shuffle is nondeterministic. Sort so that floating-point sums are reproducible.
        return repartitioned_df.sortWithinPartitions(xxhash64(VECTOR, CLASS))

    def _fit(self, dataset: DataFrame) -> Transformer:
        repartitioned_df = self.divide(dataset)
        if repartitioned_df is dataset:
            return self.learner.fit(dataset)
        with cached(repartitioned_df):
            return self.learner.fit(repartitioned_df)


class Penalised(Estimator):
    """Fits a linear model by minimising ``c`` times the summed loss plus half the squared L2 norm of the weights.

    MLlib averages the loss and by default penalises standardised weights; this converts between the two forms.
    """

    def __init__(self, linear: Estimator, c: float | None):
        super().__init__()
        self.linear, self.c = linear, c

    def _fit(self, dataset: DataFrame) -> Transformer:
        if self.c is None:
            return self.linear.fit(dataset)
        n_rows = dataset.count()
        if n_rows == 0:
            raise ValueError("There are no training rows")
        return self.linear.fit(
            dataset,
            {
                self.linear.regParam: 1 / (self.c * n_rows),
                self.linear.standardization: False,
            },
        )


class PredictionFormatter(Stage):
    """Replaces MLlib's vector columns with plain columns and maps class indices back to labels."""

    classes = param("classes", "the class that each class number stands for")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.getOrDefault("classes")
        class_index, output_cols = col(CHOICE), {}
        if SHARES not in dataset.columns:
            output_cols["margin"] = vector_to_array(col(RAW))[1]
        else:
            output_cols["probabilities"] = vector_to_array(col(SHARES))
            if len(classes) == 2:
                output_cols["probability"] = output_cols["probabilities"][1]
                class_index = output_cols["probability"] > 0.5
        output_cols["prediction"] = lit(classes)[class_index.cast("int")]
        return dataset.withColumns(output_cols).drop(
            VECTOR, STANDARDISED, MAPPED, RAW, SHARES, CHOICE
        )


class _ForestModel(RandomForestClassificationModel):
    """Creates Python tree wrappers lazily. PySpark creates them after every fit, at 65 JVM calls per tree."""

    @property
    def trees(self):
        return super().trees


class _LazyRandomForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)
