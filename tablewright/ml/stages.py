"""MLlib pipeline stages for feature preprocessing that are fitted, saved and loaded together with a classifier."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, least, lit

from tablewright.functions.batches import from_matrix, to_matrix
from tablewright.functions.columns import column, quote
from tablewright.operators.encoding import (
    VocabularyStats,
    Vocabulary,
    index_by_frequency,
)
from tablewright.operators.features import (
    pairwise_max,
    pairwise_products,
    square_features,
)
from tablewright.operators.repair import (
    UNCONSTRAINED,
    ImputationRule,
    apply_imputation,
    fit_mean_imputation,
)

# Maximum one-hot vector size. Above this cardinality, the least frequent categories share the last index.
MAX_INDICATORS = 256


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages. Declare params, pass them as keywords and implement ``_transform``."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)


class ColumnStage(Stage):
    """Adds columns defined by SQL expressions."""

    expressions = param("expressions", "SQL expressions by the name of their column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: expr(sql) for name, sql in self.getOrDefault("expressions").items()}
        )


def column_stage(expressions: Mapping[str, str]) -> ColumnStage:
    return ColumnStage(expressions=dict(expressions))


class PairwiseProducts(Stage, HasInputCols):
    """Adds ``a_x_b`` for every pair of distinct input columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return pairwise_products(dataset, self.getInputCols())


class PairwiseMaxima(Stage, HasInputCols):
    """Adds ``max_a_b`` for every pair of distinct input columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return pairwise_max(dataset, self.getInputCols())


class Squares(Stage, HasInputCols):
    """Adds ``<column>_squared`` for every input column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return square_features(dataset, self.getInputCols())


class MeanImputerModel(Stage, Model):
    """Imputes missing numeric values with the fitted column means."""

    means = param("means", "the fill of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault("means")
        return apply_imputation(
            dataset,
            [
                ImputationRule(name, UNCONSTRAINED, mean, widen=True)
                for name, mean in means.items()
            ],
        )


class MeanImputer(Estimator):
    """Fits means in one pass. Unlike MLlib's ``Imputer``, it never truncates them and uses 0 for all-null columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        rules = fit_mean_imputation(dataset, dict.fromkeys(self.columns, UNCONSTRAINED))
        return MeanImputerModel(means={rule.name: rule.fill or 0.0 for rule in rules})


class FrequencyIndexerModel(Stage, Model):
    """Adds ``<column>_index``, mapping null and unseen values to 0 (the mode). The vocabulary is saved as Parquet."""

    extents = param("extents", "the extent of each column's vocabulary")
    entries: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_stats = {
            name: VocabularyStats(*stats)
            for name, stats in self.getOrDefault("extents").items()
        }
        return index_by_frequency(
            dataset, Vocabulary(self.entries, column_stats), unknown="mode"
        )

    def write(self) -> DefaultParamsWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VocabularyReader(cls)


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.entries.write.parquet(f"{path}/entries")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> FrequencyIndexerModel:
        model = super().load(path)
        model.entries = self.sparkSession.read.parquet(f"{path}/entries")
        return model


class FrequencyIndexer(Estimator):
    """Indexes string columns of any cardinality by descending frequency in the training data."""

    model_class = FrequencyIndexerModel

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> FrequencyIndexerModel:
        vocabulary = Vocabulary.fit(dataset, self.columns, "frequency")
        model = self.model_class(extents=vocabulary.extents)
        model.entries = vocabulary.entries
        return model


class IndicatorEncoderModel(FrequencyIndexerModel):
    """Adds ``<column>_index`` and its sparse one-hot encoding, ``<column>_indicators``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indices, indicators = {}, {}
        for i, (name, stats) in enumerate(self.getOrDefault("extents").items()):
            num_categories = max(1, min(VocabularyStats(*stats).values, MAX_INDICATORS))
            index_col = f"_place_{i}"
            one_hot_col = f"_one_hot_{i}"
            # With the cardinality in the column metadata, OneHotEncoder can be fitted without scanning the data.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
            indices[index_col] = least(
                column(f"{name}_index"), lit(num_categories - 1)
            ).alias(index_col, metadata=metadata)
            indicators[one_hot_col] = col(one_hot_col).alias(
                f"{name}_indicators", metadata={"width": num_categories}
            )
        indexed_df = super()._transform(dataset).select("*", *indices.values())
        encoder = OneHotEncoder(
            inputCols=list(indices), outputCols=list(indicators), dropLast=False
        ).fit(indexed_df)
        return (
            encoder.transform(indexed_df)
            .select("*", *indicators.values())
            .drop(*indices, *indicators)
        )


class IndicatorEncoder(FrequencyIndexer):
    """Fits a one-hot encoding that treats string columns as nominal categories."""

    model_class = IndicatorEncoderModel


def assemble_features(
    df: DataFrame, features: Sequence[str], label_col: str, output_col: str = "features"
) -> DataFrame:
    """Assemble ``features`` into a vector column, with numeric columns first and any one-hot vectors after them.

    Missing values fail the job at execution time, and using the label as a feature raises ``ValueError`` immediately.
    Unlike MLlib's ``VectorAssembler``, this supports column names containing dots.
    """
    if label_col in features:
        raise ValueError(f"The label {label_col} cannot be a feature")
    vector_sizes = {name: df.schema[name].metadata.get("width") for name in features}
    numeric_sql = ", ".join(
        f"double({quote(name)})" for name in features if not vector_sizes[name]
    )
    # transform() also stops codegen from inlining many derived features into a method too large for the JVM to compile.
    validated_sql = f"transform(array({numeric_sql}), x -> ifnull(nanvl(x, NULL), raise_error('A feature is missing')))"
    assembled_df = df.withColumn(output_col, expr(validated_sql)).withColumn(
        output_col, array_to_vector(column(output_col))
    )
    if indicators := [
        (name, vector_sizes[name]) for name in features if vector_sizes[name]
    ]:
        # One-hot vectors are mostly zeros. VectorAssembler keeps them sparse, so training caches and scans less data.
        input_cols = {
            f"_piece_{i}": column(name).alias(
                f"_piece_{i}", metadata={"ml_attr": {"num_attrs": size}}
            )
            for i, (name, size) in enumerate(
                [(output_col, len(features) - len(indicators)), *indicators]
            )
            if size
        }
        input_df = assembled_df.select("*", *input_cols.values())
        combined_df = VectorAssembler(
            inputCols=list(input_cols), outputCol="_joined"
        ).transform(input_df)
        assembled_df = combined_df.withColumn(output_col, col("_joined")).drop(
            "_joined", *input_cols
        )
    return assembled_df.withMetadata(
        output_col,
        {"ml_attr": {"num_attrs": sum(vector_sizes[name] or 1 for name in features)}},
    )


class FeatureAssembler(Stage, HasInputCols, HasLabelCol, HasOutputCol):
    """Wraps :func:`assemble_features` as a pipeline stage."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assemble_features(
            dataset, self.getInputCols(), self.getLabelCol(), self.getOutputCol()
        )


class FourierFeatures(Stage, HasInputCol, HasOutputCol, HasSeed):
    """Maps vectors to random Fourier features (Rahimi and Recht, 2007).

    Dot products of the output vectors approximate the RBF kernel ``exp(-gamma * squared distance)``.
    """

    waves = param(
        "waves", "the number of random directions; each gives a cosine and a sine"
    )
    gamma = param(
        "gamma", "the kernel's sharpness, or None for one over the number of inputs"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        num_components = self.getOrDefault("waves")
        gamma = self.getOrDefault("gamma")
        seed = self.getSeed()

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            inputs = to_matrix(vectors)
            input_dim = inputs.shape[1]
            # RandomState output is stable across NumPy versions, which keeps saved models reproducible.
            weights = np.random.RandomState(seed).normal(
                0, math.sqrt(2 * (gamma or 1 / input_dim)), (input_dim, num_components)
            )
            phases = np.einsum("ij,jk->ik", inputs, weights)
            return from_matrix(
                np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(num_components)
            )

        fourier_features = array_to_vector(
            project(vector_to_array(column(self.getInputCol())))
        )
        return dataset.withColumn(self.getOutputCol(), fourier_features)
