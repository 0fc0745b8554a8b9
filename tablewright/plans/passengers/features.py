"""Load passenger lists and build features based on column types."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.execution import run_concurrently, spread
from tablewright.functions.columns import numeric_columns, text_columns
from tablewright.ml.classifiers import Task
from tablewright.ml.stages import assemble_features
from tablewright.operators.encoding import (
    Vocabulary,
    impute_unseen,
    index_by_frequency,
    label_encode,
)
from tablewright.operators.profile import column_modes
from tablewright.operators.projection import drop_missing_rows
from tablewright.operators.repair import (
    UNCONSTRAINED,
    apply_imputation,
    fit_mean_imputation,
)
from tablewright.plans.outcome import JobResult
from tablewright.sources.files import scan_csv, sink_csv
from tablewright.sources.tables import read_table
from tablewright.storage import make_unique_path

KEY, LABEL = "passenger_id", "survived"
NON_FEATURE_COLUMNS = (KEY, "full_name", LABEL)
MIN_EXPORT_FILES = 4

# Passenger names can contain line breaks.
scan_passenger_csv = partial(scan_csv, multiline=True)


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def build_survival_task(passengers: DataFrame) -> Task:
    return Task.from_schema(passengers, LABEL, exclude=NON_FEATURE_COLUMNS)


def load_lists(spark: SparkSession, path: str) -> JobResult:
    """Read CSV files with a header and report the schema inferred from all rows."""
    passengers = scan_passenger_csv(spark, path)
    return JobResult(passengers, {"inferred_schema": dict(passengers.dtypes)})


def passengers_csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export passengers to several CSV files, reload them with :func:`load_lists` and cast to the original schema."""
    passengers = read_passengers(spark, data_dir)
    export_dir = make_unique_path(spark, "passenger-lists")
    sink_csv(spread(passengers, MIN_EXPORT_FILES), export_dir)
    return load_lists(spark, export_dir).table.select(
        *[col(name).cast(dtype) for name, dtype in passengers.dtypes]
    )


def passengers_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode and distinct count of each string column."""
    passengers = read_passengers(spark, data_dir)
    return column_modes(passengers, text_columns(passengers))


def passengers_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each string column using the sort order of its distinct values."""
    passengers = read_passengers(spark, data_dir)
    return label_encode(passengers).select(
        KEY, *[f"{name}_encoded" for name in text_columns(passengers)]
    )


def passengers_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categories by descending frequency in labelled rows, with one extra index for null and unseen values."""
    passengers = read_passengers(spark, data_dir)
    categorical_cols = text_columns(passengers, exclude=NON_FEATURE_COLUMNS)
    vocabulary = Vocabulary.fit(
        _filter_labelled(passengers), categorical_cols, "frequency"
    )
    return index_by_frequency(passengers, vocabulary).select(
        KEY, *[f"{name}_index" for name in categorical_cols]
    )


def passengers_fitted_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and unseen categories using means and modes fitted on labelled rows."""
    passengers = read_passengers(spark, data_dir)
    numeric_cols = numeric_columns(passengers, NON_FEATURE_COLUMNS)
    categorical_cols = text_columns(passengers, NON_FEATURE_COLUMNS)
    train_df = _filter_labelled(passengers)
    means, vocabulary = run_concurrently(
        spark,
        [
            lambda: fit_mean_imputation(
                train_df, dict.fromkeys(numeric_cols, UNCONSTRAINED)
            ),
            lambda: Vocabulary.fit(train_df, categorical_cols, "frequency"),
        ],
    )
    return impute_unseen(apply_imputation(passengers, means), vocabulary).select(
        KEY, *numeric_cols, *categorical_cols
    )


def passengers_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vectors used by the models: interaction terms, numeric values, squares and category indexes."""
    passengers = read_passengers(spark, data_dir)
    task = build_survival_task(passengers)
    prepared_df = (
        Pipeline(stages=list(task.preparation))
        .fit(_filter_labelled(passengers))
        .transform(passengers)
    )
    assembled_df = assemble_features(prepared_df, task.features, LABEL)
    return assembled_df.select(
        KEY, LABEL, vector_to_array(col("features")).alias("features")
    )


def _filter_labelled(passengers: DataFrame) -> DataFrame:
    return drop_missing_rows(passengers, [LABEL])
