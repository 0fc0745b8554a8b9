"""Column definitions, loaders and row filters for the heart exam table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import column
from tablewright.operators.ordering import drop_last_rows
from tablewright.operators.projection import select_columns
from tablewright.operators.repair import Valid
from tablewright.sources.files import make_staged_reader
from tablewright.sources.keyed import scan_csv_keyed
from tablewright.sources.tables import Source, read_input, read_table

KEY, FILE, LABEL = "row_id", "file_id", "target"
TRAILER_ROWS = 2
SEED = 42
TEST_FRACTION = 0.1

# Binary flags, valid codes for categorical columns, and numeric measures.
FLAG_COLUMNS = (
    "sex",
    "painloc",
    "painexer",
    "relrest",
    "smoke",
    "fbs",
    "dm",
    "famhist",
    "htn",
    "dig",
    "prop",
    "nitr",
    "pro",
    "diuretic",
    "exang",
    "xhypo",
    "target",
)
CATEGORY_CODES = {
    "cp": (1, 2, 3, 4),
    "restecg": (0, 1, 2),
    "proto": tuple(range(1, 13)),
    "slope": (1, 2, 3),
    "ca": (0, 1, 2, 3),
    "thal": (3, 6, 7),
    "thalsev": (0, 1, 2, 3),
}
MEASURE_COLUMNS = (
    "age",
    "ekgmo",
    "ekgday",
    "ekgyr",
    "cmo",
    "cday",
    "cyr",
    "trestbps",
    "trestbpd",
    "tpeakbps",
    "tpeakbpd",
    "chol",
    "cigs",
    "years",
    "thaldur",
    "thaltime",
    "met",
    "thalach",
    "thalrest",
    "oldpeak",
    "rldv5",
    "rldv5e",
)
DOMAINS = dict.fromkeys(FLAG_COLUMNS, (0, 1)) | CATEGORY_CODES

# Input features for the heart disease models.
MODEL_FEATURES = (
    "age",
    "sex",
    "painloc",
    "painexer",
    "cp",
    "trestbps",
    "smoke",
    "fbs",
    "prop",
    "nitr",
    "pro",
    "diuretic",
    "thaldur",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
)

# Plausible (min, max) values for resting blood pressure and exercise-induced ST depression.
PLAUSIBLE_RANGES = {"trestbps": (100, None), "oldpeak": (0, 4)}
# Blood sugar and medication flags (values above 1 are data entry errors), and exercise test measures.
CAPPED_FLAGS = ("fbs", "prop", "nitr", "pro", "diuretic")
EXERCISE_MEASURES = ("thaldur", "thalach")
# Derived feature name -> (source column, exponent).
POWER_FEATURES = {"age_squared": ("age", 2), "trestbps_sqrt": ("trestbps", 0.5)}


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role. The defaults match the exam table; override them to run the jobs on other tables.

    The last ``trailer_rows`` rows of each ``file`` are not data records. ``flag`` is a mostly missing binary feature
    that can be imputed from population rates by ``age`` and ``sex``.
    """

    key: str = KEY
    file: str = FILE
    trailer_rows: int = TRAILER_ROWS
    label: str = LABEL
    features: Sequence[str] = MODEL_FEATURES
    flag: str = "smoke"
    age: str = "age"
    sex: str = "sex"


@dataclass(frozen=True)
class ModelRoles(ColumnRoles):
    """Column roles for imputing model inputs.

    ``measures`` are mean-imputed when missing or outside their ``ranges``. Other features are mode-imputed when not
    in their ``codes``, which default to 0 and 1.
    """

    measures: Sequence[str] = MEASURE_COLUMNS
    ranges: Mapping[str, Sequence] = MappingProxyType(
        {"oldpeak": PLAUSIBLE_RANGES["oldpeak"]}
    )
    codes: Mapping[str, Sequence[int]] = MappingProxyType(CATEGORY_CODES)


@dataclass(frozen=True)
class PreparationRoles(ColumnRoles):
    """Column roles for cleaning and feature preparation.

    ``clamped`` columns are clamped to their bounds and imputed with the mean or median, depending on skewness.
    ``mode_filled`` and ``mean_filled`` columns only have missing values imputed. ``capped`` columns are mode-imputed
    when missing or above 1.
    """

    clamped: Mapping[str, Sequence] = MappingProxyType(PLAUSIBLE_RANGES)
    mode_filled: Sequence[str] = ("painloc", "painexer", "slope")
    capped: Sequence[str] = (*CAPPED_FLAGS, "exang")
    mean_filled: Sequence[str] = EXERCISE_MEASURES
    powers: Mapping[str, Sequence] = MappingProxyType(POWER_FEATURES)


def build_valid_ranges(bounds: Mapping[str, Sequence]) -> dict[str, Valid]:
    return {name: Valid(lo=lo, hi=hi) for name, (lo, hi) in bounds.items()}


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_exams")


def load_exams(
    spark: SparkSession, source: Source, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Load exams from a table or CSV exports. For exports without IDs, derive them from the file and row order."""
    return read_input(
        spark,
        source,
        make_staged_reader(partial(scan_csv_keyed, key=roles.key, file_key=roles.file)),
    )


def select_model_rows(
    exams: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Select the key, feature and label columns, dropping the trailer rows of each export file."""
    if not roles.trailer_rows:
        return select_columns(exams, [roles.key, *roles.features, roles.label])
    selected_df = select_columns(
        exams, [roles.key, roles.file, *roles.features, roles.label]
    )
    return drop_last_rows(
        selected_df, roles.trailer_rows, roles.key, by=[roles.file]
    ).drop(roles.file)


def filter_diagnosed(exams: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Keep exams with a valid diagnosis label (0 or 1)."""
    return exams.filter(column(label_col).isin(0, 1))
