"""Categorical encoding for string columns of any cardinality.

MLlib's ``StringIndexer`` holds all of a column's distinct values in one process. A :class:`Vocabulary` is backed by a
DataFrame, so it also handles columns whose cardinality grows with the data, such as ticket numbers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tablewright.functions.columns import column, text_columns
from tablewright.operators.frequencies import frequency_table
from tablewright.operators.joins import join_lookup, table_bytes
from tablewright.operators.ranks import add_row_numbers


class VocabularyStats(NamedTuple):
    """Vocabulary statistics for one column: cardinality, size in bytes and the value with code 0."""

    values: int = 0
    size_in_bytes: int = 0
    first_value: str | None = None


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table whose ``entries`` map each ``column_name`` and non-null ``value`` to a dense, 0-based ``code``."""

    entries: DataFrame
    extents: dict[str, VocabularyStats]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        order: Literal["frequency", "value"],
    ) -> "Vocabulary":
        """Assign codes by descending frequency with ties in code-point order, or by code-point order alone."""
        counts_df = frequency_table(train_df, columns, value_type="string").filter(
            col("value").isNotNull()
        )
        sort_cols = {"frequency": [col("n").desc()], "value": []}[order]
        ranked_df = add_row_numbers(
            counts_df, ["column_name", *sort_cols, "value"], "position"
        ).drop("n")
        stats_df = ranked_df.groupBy("column_name").agg(
            F.min("position"),
            count("*"),
            table_bytes(ranked_df),
            min_by("value", "position"),
        )
        column_stats = dict.fromkeys(columns, VocabularyStats())
        offset = lit(0)
        for name, first_position, *stats in stats_df.collect():
            column_stats[name] = VocabularyStats(*stats)
            offset = when(col("column_name") == name, first_position).otherwise(offset)
        return cls(
            ranked_df.select(
                "column_name", "value", (col("position") - offset).alias("code")
            ),
            column_stats,
        )

    def encode(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add ``<column><suffix>`` with each value's code, or null for null and unseen values."""
        encoded_df = df.drop(*[name + suffix for name in self.extents])
        for name, stats in self.extents.items():
            codes_df = self.entries.filter(col("column_name") == name)
            codes_df = codes_df.select(
                col("value").alias("_value"), col("code").alias(name + suffix)
            )
            join_key = column(name).cast("string").alias("_value")
            encoded_df = join_lookup(
                encoded_df.select("*", join_key),
                codes_df,
                ["_value"],
                stats.size_in_bytes,
                df.select(join_key),
            )
            encoded_df = encoded_df.drop("_value")
        return encoded_df


def label_encode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``<column>_encoded``, each value's index in the sorted distinct values. Defaults to all string columns."""
    columns = text_columns(df) if columns is None else columns
    return (
        Vocabulary.fit(df, columns, "value").encode(df, "_encoded") if columns else df
    )


def index_by_frequency(
    df: DataFrame, vocabulary: Vocabulary, unknown: Literal["extra", "mode"] = "extra"
) -> DataFrame:
    """Add ``<column>_index``. Null and unseen values get the next unused index ('extra') or the mode's ('mode')."""
    fallbacks = {
        name: {"extra": stats.values, "mode": 0}[unknown]
        for name, stats in vocabulary.extents.items()
    }
    return vocabulary.encode(df, "_index").withColumns(
        {
            f"{name}_index": coalesce(column(f"{name}_index"), lit(index))
            for name, index in fallbacks.items()
        }
    )


def impute_unseen(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace null and out-of-vocabulary values with the mode. Expects a frequency-ordered vocabulary."""
    imputed_cols = {
        name: when(column(f"{name}_known").isNotNull(), column(name)).otherwise(
            stats.first_value
        )
        for name, stats in vocabulary.extents.items()
    }
    return (
        vocabulary.encode(df, "_known")
        .withColumns(imputed_cols)
        .drop(*[f"{name}_known" for name in imputed_cols])
    )
