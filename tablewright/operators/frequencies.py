"""Frequency tables and the exact column statistics derived from them.

Values in all columns are counted in a single scan. Partial aggregation before the shuffle reduces even a heavily
skewed value to one row per task. Quantiles are then computed from cumulative counts, so unlike Spark's
``percentile``, this never holds all of a group's distinct values in memory at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tablewright.functions.columns import (
    column,
    literal_sql,
    isin_sql,
    nan_to_null_sql,
    row_weight,
)
from tablewright.operators.ranks import (
    SLICE_COLUMN,
    add_range_partition_ids,
    add_running_totals,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATISTICS = ("n", "mean", "sd", "min_value", *QUARTILES, "max_value")


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` (null if missing), retaining the ``keep`` columns."""
    return _explode_cells(df, columns, keep, value_type).select(
        *map(column, keep), _column_name_expr(columns), "value"
    )


def frequency_table(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    value_type: str = "double",
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` per group, ``column_name`` and ``value``. Missing values are counted as null."""
    melted_df = _explode_cells(
        df, columns, by, value_type, row_weight(weight).alias("n")
    )
    if not by:
        # Add a zero-weight row per column so that every column is reported even when the input is empty.
        melted_df = melted_df.union(
            df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
                "int(id)", "NULL", "0"
            )
        )
    # Spark's fast hash map does not support null keys. Grouping missing doubles as NaN halves the runtime.
    key_sql, value_sql = (
        ("ifnull(value, double('NaN'))", "nanvl(_key, NULL)")
        if value_type == "double"
        else ("value", "_key")
    )
    counts_df = melted_df.groupBy(
        *map(column, by), "_position", expr(f"{key_sql} AS _key")
    ).agg(F.sum("n").alias("n"))
    return counts_df.select(
        *map(column, by), _column_name_expr(columns), expr(f"{value_sql} AS value"), "n"
    )


def mean_value() -> Column:
    """Return an aggregate expression for the mean of a frequency table, with no rounding error for constant columns."""
    return expr(
        "if(min(value) = max(value), min(value), sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL))"
    )


def modal_value() -> Column:
    """Return an aggregate expression for the non-null mode of a frequency table. Ties go to the smallest value."""
    return expr("min(struct(-n, value)) FILTER (WHERE value IS NOT NULL)")["value"]


def quantile(probability: float) -> Column:
    """Return a quantile aggregate over :meth:`Distribution.ranked`, interpolated at 0-based index ``(n - 1) * p``."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability lies between 0 and 1, unlike {probability}")
    position = f"(present_total - 1) * double({probability})"
    lower, upper = (
        f"min(if(present_before + present > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


@dataclass(frozen=True)
class Distribution:
    """Checkpointed frequency table of numeric columns, so that multiple statistics share one scan of the input."""

    sliced: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Distribution":
        return cls.from_frequencies(frequency_table(df, columns, by), by)

    @classmethod
    def from_frequencies(
        cls, frequencies_df: DataFrame, by: Sequence[str] = ()
    ) -> "Distribution":
        keys = (*by, "column_name")
        return cls(add_range_partition_ids(frequencies_df, [*keys, "value"]), keys)

    @property
    def frequencies(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def only(self, columns: Sequence[str]) -> "Distribution":
        return Distribution(
            self.sliced.filter(isin_sql("column_name", columns)), self.keys
        )

    def ranked(self) -> DataFrame:
        """Add non-null counts: ``present`` per value, ``present_before`` for smaller values and ``present_total``."""
        weighted_df = self.sliced.selectExpr(
            "*", "if(value IS NULL, 0, n) AS present", "value * n AS mass"
        )
        return add_running_totals(weighted_df, self.keys, "value", ["present", "mass"])

    def aggregate(self, *statistics: Column) -> DataFrame:
        return self.ranked().groupBy(*map(column, self.keys)).agg(*statistics)

    def summary(self) -> DataFrame:
        """Return one row of exact statistics per group and column. Unselected statistics are pruned from the plan.

        ``sd`` is the sample standard deviation and ``skewness`` is bias-corrected. A statistic is null if there are
        too few values to compute it.
        """
        n = "double(sum(present))"
        sum_squares, sum_cubes = (
            f"sum(n * pow(value - try_divide(mass_total, present_total), {power}))"
            for power in (2, 3)
        )
        skewness = f"sqrt({n} * ({n} - 1)) / ({n} - 2) * ({sum_cubes} / {n}) / pow({sum_squares} / {n}, 1.5)"
        statistics = {
            "n": F.sum("present"),
            "mean": mean_value(),
            "sd": expr(
                f"CASE WHEN count(value) > 1 THEN sqrt({sum_squares} / ({n} - 1)) WHEN {n} > 1 THEN 0D END"
            ),
            "min_value": F.min("value"),
            **{name: quantile(probability) for name, probability in QUARTILES.items()},
            "max_value": F.max("value"),
            "missing_share": expr("try_divide(sum(n - present), sum(n))"),
            "distinct_values": count("value"),
            "positive_mean": expr(
                "sum(mass) FILTER (WHERE value > 0) / sum(n) FILTER (WHERE value > 0)"
            ),
            "skewness": expr(
                f"if(count(value) > 1 AND {n} > 2 AND {sum_squares} > 0, {skewness}, NULL)"
            ),
        }
        return self.aggregate(
            *[statistic.alias(name) for name, statistic in statistics.items()]
        )

    def describe(self) -> DataFrame:
        return self.summary().select(*map(column, self.keys), *SUMMARY_STATISTICS)


def _explode_cells(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    value_type: str,
    *extra_cols: Column,
) -> DataFrame:
    values_sql = ", ".join(
        f"CAST({nan_to_null_sql(df, name)} AS {value_type})" for name in columns
    )
    explode_expr = expr(
        f"posexplode(CAST(array({values_sql}) AS array<{value_type}>)) AS (_position, value)"
    )
    return df.select(*map(column, keep), explode_expr, *extra_cols)


def _column_name_expr(columns: Sequence[str]) -> Column:
    return expr(f"string({literal_sql(list(columns))}[_position]) AS column_name")
