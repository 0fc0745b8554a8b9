"""Imputation of missing values, invalid values and outliers.

Imputation has two steps. A ``fit_*`` function learns one :class:`ImputationRule` per column, fitting all columns
together on the original values. :func:`apply_imputation` is then a plain projection, so it also works on test data
and streaming DataFrames. The ``impute_*`` and ``repair_*`` functions fit and apply on the same DataFrame.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from tablewright.functions.columns import (
    as_double_sql,
    literal_sql,
    isin_sql,
    nan_to_null_sql,
    quote,
)
from tablewright.functions.scalars import clamp, round_half_even
from tablewright.operators.frequencies import (
    Distribution,
    frequency_table,
    mean_value,
    melt,
    modal_value,
    quantile,
)
from tablewright.operators.profile import SKEWNESS_THRESHOLD, fill_by_skew
from tablewright.sources.files import sink_parquet
from tablewright.sources.tables import inline_table

# Quartiles are interpolated in floating point, so values this close to an IQR fence are treated as equal to it.
FENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Valid:
    """Constraint on a column's non-missing values: optional allowed ``codes`` and inclusive ``lo``/``hi`` bounds."""

    codes: tuple | None = None
    lo: float | None = None
    hi: float | None = None

    def accepts(self, value_sql: str) -> str:
        """Build a SQL predicate that is true when ``value_sql`` is non-null and valid."""
        conditions = []
        if self.codes is not None:
            conditions.append(isin_sql(value_sql, self.codes))
        if self.lo is not None:
            conditions.append(f"{value_sql} >= {literal_sql(self.lo)}")
        if self.hi is not None:
            conditions.append(f"{value_sql} <= {literal_sql(self.hi)}")
        return " AND ".join(conditions) or f"{value_sql} IS NOT NULL"

    def kept(self, value_sql: str) -> str:
        """Build a SQL expression that returns ``value_sql`` if it is valid, and null otherwise."""
        return f"if({self.accepts(value_sql)}, {value_sql}, NULL)"

    def strictly(self) -> "Valid":
        """Return a copy of this constraint with exclusive bounds."""
        lo = None if self.lo is None else math.nextafter(self.lo, math.inf)
        hi = None if self.hi is None else math.nextafter(self.hi, -math.inf)
        return Valid(self.codes, lo, hi)


UNCONSTRAINED = Valid()


@dataclass(frozen=True)
class ImputationRule:
    """Rule that replaces a column's missing or invalid values with ``fill``. ``widen`` casts the column to double."""

    name: str
    valid: Valid
    fill: Any = None
    widen: bool = False

    def applied_to(self, value_sql: str, data_type: str = "double") -> str:
        """Build a SQL expression that applies this rule to ``value_sql``."""
        return f"if({self.valid.accepts(value_sql)}, {value_sql}, CAST({literal_sql(self.fill)} AS {data_type}))"


def apply_imputation(df: DataFrame, rules: Iterable[ImputationRule]) -> DataFrame:
    def impute_column(rule: ImputationRule) -> Column:
        value_sql = (
            as_double_sql(rule.name) if rule.widen else nan_to_null_sql(df, rule.name)
        )
        data_type = (
            "double" if rule.widen else df.schema[rule.name].dataType.simpleString()
        )
        return expr(rule.applied_to(value_sql, data_type))

    return df.withColumns({rule.name: impute_column(rule) for rule in rules})


def fit_mode_imputation(
    df: DataFrame, constraints: Mapping[str, Valid]
) -> list[ImputationRule]:
    """Fit rules that impute with the mode of each column's valid values (the smallest on ties)."""
    constraints_by_type = defaultdict(dict)
    for name, constraint in constraints.items():
        constraints_by_type[df.schema[name].dataType.simpleString()][name] = constraint
    return [
        rule
        for value_type, type_constraints in constraints_by_type.items()
        for rule in fit_mode_imputation_from_frequencies(
            frequency_table(df, list(type_constraints), value_type=value_type),
            type_constraints,
        )
    ]


def fit_mode_imputation_from_frequencies(
    frequencies: DataFrame, constraints: Mapping[str, Valid]
) -> list[ImputationRule]:
    """Fit the same rules as :func:`fit_mode_imputation` from a precomputed frequency table."""
    modes = _aggregate_valid_values(frequencies, constraints, modal_value())
    return [
        ImputationRule(name, constraint, modes.get(name))
        for name, constraint in constraints.items()
    ]


def fit_mean_imputation(
    df: DataFrame,
    constraints: Mapping[str, Valid],
    mean_filters: Mapping[str, Valid] | None = None,
    digits: int | None = None,
) -> list[ImputationRule]:
    """Fit rules that impute with each column's mean.

    The mean includes all non-missing values, even invalid ones, unless restricted by ``mean_filters``.
    """
    if not constraints:
        return []
    means = [
        expr(
            f"avg({(mean_filters or {}).get(name, UNCONSTRAINED).kept(as_double_sql(name))})"
        )
        for name in constraints
    ]
    if digits is not None:
        means = [round_half_even(mean, digits) for mean in means]
    return [
        ImputationRule(name, constraints[name], mean, widen=True)
        for name, mean in zip(constraints, df.agg(*means).first())
    ]


def fit_iqr_imputation(
    distribution: Distribution, k: float = 1.5
) -> list[ImputationRule]:
    """Fit rules that treat values in ``[q1 - k * IQR, q3 + k * IQR]`` as valid and impute with their mean."""
    constraints = {}
    for name, q1, q3 in distribution.aggregate(
        quantile(0.25), quantile(0.75)
    ).collect():
        margin = None if q1 is None else k * (q3 - q1) + FENCE_TOLERANCE
        constraints[name] = (
            UNCONSTRAINED if margin is None else Valid(lo=q1 - margin, hi=q3 + margin)
        )
    means = _aggregate_valid_values(distribution.frequencies, constraints, mean_value())
    return [
        ImputationRule(name, constraint, means.get(name), widen=True)
        for name, constraint in constraints.items()
    ]


def fit_imputation_by_skew(
    df: DataFrame,
    columns: Sequence[str],
    limit: float = SKEWNESS_THRESHOLD,
    digits: int = 1,
) -> list[ImputationRule]:
    """Fit rules that impute with the rounded mean if absolute skewness is below ``limit``, and the median otherwise."""
    fill_values_df = fill_by_skew(Distribution.of(df, columns), limit, digits).select(
        "column_name", "fill_value"
    )
    return [
        ImputationRule(name, UNCONSTRAINED, fill, widen=True)
        for name, fill in fill_values_df.collect()
    ]


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values with the column's mode."""
    return apply_imputation(
        df, fit_mode_imputation(df, dict.fromkeys(columns, UNCONSTRAINED))
    )


def repair_domain(df: DataFrame, domains: Mapping[str, Collection]) -> DataFrame:
    """Replace missing and out-of-domain values with the column's most frequent allowed value."""
    return apply_imputation(
        df,
        fit_mode_imputation(
            df, {name: Valid(tuple(codes)) for name, codes in domains.items()}
        ),
    )


def repair_above_cap(
    df: DataFrame, columns: Sequence[str], cap: float = 1
) -> DataFrame:
    """Replace missing values and values above ``cap`` with the mode of the rest. No lower bound is applied."""
    return apply_imputation(
        df, fit_mode_imputation(df, dict.fromkeys(columns, Valid(hi=cap)))
    )


def impute_mean(
    df: DataFrame, columns: Sequence[str], digits: int | None = None
) -> DataFrame:
    """Replace missing values with the column's mean."""
    return apply_imputation(
        df,
        fit_mean_imputation(df, dict.fromkeys(columns, UNCONSTRAINED), digits=digits),
    )


def repair_range(
    df: DataFrame, name: str, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Replace missing and out-of-range values with the mean of all non-missing values, including outliers."""
    return apply_imputation(df, fit_mean_imputation(df, {name: Valid(lo=lo, hi=hi)}))


def repair_range_inliers(
    df: DataFrame,
    name: str,
    lo: float | None = None,
    hi: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace missing and out-of-range values with the mean of the in-range values.

    With ``strict``, values equal to a bound are kept but excluded from the mean.
    """
    bounds = Valid(lo=lo, hi=hi)
    return apply_imputation(
        df,
        fit_mean_imputation(
            df, {name: bounds}, {name: bounds.strictly() if strict else bounds}
        ),
    )


def repair_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Replace missing values and values outside the IQR fences with the mean of the inliers."""
    return apply_imputation(df, fit_iqr_imputation(Distribution.of(df, columns), k))


def impute_by_skew(
    df: DataFrame,
    columns: Sequence[str],
    limit: float = SKEWNESS_THRESHOLD,
    digits: int = 1,
) -> DataFrame:
    """Replace missing values with the column's mean or median, depending on its skewness."""
    return apply_imputation(df, fit_imputation_by_skew(df, columns, limit, digits))


def clip(df: DataFrame, bounds: Mapping[str, Valid]) -> DataFrame:
    """Clip values to each column's bounds. Missing values stay missing."""
    return df.withColumns(
        {
            name: clamp(name, constraint.lo, constraint.hi)
            for name, constraint in bounds.items()
        }
    )


def audit_imputed_cells(
    df: DataFrame, key: str, rules: Sequence[ImputationRule]
) -> DataFrame:
    """Build an audit trail for numeric rules: one row per imputed cell, with its ``reason``, old and new value."""
    rules_df = broadcast(_rules_to_df(df.sparkSession, rules))
    reason = expr(
        "CASE WHEN value IS NULL THEN 'missing' WHEN NOT array_contains(codes, value) THEN 'invalid' "
        "WHEN value < lo OR value > hi THEN 'outlier' END"
    )
    return (
        melt(df, [rule.name for rule in rules], keep=[key])
        .join(rules_df, "column_name")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            quote(key),
            "column_name",
            "reason",
            "value AS old_value",
            "fill AS new_value",
        )
    )


def impute_frequencies(
    frequencies: DataFrame, rules: Sequence[ImputationRule]
) -> DataFrame:
    """Derive the frequency table of the imputed data without rescanning the data."""
    value = _case_by_column(
        {rule.name: rule.applied_to("value") for rule in rules}, otherwise="value"
    )
    return frequencies.groupBy(
        "column_name", when(col("n") > 0, value).alias("value")
    ).agg(F.sum("n").alias("n"))


def save_imputation_rules(
    spark: SparkSession, rules: Sequence[ImputationRule], path: str
) -> DataFrame:
    """Write numeric imputation rules to a Parquet table and return that table."""
    return sink_parquet(_rules_to_df(spark, rules), path)


def load_imputation_rules(spark: SparkSession, path: str) -> list[ImputationRule]:
    return [
        ImputationRule(
            name, Valid(None if codes is None else tuple(codes), lo, hi), fill, widen
        )
        for name, codes, lo, hi, fill, widen in spark.read.parquet(path).collect()
    ]


def _rules_to_df(spark: SparkSession, rules: Sequence[ImputationRule]) -> DataFrame:
    """Convert numeric imputation rules to a DataFrame with one row per column."""
    schema = "column_name STRING, codes ARRAY<DOUBLE>, lo DOUBLE, hi DOUBLE, fill DOUBLE, widen BOOLEAN"
    rows = [
        (
            rule.name,
            rule.valid.codes,
            rule.valid.lo,
            rule.valid.hi,
            rule.fill,
            rule.widen,
        )
        for rule in rules
    ]
    return inline_table(spark, rows, schema)


def _case_by_column(expressions: Mapping[str, str], otherwise: str) -> Column:
    """Build a CASE expression that selects a SQL expression by each frequency table row's ``column_name``."""
    when_clauses = " ".join(
        f"WHEN {literal_sql(name)} THEN {expression}"
        for name, expression in expressions.items()
    )
    return expr(
        f"CASE column_name {when_clauses} ELSE {otherwise} END"
        if when_clauses
        else otherwise
    )


def _aggregate_valid_values(
    frequencies: DataFrame, constraints: Mapping[str, Valid], agg_expr: Column
) -> dict[str, Any]:
    value = _case_by_column(
        {name: constraint.kept("value") for name, constraint in constraints.items()},
        otherwise="NULL",
    )
    return dict(
        frequencies.withColumn("value", value)
        .groupBy("column_name")
        .agg(agg_expr)
        .collect()
    )
