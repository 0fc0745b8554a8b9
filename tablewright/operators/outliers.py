"""Row-level outlier removal by z-score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tablewright.functions.columns import as_double_sql, literal_sql


def filter_zscore(
    df: DataFrame, columns: Sequence[str], k: float = 3, tolerance: float = 0.01
) -> DataFrame:
    """Filter on each column in order, keeping rows where ``abs(x - mean) / sd - k < tolerance``.

    Each column's mean and sample standard deviation come from the rows that passed the preceding filters, so column
    order matters. A constant column drops no rows; any other column also drops rows where its value is missing.

    A naive implementation takes one pass per column. Instead, each pass recomputes the statistics of all columns
    using the previous pass's filters. Each pass makes at least one more column exact, and all are exact once no row's
    filter result changes. A dozen columns usually converge in four to six passes.
    """
    value_exprs = [as_double_sql(name) for name in columns]
    stats_exprs = [
        f"struct(avg({x}) AS mean, stddev_samp({x}) AS sd, min({x}) < max({x}) AS varies)"
        for x in (
            f"if(_passed >= {i}, {value_sql}, NULL)"
            for i, value_sql in enumerate(value_exprs)
        )
    ]

    def build_inlier_check(value_sql: str, stats: Row) -> str:
        z_score = (
            f"abs({value_sql} - {literal_sql(stats.mean)}) / {literal_sql(stats.sd)}"
        )
        return (
            f"{z_score} - {literal_sql(k)} < {literal_sql(tolerance)}"
            if stats.varies
            else "true"
        )

    previous_checks = None
    checks = ["true"] * len(columns)
    for _ in columns:
        checked_df = df.selectExpr(
            "*",
            f"{_count_passed_checks_sql(checks)} AS _passed",
            f"{_count_passed_checks_sql(previous_checks or checks)} AS _before",
        )
        changed, *column_stats = checked_df.selectExpr(
            "any(_passed <> _before)", *stats_exprs
        ).first()
        if previous_checks and not changed:
            break
        previous_checks = checks
        checks = list(map(build_inlier_check, value_exprs, column_stats))
    return df.filter(" AND ".join(checks) or "true")


def _count_passed_checks_sql(checks: Sequence[str]) -> str:
    """Build a SQL expression that counts the checks a row passes before its first failure."""
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN {i}" for i, check in enumerate(checks)
    )
    return f"CASE {when_clauses} ELSE {len(checks)} END"
