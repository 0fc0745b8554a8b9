"""Min-max scaling, fitted on training data and applied to any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.columns import as_double_sql, literal_sql
from tablewright.operators.profile import aggregate_columns


def minmax_fit(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the scaling parameters per column: ``name``, ``min``, ``max`` and ``scale`` (1 for a constant column)."""
    ranges_df = aggregate_columns(
        train_df,
        columns,
        lambda name: {agg: f"{agg}({as_double_sql(name)})" for agg in ("min", "max")},
    )
    return ranges_df.selectExpr(
        "column_name AS name", "min", "max", "1 / if(max = min, 1, max - min) AS scale"
    )


def minmax_scale(df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Replace each column listed in ``params_df`` with ``(x - min) * scale``. Out-of-range values are not clipped."""
    return df.withColumns(
        {
            name: expr(
                f"({as_double_sql(name)} - {literal_sql(min_value)}) * {literal_sql(scale)}"
            )
            for name, min_value, scale in params_df.select(
                "name", "min", "scale"
            ).collect()
        }
    )
