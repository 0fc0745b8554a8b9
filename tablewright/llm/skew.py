"""Skew-aware join for attaching per-content results to heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tablewright.functions.columns import isin_sql

HOT_KEY_FRACTION = 0.001


def join_skewed(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a DataFrame with a skewed join key to a lookup table with one row per key.

    The lookup rows for hot keys, at most ``1 / HOT_KEY_FRACTION``, are broadcast, so only rows with other keys are
    shuffled. Both inputs are read more than once, so checkpoint them if they are expensive to compute.
    """
    hot_keys = [
        value
        for value in df.freqItems([key], HOT_KEY_FRACTION).first()[0]
        if value is not None
    ]
    is_hot = col(key).isNull() | expr(isin_sql(key, hot_keys))
    hot_joined = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, "left")
    return hot_joined.unionByName(
        df.filter(~is_hot).join(lookup.hint("merge"), key, "left")
    )
