"""Join operators that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tablewright.functions.columns import (
    as_double,
    column,
    columns_of_type,
    literal,
    literal_sql,
    isin_sql,
    quote,
)
from tablewright.storage import checkpoint

BROADCAST_BYTES = 64 * 2**20
# Keys that account for more than HOT_KEY_FRACTION of the rows are salted into NUM_SALTS buckets.
HOT_KEY_FRACTION = 0.001
NUM_SALTS = 512
# Up to MAX_INLINE_BANDS bands are inlined as a CASE expression. Larger sets use a range join with BAND_BUCKETS buckets.
MAX_INLINE_BANDS = 128
BAND_BUCKETS = 1024


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the rows in bytes."""
    variable_length_cols = [
        column(name) for name in columns_of_type(df, (StringType, BinaryType))
    ]
    json_cols = [
        to_json(column(name))
        for name in columns_of_type(df, (ArrayType, MapType, StructType))
    ]
    lengths = [
        zeroifnull(octet_length(col)) for col in variable_length_cols + json_cols
    ]
    return zeroifnull(F.sum(sum(lengths, lit(16 + 8 * len(df.columns)))))


def can_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast. Scans it unless its ``size`` in bytes is provided."""
    return (
        df.agg(table_bytes(df)).first()[0] if size is None else size
    ) <= BROADCAST_BYTES


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal as ``groupBy`` does. Keeps the left side's key columns."""
    aliases = {name: f"_right_{i}" for i, name in enumerate(keys)}
    join_condition = reduce(
        and_,
        [column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()],
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: int | None = None,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` on ``keys`` using null-safe equality.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted and their lookup rows are
    replicated for every salt. Planning the join scans both sides. If ``lookup_df`` is expensive to compute, checkpoint
    it or pass its ``size`` in bytes. If ``df`` is, pass a cheaper DataFrame with the same join keys as ``keys_df``.
    """
    if can_broadcast(lookup_df, size):
        return join_null_safe(df, broadcast(lookup_df), keys, "left")

    cast_keys = [
        f"try_cast({quote(name)} AS {df.schema[name].dataType.simpleString()})"
        for name in keys
    ]
    key_hash_sql = f"xxhash64({', '.join(cast_keys)})"
    key_hashes_df = (df if keys_df is None else keys_df).selectExpr(
        f"{key_hash_sql} AS key"
    )
    is_hot = expr(
        isin_sql(
            key_hash_sql, key_hashes_df.freqItems(["key"], HOT_KEY_FRACTION).first()[0]
        )
    )
    # Salt by partition ID because it is stable across task retries and also spreads out duplicate rows.
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % NUM_SALTS).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0)))
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")


def join_full_outer(
    df: DataFrame, dimension: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Full-outer-join a large table to a dimension table on ``left_key = right_key``, keeping both key columns.

    A native full outer join would shuffle the large side on a low-cardinality key. This uses a lookup join instead,
    then appends the unmatched dimension rows.
    """
    if left_key == right_key:
        raise ValueError("Both key columns are kept, so they need different names")
    lookup_df = dimension.filter(column(right_key).isNotNull()).withColumn(
        left_key, column(right_key)
    )
    unmatched_df = dimension.join(
        df.select(column(left_key)).distinct(),
        column(right_key) == column(left_key),
        "left_anti",
    )
    return join_lookup(df, lookup_df, [left_key]).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_one_to_one(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Full-outer-join two DataFrames on a key that is unique in each."""
    return df.join(other, key, "full")


def join_band(
    df: DataFrame,
    value: str,
    bands_df: DataFrame,
    out: str,
    key: str | None = None,
    lookup_col: str = "rate",
    priority: str = "lo",
) -> DataFrame:
    """Range-join on ``value`` and add the matching band's ``lookup_col`` as ``out``, or null if no band matches.

    The bounds ``lo`` and ``hi`` are inclusive, and a null ``hi`` means no upper bound. If ``key`` is given, the row
    and band must also share a non-null key. When bands overlap, the one with the smallest ``priority`` value is used,
    so rows are never duplicated.
    """
    keys = [] if key is None else [key]
    valid_bands_df = bands_df.filter(
        reduce(and_, [column(name).isNotNull() for name in ["lo", *keys]])
    ).select(
        *map(column, keys),
        as_double("lo").alias("_lo"),
        coalesce(as_double("hi"), lit(float("inf"))).alias("_hi"),
        struct(
            column(priority).alias("priority"), column(lookup_col).alias("result")
        ).alias("_choice"),
    )
    input_df = df.withColumn("_value", as_double(value))
    inline_bands = valid_bands_df.orderBy("_choice").take(MAX_INLINE_BANDS + 1)
    if len(inline_bands) > MAX_INLINE_BANDS:
        return _join_bands_bucketed(input_df, valid_bands_df, out, keys)

    def build_when_clause(band: Row) -> str:
        range_condition = (
            f"_value BETWEEN {literal_sql(band['_lo'])} AND {literal_sql(band['_hi'])}"
        )
        key_condition = "".join(
            f" AND {quote(name)} = {literal_sql(band[name])}" for name in keys
        )
        return f"WHEN {range_condition}{key_condition} THEN {literal_sql(band['_choice']['result'])}"

    case_expr = expr(
        f"CASE {' '.join(map(build_when_clause, inline_bands))} END"
        if inline_bands
        else "NULL"
    )
    return input_df.withColumn(
        out, case_expr.cast(bands_df.schema[lookup_col].dataType)
    ).drop("_value")


def _join_bands_bucketed(
    rows: DataFrame, bands_df: DataFrame, out: str, keys: list[str]
) -> DataFrame:
    """Find the best band for each distinct value with a bucketed range join, then join the results back to ``rows``."""
    edges = sorted(
        set(
            bands_df.approxQuantile(
                "_lo", [i / BAND_BUCKETS for i in range(BAND_BUCKETS)], 0.001
            )
        )
    )

    def bucketize(col_name: str) -> Column:
        return F.size(F.filter(literal(edges), lambda edge: edge <= F.col(col_name)))

    values_df = (
        rows.select(*map(column, keys), "_value")
        .distinct()
        .withColumn("_bucket", bucketize("_value"))
    )
    bucketed_bands_df = bands_df.withColumn(
        "_bucket", explode(sequence(bucketize("_lo"), bucketize("_hi")))
    )
    best_matches_df = (
        join_lookup(values_df, bucketed_bands_df, [*keys, "_bucket"])
        .filter(F.col("_value").between(F.col("_lo"), F.col("_hi")))
        .groupBy(*map(column, keys), "_value")
        .agg(F.min("_choice")["result"].alias("_result"))
    )
    joined_df = join_lookup(rows, checkpoint(best_matches_df), [*keys, "_value"])
    return joined_df.withColumn(out, F.col("_result")).drop("_value", "_result")
