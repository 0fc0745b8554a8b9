"""Reproducible sampling, train/test splits and cross-validation folds.

Rows are assigned using random values derived from their unique ``key`` and the seed, so results do not depend on row
order or partitioning. Exact sizes do not require a global sort either: each row's random value is compared with the
threshold values at the split boundaries.

The two Bernoulli operators, ``sample_fraction`` and ``split_random``, also work without a key. In that case they are
reproducible only for the same row order and partitioning.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    rand,
    when,
)

from tablewright.execution import collect_bounded
from tablewright.functions.columns import literal, present
from tablewright.functions.draws import random_bits, uniform
from tablewright.operators.joins import join_null_safe
from tablewright.sources.tables import inline_table

MAX_CLASSES = 100_000
LOWEST_DRAW, HIGHEST_DRAW = -(2**63), 2**63 - 1


def sample_fraction(
    df: DataFrame, fraction: float, key: str | None, seed: int
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.filter(
        _random_uniform(key, seed, "sample") < _validate_fraction(fraction)
    )


def sample_n(
    df: DataFrame, n: int, key: str, seed: int, rows: int | None = None
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly, or all rows if there are fewer. Pass the row count as ``rows`` if known."""
    rows = df.count() if rows is None else rows
    if rows <= n:
        return df
    return (
        _assign_splits(df, random_bits(key, seed, "sample"), {None: [n, rows - n]})
        .filter("_part = 0")
        .drop("_part")
    )


def split_random(
    df: DataFrame, test_fraction: float, key: str | None, seed: int
) -> DataFrame:
    """Add a ``split`` column: 'test' with probability ``test_fraction``, independently per row, else 'train'."""
    is_test = _random_uniform(key, seed, "split") < _validate_fraction(test_fraction)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def compute_holdout_size(rows: int, fraction: float) -> int:
    """Return ``ceil(rows * fraction)`` without floating-point error."""
    return math.ceil(rows * Fraction(str(_validate_fraction(fraction))))


def split_exact(
    df: DataFrame,
    test_fraction: float,
    key: str,
    seed: int,
    held_out: str = "test",
    rows: int | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``held_out`` for exactly ``ceil(test_fraction * rows)`` random rows, else 'train'.

    Splits with different ``held_out`` names are independent, so one can be applied to the training rows of another.
    Pass the row count as ``rows`` if known.
    """
    rows = df.count() if rows is None else rows
    n_holdout = compute_holdout_size(rows, test_fraction)
    return _label_splits(
        _assign_splits(
            df, random_bits(key, seed, held_out), {None: [n_holdout, rows - n_holdout]}
        ),
        held_out,
    )


def split_stratified(
    df: DataFrame, label: str, test_fraction: float, key: str, seed: int
) -> DataFrame:
    """Make an exact stratified split, adding ``class_test_rows`` (the test row count per class) and ``split``.

    Test rows are allocated by the largest remainder method: each class gets the floor of its proportional count, and
    the rest go to the classes with the largest remainders. Ties go to the smaller label.
    """
    class_sizes = count_rows_by_class(df, label)
    n_rows = sum(class_sizes.values())
    n_test = compute_holdout_size(n_rows, test_fraction)
    test_sizes = {cls: n_test * size // n_rows for cls, size in class_sizes.items()}
    for cls in sorted(
        class_sizes, key=lambda cls: -(n_test * class_sizes[cls] % n_rows)
    )[: n_test - sum(test_sizes.values())]:
        test_sizes[cls] += 1
    split_sizes = {
        cls: [test_size, class_sizes[cls] - test_size]
        for cls, test_size in test_sizes.items()
    }
    assigned_df = _assign_splits(df, random_bits(key, seed, "test"), split_sizes, label)
    return _label_splits(
        _add_class_values(assigned_df, label, test_sizes, "class_test_rows", "BIGINT"),
        "test",
    )


def assign_folds(
    df: DataFrame, n_folds: int, key: str, seed: int, label: str | None = None
) -> DataFrame:
    """Add ``class_rows`` and a random zero-based ``fold``. Fold sizes differ by at most 1, overall and per class."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    class_sizes = (
        {None: df.count()} if label is None else count_rows_by_class(df, label)
    )
    # Allocate rows round-robin: each class starts at the fold after the one that got the previous class's last row.
    fold_sizes = {
        cls: [
            size // n_folds + ((fold - offset) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        for (cls, size), offset in zip(
            class_sizes.items(), accumulate(class_sizes.values(), initial=0)
        )
    }
    assigned_df = _assign_splits(df, random_bits(key, seed, "fold"), fold_sizes, label)
    return (
        _add_class_values(assigned_df, label, class_sizes, "class_rows", "BIGINT")
        .withColumn("fold", col("_part"))
        .drop("_part")
    )


def count_rows_by_class(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count per class, sorted by label. Missing labels form the first class."""
    rows = collect_bounded(
        df.groupBy(present(df, label)).count(), MAX_CLASSES, f"classes in {label}"
    )
    return dict(sorted(rows, key=lambda row: (row[0] is not None, row[0])))


def _random_uniform(key: str | None, seed: int, salt: str) -> Column:
    return uniform(key, seed, salt) if key else rand(zlib.crc32(salt.encode()) + seed)


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, unlike {fraction}")
    return fraction


def _label_splits(assigned_df: DataFrame, held_out: str) -> DataFrame:
    return assigned_df.withColumn(
        "split", when(col("_part") == 0, held_out).otherwise("train")
    ).drop("_part")


def _add_class_values(
    df: DataFrame,
    label: str | None,
    values: Mapping[Any, Any],
    output_col: str,
    data_type: str,
) -> DataFrame:
    """Add each class's value as ``output_col``. Without a label, all rows belong to the single class ``None``."""
    if label is None:
        return df.withColumn(output_col, literal(values[None]).cast(data_type))
    schema = (
        f"_class {df.schema[label].dataType.simpleString()}, {output_col} {data_type}"
    )
    lookup_df = broadcast(inline_table(df.sparkSession, values.items(), schema))
    return join_null_safe(
        df.drop(output_col).withColumn("_class", present(df, label)),
        lookup_df,
        ["_class"],
        "left",
    ).drop("_class")


def _assign_splits(
    df: DataFrame,
    random_value: Column,
    split_sizes: Mapping[Any, Sequence[int]],
    label: str | None = None,
) -> DataFrame:
    """Add the split index ``_part``, dividing each class by ``random_value`` into splits of exactly the given sizes."""
    ranks = {cls: list(accumulate(sizes[:-1])) for cls, sizes in split_sizes.items()}
    thresholds = _find_rank_thresholds(
        df,
        random_value,
        label,
        ranks,
        {cls: sum(sizes) for cls, sizes in split_sizes.items()},
    )
    boundaries = {
        cls: [thresholds[cls].get(rank) for rank in class_ranks]
        for cls, class_ranks in ranks.items()
    }
    # An empty leading split has a null boundary, which every row is treated as exceeding.
    exceeds_boundary = [
        coalesce(random_value > col("_cuts")[index], lit(True)).cast("int")
        for index in range(max(map(len, ranks.values()), default=0))
    ]
    with_boundaries = _add_class_values(df, label, boundaries, "_cuts", "ARRAY<BIGINT>")
    return with_boundaries.withColumn("_part", sum(exceeds_boundary, lit(0))).drop(
        "_cuts"
    )


def _find_rank_thresholds(
    df: DataFrame,
    random_value: Column,
    label: str | None,
    ranks: Mapping[Any, Sequence[int]],
    class_sizes: Mapping[Any, int],
) -> dict[Any, dict[int, int]]:
    """Return the random value at each requested nonzero rank, per class.

    The values are uniform, so the value at a given rank falls within narrow bounds known in advance (Meng, 2013).
    Rows below the lower bound are only counted; just the ``8 * sqrt(rows)`` within bounds are shuffled and sorted.
    """
    bounds = {
        cls: [
            _compute_rank_bounds(rank, class_sizes[cls])
            for rank in set(class_ranks)
            if rank
        ]
        for cls, class_ranks in ranks.items()
    }
    label_expr = lit(None) if label is None else present(df, label)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("label", "rank").orderBy("draw")
    )
    matches = (
        _add_class_values(
            df,
            label,
            bounds,
            "_brackets",
            "ARRAY<STRUCT<rank: BIGINT, lo: BIGINT, hi: BIGINT>>",
        )
        .select(
            label_expr.alias("label"), random_value.alias("draw"), inline("_brackets")
        )
        .filter("draw <= hi")
        .groupBy("label", "rank", expr("if(draw >= lo, draw, NULL) AS draw"))
        .count()
        .withColumn("upto", cumulative_count)
        .filter("upto = rank AND draw IS NOT NULL")
        .collect()
    )
    if len(matches) != sum(map(len, bounds.values())):
        raise ValueError("The rows cannot be divided exactly: their key must be unique")
    thresholds = defaultdict(dict)
    for match in matches:
        thresholds[match["label"]][match["rank"]] = match["draw"]
    return thresholds


def _compute_rank_bounds(rank: int, rows: int) -> tuple[int, int, int]:
    """Return the rank with lower and upper bounds on its random value.

    The bounds fail with probability below 1e-13 (Dvoretzky-Kiefer-Wolfowitz inequality).
    """
    centre = LOWEST_DRAW + 2**64 * rank // rows
    margin = math.ceil(2**64 * 4 / math.sqrt(rows))
    return rank, max(centre - margin, LOWEST_DRAW), min(centre + margin, HIGHEST_DRAW)
