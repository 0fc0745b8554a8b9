"""Test helpers for comparing results and generating edge-case inputs."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Table name -> (non-nullable columns, columns to skew by giving a third of the rows the same value).
TABLES = {
    "flights": (
        ("row_id", "loaded_at", "flight_year", "flight_month"),
        ("flight_month", "day_of_month", "origin"),
    ),
    "heart_exams": (("row_id", "file_id"), ("file_id", "chol")),
    "wine_samples": (("row_id",), ("ash",)),
    "passengers": (("passenger_id",), ("ticket", "full_name")),
    "census_lines": (("file_name", "line_text"), ("line_text",)),
    "car_files": (("file_name", "arrived_at", "body"), ("arrived_at",)),
    "rate_pages": (
        ("page_id", "url", "fetched_at"),
        ("page_id", "url", "fetched_at", "status_code", "html"),
    ),
    "text_lines": (("file_name", "line_text"), ("line_text",)),
    "smoking_bands": (("band_id", "survey", "lo", "rate"), ("lo",)),
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables with extra nulls, hot keys and shuffled rows, splitting each across several files."""
    rng = np.random.default_rng(5)
    for name, (non_null_cols, skewed_cols) in TABLES.items():
        table = pq.read_table(source / f"{name}.parquet")
        indices = np.arange(table.num_rows)
        skewed_indices = np.where(rng.random(len(indices)) < 1 / 3, 0, indices)
        columns = {}
        for field in table.schema:
            values = table[field.name]
            if field.name not in non_null_cols:
                values = pc.if_else(
                    (rng.random(len(indices)) < 0.03) & (indices > 0), None, values
                )
            columns[field.name] = (
                values.take(skewed_indices) if field.name in skewed_cols else values
            )
        (target / f"{name}.parquet").mkdir()
        for part, part_indices in enumerate(
            np.array_split(rng.permutation(indices), 3)
        ):
            pq.write_table(
                pa.table(columns).take(part_indices),
                target / f"{name}.parquet" / f"part-{part}.parquet",
            )


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[values.to_pylist() for values in table.columns]))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Floats are compared within ``tolerance``; NaN does not equal null."""
    actual_rows = sorted(table_to_rows(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, table_to_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly comparable values first so floating-point error does not misalign rows."""
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
