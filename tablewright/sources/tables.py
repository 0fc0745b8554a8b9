"""Helpers for reading job inputs, reading named tables from a data directory and creating inline tables."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_schema
from tablewright.storage import is_parquet_path

Source = DataFrame | str


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_input(
    spark: SparkSession,
    source: Source,
    scan_files: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Load a job's input from a DataFrame, a Parquet path, or a path of raw files read with ``scan_files``."""
    if isinstance(source, DataFrame):
        return source
    return (
        spark.read.parquet(source)
        if is_parquet_path(spark, source)
        else scan_files(spark, source)
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so the optimizer knows its size and no Python worker starts."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
