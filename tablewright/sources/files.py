"""File I/O for CSV, JSON Lines, XML, text and Parquet.

A path can be a file, a directory, a glob pattern or the URI of an object store that the cluster has a connector for.
"""

import csv
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, format_string, from_csv, inline, trim
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.execution import run_concurrently
from tablewright.functions.columns import (
    as_schema,
    column,
    nan_to_null_sql,
    quote,
    require_columns,
)
from tablewright.functions.text import parse_field
from tablewright.sources.tables import inline_table
from tablewright.storage import (
    first_line,
    list_files,
    require_safe_overwrite,
    make_session_temp_path,
)

# RFC 4180 CSV: embedded quotes are doubled, and backslashes and leading or trailing spaces are treated literally.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    infer: bool = True,
    columns: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header.

    With ``infer``, the schema is inferred from all rows, which costs an extra pass; otherwise all columns are strings.
    Set ``multiline`` if values contain line breaks; each file is then read by a single task.
    """
    reader = spark.read.options(
        **CSV_DIALECT, header=True, enforceSchema=False, multiLine=multiline
    )
    df = reader.csv(path, inferSchema=infer)
    if columns is None:
        return df
    require_columns(df.columns, columns, path)
    return df.select(*map(column, columns))


def scan_csv_columns(
    spark: SparkSession,
    input_paths: Sequence[str],
    schema: StructType | str,
    multiline: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` by header name from CSV files or directories whose column order may vary.

    Files with the same header are scanned together, and only the requested columns are parsed.
    """
    schema = as_schema(schema)
    files = [
        file.path
        for input_path in input_paths
        for file in list_files(spark, input_path)
        if not file.is_hidden
    ]
    paths_by_header = defaultdict(list)
    for path, line in zip(
        files,
        run_concurrently(spark, [partial(first_line, spark, path) for path in files]),
    ):
        if line is not None:
            (header,) = csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")])
            require_columns(header, schema.names, path)
            paths_by_header[tuple(header)].append(path)

    def read_group(header: Sequence[str], paths: list[str]) -> DataFrame:
        fields_by_index = {header.index(field.name): field for field in schema}
        fields = [
            fields_by_index.get(i, StructField(f"_unread_{i}", StringType()))
            for i in range(len(header))
        ]
        df = scan_csv_typed(
            spark, paths, StructType(fields), header=True, multiline=multiline
        )
        return df.select(*map(column, schema.names))

    dfs = [read_group(header, paths) for header, paths in paths_by_header.items()]
    return reduce(DataFrame.unionByName, dfs, inline_table(spark, [], schema))


def scan_csv_typed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    header: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit ``schema``, matching columns by position."""
    return (
        spark.read.options(**CSV_DIALECT, header=header, multiLine=multiline)
        .schema(schema)
        .csv(path)
    )


def parse_csv_lines(
    df: DataFrame, line_col: str, schema: StructType | str
) -> DataFrame:
    """Replace a column of raw CSV lines with the parsed fields of ``schema``.

    Blank lines are skipped and extra fields are ignored. A missing, empty or unparsable field becomes null
    without affecting the other fields in the row.
    """
    schema = as_schema(schema)
    other_cols = [column(name) for name in df.columns if name != line_col]
    string_schema = ", ".join(f"{quote(name)} STRING" for name in schema.names)
    # A generator blocks predicate pushdown into the parser, which would otherwise run once per field.
    fields = inline(array(from_csv(column(line_col), string_schema, CSV_DIALECT)))
    parsed_df = df.filter(trim(column(line_col)) != "").select(*other_cols, fields)
    return parsed_df.withColumns(
        {field.name: parse_field(field.name, field.dataType) for field in schema}
    )


def scan_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read files with one JSON object per line."""
    return spark.read.json(path, schema=schema)


def scan_xml(
    spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read XML files, mapping each ``row_tag`` element to a row and its children to columns."""
    return spark.read.xml(
        path, rowTag=row_tag, schema=schema, ignoreSurroundingSpaces=False
    )


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line_text`` columns, with one row per line, including blank lines."""
    return spark.read.text(path).select(
        "_metadata.file_name", col("value").alias("line_text")
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files in a directory, merging their schemas."""
    return spark.read.parquet(path, mergeSchema=True)


def sink_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "overwrite",
    files: int | None = None,
    folders: Sequence[str] = (),
) -> None:
    """Write a CSV directory, encoding nulls, NaNs and empty strings as empty fields.

    ``files`` sets the number of output files, for small results that are opened manually. ``folders`` lists the
    partition columns.
    """
    output_df = df.selectExpr(
        *[f"{nan_to_null_sql(df, name)} AS {quote(name)}" for name in df.columns]
    )
    writer = _create_writer(output_df, path, mode, files).options(
        **CSV_DIALECT, header=header, emptyValue=""
    )
    writer.partitionBy(*folders).csv(path)


def sink_text(
    df: DataFrame,
    path: str,
    template: str,
    files: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write one line per row by filling a ``printf`` template with the columns in order."""
    _create_writer(
        df.select(format_string(template, *map(column, df.columns))), path, mode, files
    ).text(path)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back to avoid recomputation downstream."""
    _create_writer(df, path, "overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_staged_reader(
    scan: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Return a reader that stages raw files as Parquet on shared storage, so multi-pass jobs parse them only once."""
    return lambda spark, path: sink_parquet(
        scan(spark, path), make_session_temp_path(spark, "staged-input")
    )


def _create_writer(
    df: DataFrame, path: str, mode: str, files: int | None = None
) -> DataFrameWriter:
    if mode == "overwrite":
        require_safe_overwrite(df.sparkSession, path)
    return (df if files is None else df.repartition(files)).write.mode(mode)
