"""Readers for drop folders of small CSV, JSON Lines and XML files that share a schema.

Spark's file readers do not expose a record's position in its file, and they apply one CSV header to all files. A
drop folder is therefore loaded with one row per file (``file_name``, ``body`` and any other columns), and each file
is split into records within its partition using built-in functions, without a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    convert_timezone,
    expr,
    from_json,
    from_xml,
    get,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablewright.functions.columns import as_schema, column, literal_sql, quote
from tablewright.functions.text import parse_field
from tablewright.sources.tables import inline_table
from tablewright.storage import copy_file, list_files, make_session_temp_path

FORMATS = ("csv", "json", "xml")
BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# A field counts as quoted only if it ends at the closing quote, so an unbalanced quote cannot consume later records.
CSV_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_FIELD_PATTERN = rf"(?:{CSV_QUOTED_PATTERN}(?![^,\r\n])|[^,\r\n]*+)"
CSV_RECORD_PATTERN = rf"({CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+)"
JSON_LINE_PATTERN = r"([^\n]*[^\r\n])"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
CORRUPT_RECORD_COLUMN = "_corrupt_record"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with ``file_name``, ``body`` and ``arrived_at`` (the modification time in UTC).

    Spark's reader skips empty files and hidden files (names starting with ``_`` or ``.``). Empty files are added from
    the directory listing, and hidden files are read from temporary copies with non-hidden names.
    """
    files_df = _decode_files(
        spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
    )
    skipped_files = [
        file for file in list_files(spark, folder) if file.is_hidden or not file.size
    ]
    if not skipped_files:
        return files_df
    skipped_rows = [
        (str(index), file.name, file.modified)
        for index, file in enumerate(skipped_files)
    ]
    skipped_df = inline_table(
        spark, skipped_rows, "copy STRING, file_name STRING, arrived_at TIMESTAMP_NTZ"
    )
    if any(file.size for file in skipped_files):
        temp_dir = make_session_temp_path(spark, "hidden-files")
        for index, file in enumerate(skipped_files):
            copy_file(spark, file.path, f"{temp_dir}/{index}")
        body_df = _decode_files(
            spark.read.format("binaryFile").load(temp_dir)
        ).selectExpr("file_name AS copy", "body")
        skipped_df = skipped_df.join(body_df, "copy", "left")
    return files_df.unionByName(
        skipped_df.drop("copy"), allowMissingColumns=True
    ).fillna({"body": ""})


def watch_folder(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream a folder with the same columns as :func:`list_folder`, skipping empty and hidden files."""
    return _decode_files(
        reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
    )


def scan_mixed_folder(
    spark: SparkSession, folder: str, schema: StructType | str, row_tag: str = "row"
) -> DataFrame:
    """Read records from all CSV, JSON Lines and XML files in a folder. See :func:`read_records`."""
    return read_records(list_folder(spark, folder), schema, row_tag)


def read_records(
    files_df: DataFrame, schema: StructType | str, row_tag: str = "row"
) -> DataFrame:
    """Parse files into one row per well-formed record.

    The result has all input columns except ``body``, plus ``record_no``, ``file_format`` and the schema's fields.
    Fields are matched by name. Missing, empty and unparsable values become null. Strings are unescaped, not trimmed.
    """
    schema = as_schema(schema)
    passthrough_cols = [column(name) for name in files_df.columns if name != "body"]
    fields = [
        parse_field(col("fields")[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    valid_df = split_records(files_df, schema, row_tag).filter(~col("broken"))
    return valid_df.select(*passthrough_cols, "record_no", "file_format", *fields)


def split_records(
    files_df: DataFrame, schema: StructType | str, row_tag: str = "row"
) -> DataFrame:
    """Split files into records, including malformed ones.

    Adds ``file_format``, ``record_no``, ``raw`` (the original text), ``broken`` (true if malformed) and ``fields``
    (a struct of strings). Well-formed records are numbered from 1 in file order, followed by malformed ones. A file
    with no records or an unknown extension yields one row with nulls in ``record_no`` and all later columns.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in as_schema(schema).names]
    )
    passthrough_cols = [
        *[column(name) for name in files_df.columns if name != "body"],
        "file_format",
    ]
    is_csv = col("file_format") == "csv"
    records = F.slice("pieces", when(is_csv, 2).otherwise(1), size("pieces"))
    return (
        files_df.withColumn("file_format", file_format("file_name"))
        .withColumn("pieces", _extract_raw_records(row_tag))
        .withColumn("header", when(is_csv, _split_csv_record(get("pieces", 0))))
        .select(
            *passthrough_cols,
            "header",
            posexplode_outer(_parse_and_sort_records(records, string_schema)).alias(
                "position", "entry"
            ),
        )
        .withColumn("cells", when(is_csv, _split_csv_record(col("entry.raw"))))
        .select(
            *passthrough_cols,
            (col("position") + 1).alias("record_no"),
            "entry.raw",
            when(
                col("position").isNotNull(), ~is_csv & col("entry.parsed").isNull()
            ).alias("broken"),
            when(is_csv, _parse_csv_fields(string_schema))
            .otherwise(col("entry.parsed"))
            .alias("fields"),
        )
    )


def file_format(file_name: Column | str) -> Column:
    """Return the file extension if it is ``csv``, ``json`` or ``xml`` (case-sensitive), otherwise null."""
    return coalesce(
        *[when(column(file_name).endswith(f".{name}"), name) for name in FORMATS]
    )


def get_record_sort_keys() -> list[Column]:
    """Return sort keys that order records by format (CSV, JSON, XML), file name and record number."""
    return [
        array_position(lit(list(FORMATS)), col("file_format")),
        col("file_name"),
        col("record_no"),
    ]


def _decode_files(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        convert_timezone(None, lit("UTC"), "_metadata.file_modification_time").alias(
            "arrived_at"
        ),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def _case_by_format(**values_by_format: Column | str) -> Column:
    """Return the value matching the row's ``file_format``, or null if none matches."""
    return coalesce(
        *[
            when(col("file_format") == name, value)
            for name, value in values_by_format.items()
        ]
    )


def _extract_raw_records(row_tag: str) -> Column:
    """Extract the non-blank raw records from ``body``. For CSV files, the first element is the header."""
    pattern = _case_by_format(
        csv=CSV_RECORD_PATTERN, json=JSON_LINE_PATTERN, xml=_xml_row_pattern(row_tag)
    )
    records = regexp_extract_all(ltrim("body", lit(BYTE_ORDER_MARK)), pattern)
    return F.filter(records, lambda record: record.rlike(r"\S"))


def _parse_and_sort_records(records: Column, string_schema: StructType) -> Column:
    """Pair each ``raw`` JSON or XML record with its ``parsed`` fields and sort malformed records last.

    The sort is stable, so well-formed records can be numbered by array position without a per-file window function.
    """

    def parse_record(raw: Column) -> Column:
        parsed = _case_by_format(
            json=_parse_json_fields(raw, string_schema),
            xml=_parse_xml_fields(raw, string_schema),
        )
        return struct(raw.alias("raw"), parsed.alias("parsed"))

    def compare_malformed_last(left: Column, right: Column) -> Column:
        return left["parsed"].isNull().cast("int") - right["parsed"].isNull().cast(
            "int"
        )

    return array_sort(F.transform(records, parse_record), compare_malformed_last)


def _split_csv_record(record: Column) -> Column:
    return F.transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({CSV_FIELD_PATTERN}),")),
        _unquote,
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def _parse_csv_fields(string_schema: StructType) -> Column:
    def build_field_sql(name: str) -> str:
        return f"get(cells, int(array_position(header, {literal_sql(name)})) - 1) AS {quote(name)}"

    return expr(f"struct({', '.join(map(build_field_sql, string_schema.names))})")


def _parse_json_fields(line: Column, string_schema: StructType) -> Column:
    # The parser stops after the first object, so parse the line as an array to detect trailing content.
    parsed = from_json(
        concat(lit("["), line, lit("]")),
        ArrayType(string_schema),
        {"allowSingleQuotes": "false"},
    )
    return _null_unless(parsed, lambda objects: size(objects) == 1)[0]


def _parse_xml_fields(element: Column, string_schema: StructType) -> Column:
    options = {
        "ignoreSurroundingSpaces": "false",
        "excludeAttribute": "true",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    parsed = from_xml(
        element,
        StructType([*string_schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        options,
    )
    return _null_unless(
        parsed,
        lambda row: row[CORRUPT_RECORD_COLUMN].isNull(),
        lambda row: row.dropFields(CORRUPT_RECORD_COLUMN),
    )


def _null_unless(value: Column, predicate, transform=lambda x: x) -> Column:
    """Return ``transform(value)`` if ``predicate(value)`` is true, else null. Evaluates an expensive ``value`` once."""
    return F.transform(array(value), lambda x: when(predicate(x), transform(x)))[0]


def _xml_row_pattern(row_tag: str) -> str:
    """Build a regex for row elements outside XML comments. An unclosed row does not consume the next row."""
    tag = re.escape(row_tag)
    content = rf"(?:[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<(?!/?{tag}[\s/>]))*+"
    return rf"(?s)<!--.*?-->|(<{tag}(?:\s[^<>]*)?/>|<{tag}(?=[\s>]){content}(?:</{tag}\s*>)?)"
