import gzip
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright import storage
from tablewright.sources import files, jdbc
from tablewright.sources.merge_table import MergeTable
from tests.support import assert_rows_equal, settings


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    texts = [
        'a, "b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\ronly",
        "cr\r\nlf",
        " padded ",
        "#hash",
        "é😀",
        '"',
        "\n",
        "x" * 9000,
    ]
    df = table(
        "id INT, t STRING, v DOUBLE",
        *[(i, text, 0.1) for i, text in enumerate(texts)],
        (99, "", math.nan),
    )
    files.sink_csv(df, str(tmp_path), files=3)
    result_df = files.scan_csv(spark, f"{tmp_path}/*.csv", multiline=True)
    assert result_df.dtypes == df.dtypes
    assert_rows_equal(
        result_df, [*[(i, text, 0.1) for i, text in enumerate(texts)], (99, None, None)]
    )
    assert any("\n99,,\n" in file.read_text() for file in tmp_path.glob("*.csv"))
    with pytest.raises(AnalysisException):
        files.sink_csv(df, str(tmp_path), mode="errorifexists")


def test_overwrite_only_replaces_previous_output(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            files.sink_parquet(table("a INT", [1]), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"

    (tmp_path / "stopped/_temporary").mkdir(parents=True)
    for value in (1, 2):
        assert_rows_equal(
            files.sink_parquet(table("a INT", [value]), f"{tmp_path}/stopped"),
            [(value,)],
        )


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    csv_contents = {
        "a.csv": "x,extra,y\n1,?,one\n",
        "b.csv": "y,x\ntwo,2\n",
        "c.csv": "y,x\nthree,\n",
    }
    paths = [str(tmp_path / name) for name in csv_contents]
    for name, text in csv_contents.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        files.scan_csv_columns(spark, paths, "x INT, y STRING"),
        [(1, "one"), (2, "two"), (None, "three")],
    )
    assert_rows_equal(
        files.scan_csv(spark, paths[0], infer=False, columns=["y", "x"]), [("one", "1")]
    )
    with pytest.raises(ValueError, match=r"b\.csv: extra"):
        files.scan_csv_columns(spark, paths, "x INT, extra STRING")


def test_column_order_can_differ_between_files_in_a_folder(spark, tmp_path):
    (tmp_path / "1.csv").write_text('\ufeffa,"b",,\n1,one,,\n')
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b"b,a\r\ntwo,2\r\n"))
    (tmp_path / "3.csv").touch()
    assert_rows_equal(
        files.scan_csv_columns(spark, [str(tmp_path)], "a INT, b STRING"),
        [(1, "one"), (2, "two")],
    )


def test_malformed_csv_field_does_not_invalidate_row(table):
    lines_df = table(
        "line STRING",
        ["1, a,2.5,extra"],
        ['x,"b, ""c""", NaN'],
        ["3"],
        ["   "],
        [""],
        ["\t"],
        ["4,, 1e1"],
    )
    assert_rows_equal(
        files.parse_csv_lines(lines_df, "line", "n INT, t STRING, v DOUBLE"),
        [
            (1, " a", 2.5),
            (None, 'b, "c"', None),
            (3, None, None),
            (None, None, None),
            (4, None, 10.0),
        ],
    )


def test_reads_json_xml_text_and_parquet(spark, table, tmp_path):
    (tmp_path / "a.json").write_text('{"name": " x", "n": 1}\n{"name": "y"}\n')
    (tmp_path / "a.xml").write_text(
        "<root><row><name> x</name><n>1</n></row><row><name>y</name></row></root>"
    )
    expected = [(" x", 1), ("y", None)]
    assert_rows_equal(
        files.scan_json_lines(spark, f"{tmp_path}/*.json", "name STRING, n INT"),
        expected,
    )
    assert_rows_equal(
        files.scan_xml(spark, f"{tmp_path}/*.xml", "row", "name STRING, n INT"),
        expected,
    )

    files.sink_text(
        table("name STRING, n INT", ("", 3), ("a", 4)),
        f"{tmp_path}/text",
        "%s=%d",
        files=1,
    )
    assert len(list(tmp_path.glob("text/*.txt"))) == 1
    assert_rows_equal(
        files.scan_text(spark, f"{tmp_path}/text").select("line_text"),
        [("=3",), ("a=4",)],
    )

    files.sink_parquet(table("a INT", [1]), f"{tmp_path}/parquet")
    table("b INT", [2]).write.parquet(f"{tmp_path}/parquet", mode="append")
    assert_rows_equal(
        files.scan_parquet(spark, f"{tmp_path}/parquet").select("a", "b"),
        [(1, None), (None, 2)],
    )


def test_jdbc_overwrite_and_partitioned_read(spark, table):
    url = jdbc.Database.embedded(spark).url
    with settings(
        spark,
        {
            "spark.tablewright.jdbc.url": url,
            "spark.tablewright.jdbc.numPartitions": "3",
        },
    ):
        database = jdbc.Database.from_settings(spark)
    assert database == jdbc.Database(url, {"numPartitions": "3"}) and url not in repr(
        database
    )
    jdbc.sink_jdbc(table("old INT", [1]), database, "t")
    jdbc.sink_jdbc(
        table(
            "id INT, v DOUBLE, t STRING",
            (1, math.nan, None),
            (50, 0.1, "é"),
            (None, 2.0, ""),
        ),
        database,
        "t",
    )
    result_df = jdbc.scan_jdbc(spark, database, "t", split_by="id")
    assert result_df.rdd.getNumPartitions() == 3
    assert_rows_equal(result_df, [(1, None, None), (50, 0.1, "é"), (None, 2.0, "")])


def test_jdbc_write_is_retried_after_duplicate_inserts(spark, table, monkeypatch):
    original_save = DataFrameWriter.save

    def insert_twice(writer, mode):
        monkeypatch.undo()
        original_save(writer, mode=mode)
        original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", insert_twice)
    database = jdbc.Database.embedded(spark)
    jdbc.sink_jdbc(table("id INT", [1]), database, "t")
    assert_rows_equal(jdbc.scan_jdbc(spark, database, "t"), [(1,)])


def test_merge_table_applies_each_committed_batch_exactly_once(spark, table, tmp_path):
    schema = "k STRING, total BIGINT, note STRING"
    counts = MergeTable(
        spark, str(tmp_path), schema, ["k"], {"total": F.sum("total")}, compact_every=2
    )
    assert counts.read().isEmpty() and counts.last_version() is None
    for version in (0, 1, 1, 0):
        counts.upsert(
            table(schema, ("a", 1, "first" if version == 0 else None), (None, 10, "x")),
            version,
        )
    assert_rows_equal(counts.read(), [("a", 2, None), (None, 20, "x")])

    table(schema, ("a", 500, "half written")).write.parquet(f"{tmp_path}/version=2")
    assert counts.last_version() == 1
    assert_rows_equal(counts.read(), [("a", 2, None), (None, 20, "x")])

    for version in (2, 3):
        counts.upsert(table(schema, ("a", 1, "new")), version)
    assert_rows_equal(counts.read(), [("a", 4, "new"), (None, 20, "x")])
    assert {path.split("/")[-2] for path in counts.read().inputFiles()} == {
        "version=2",
        "version=3",
    }


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ("/d/in", "/d/in/"),
        ("/d/in", "file:/d/in/out"),
        ("/d/in/a.csv", "/d"),
        ("/d/i*", "/d/in"),
    ],
)
def test_rejects_overlapping_input_and_output_paths(spark, source, target):
    with pytest.raises(ValueError, match="must not contain"):
        storage.require_disjoint_paths(spark, source, target)


def test_allows_sibling_input_and_output_paths(spark):
    storage.require_disjoint_paths(spark, "/d/in", "/d/input")
    storage.require_disjoint_paths(spark, "/d/*.csv", "/d/out")


def test_scratch_folder_uses_shared_storage_and_is_removed_on_exit(spark):
    with storage.scratch_folder(spark, "trial") as folder:
        storage.write_marker(spark, f"{folder}/marker", "é")
        assert storage.read_marker(spark, f"{folder}/marker") == "é"
    assert folder.startswith(storage.get_shared_folder(spark)) and not storage.exists(
        spark, folder
    )


def test_scratch_database_is_dropped_on_exit(spark):
    with jdbc.scratch_database(spark) as database:
        jdbc.sink_jdbc(spark.range(3), database, "numbers")
        assert jdbc.scan_jdbc(spark, database, "numbers").count() == 3
    with pytest.raises(Exception, match="NUMBERS' does not exist"):
        jdbc.scan_jdbc(spark, database, "numbers")
