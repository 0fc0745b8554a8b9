import os
from datetime import UTC, datetime

import pytest

from tablewright.plans.cars.listings import (
    LISTING_SCHEMA,
    audit_files,
    consolidate_files,
)
from tablewright.plans.cars.monthly_merge import merge_new_months
from tablewright.sources.drop_folder import scan_mixed_folder
from tablewright.sources.merge_table import MergeTable
from tablewright.streaming.cars import keep_catalog
from tests.support import assert_rows_equal, table_to_rows

# Synthetic price lists with deliberately malformed records.
PRICE_LISTS = {
    "z.csv": '\ufeffprice,dealer,"car_model"\r\n1.005,x,"a, ""b"""\r\n  \r\non request,x, c \r\n3,x,"two\nlines"\r\n4',
    "a.json": (
        '{"car_model": "a, \\"b\\"", "price": 9, "year_of_manufacture": 2001, "fuel": "Gas"}\r\n\n'
        '{"car_model": "cut\n{"car_model": "x"} trailing\n[1]\nnull\n'
        '{"car_model": 800, "year_of_manufacture": 2001.5, "price": "7", "fuel": ""}'
    ),
    "a.xml": (
        "<root><!-- <row><car_model>hidden</car_model></row> --><row><car_model>no end</car_model>"
        '<row id="1"><car_model> d &amp; <![CDATA[</row>]]></car_model><price>2.5</price></row>'
        "<row><car_model>bare & sign</car_model></row><row/><row><fuel>cut"
    ),
    "header_only.csv": "car_model,price\n",
    "skipped.CSV": "car_model\nunread\n",
}


def drop(directory, file_name, content, month=1):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(content.encode())
    arrival_ts = datetime(2023, month, 15, tzinfo=UTC).timestamp()
    os.utime(directory / file_name, (arrival_ts, arrival_ts))


@pytest.fixture
def folder(tmp_path):
    for name, content in PRICE_LISTS.items():
        drop(tmp_path / "drop", name, content)
    return str(tmp_path / "drop")


def test_scan_returns_and_numbers_only_parseable_records(spark, folder):
    assert_rows_equal(
        scan_mixed_folder(spark, folder, LISTING_SCHEMA).drop(
            "arrived_at", "file_format"
        ),
        [
            ("z.csv", 1, 'a, "b"', None, 1.005, None),
            ("z.csv", 2, " c ", None, None, None),
            ("z.csv", 3, "two\nlines", None, 3.0, None),
            ("z.csv", 4, None, None, 4.0, None),
            ("a.json", 1, 'a, "b"', 2001, 9.0, "Gas"),
            ("a.json", 2, "800", None, 7.0, None),
            ("a.xml", 1, " d & </row>", None, 2.5, None),
            ("a.xml", 2, None, None, None, None),
        ],
    )


def test_audit_counts_every_file_and_quarantines_invalid_records(
    spark, folder, tmp_path
):
    assert_rows_equal(
        audit_files(spark, folder, str(tmp_path / "quarantine")).table,
        [
            ("z.csv", "csv", 4, 0, 1, 4),
            ("a.json", "json", 2, 4, 1, 1),
            ("a.xml", "xml", 2, 3, 0, 2),
            ("header_only.csv", "csv", 0, 0, 0, 0),
            ("skipped.CSV", None, 0, 0, 0, 0),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df.groupBy("reason").count(), [("broken", 7), ("bad_number", 2)]
    )
    assert_rows_equal(
        quarantine_df.filter("file_name = 'z.csv'").select("record"),
        [("on request,x, c ",)],
    )


def test_consolidation_prioritizes_csv_and_overwrites_on_rerun(spark, folder, tmp_path):
    consolidate_files(spark, folder, str(tmp_path / "staging"))
    result = consolidate_files(spark, folder, str(tmp_path / "staging"))
    assert result.report == {"rows_before": 8, "rows_after": 6}
    deduplicated_df = result.table.filter("car_model IS NULL OR car_model LIKE 'a%'")
    assert_rows_equal(
        deduplicated_df, [('a, "b"', None, 1.0, None), (None, None, 4.0, None)]
    )


def test_monthly_merge_resumes_from_first_incomplete_month(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "drop"
    catalog = str(tmp_path / "catalog")
    for month, records in [(1, "a,\n"), (2, "a,2\nb,2\n"), (12, "b,3\nb,3\nc,3\n")]:
        drop(source, f"{13 - month}.csv", f"car_model,price\n{records}", month)
    assert merge_new_months(spark, str(source), catalog, through="2023-01").report == {
        "months_applied": ["2023-01"]
    }

    original_upsert = MergeTable.upsert

    def interrupt_december_upsert(self, rows, version, **options):
        if version == 3:
            raise KeyboardInterrupt
        original_upsert(self, rows, version, **options)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(MergeTable, "upsert", interrupt_december_upsert)
        merge_new_months(spark, str(source), catalog)

    drop(source, "12.csv", "car_model\nnever read\n", month=1)
    for expected_months in (["2023-12"], []):
        result = merge_new_months(spark, str(source), catalog)
        assert result.report == {"months_applied": expected_months}
        assert_rows_equal(
            result.table.drop("year_of_manufacture", "fuel"),
            [
                ("a", None, 2, "2023-01", "2023-02"),
                ("b", 2.0, 3, "2023-02", "2023-12"),
                ("c", 3.0, 1, "2023-12", "2023-12"),
            ],
        )


def test_incremental_merges_with_late_files_match_full_load(spark, tmp_path):
    source = tmp_path / "drop"
    catalog = str(tmp_path / "catalog")
    drop(source, "march_5.csv", "car_model,price\na,5\nb,5\n", month=3)
    merge_new_months(spark, str(source), catalog)
    drop(source, "march_20.csv", "car_model,price\na,20\nnew,20\n", month=3)
    drop(source, "april.csv", "car_model,price\na,4\n", month=4)
    merge_new_months(spark, str(source), catalog)
    drop(source, "_late.csv", "car_model,price\nb,2\n", month=2)
    full_load = table_to_rows(
        merge_new_months(spark, str(source), str(tmp_path / "at_once")).table
    )
    assert sorted((row[0], row[2], row[4]) for row in full_load) == [
        ("a", 20.0, 3),
        ("b", 2.0, 2),
        ("new", 20.0, 1),
    ]
    assert_rows_equal(merge_new_months(spark, str(source), catalog).table, full_load)


def test_audit_includes_empty_and_hidden_files(spark, tmp_path):
    source = tmp_path / "drop"
    for name, content in {
        "e.csv": "",
        "_u.csv": "car_model\nu\n",
        ".v.json": "{}\n{}",
        "w.csv": "car_model\nw",
    }.items():
        drop(source, name, content)
    audit_df = audit_files(spark, str(source), str(tmp_path / "quarantine")).table
    assert_rows_equal(
        audit_df.select("file_name", "records"),
        [("e.csv", 0), ("_u.csv", 1), (".v.json", 2), ("w.csv", 1)],
    )
    assert keep_catalog(spark, str(source), str(tmp_path / "out")).report[
        "unread_files"
    ] == [".v.json", "_u.csv"]


def test_late_file_with_earlier_arrival_time_replaces_stored_record(spark, tmp_path):
    source = tmp_path / "drop"
    output = str(tmp_path / "out")
    drop(source, "june.csv", "car_model,price\na,6\nb,6\n", month=6)
    keep_catalog(spark, str(source), output)
    drop(source, "january.json", '{"car_model": "a"}', month=1)
    drop(source, "july.json", '{"car_model": "b", "price": 7}', month=7)
    result = keep_catalog(spark, str(source), output, files_per_batch=1)
    assert_rows_equal(
        result.table.select("car_model", "price", "file_name"),
        [("a", None, "january.json"), ("b", 6.0, "june.csv")],
    )
    assert result.report == {"last_batch": 2}
