"""Restart and recovery tests for streaming jobs. Job results are tested separately against SQL."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from tablewright.sources.merge_table import MergeTable
from tablewright.streaming import flights, heart, words
from tablewright.streaming.feeds import run_available_now, replay
from tests.support import assert_rows_equal


@contextmanager
def failing_in_batch(batch_id: int, after_writing: bool):
    original_upsert = MergeTable.upsert

    def failing_upsert(self, df, version):
        if version != batch_id or after_writing:
            original_upsert(self, df, version)
        if version == batch_id:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(MergeTable, "upsert", failing_upsert)
        yield


def delete_checkpoint_commit(output_path, batch_id: int):
    """Simulate a failure between writing a batch and committing it to the checkpoint."""
    for path in (output_path / "progress/commits").glob(f"*{batch_id}*"):
        path.unlink()


def test_replay_emits_each_row_once_in_event_time_order(spark, tmp_path):
    df = spark.range(90, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(1000 - id) AS at"
    )
    df.write.parquet(f"{tmp_path}/table")
    stream_df = replay(spark, f"{tmp_path}/table", time="at")
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(batch_df.collect()))
    )
    assert run_available_now(writer, str(tmp_path)) == {"last_batch": 2}
    assert [row.id for batch in reversed(batches) for row in batch] == list(range(90))


@pytest.mark.parametrize("after_writing", [False, True])
def test_words_are_counted_exactly_once_after_failure(spark, tmp_path, after_writing):
    (tmp_path / "in").mkdir()
    for i in range(3):
        (tmp_path / "in" / f"{i}.txt").write_text(f"spread rare{i}\n\n")
    job_args = (spark, f"{tmp_path}/in", f"{tmp_path}/out")
    with failing_in_batch(1, after_writing):
        words.keep_word_counts(*job_args, files_per_batch=1)
    assert_rows_equal(
        words.keep_word_counts(*job_args, files_per_batch=1).table,
        [("spread", 3), ("", 3)],
    )
    assert words.keep_word_counts(*job_args).report == {"last_batch": None}


def test_deduplication_keeps_earliest_report_when_it_arrives_late(
    spark, table, tmp_path
):
    def append_reports(*reports):
        rows = [
            (
                key,
                datetime(2023, 9, day),
                2023,
                1,
                None,
                "X",
                flight_number,
                None,
                *rest,
            )
            for key, day, flight_number, *rest in reports
        ]
        table(flights.REPORT_SCHEMA, *rows).write.parquet(
            f"{tmp_path}/in", mode="append"
        )

    job_args = (spark, f"{tmp_path}/in", f"{tmp_path}/out")
    append_reports((1, 5, 100, 0.0, 10.0), (2, 5, 200, 0.0, 20.0))
    assert_rows_equal(
        flights.keep_daily_delays(*job_args).table, [(2023, 1, None, None, 2, 0, 15.0)]
    )
    append_reports(
        (3, 4, 100, 1.0, None), (4, 6, 200, 0.0, 99.0), (5, 6, None, 0.0, -4.0)
    )
    with failing_in_batch(1, after_writing=False):
        flights.keep_daily_delays(*job_args)
    assert_rows_equal(
        flights.keep_daily_delays(*job_args).table, [(2023, 1, None, None, 3, 1, 8.0)]
    )


def test_late_report_does_not_scan_partitions_for_other_days(spark, table, tmp_path):
    def ingest_reports(*reports):
        rows = [
            (
                key,
                datetime(2023, 9, 1),
                2023,
                1,
                day,
                "X",
                flight_number,
                "AAA",
                0.0,
                3.0,
            )
            for key, day, flight_number in reports
        ]
        table(flights.REPORT_SCHEMA, *rows).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        return flights.keep_daily_delays(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", buckets=2
        ).table

    ingest_reports((1, 1, 100), (2, 2, 100), (3, 2, 200))
    other_day_files = list(tmp_path.glob("out/reports/slice=2023-1-2-*/*.parquet"))
    for path in other_day_files:
        # Deliberately corrupt the file so that reading it would fail the batch.
        path.write_bytes(b"unreadable")
    assert other_day_files
    assert_rows_equal(
        ingest_reports((4, 1, 100), (5, 1, 300)).select("day_of_month", "n_flights"),
        [(1, 2), (2, 2)],
    )
    with pytest.raises(ValueError, match="number of buckets"):
        flights.keep_daily_delays(spark, f"{tmp_path}/in", f"{tmp_path}/out", buckets=3)


def test_exams_are_imputed_exactly_once_from_stored_statistics(spark, table, tmp_path):
    valid_values = (1, 0, 4, 2, 120.0, 8.0, 1.0)
    heart.learn_repairs(
        spark, table(heart.EXAM_SCHEMA, (0, *valid_values)), f"{tmp_path}/statistics"
    )
    for key in (1, 2):
        table(
            heart.EXAM_SCHEMA, (key, 9, None, 0, None, None, None, 7.0)
        ).write.parquet(f"{tmp_path}/in", mode="append")
        imputed_df = heart.repair_arrivals(
            spark, f"{tmp_path}/in", f"{tmp_path}/statistics", f"{tmp_path}/out"
        ).table
        delete_checkpoint_commit(tmp_path / "out", key - 1)
    assert_rows_equal(imputed_df, [(1, *valid_values), (2, *valid_values)])
