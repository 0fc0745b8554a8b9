"""Daily delay metrics from a stream of flight reports that may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablewright.execution import collect_bounded, run_concurrently
from tablewright.functions.columns import as_double, as_schema
from tablewright.plans.flights.reports import INGESTION_ORDER, FLIGHT_KEY, MONTH_KEY
from tablewright.plans.outcome import JobResult
from tablewright.sources.merge_table import MergeTable
from tablewright.sources.tables import Source, table_path
from tablewright.storage import (
    checkpoint,
    make_unique_path,
    list_names,
    read_marker,
    require_disjoint_paths,
    write_marker,
)
from tablewright.streaming.feeds import (
    FILES_PER_BATCH,
    run_available_now,
    resolve_stream_source,
    replay,
)

REPORT_SCHEMA = (
    "row_id BIGINT, loaded_at TIMESTAMP_NTZ, flight_year INT, flight_month INT, day_of_month INT, "
    "reporting_airline STRING, flight_number INT, origin STRING, cancelled DOUBLE, dep_delay DOUBLE"
)
MAX_SLICES_PER_BATCH = 1_000_000
AIRPORT_DAY_KEYS = (*MONTH_KEY, "day_of_month", "origin")
DAILY_SUMS_SCHEMA = (
    "flight_year INT, flight_month INT, day_of_month INT, origin STRING, "
    "n_flights BIGINT, n_cancelled BIGINT, n_delays BIGINT, total_delay DOUBLE"
)
# Each report's contribution to the daily totals for its airport.
METRIC_EXPRESSIONS = {
    "n_flights": "1",
    "n_cancelled": "int(cancelled <=> 1)",
    "n_delays": "int(dep_delay IS NOT NULL)",
    "total_delay": "zeroifnull(dep_delay)",
}


def keep_daily_delays(
    spark: SparkSession,
    source: Source,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = 1,
) -> JobResult:
    """Incrementally update daily metrics per airport from Parquet flight reports, including arbitrarily late ones.

    A watermark would drop late reports, and tracking every flight would make the streaming state grow without bound.
    Instead, each flight's earliest report is stored in an archive partitioned by day and by a hash of the flight key
    modulo ``buckets``. Choose enough buckets to keep each partition (``slice``) near the size of one file. A micro-batch
    reads only the partitions for its own flights and applies deltas to the daily totals. A batch retried after a
    restart ignores the rows archived by its previous attempts.
    """
    require_disjoint_paths(spark, source, output)
    reports = resolve_stream_source(
        spark,
        source,
        lambda reader, path: reader.schema(REPORT_SCHEMA).parquet(path),
        files_per_batch,
    )
    archive_path = f"{output}/reports"
    if read_marker(spark, f"{archive_path}/_BUCKETS") not in (None, "", str(buckets)):
        raise ValueError(f"{archive_path} was begun with another number of buckets")
    write_marker(spark, f"{archive_path}/_BUCKETS", str(buckets))
    daily_totals = MergeTable(
        spark,
        f"{output}/days",
        DAILY_SUMS_SCHEMA,
        AIRPORT_DAY_KEYS,
        {name: F.sum(name) for name in METRIC_EXPRESSIONS},
    )
    partition_col = concat_ws(
        "-", *MONTH_KEY, "day_of_month", pmod(xxhash64(*FLIGHT_KEY), lit(buckets))
    ).alias("slice")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.withColumns(
            {"dep_delay": as_double("dep_delay"), "batch": lit(batch_id).cast("long")}
        )
        batch_partitions = collect_bounded(
            batch_df.select(partition_col).distinct(),
            MAX_SLICES_PER_BATCH,
            "slices in one batch",
        )
        if existing_partitions := {
            f"slice={name}" for (name,) in batch_partitions
        }.intersection(list_names(spark, archive_path)):
            archived_reports = spark.read.schema(candidates.schema).parquet(
                *[f"{archive_path}/{name}" for name in existing_partitions]
            )
            candidates = candidates.unionByName(
                archived_reports.filter(col("batch") < batch_id)
            )
        changes = checkpoint(_get_first_report_changes(candidates, batch_id))
        first_reports = changes.select(*FLIGHT_KEY, "current.*", partition_col)
        first_reports = first_reports.repartition(
            spark.sparkContext.defaultParallelism, "slice"
        )
        run_concurrently(
            spark,
            [
                lambda: first_reports.write.partitionBy("slice").parquet(
                    archive_path, mode="append"
                ),
                lambda: daily_totals.upsert(_compute_daily_deltas(changes), batch_id),
            ],
        )

    report = run_available_now(reports.writeStream.foreachBatch(process_batch), output)
    mean_delay = try_divide("total_delay", "n_delays").alias("mean_dep_delay")
    return JobResult(
        daily_totals.read().select(
            *AIRPORT_DAY_KEYS, "n_flights", "n_cancelled", mean_delay
        ),
        report,
    )


def stream_flights_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored reports through :func:`keep_daily_delays` in ingestion order and return the daily metrics."""
    reports = replay(
        spark,
        table_path(data_dir, "flights"),
        as_schema(REPORT_SCHEMA).names,
        time="loaded_at",
    )
    return keep_daily_delays(
        spark, reports, make_unique_path(spark, "flight-stream")
    ).table


def _get_first_report_changes(reports: DataFrame, batch_id: int) -> DataFrame:
    """Return flights whose earliest report (``current``) is in this batch, with any report it replaces (``former``)."""
    report_struct = struct(*INGESTION_ORDER, "batch", "cancelled", "dep_delay")
    previous_first = F.min(when(col("batch") < batch_id, report_struct))
    first_reports = reports.groupBy(*FLIGHT_KEY).agg(
        F.min(report_struct).alias("current"), previous_first.alias("former")
    )
    return first_reports.filter(col("current.batch") == batch_id)


def _compute_daily_deltas(changes: DataFrame) -> DataFrame:
    signed_reports = changes.selectExpr(
        *AIRPORT_DAY_KEYS, "stack(2, 1, current, -1, former) AS (sign, report)"
    )
    return (
        signed_reports.filter("report IS NOT NULL")
        .select(*AIRPORT_DAY_KEYS, "sign", "report.*")
        .groupBy(*AIRPORT_DAY_KEYS)
        .agg(
            *[
                expr(f"sum(sign * {expression})").alias(name)
                for name, expression in METRIC_EXPRESSIONS.items()
            ]
        )
    )
