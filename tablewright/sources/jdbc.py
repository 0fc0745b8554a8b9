"""JDBC table readers and writers. Connection details come from configuration and are never hardcoded."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from tablewright.functions.columns import present
from tablewright.storage import is_local_mode

SETTINGS_PREFIX = "spark.tablewright.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
MAX_LOAD_ATTEMPTS = 3
# Derby signals a successful database drop by raising an exception with this SQLSTATE.
CONNECTION_FAILURE_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and additional Spark JDBC options, such as ``user`` and ``password``.

    The ``numPartitions`` option limits the number of concurrent connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database given by ``spark.tablewright.jdbc.url`` and its sibling settings, if there is one."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database for running a job without a server. Requires local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
            )
        # Derby would otherwise leave a log file in the working directory.
        system = spark.sparkContext._jvm.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def source_options(self) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options, "url": self.url}


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary embedded database and drop it on exit to free its memory."""
    database = Database.embedded(spark)
    driver_manager = spark.sparkContext._jvm.java.sql.DriverManager
    driver_manager.getConnection(database.url).close()
    try:
        yield database
    finally:
        try:
            driver_manager.getConnection(database.url.replace(";create=", ";drop="))
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != CONNECTION_FAILURE_SQLSTATE:
                raise


def sink_jdbc(df: DataFrame, database: Database, table: str) -> None:
    """Create or replace a database table with matching column types. NaN is stored as null.

    A task that fails just after committing is retried and inserts duplicate rows. The row count is therefore
    validated after each write, and the load is retried on a mismatch.
    """
    normalized_df = df.withColumns({name: present(df, name) for name in df.columns})
    expected_count = df.count()
    for _ in range(MAX_LOAD_ATTEMPTS):
        normalized_df.write.format("jdbc").options(
            **database.source_options(), dbtable=table
        ).save(mode="overwrite")
        if (
            _run_aggregate_query(
                df.sparkSession, database, f"SELECT COUNT(*) AS n FROM {table}"
            )[0]
            == expected_count
        ):
            return
    raise RuntimeError(
        f"{table} does not hold the {expected_count:,} rows that were written to it"
    )


def scan_jdbc(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a database table. Set ``split_by`` to an integer partition column to read ranges in parallel."""
    reader = spark.read.format("jdbc").options(
        **database.source_options(), dbtable=table
    )
    if split_by is None:
        return reader.load()
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    )
    quoted_col = dialect.quoteIdentifier(split_by)
    lo, hi = _run_aggregate_query(
        spark,
        database,
        f"SELECT MIN({quoted_col}) AS lo, MAX({quoted_col}) AS hi FROM {table}",
    )
    return reader.options(
        partitionColumn=split_by, lowerBound=lo or 0, upperBound=hi or 0
    ).load()


def _run_aggregate_query(
    spark: SparkSession, database: Database, aggregate_query: str
) -> Row:
    return (
        spark.read.format("jdbc")
        .options(**database.source_options(), query=aggregate_query)
        .load()
        .first()
    )
