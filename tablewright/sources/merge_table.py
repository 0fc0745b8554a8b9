"""A Parquet table that applies versioned batches of upserts exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from tablewright import storage
from tablewright.functions.columns import as_schema, column
from tablewright.sources.tables import inline_table

VERSION_COLUMN = "version"
CHANGES_MARKER = "_CHANGES"
SNAPSHOT_MARKER = "_SNAPSHOT"


class MergeTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size rather than table size.

    Each batch is written to its own ``version=N`` directory and committed with a marker file, so an interrupted
    write leaves the table unchanged. Reads merge the latest snapshot with later batches, and every
    ``compact_every`` batches the result is compacted into a new snapshot. Versions older than the latest snapshot
    are never read again and can be expired by a retention policy.

    ``merge`` maps column names to aggregates that combine a key's existing and new rows. Each aggregate must be
    associative. Columns without one take the latest value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: dict[str, Column] | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self.merge = merge or {}
        self.compact_every = compact_every

    def last_version(self) -> int | None:
        return max(self._live_versions(), default=None)

    def read(self) -> DataFrame:
        versions = self._live_versions()
        versioned_df = self._scan(versions)
        return (
            self._merged(versioned_df)
            if len(versions) > 1
            else versioned_df.drop(VERSION_COLUMN)
        )

    def upsert(self, rows: DataFrame, version: int, compact: bool = False) -> None:
        """Upsert a batch with one row per key. Versions must increase; reapplying a version is a no-op."""
        versions = self._live_versions()
        if versions and version <= max(versions):
            return
        rows = rows.select(
            *[column(field.name).cast(field.dataType) for field in self.schema]
        )
        compact = compact or len(versions) >= self.compact_every
        if compact and versions:
            rows = self._merged(
                self._scan(versions).unionByName(
                    rows.withColumn(VERSION_COLUMN, lit(version))
                )
            )
        rows.write.parquet(self._folder(version), mode="overwrite")
        storage.write_marker(
            self.spark,
            f"{self._folder(version)}/{SNAPSHOT_MARKER if compact else CHANGES_MARKER}",
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        agg_exprs = [
            self.merge.get(name, max_by(column(name), VERSION_COLUMN)).alias(name)
            for name in value_cols
        ]
        return (
            rows.groupBy(*map(column, self.keys))
            .agg(*agg_exprs)
            .select(*map(column, self.schema.names))
        )

    def _scan(self, versions: list[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, LongType())])
        if not versions:
            return inline_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def _live_versions(self) -> list[int]:
        """Return the committed versions from the latest snapshot onward, newest first."""
        prefix = f"{VERSION_COLUMN}="
        version_dirs = [
            name
            for name in storage.list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        live_versions = []
        for version in sorted(
            (int(name.removeprefix(prefix)) for name in version_dirs), reverse=True
        ):
            if storage.exists(self.spark, f"{self._folder(version)}/{CHANGES_MARKER}"):
                live_versions.append(version)
            elif storage.exists(
                self.spark, f"{self._folder(version)}/{SNAPSHOT_MARKER}"
            ):
                return [*live_versions, version]
        return live_versions

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"
