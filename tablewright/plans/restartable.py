"""Resumable workflow runs with per-stage checkpoints."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.files import scan_csv_typed, sink_csv, sink_parquet
from tablewright.storage import read_marker, write_marker

log = logging.getLogger(__name__)

UNFINISHED_MARKER = "_unfinished_run"


@dataclass(frozen=True)
class Run:
    """A workflow run that checkpoints its stages in a work folder.

    Restarting with the same ``run_id`` skips completed stages. A different ID starts a new run, which reruns
    every stage and overwrites its output.
    """

    spark: SparkSession
    folder: str
    run_id: str
    retries: int = 1

    @classmethod
    def begin(
        cls, spark: SparkSession, folder: str, run_id: str | None, settings: Any
    ) -> "Run":
        """Start or resume a run.

        If ``run_id`` is None, resume the folder's last run if it did not :meth:`finish` and had the same ``settings``.
        """
        marker_path = f"{folder}/{UNFINISHED_MARKER}"
        if run_id is None:
            last_run = _read_run_state(spark, marker_path)
            run_id = (
                last_run["run_id"]
                if last_run.get("settings") == repr(settings)
                else uuid.uuid4().hex
            )
        write_marker(
            spark,
            marker_path,
            json.dumps({"run_id": run_id, "settings": repr(settings)}),
        )
        return cls(spark, folder, run_id)

    def finish(self) -> None:
        write_marker(self.spark, f"{self.folder}/{UNFINISHED_MARKER}")

    def stage(self, name: str, action: Callable[[], Any]) -> Any:
        """Execute a stage unless this run has already completed it.

        The result must be JSON-serializable and is saved for reuse when the run resumes.
        """
        marker_path = f"{self.folder}/_stages/{name}"
        state = _read_run_state(self.spark, marker_path)
        if state.get("run_id") != self.run_id:
            # Invalidate any earlier run's checkpoint before its output is overwritten.
            write_marker(self.spark, marker_path)
            state_json = json.dumps(
                {"run_id": self.run_id, "result": self._attempt(name, action)}
            )
            write_marker(self.spark, marker_path, state_json)
            state = json.loads(state_json)
        return state["result"]

    def table(
        self, name: str, build: Callable[[], DataFrame], as_csv: bool = False
    ) -> DataFrame:
        """Execute a stage that writes table ``name`` as Parquet or as CSV with a header, then read the table back."""
        path = f"{self.folder}/{name}"

        def write_table() -> dict:
            df = build()
            (sink_csv if as_csv else sink_parquet)(df, path)
            return df.schema.jsonValue()

        schema = StructType.fromJson(self.stage(name, write_table))
        if as_csv:
            return scan_csv_typed(self.spark, path, schema, header=True)
        return self.spark.read.schema(schema).parquet(path)

    def _attempt(self, name: str, action: Callable[[], Any]) -> Any:
        for _ in range(self.retries):
            try:
                return action()
            except Exception:
                log.warning("Stage %s failed and is tried again", name, exc_info=True)
        return action()


def _read_run_state(spark: SparkSession, marker_path: str) -> dict:
    """Parse a marker file as JSON, returning an empty dict if it is missing, empty or partially written."""
    try:
        return json.loads(read_marker(spark, marker_path) or "{}")
    except json.JSONDecodeError:
        return {}
