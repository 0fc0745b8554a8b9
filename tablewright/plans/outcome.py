"""Job result type and reporting helpers."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tablewright.execution import collect_bounded

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 100_000


@dataclass(frozen=True)
class JobResult:
    """A job's output table, report metrics and optional trained model. The metrics are logged on creation."""

    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)
    model: PipelineModel | None = None

    def __post_init__(self):
        for name, value in self.report.items():
            log.info("%s: %s", name, value)


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary DataFrame (one row per column, class or bin) as a list of dicts for a report."""
    return [
        row.asDict()
        for row in collect_bounded(summary_df, MAX_REPORT_ROWS, "rows in a report")
    ]
