import os
from pathlib import Path

import pytest

from tablewright.session import start_session
from tablewright.sources.tables import inline_table
from tests.support import settings, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Tests run thousands of tiny jobs, where the overhead of the JVM's optimising JIT compiler outweighs the speedup.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = start_session(
        "tablewright tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: inline_table(spark, rows, schema)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that tiny tables shuffle into multiple partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tiny_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(Path(tiny_data), data_dir)
    return str(data_dir)
