import os
from pathlib import Path

import duckdb
import pytest

from logweir.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import FileStreamHarness, session_setting


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("logweir tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(sample_tables, tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(Path(sample_tables), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(tables):
    """Return a DuckDB connection with a view for each table in `tables`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(tables).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


@pytest.fixture
def tiny_arrow_batches(spark):
    """Reduce the Arrow batch size so that groups reach Python workers in multiple batches."""
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield
