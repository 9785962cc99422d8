"""Shared fixtures.

By default, queries are tested on the smallest dataset with edge-case rows appended. ``--tables`` selects
another directory under ``TEST_DATA_DIR``, and ``--tight`` runs the queries with very low size limits.
"""

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from starsieve import settings
from starsieve.sources.tables import SCHEMAS, table_path
from tests.awkward_rows import write_edge_case_tables

# Low enough that a few hundred rows trigger the code paths for hot keys and very large tables.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES: 0,
    settings.CELL_PAIRS: 9,
    settings.BLOCK_ROWS: 24,
    settings.TASK_ROWS: 100,
    settings.TILE_SIZE: 32,
    settings.FILE_ROWS: 100,
    settings.MAX_LOOKUP_KEYS: 50,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="a folder under TEST_DATA_DIR to run the queries on"
    )
    parser.addoption(
        "--tight", action="store_true", help="run the queries under tiny size limits"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Tests run many tiny jobs, so code compilation dominates their runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "3g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    for limit, value in TIGHT_LIMITS.items():
        spark.conf.set(limit.key, value)
    yield
    for limit in TIGHT_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture(autouse=True)
def tight_limits_on_request(request):
    if request.config.getoption("--tight") and {"spark", "tables"} <= set(
        request.fixturenames
    ):
        request.getfixturevalue("tight_limits")


@pytest.fixture(params=["usual limits", "tight limits"])
def either_route(request):
    """Run a test twice: with default limits, and with limits that force the code paths for large or skewed inputs."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> str:
    """Return the directory containing the input tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    if dataset := request.config.getoption("--tables"):
        return str(data_dir / dataset)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def sql(tables):
    """Yield a function that runs a DuckDB statement on the input tables and returns a pandas DataFrame."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(tables, name)).create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table().to_pandas()
