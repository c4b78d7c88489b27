"""Shared fixtures for the Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import duckdb
import pytest

from barmill.session import get_spark

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder of tables below TEST_DATA_DIR"
    )
    parser.addoption(
        "--conf", action="append", default=[], help="Spark setting as KEY=VALUE"
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    settings.update(
        setting.split("=", 1) for setting in request.config.getoption("--conf")
    )
    session = get_spark("barmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each sample table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection
