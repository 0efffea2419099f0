"""Shared fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.folders import require_test_data_dir
from twinsift.runtime import SESSION_SETTINGS

TABLE_WRITERS = {"awkward": write_awkward_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,empty,odd,sf0.001",
        help="comma-separated inputs of the query tests: awkward, empty, or subfolders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param not in TABLE_WRITERS:
        return require_test_data_dir(request.param)
    folder = tmp_path_factory.mktemp(request.param)
    TABLE_WRITERS[request.param](folder)
    return str(folder)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session
