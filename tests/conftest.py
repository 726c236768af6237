"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from millrace.session import start_session
from tests.awkward_tables import TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone where DST begins within the data's date range, to expose time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(base_dir / "shared folder"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("millrace-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Return the path to the standard dataset or its variant with nulls, duplicate rows and duplicate keys."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("There is no odd copy of the tables.")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Return the path to the smallest standard dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    """Create a dataset of handwritten edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), Path(small_dir), TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Create a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), Path(small_dir), {})
