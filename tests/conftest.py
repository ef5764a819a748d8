"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from offerloom import build_session
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder
from tests import made_up_bank
from tests.sql_checks import SqlResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with about 1,500 customers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample inputs in sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_sql(sample_dir) -> SqlResults:
    return SqlResults(sample_dir)


@pytest.fixture(scope="session")
def bank_dir(tmp_path_factory) -> str:
    """Write a small synthetic dataset with many edge-case rows and return its path."""
    return made_up_bank.save(
        made_up_bank.generate_tables(), tmp_path_factory.mktemp("bank")
    )


@pytest.fixture(scope="session")
def bank_sql(bank_dir) -> SqlResults:
    return SqlResults(bank_dir)


@pytest.fixture(scope="session")
def bank(spark, bank_dir) -> Inputs:
    return Inputs(spark, bank_dir)


@pytest.fixture
def out(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "out"))
