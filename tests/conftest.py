"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.liveUpdate.period", "0")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def folder(sample_folder, tmp_path_factory):
    """Return a directory containing the sample tables with edge-case rows added."""
    return write_edge_case_tables(Path(sample_folder), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_folder(small_folder, tmp_path_factory):
    """Return a directory containing the smallest tables with the same edge-case rows added.

    At this scale the data is skewed: a single text accounts for a third of all reviews.
    """
    return write_edge_case_tables(Path(small_folder), tmp_path_factory.mktemp("odd"))
