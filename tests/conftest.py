"""Shared fixtures for the SparkSession and input tables.

TEST_DATA_DIR is the directory containing sf0.001, sf0.01 and sf0.1. By default, jobs are tested on
the smallest dataset with edge-case rows added. Set TEST_SCALES=sf0.01,sf0.1 to use those scale
factors instead.
"""

from __future__ import annotations

import os

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.settings import use_tiny_limits
from tests.support.tables import get_test_data_dir, load_tables
from topostack.session import build_session

EDGE_CASE_DATASET = "awkward"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset so that time-zone-dependent results fail the tests.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_SCALES", EDGE_CASE_DATASET).split(",")
)
def tables(request, tmp_path_factory):
    if request.param == EDGE_CASE_DATASET:
        return load_tables(
            write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))
        )
    return load_tables(get_test_data_dir(request.param))


@pytest.fixture
def tiny_limits(spark):
    with use_tiny_limits(spark):
        yield
