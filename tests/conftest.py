"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from statloom.session import get_session, session_settings
from statloom.sources.store import ResultStore
from tests.samples import OTHER_TABLES, ROW_TABLES, copy_tables, disturb

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Thresholds low enough that a few rows trigger the code paths for very large tables.
TINY_LIMITS = {
    "spark.statloom.windowRows": 2,
    "spark.statloom.broadcastBytes": 300,
    "spark.statloom.collectRows": 3,
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def disturbed(small, tmp_path_factory) -> str:
    return copy_tables(small, tmp_path_factory.mktemp("disturbed"), disturb)


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> str:
    tables_to_empty = {*ROW_TABLES, *OTHER_TABLES} - {"complaint_trees"}
    return copy_tables(
        small,
        tmp_path_factory.mktemp("empty"),
        lambda table: table.slice(0, 0),
        tables_to_empty,
    )


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path / "results"))


@pytest.fixture(params=["small_table_plan", "large_table_plan"])
def both_plans(request, spark):
    """Run a test once with the default limits and once with limits that force the distributed code paths."""
    with session_settings(
        spark, TINY_LIMITS if request.param == "large_table_plan" else {}
    ):
        yield
