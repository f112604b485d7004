"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ridelake.session import build_session
from tests.odd_rows import EDGE_CASE_TABLES
from tests.scrambled_rows import generate_fuzzed_tables
from tests.support import write_landing


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from Paris, with different DST rules, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The optimising JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir) -> str:
    """Return the landing directory of generated tables at scale factor 0.01."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> str:
    """Create a landing directory with the edge-case rows from :mod:`tests.odd_rows`."""
    return write_landing(tmp_path_factory.mktemp("handmade"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def scrambled(tmp_path_factory) -> str:
    """Create a landing directory with fuzzed rows from :mod:`tests.scrambled_rows`."""
    return write_landing(
        tmp_path_factory.mktemp("scrambled"), **generate_fuzzed_tables(seed=1)
    )
