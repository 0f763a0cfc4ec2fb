"""Shared fixtures for the Spark session and source directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyfold.session import build_session
from tests.awkward import EDGE_CASE_ROWS
from tests.builders import write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tallyfold tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The hundreds of test queries are too short to benefit from optimised JIT compilation.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample sources at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, data_dir, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample sources plus the edge-case rows."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS, data_dir / "sf0.001"
    )


@pytest.fixture
def sources(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a source directory factory taking rows by table name. Other tables are empty."""
    return lambda **rows: write_sources(tmp_path_factory.mktemp("sources"), rows)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
