from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from parcelbook.session import build_session
from parcelbook.sources.landing import Landing
from parcelbook.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_records
from tests.records import LandingBuilder


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone with DST; results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler; its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides):
        original = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    builder = LandingBuilder(tmp_path_factory.mktemp("awkward"))
    builder(**generate_edge_case_records(seed=1))
    return builder.location


@pytest.fixture
def land(tmp_path) -> LandingBuilder:
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def landing(spark, land) -> Landing:
    return Landing(spark, land.location)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
