"""Shared fixtures for the Spark session and test shops."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from shelfcast.plans.warehouse import Warehouse
from shelfcast.session import build_session
from shelfcast.shop import Shop
from tests.odd_rows import generate_edge_case_tables
from tests.support import sample_dir, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs gain nothing from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Realistic feeds for about 40 products."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> Shop:
    """Realistic feeds for about 400 products, which is enough to evaluate a model."""
    return Shop(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case feeds with many nulls, duplicates, ties and late-arriving rows."""
    return write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd_shop(spark: SparkSession, odd_dir: str) -> Shop:
    return Shop(spark, odd_dir)


@pytest.fixture
def make_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Shop]:
    """A factory that builds a shop from the rows of its raw tables."""
    return lambda **tables: Shop(
        spark, write_shop(tmp_path_factory.mktemp("shop"), **tables)
    )


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"), f"silver_{uuid.uuid4().hex}_")
