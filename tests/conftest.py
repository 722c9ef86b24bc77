"""Shared fixtures for the Spark session, warehouses, databases and test datasets."""

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from seatwise.session import build_session
from seatwise.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables, write_tables
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local Spark session with a non-UTC time zone, to catch results that depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to exercise the plans used for large inputs."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture
def database_url() -> str:
    """Return the JDBC URL of an empty in-memory Derby database in Spark's JVM."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    """Return a directory of tables with nulls, duplicates, malformed values and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "messy_data", "empty_data"])
def any_data(request) -> str:
    """Parametrize a test over all datasets. The messy dataset runs with the `as_if_large` config."""
    if request.param == "messy_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
