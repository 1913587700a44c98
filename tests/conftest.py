"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerlight.operators.skew import MIN_ROWS_SETTING
from ledgerlight.sources.folder import BankTables
from tests.banks import generate_edge_case_tables, write_bank

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-table query plans: disable automatic broadcast joins and split skewed keys."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_ROWS_SETTING: "1"})


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to a bank dataset with about 40,000 transactions."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Path to a bank dataset with about 400,000 transactions."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Path to a small bank dataset of edge cases: boundary values, ties, nulls and duplicates."""
    return write_bank(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Path to a bank dataset whose tables are all empty."""
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_bank(spark, tmp_path_factory) -> Callable[..., BankTables]:
    """Build ``BankTables`` from rows keyed by table name. Omitted tables are empty."""

    def build(**tables: list) -> BankTables:
        return BankTables(spark, write_bank(tmp_path_factory.mktemp("bank"), **tables))

    return build
