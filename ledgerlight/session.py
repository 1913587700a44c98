"""Helpers for managing Spark sessions and running independent actions concurrently."""

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgerlight.progress import logged

log = logging.getLogger(__name__)


@contextmanager
def session_scope(
    spark: SparkSession | None = None,
    app_name: str = "ledgerlight",
    hive_support: bool = False,
) -> Iterator[SparkSession]:
    """Yield the given or active session. If there is none, create one and stop it on exit.

    Master, memory and shuffle partitions are left to ``spark-submit`` and the cluster's defaults.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is not None:
        yield spark
        return

    with logged(log, "open a Spark session"):
        builder = SparkSession.builder.appName(app_name)
        spark = (builder.enableHiveSupport() if hive_support else builder).getOrCreate()
        spark.sparkContext.setLogLevel("WARN")
    try:
        yield spark
    finally:
        spark.stop()
        log.info("Stopped the Spark session")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently, wait for all of them, and raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
