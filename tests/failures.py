"""Fault injection helpers that fail a job in the middle of a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from ledgerlight.storage import tables

FAILURE_MESSAGE = "stopped by the test"


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra partition whose task fails."""
    error_col = raise_error(FAILURE_MESSAGE).alias(df.columns[0])
    failing_df = df.sparkSession.range(1, numPartitions=1).select(error_col)
    return df.unionByName(failing_df, allowMissingColumns=True)


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Fail writes under the folder named ``table`` and assert that the error is raised."""
    original_write = tables.write_sealed

    def write_with_failure(df: DataFrame, folder: str, **options) -> None:
        original_write(
            with_failing_task(df) if f"/{table}/" in folder else df, folder, **options
        )

    with patch.object(tables, "write_sealed", write_with_failure), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        yield
