"""Controls that fail a job before it publishes figures that don't reconcile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

_MAX_DIFFERENCES_SHOWN = 4


class ReconciliationError(RuntimeError):
    """Raised when a job's output doesn't reconcile with its source."""


def require_equal(label: str, found: DataFrame, expected: DataFrame) -> None:
    """Raise unless two DataFrames of control totals have the same rows. Each is evaluated once."""
    combined = found.withColumn("_side", lit(1)).unionByName(
        expected.withColumn("_side", lit(-1))
    )
    net_counts = combined.groupBy(struct(*found.columns)).agg(
        F.sum("_side").alias("surplus")
    )
    differences = [
        f"{'found' if net_count > 0 else 'expected'} {row.asDict()}"
        for row, net_count in net_counts.filter(col("surplus") != 0).take(
            _MAX_DIFFERENCES_SHOWN
        )
    ]
    if differences:
        raise ReconciliationError(
            f"{label} don't reconcile: {'; '.join(sorted(differences))}"
        )
