"""Aggregate expressions over pre-aggregated row counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def count_where(condition: Column, count_column: str) -> Column:
    """Sum ``count_column`` over the rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_column))), lit(0))
