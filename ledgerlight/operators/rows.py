"""Helpers to select, count, replicate and union whole rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from ledgerlight.operators.skew import get_shuffle_partitions

# The order in which change log entries are applied.
CHANGE_ORDER = ("changed_at", "change_id")

_COPIES_PER_CHUNK = 10_000


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest row per key. Partial aggregation shuffles only one row per key and task."""
    value_columns = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(rows.columns)
    )


def count_copies(rows: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` (all by default) and return each group's row count as ``copies``."""
    return rows.groupBy(*(columns or rows.columns)).agg(F.count("*").alias("copies"))


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, spreading large counts across tasks."""
    count = col(count_column)
    chunk_size = lit(_COPIES_PER_CHUNK)
    chunks = (
        rows.filter(count > chunk_size)
        .withColumn("_made", explode(sequence(lit(0), count - 1, chunk_size)))
        .repartition(get_shuffle_partitions(rows.sparkSession), "_made", *rows.columns)
        .withColumn(count_column, least(count - col("_made"), chunk_size))
        .drop("_made")
    )
    exploded_copies = explode(array_repeat(lit(0), count.cast("int"))).alias("_copy")
    all_chunks = rows.filter(count <= chunk_size).unionByName(chunks)
    return all_chunks.select("*", exploded_copies).drop(count_column, "_copy")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
