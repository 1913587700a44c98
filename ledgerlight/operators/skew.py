"""Partition sizing and detection of heavy (skewed) keys, to keep tasks small.

Both affect only how work is distributed, never the results, so estimates are sufficient.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from ledgerlight.session import session_setting
from ledgerlight.storage.scratch import materialize

# Session setting: keys with fewer rows than this are never worth splitting.
MIN_ROWS_SETTING = "spark.ledgerlight.skew.minRows"
DEFAULT_MIN_ROWS = 10_000
# Session setting: on-disk bytes of the source table per shuffle task. In hash tables and sorts,
# rows take about 25 times as much space as they do in Parquet.
TASK_BYTES_SETTING = "spark.ledgerlight.shuffle.bytesPerTask"
DEFAULT_TASK_BYTES = 4 * 2**20

# Expected number of sampled rows for the smallest key worth splitting.
_MIN_SAMPLE_HITS = 100
# A heavy key is split so that at least this many splits make up an average shuffle partition.
_SPLITS_PER_PARTITION = 4
# A scan holds rows only to aggregate or shuffle them, so it can read several tasks' worth of bytes.
_TASKS_PER_SPLIT = 4
# AQE settings that control the size of coalesced shuffle partitions.
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if source table sizes require it."""
    return max(get_shuffle_partitions(rows.sparkSession), _estimate_task_count(rows))


def is_large(rows: DataFrame) -> bool:
    """Check if the rows need more tasks than Spark guarantees after coalescing: one per core."""
    spark = rows.sparkSession
    guaranteed_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return _estimate_task_count(rows) > guaranteed_tasks


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with table size to keep tasks small.

    Without an explicit count, Spark coalesces partitions by compressed size, producing tasks with
    millions of narrow rows. Every aggregation and sort in such a task would have to hold them all.
    """
    if is_large(rows):
        return rows.repartition(estimate_partitions(rows), *keys)
    return rows.repartition(*keys)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize large inputs using small tasks in every stage; return other inputs unchanged.

    This covers scans and the shuffles Spark plans for aggregations, joins and windows. Unlike
    ``repartition_by_keys``, it allows map-side aggregation, so a heavy key cannot overload a task.
    """
    if not is_large(rows):
        return rows
    with _small_task_settings(rows):
        return materialize(rows)


@contextmanager
def _small_task_settings(rows: DataFrame) -> Iterator[None]:
    spark = rows.sparkSession
    task_bytes = _get_task_bytes(rows.sparkSession)
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = min(sql_conf.filesMaxPartitionBytes(), task_bytes * _TASKS_PER_SPLIT)
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)),
        session_setting(
            spark, "spark.sql.shuffle.partitions", str(estimate_partitions(rows))
        ),
        session_setting(spark, _ADVISORY_PARTITION_SIZE_SETTING, str(task_bytes)),
        session_setting(
            spark, _MIN_PARTITION_SIZE_SETTING, str(math.ceil(task_bytes / 4))
        ),
    ):
        yield


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the largest source table, or return 0 if no size is known."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = [
        leaf.stats().sizeInBytes()
        for leaf in sources
        if leaf.nodeName().endswith("Relation")
    ]
    max_size = max((size for size in sizes if size < unknown_size), default=0)
    return math.ceil(max_size / _get_task_bytes(spark))


class HeavyKeys:
    """Skewed keys that would each fill over half a shuffle partition, and their split counts.

    They are estimated lazily, in one pass over the key columns. There can be at most two such keys
    per partition, which bounds the data collected to the driver.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys

    def exist(self) -> bool:
        """Check if any key is heavy."""
        return bool(self._hashes_by_pieces)

    def total_pieces(self) -> int:
        """Return the total split count of all heavy keys: at most eight per shuffle partition."""
        return sum(
            splits * len(hashes) for splits, hashes in self._hashes_by_pieces.items()
        )

    def pieces(self, keys: Sequence[Column | str]) -> Column:
        """Return the split count for each row's key; 1 unless the key is heavy."""
        splits = lit(1)
        for count, hashes in self._hashes_by_pieces.items():
            splits = when(xxhash64(*keys).isin(*hashes), count).otherwise(splits)
        return splits

    @cached_property
    def _hashes_by_pieces(self) -> dict[int, list[int]]:
        spark = self._rows.sparkSession
        num_partitions = estimate_partitions(self._rows)
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        fraction = min(1.0, _MIN_SAMPLE_HITS / min_rows)
        sorted_counts = (
            self._rows.sample(fraction, seed=0)
            .select(xxhash64(*self._keys).alias("key_hash"))
            .rollup("key_hash")
            .count()
            .filter(col("count") >= min_rows * fraction)
            .orderBy(desc("count"))
        )
        counts_by_hash = dict(sorted_counts.take(2 * num_partitions + 1))
        sample_size = counts_by_hash.pop(None, 0)

        hashes_by_splits = defaultdict(list)
        for key_hash, count in counts_by_hash.items():
            partitions_filled = count * num_partitions / sample_size
            if partitions_filled > 0.5:
                max_useful_splits = max(count / fraction / min_rows, 2)
                splits = min(
                    partitions_filled * _SPLITS_PER_PARTITION, max_useful_splits
                )
                # Rounding to powers of two limits the distinct counts, which keeps the plan small.
                hashes_by_splits[2 ** math.ceil(math.log2(splits))].append(key_hash)
        return hashes_by_splits


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys`` and split by whether their group fits in one task.

    The ``light`` groups are shuffled by key once, and later aggregations, windows and deduplication
    reuse that partitioning. The ``heavy`` groups are not repartitioned, so Spark can aggregate them
    map-side first; ``pieces`` is the number of tasks they need.
    """

    keys: Sequence[str]
    light: DataFrame
    heavy: DataFrame
    pieces: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], heavy: HeavyKeys | None = None
    ) -> "Groups":
        """Split rows using the given skew estimate or a new one. With no keys, use one group."""
        if not keys:
            return cls(
                keys,
                rows.filter(lit(False)),
                rows,
                get_shuffle_partitions(rows.sparkSession),
            )
        heavy = heavy or HeavyKeys(rows, keys)
        is_heavy = heavy.pieces(keys) > 1
        light = repartition_by_keys(rows.filter(~is_heavy), *keys)
        return cls(keys, light, rows.filter(is_heavy), heavy.total_pieces())

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Groups":
        """Apply ``func``, which must keep the key columns and never combine rows across groups."""
        return replace(self, light=func(self.light), heavy=func(self.heavy))

    def distinct(self) -> "Groups":
        """Deduplicate each group's rows. Heavy groups from large tables are materialized."""
        deduped = self.transform(lambda rows: rows.distinct())
        return (
            replace(deduped, heavy=materialize_in_small_tasks(deduped.heavy))
            if self.pieces
            else deduped
        )

    @contextmanager
    def computed_once(self) -> Iterator["Groups"]:
        """Compute the groups eagerly and persist them for reuse until the context exits.

        Light groups are cached on disk, since writing them to a table would force another shuffle.
        """
        try:
            with _small_task_settings(self.light):
                self.light.persist(StorageLevel.DISK_ONLY).count()
                heavy = materialize(self.heavy) if self.pieces else self.heavy
            yield replace(self, heavy=heavy)
        finally:
            self.light.unpersist()

    def rows(self) -> DataFrame:
        """Return the union of the light and heavy rows."""
        return self.light.unionByName(self.heavy)
