"""Intermediate tables in the folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and tells the planner its true size.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.storage import files


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for intermediate tables, deleted on context exit or Spark shutdown.

    Created in the shared directory by default. Pass ``within`` to use another parent directory
    when the files must be on a specific file system.
    """

    def __init__(self, spark: SparkSession, within: str | None = None):
        self._spark = spark
        self._folder = f"{within or shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._paths: dict[DataFrame, str] = {}
        self._state: DataFrame | None = None
        fs, hadoop_path = files.resolve_hadoop_path(spark, self._folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a temporary Parquet table and read it back."""
        path = self.new_path()
        rows.write.parquet(path)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an iteration's state. The previous state is deleted and becomes unreadable."""
        previous_state, self._state = self._state, self.keep(rows)
        if previous_state is not None:
            self.free(previous_state)
        return self._state

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``."""
        for df in dfs:
            self._remove(self._paths.pop(df))

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, scratch_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame for downstream reuse. Its files are retained until Spark exits."""
    return Scratch(rows.sparkSession).keep(rows)
