"""Store a report as a plain Parquet directory that external consumers read directly by path."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.progress import logged
from ledgerlight.storage import files, tables

log = logging.getLogger(__name__)


class PlainFolder:
    """A Parquet directory that is overwritten by swapping in a fully written staging directory.

    New data is staged under ``PATH_versions``, where previous versions are also archived; nothing
    is deleted. The path doesn't exist between the swap's two renames. This gap is brief on a file
    system but longer on an object store. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = f"{self.path}_versions"

    def read(self) -> DataFrame:
        """Read the current data, falling back to the previous version after an interrupted swap.

        The returned DataFrame is valid until the next write.
        """
        versions = reversed(files.names_in(self.spark, self._versions))
        candidate_paths = [
            self.path,
            *(f"{self._versions}/{name}/replaced" for name in versions),
        ]
        existing_paths = (
            path for path in candidate_paths if files.exists(self.spark, path)
        )
        return self.spark.read.parquet(next(existing_paths, self.path))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the data and schema. The input query may read from this same directory."""
        version_dir = files.next_numbered_path(self.spark, self._versions, "write")
        staging_path = f"{version_dir}/new"
        backup_path = f"{version_dir}/replaced"
        with logged(log, f"replace folder {self.path}"):
            tables.write_sealed(rows, staging_path)
            if target_existed := files.exists(self.spark, self.path):
                files.rename(self.spark, self.path, backup_path)
            try:
                files.rename(self.spark, staging_path, self.path)
            except BaseException:
                if target_existed:
                    files.rename(self.spark, backup_path, self.path)
                raise
            self.spark.catalog.refreshByPath(self.path)
