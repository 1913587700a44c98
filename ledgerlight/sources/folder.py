"""Read bank tables stored as ``NAME.parquet`` files or directories under a base directory."""

import logging
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgerlight import schemas
from ledgerlight.progress import logged
from ledgerlight.storage import files

log = logging.getLogger(__name__)


class Source(Protocol):
    """Interface to a source system read by the report and snapshot jobs."""

    # Whether a DataFrame from ``read`` returns the same rows each time it is evaluated.
    repeatable: ClassVar[bool]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a bank table with all of its source columns."""


@dataclass(frozen=True)
class FolderSource:
    """Parquet source that infers each table's schema from its files."""

    folder: str

    # Spark lists a table's files once, so files that arrive later are excluded.
    repeatable: ClassVar[bool] = True

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a bank table with all columns in its Parquet files."""
        with logged(log, f"read {table} from {self.folder}"):
            return spark.read.parquet(table_path(self.folder, table))


@dataclass(frozen=True)
class BankTables:
    """Parquet table reader that uses explicit schemas, so planning triggers no Spark jobs."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[table])
        return reader.parquet(table_path(self.folder, table))

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream the table's existing files, oldest first, followed by new files as they arrive."""
        if not files.exists(self.spark, table_path(self.folder, table)):
            raise FileNotFoundError(table_path(self.folder, table))
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        # File streams treat a literal path as a directory; a glob also matches a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schemas.ACCOUNTS)

    @property
    def transactions(self) -> DataFrame:
        return self.read(schemas.TRANSACTIONS)

    @property
    def branches(self) -> DataFrame:
        return self.read(schemas.BRANCHES)

    @property
    def branch_details(self) -> DataFrame:
        return self.read(schemas.BRANCH_DETAILS)

    @property
    def stored_report(self) -> DataFrame:
        return self.read(schemas.STORED_REPORT)

    @property
    def detail_changes(self) -> DataFrame:
        return self.read(schemas.DETAIL_CHANGES)

    @property
    def account_changes(self) -> DataFrame:
        return self.read(schemas.ACCOUNT_CHANGES)

    @property
    def customer_reviews(self) -> DataFrame:
        return self.read(schemas.CUSTOMER_REVIEWS)


def table_path(folder: str, table: str) -> str:
    """Return the table's Parquet path under ``folder``."""
    return f"{folder}/{table}.parquet"
