"""Publish report tables to the Spark catalog."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.progress import logged
from ledgerlight.storage import files
from ledgerlight.storage.scratch import new_scratch_path
from ledgerlight.storage.tables import StoredTable, Table

log = logging.getLogger(__name__)


class NamedTable:
    """A Parquet table exposed through a catalog view that is repointed after each committed write.

    If a physical table already has the name, it serves reads until the first write. That write
    renames it to ``NAME_replaced_...``, preserving its data, and creates the view in its place.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.stored = StoredTable(spark, path)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        try:
            return self.stored.read()
        except FileNotFoundError:
            if not self._real_table_type():
                raise
            return self.spark.table(_quote_table_name(self.name))

    def replace(self, rows: DataFrame) -> None:
        """Write a new version, then publish its data and schema in a single catalog statement."""
        with logged(log, f"replace table {self.name}"):
            table_type = self._real_table_type()
            if table_type == "MANAGED":
                self._require_own_folder()
            if table_type and self.stored.exists():
                self.stored.pin()
            self.stored.replace(rows)
            view = _quote_table_name(self.name)
            location = _quote_identifier(
                files.qualify_path(self.spark, self.stored.latest_folder())
            )
            with self._table_set_aside() if table_type else nullcontext():
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{location}"
                )
            self.stored.pin()

    def _real_table_type(self) -> str | None:
        """Return MANAGED or EXTERNAL for a physical table, or None for a view or an unused name."""
        catalog = self.spark.catalog
        name = _quote_table_name(self.name)
        table_type = (
            catalog.getTable(name).tableType if catalog.tableExists(name) else None
        )
        return table_type if table_type in ("MANAGED", "EXTERNAL") else None

    def _require_own_folder(self) -> None:
        """Validate that the output path is outside the managed table's location.

        Renaming a managed table moves its directory, which would also move the new data.
        """
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {_quote_table_name(self.name)}"
        ).collect()
        location = {row.col_name: row.data_type for row in metadata}["Location"]
        output_dir, managed_dir = (
            files.qualify_path(self.spark, path)
            for path in (self.stored.path, location)
        )
        if f"{output_dir}/".startswith(f"{managed_dir}/"):
            raise ValueError(
                f"Publish {self.name} outside the folder Spark manages: {managed_dir}"
            )

    @contextmanager
    def _table_set_aside(self) -> Iterator[None]:
        """Rename the existing table to a backup name, rolling back if the block fails."""
        name = _quote_table_name(self.name)
        backup_name = _quote_table_name(f"{self.name}_replaced_{uuid.uuid4().hex[:8]}")
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
        try:
            yield
        except BaseException:
            self.spark.sql(f"ALTER TABLE {backup_name} RENAME TO {name}")
            raise
        log.warning(
            "The table that was %s is kept as %s until you drop it", name, backup_name
        )


class DeltaTable:
    """A Delta table identified by catalog name or path. Requires the Delta Lake package."""

    def __init__(self, spark: SparkSession, name_or_path: str):
        self.spark = spark
        self.address = name_or_path
        self._by_path = "/" in name_or_path

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        reader = self.spark.read.format("delta")
        return (
            reader.load(self.address) if self._by_path else reader.table(self.address)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the data and schema in a single Delta transaction."""
        writer = (
            rows.write.format("delta")
            .mode("overwrite")
            .option("overwriteSchema", "true")
        )
        with logged(log, f"replace table {self.address}"):
            if self._by_path:
                writer.save(self.address)
            else:
                writer.saveAsTable(self.address)


@dataclass(frozen=True)
class Target:
    """Report destination: Parquet or Delta tables in a directory, or managed Delta tables.

    ``paths`` and ``names`` override the location and catalog name of individual tables. Both are
    keyed by the table's default name.
    """

    folder: str | None = None
    format: str = "parquet"
    database: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.format not in ("parquet", "delta"):
            raise ValueError(
                f"The target format must be 'parquet' or 'delta', not {self.format!r}"
            )
        if self.format == "parquet" and self.folder is None:
            raise ValueError("A Parquet target needs a folder")

    def name_of(self, table: str) -> str:
        """Return a report table's catalog name, qualified with the database if one is set."""
        name = self.names.get(table, table)
        return f"{self.database}.{name}" if self.database else name

    def table(self, spark: SparkSession, name: str) -> Table:
        """Return a handle to the named report table, which may not exist yet."""
        qualified_name = self.name_of(name)
        if self.folder is None and name not in self.paths:
            return DeltaTable(spark, qualified_name)
        path = self.paths.get(name, f"{self.folder}/{name}")
        if self.format == "delta":
            return DeltaTable(spark, path)
        return NamedTable(spark, qualified_name, path)


def publish(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Overwrite the named Parquet table in ``output`` or a new shared path, and read it back."""
    spark = df.sparkSession
    table = Target(output or new_scratch_path(spark, "reports")).table(spark, name)
    table.replace(df)
    return table.read()


def _quote_table_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
