"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old data before the new data is written, so a failure
loses both. Instead, each write goes to a new numbered subdirectory and is committed once Spark
writes its ``_SUCCESS`` marker. Nothing is deleted: ``obsolete_files`` lists what a retention job
may remove. Concurrent writers are not supported. An existing plain Parquet directory can be
migrated in place: its files are treated as version 0.
"""

import json
import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import chain
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlight.operators.rows import union_all
from ledgerlight.progress import logged
from ledgerlight.storage import files

log = logging.getLogger(__name__)

_FOLDER_NAME = re.compile(r"(\d+)-(full|part)-([\w.-]+)")
_NOTES_FILE = "_notes.json"
_SUCCESS_FILE = "_SUCCESS"
_PIN_FILE = "_PINNED"
# Spark's directory name placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(Protocol):
    """Storage interface that report jobs use to read and overwrite their output."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the data and schema, preserving the previous version on failure."""


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


class StoredTable:
    """A table that supports overwrites and appends, even from a query that reads it.

    A write may have a label, such as a batch ID, that acts as an idempotency key. Each label is
    committed only once, so a batch can safely be replayed after a restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._sealed: set[_Write] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._finished())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._finished(label))

    def read(self) -> DataFrame:
        """Read the latest overwrite and subsequent appends. Later writes don't affect the result."""
        return self._load(self._current())

    def read_labelled(self, label: str) -> DataFrame:
        """Read only the rows written with this label."""
        return self._load(list(self._finished(label)))

    def notes(self) -> dict:
        """Return the latest commit's custom metadata, or an empty dict before the first commit."""
        latest_write = next(self._finished(), None)
        return self._describe(latest_write)["notes"] if latest_write else {}

    def replace(
        self, rows: DataFrame, label: str | None = None, notes: dict | None = None
    ) -> None:
        """Atomically overwrite the data and schema."""
        self._write(rows, "full", label, notes)

    def append(
        self, rows: DataFrame, label: str | None = None, notes: dict | None = None
    ) -> None:
        """Append rows without rewriting existing data."""
        self._write(rows, "part", label, notes)

    def compact(self) -> None:
        """Compact small appends into a single directory. Their labels remain committed."""
        self.replace(self.read(), notes=self.notes())

    def latest_folder(self) -> str:
        """Return the directory of the latest committed write."""
        return next(self._finished()).folder

    def pin(self) -> None:
        """Mark the latest write as in use by readers, retaining it until another is pinned."""
        if not files.exists(
            self.spark, marker := f"{self.latest_folder()}/{_PIN_FILE}"
        ):
            files.create_text(self.spark, marker, "")

    def obsolete_files(self) -> list[str]:
        """List data files from superseded and aborted writes.

        Marker files are excluded because they are needed to track committed labels.
        """
        active_writes = self._current()
        writes = self._started()
        pinned_writes = (
            w for w in writes if files.exists(self.spark, f"{w.folder}/{_PIN_FILE}")
        )
        cutoff_version = next(
            (write.number for write in chain(pinned_writes, active_writes)), 0
        )
        return [
            f"{write.folder}/{name}"
            for write in writes
            if write.number < cutoff_version and write not in active_writes
            for name in files.names_in(self.spark, write.folder)
            if name not in (_NOTES_FILE, _SUCCESS_FILE, _PIN_FILE)
            and (write.number or _is_plain_data(name))
        ]

    def _started(self) -> list[_Write]:
        names = files.names_in(self.spark, self.path)
        matches = map(_FOLDER_NAME.fullmatch, names)
        writes = [
            _Write(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]
        if any(map(_is_plain_data, names)):
            writes.append(_Write(0, "full", "", self.path))
            self._sealed.add(writes[-1])
        return sorted(writes, reverse=True)

    def _finished(self, label: str | None = None) -> Iterator[_Write]:
        """Yield committed writes, newest first, caching known commits to save file system calls."""
        for write in self._started():
            if label not in (None, write.label):
                continue
            if write in self._sealed or is_complete(self.spark, write.folder):
                self._sealed.add(write)
                yield write

    def _current(self) -> list[_Write]:
        active_writes = []
        for write in self._finished():
            active_writes.append(write)
            if write.kind == "full":
                break
        return active_writes

    def _describe(self, write: _Write) -> dict:
        if not write.number:
            return {"notes": {}}
        return json.loads(files.read_text(self.spark, f"{write.folder}/{_NOTES_FILE}"))

    def _schema(self, writes: Sequence[_Write]) -> StructType:
        if not writes:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return StructType.fromJson(self._describe(writes[0])["schema"])

    def _load(self, writes: Sequence[_Write]) -> DataFrame:
        if writes and not writes[-1].number:
            names = filter(_is_plain_data, files.names_in(self.spark, self.path))
            reader = self.spark.read.option("basePath", self.path)
            base_df = reader.parquet(*[f"{self.path}/{name}" for name in names])
            return (
                base_df.unionByName(self._load(writes[:-1])) if writes[:-1] else base_df
            )
        reader = self.spark.read.schema(self._schema(writes))
        return reader.parquet(*[write.folder for write in writes])

    def _write(
        self, rows: DataFrame, kind: str, label: str | None, notes: dict | None
    ) -> None:
        if label is not None and self.has(label):
            log.info("Skipped: %s already holds %s", self.path, label)
            return
        version = max((write.number for write in self._started()), default=0) + 1
        name = f"{version:06d}-{kind}-{label or 'rows'}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        folder = f"{self.path}/{name}"
        metadata = {"schema": rows.schema.jsonValue(), "notes": notes or {}}
        with logged(log, f"write {folder}"):
            # Write the metadata first so the success marker commits it together with the data.
            files.create_text(
                self.spark, f"{folder}/{_NOTES_FILE}", json.dumps(metadata)
            )
            self._save(rows, folder)

    def _save(self, rows: DataFrame, folder: str) -> None:
        write_sealed(rows, folder)


class PartitionedTable(StoredTable):
    """A table partitioned by one column, with support for overwriting individual partitions."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def replace_partitions(
        self, rows: DataFrame, also: Iterable[date | int | None] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``rows``, leaving the others untouched.

        Partitions whose values are listed in ``also`` are overwritten even if they have no rows.
        """
        partition_names = [
            f"{self.column}={_NULL_PARTITION if v is None else v}" for v in also
        ]
        self._write(rows, "part", None, {"replaces": partition_names})

    def append(
        self, rows: DataFrame, label: str | None = None, notes: dict | None = None
    ) -> None:
        """Reject appends, because each partition is always read from a single write."""
        raise TypeError(
            "A partitioned table takes whole partitions; use replace_partitions"
        )

    def obsolete_files(self) -> list[str]:
        """List data from superseded and aborted writes, plus overwritten partitions."""
        partitions = self._partitions(self._current())
        return super().obsolete_files() + [
            folder for *_, stale in partitions for folder in stale
        ]

    def _write(
        self, rows: DataFrame, kind: str, label: str | None, notes: dict | None
    ) -> None:
        super()._write(
            rows, kind, label, {**(notes or {}), "partitioned_by": self.column}
        )

    def _schema(self, writes: Sequence[_Write]) -> StructType:
        is_unversioned = writes and not writes[0].number
        return (
            super()._load(writes).schema if is_unversioned else super()._schema(writes)
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        write_sealed(rows, folder, partition_by=[self.column])

    def _load(self, writes: Sequence[_Write]) -> DataFrame:
        schema = self._schema(writes)
        dfs = []
        for write, active_dirs, _ in self._partitions(writes):
            reader = self.spark.read.schema(schema).option("basePath", write.folder)
            dfs.append(reader.parquet(*active_dirs).select(schema.names))
        return union_all(dfs)

    def _partitions(
        self, writes: Sequence[_Write]
    ) -> Iterator[tuple[_Write, list, list]]:
        """Yield each write with its active and superseded partition directories."""
        seen = set()
        for write in writes:
            active_dirs, stale_dirs = [], []
            for name in files.names_in(self.spark, write.folder):
                if name.startswith(f"{self.column}="):
                    (stale_dirs if name in seen else active_dirs).append(
                        f"{write.folder}/{name}"
                    )
                    seen.add(name)
            seen.update(self._describe(write)["notes"].get("replaces", ()))
            yield write, active_dirs, stale_dirs


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at ``path``, detecting from its metadata whether it is partitioned."""
    table = StoredTable(spark, path)
    column = table.notes().get("partitioned_by")
    return PartitionedTable(spark, path, column) if column else table


def write_sealed(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet files, then a ``_SUCCESS`` marker, to a directory with no existing data."""
    writer = rows.write.mode("append").partitionBy(*partition_by)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker written by ``write_sealed``."""
    return files.exists(spark, f"{folder}/{_SUCCESS_FILE}")


def _is_plain_data(name: str) -> bool:
    """Return whether a directory entry is a data file or partition of a plain Parquet table."""
    return not name.startswith(("_", ".")) and (
        name.endswith(".parquet") or "=" in name
    )
