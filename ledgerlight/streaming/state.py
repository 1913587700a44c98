"""State tables that persist each feed's ingested rows and results."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence
from pyspark.sql.types import StructType

from ledgerlight.functions.dates import to_calendar_date, timestamp_ntz_literal
from ledgerlight.operators.joins import prefilter_by_key
from ledgerlight.storage import files, tables

_DAY = "_day"
_SIGN = "_sign"
_CONTENTS_FILE = "_contents.json"
_STORED_FILE = "_STORED"
# Index key that points to the first batch, which provides the log's schema.
_FIRST = "first"


@dataclass(frozen=True)
class Span:
    """A set of time intervals, each inclusive of both bounds."""

    stretches: tuple[tuple[datetime, datetime], ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Span":
        """Build the span of ``posted_at``, with one interval per run of consecutive days."""
        daily_bounds = df.groupBy(to_calendar_date("posted_at")).agg(
            F.min("posted_at"), F.max("posted_at")
        )
        intervals = []
        for day, start, end in sorted(daily_bounds.collect()):
            if intervals and (day - intervals[-1][1].date()).days == 1:
                start, _ = intervals.pop()
            intervals.append((start, end))
        return cls(tuple(intervals))

    def widened(self, margin: timedelta) -> "Span":
        """Return a span with each interval extended by ``margin`` on both sides."""
        return Span(
            tuple((start - margin, end + margin) for start, end in self.stretches)
        )

    def days(self) -> set[date]:
        """Return the dates that overlap the span."""
        day_ranges = (
            range(start.toordinal(), end.toordinal() + 1)
            for start, end in self.stretches
        )
        return {date.fromordinal(day) for day_range in day_ranges for day in day_range}

    def contains(self, column: str) -> Column:
        """Return a predicate that is true when the timestamp column falls within the span."""
        return self.meets(column, column)

    def meets(self, since: str, until: str) -> Column:
        """Return a predicate that is true when ``[since, until]`` overlaps the span."""
        overlaps = (
            (col(until) >= timestamp_ntz_literal(start))
            & (col(since) <= timestamp_ntz_literal(end))
            for start, end in self.stretches
        )
        return reduce(or_, overlaps, lit(False))


class TimeIndexedLog:
    """An append-only log of batches that supports file pruning by date.

    Each batch is sorted by day, has a manifest mapping days to files, and is indexed by month.
    Reading a span lists only the matching months and opens only the matching files, so read cost
    doesn't grow with the history. A row's time range runs from ``since``, if given, to ``time``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str = "posted_at",
        since: str | None = None,
    ):
        if set(files.names_in(spark, path)) - {"batches", "index"}:
            raise ValueError(
                f"{path} holds something other than a feed's log; use a new folder"
            )
        self.spark = spark
        self.path = path
        self.time = time
        self.since = since or time
        self._contents_by_label: dict[str, dict] = {}

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._indexed([_FIRST]))

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return bool(self._stored([label]))

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch atomically. Do nothing if this label is already committed."""
        if self.has(label):
            return
        attempt_dir = f"{self.path}/batches/{label}/{uuid.uuid4().hex}"
        dated_df = df.withColumn(_DAY, to_calendar_date(self.time))
        tables.write_sealed(
            dated_df.hint("rebalance", _DAY).sortWithinPartitions(_DAY), attempt_dir
        )

        written_df = self.spark.read.schema(dated_df.schema).parquet(attempt_dir)
        day_col = explode(sequence(to_calendar_date(self.since), _DAY)).alias("day")
        by_day = written_df.select("_metadata.file_name", day_col).groupBy("day")
        files_by_day = {
            str(day): names
            for day, names in by_day.agg(collect_set("file_name")).collect()
        }
        manifest = {"schema": dated_df.schema.jsonValue(), "days": files_by_day}
        files.create_text(
            self.spark, f"{attempt_dir}/{_CONTENTS_FILE}", json.dumps(manifest)
        )
        for index_key in _distinct_months(files_by_day) | (
            set() if self.exists() else {_FIRST}
        ):
            if not files.exists(
                self.spark, index_path := f"{self.path}/index/{index_key}/{label}"
            ):
                files.create_text(self.spark, index_path, "")
        files.create_text(self.spark, f"{attempt_dir}/{_STORED_FILE}", "")

    def batch(self, label: str) -> DataFrame:
        """Read the rows of a single batch."""
        return self._load(self._stored([label])).drop(_DAY)

    def read(self, span: Span | None = None) -> DataFrame:
        """Read all rows, or only those that overlap ``span``."""
        if span is None:
            labels = files.names_in(self.spark, f"{self.path}/batches")
            return self._load(self._stored(labels)).drop(_DAY)
        days = set(map(str, span.days()))
        # Spark can skip row groups and pages on a date filter, but not on a TIMESTAMP_NTZ filter.
        date_filter = col(_DAY).isin(*span.days())
        if self.since != self.time:
            date_filter = col(_DAY) >= min(span.days(), default=None)
        df = self._load(self._indexed(_distinct_months(days)), days)
        return df.filter(date_filter & span.meets(self.since, self.time)).drop(_DAY)

    def _indexed(self, index_keys: Iterable[str]) -> list[dict]:
        index_dirs = (f"{self.path}/index/{index_key}" for index_key in index_keys)
        return self._stored(
            {label for d in index_dirs for label in files.names_in(self.spark, d)}
        )

    def _stored(self, labels: Iterable[str]) -> list[dict]:
        """Return the manifests of the given batches, skipping any with no committed attempt."""
        cache = self._contents_by_label
        for label in set(labels) - cache.keys():
            for attempt in files.names_in(self.spark, f"{self.path}/batches/{label}"):
                attempt_dir = f"{self.path}/batches/{label}/{attempt}"
                if files.exists(self.spark, f"{attempt_dir}/{_STORED_FILE}"):
                    manifest_json = files.read_text(
                        self.spark, f"{attempt_dir}/{_CONTENTS_FILE}"
                    )
                    cache[label] = json.loads(manifest_json) | {"folder": attempt_dir}
        return [cache[label] for label in labels if label in cache]

    def _load(self, manifests: list[dict], days: set[str] | None = None) -> DataFrame:
        schema_manifests = manifests or self._indexed([_FIRST])
        if not schema_manifests:
            raise FileNotFoundError(f"No stored batch in {self.path}")
        paths = {
            f"{manifest['folder']}/{name}"
            for manifest in manifests
            for day, names in manifest["days"].items()
            if days is None or day in days
            for name in names
        }
        return self.spark.read.schema(
            StructType.fromJson(schema_manifests[0]["schema"])
        ).parquet(*paths)


class LandingTable(TimeIndexedLog):
    """The transactions ingested by a feed, deduplicated across redeliveries."""

    def land(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append the batch's new transactions and return them."""
        if not self.has(label):
            new_df = batch_df.distinct()
            if self.exists():
                # Duplicates share a posting time, so only the batch's time range needs scanning.
                existing_df = prefilter_by_key(
                    self.read(Span.of(batch_df)), batch_df, "transaction_id"
                )
                new_df = new_df.join(existing_df, "transaction_id", "left_anti")
            self.append(new_df, label)
        return self.batch(label)


class ChangelogTable:
    """A table stored as a log of inserts and retractions, so a batch writes only its changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str = "posted_at",
        since: str | None = None,
    ):
        self.log = TimeIndexedLog(spark, path, time, since)

    def exists(self) -> bool:
        """Return whether any revision has been committed."""
        return self.log.exists()

    def read(self, span: Span | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``span``."""
        return _apply_retractions(self.log.read(span)).drop(_SIGN)

    def revise(self, old_df: DataFrame | None, new_df: DataFrame, label: str) -> None:
        """Retract ``old_df`` and insert ``new_df``. Rows present in both aren't written."""
        changelog_df = new_df.withColumn(_SIGN, lit(1).cast("long"))
        if old_df is not None:
            changelog_df = _apply_retractions(
                changelog_df.unionByName(old_df.withColumn(_SIGN, lit(-1)))
            )
        self.log.append(changelog_df, label)


def _distinct_months(days: Iterable[str]) -> set[str]:
    return {day.rpartition("-")[0] for day in days}


def _apply_retractions(changelog_df: DataFrame) -> DataFrame:
    """Net inserts against retractions of the same row and drop rows that cancel out."""
    net_df = changelog_df.groupBy(*changelog_df.drop(_SIGN).columns).agg(
        F.sum(_SIGN).alias(_SIGN)
    )
    return net_df.filter(col(_SIGN) != 0)
