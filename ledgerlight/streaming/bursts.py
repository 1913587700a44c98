"""Detect bursts of debits per account using gap-based sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window

from ledgerlight.functions.money import total
from ledgerlight.schemas import TRANSACTIONS
from ledgerlight.sources.folder import BankTables
from ledgerlight.streaming.feed import Feed
from ledgerlight.streaming.state import LandingTable, ChangelogTable, Span


class BurstFeed(Feed):
    """Tracks sessions of at least ``min_debits`` debits, each within ``gap`` of the previous one.

    Shorter sessions are also stored, since a late-arriving debit can extend one or merge two. Each
    micro-batch recomputes only its accounts' sessions that are within ``gap`` of its time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap: timedelta = timedelta(minutes=30),
        min_debits: int = 5,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.min_debits = min_debits
        self.debits = LandingTable(spark, f"{self.folder}/debits")
        self.runs = ChangelogTable(
            spark, f"{self.folder}/runs", "last_posted_at", "first_posted_at"
        )
        self.bursts = ChangelogTable(
            spark, f"{self.folder}/bursts", time="last_posted_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        debits = stream.filter(col("amount") < 0).dropna(subset="account_id")
        return debits.select("transaction_id", "account_id", "amount", "posted_at")

    def apply(self, batch: DataFrame, label: str) -> None:
        debits = self.debits.land(batch, label)
        partial_sessions = self._pieces(debits)
        affected_sessions = None
        if self.runs.exists():
            candidate_sessions = self.runs.read(Span.of(debits).widened(self.gap))
            account_ids = debits.select("account_id").distinct()
            affected_sessions = candidate_sessions.join(
                account_ids, "account_id", "left_semi"
            )
            partial_sessions = partial_sessions.unionByName(affected_sessions)
        self.runs.revise(affected_sessions, self._unite(partial_sessions), label)

        session_changes = self.runs.log.batch(label)
        self.bursts.log.append(
            session_changes.filter(col("debits") >= self.min_debits), label
        )

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _pieces(self, debits: DataFrame) -> DataFrame:
        """Pre-aggregate debits into one partial session per account and ``gap``-sized window.

        This bounds the rows per account by the time range rather than by transaction volume.
        """
        tumbling_window = window("posted_at", f"{self.gap.total_seconds()} seconds")
        single_debit_sessions = debits.select(
            "account_id",
            tumbling_window.start.alias("slot"),
            col("posted_at").alias("first_posted_at"),
            col("posted_at").alias("last_posted_at"),
            lit(1).alias("debits"),
            (-col("amount")).alias("debit_amount"),
        )
        return _merge_runs(single_debit_sessions, col("slot"))

    def _unite(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within ``gap`` of each other."""
        account_window = Window.partitionBy("account_id").orderBy("first_posted_at")
        preceding = account_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_session = (
            col("first_posted_at") > F.max("last_posted_at").over(preceding) + self.gap
        )
        flagged_sessions = sessions.withColumn("starts_anew", is_new_session)
        return _merge_runs(
            flagged_sessions, count_if("starts_anew").over(account_window)
        )


def _merge_runs(sessions: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate sessions into a single session per account and group key."""
    return (
        sessions.withColumn("group", group_key)
        .groupBy("account_id", "group")
        .agg(
            F.min("first_posted_at").alias("first_posted_at"),
            F.max("last_posted_at").alias("last_posted_at"),
            F.sum("debits").alias("debits"),
            total("debit_amount").alias("debit_amount"),
        )
        .drop("group")
    )


def stream_account_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of debits per account in the transaction stream."""
    return BurstFeed(spark, output).catch_up(
        BankTables(spark, folder).stream(TRANSACTIONS)
    )
