"""Detect internal payments whose credit leg isn't posted to the payee in time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, window

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import is_payment
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.schemas import TRANSACTIONS
from ledgerlight.sources.folder import BankTables
from ledgerlight.streaming.feed import Feed
from ledgerlight.streaming.state import LandingTable, ChangelogTable, Span

_TRANSFER_KEY = ("account_id", "counterparty_account_id", "amount")
_LEG_COLUMNS = ("transaction_id", *_TRANSFER_KEY, "posted_at")
_MATCH_KEY = (*_TRANSFER_KEY, "slot")


class UnmatchedTransferFeed(Feed):
    """Tracks payments with no matching credit leg posted in the following ``within`` interval.

    Legs can arrive out of order, so each batch matches its new payments against previously landed
    credits, and rechecks the unmatched payments in its time range against its new credits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        within: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.within = within
        self.legs = LandingTable(spark, f"{self.folder}/legs")
        self.unmatched = ChangelogTable(spark, f"{self.folder}/unmatched_payments")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accounts_differ = col("account_id") != col("counterparty_account_id")
        return stream_df.filter(accounts_differ & (col("amount") != 0)).select(
            *_LEG_COLUMNS
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        legs_df = self.legs.land(batch_df, label)
        affected_span = Span.of(legs_df).widened(self.within)
        pending_df = legs_df.filter(is_payment())
        prev_unmatched_df = None
        heavy_keys = HeavyKeys(pending_df.withColumn("slot", self._slot(1)), _MATCH_KEY)
        if self.unmatched.exists():
            prev_unmatched_df = self.unmatched.read(affected_span)
            pending_df = pending_df.unionByName(prev_unmatched_df)
        credits_df = self.legs.read(affected_span).filter(col("amount") > 0)
        self.unmatched.revise(
            prev_unmatched_df,
            self._unconfirmed(pending_df, credits_df, heavy_keys),
            label,
        )

    def read(self) -> DataFrame:
        return self.unmatched.read()

    def _slot(self, num_slots: int) -> Column:
        """Expand a row into ``num_slots`` slot start times: its own slot and the preceding ones."""
        seconds = self.within.total_seconds()
        return window(
            "posted_at", f"{seconds * num_slots} seconds", f"{seconds} seconds"
        ).start

    def _unconfirmed(
        self, payments_df: DataFrame, credits_df: DataFrame, heavy_keys: HeavyKeys
    ) -> DataFrame:
        """Return the payments with no matching credit, avoiding a many-to-many join.

        With time bucketed into slots of length ``within``, only two credits need checking: the
        last in the payment's own slot and the first in the next.
        """
        posted_at = col("posted_at")
        in_own_slot = posted_at < col("slot") + self.within
        candidates_df = (
            credits_df.select(
                col("counterparty_account_id").alias("account_id"),
                col("account_id").alias("counterparty_account_id"),
                (-col("amount")).alias("amount"),
                posted_at,
                self._slot(2).alias("slot"),
            )
            .groupBy(*_MATCH_KEY)
            .agg(
                F.max(when(in_own_slot, posted_at)).alias("last_in_slot"),
                F.min(when(~in_own_slot, posted_at)).alias("first_in_next"),
            )
        )
        is_matched = (col("last_in_slot") >= posted_at) | (
            col("first_in_next") <= posted_at + self.within
        )
        windowed_df = payments_df.withColumn("slot", self._slot(1))
        return (
            skew_join(windowed_df, candidates_df, _MATCH_KEY, "left", heavy_keys)
            .filter(~is_matched.eqNullSafe(True))
            .select(*_LEG_COLUMNS)
        )


def stream_unmatched_transfers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream transactions and return payments with no matching credit leg within an hour."""
    stream_df = BankTables(spark, folder).stream(TRANSACTIONS)
    return UnmatchedTransferFeed(spark, output).catch_up(stream_df)
