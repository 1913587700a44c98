"""Alert on cash deposits totaling over the reporting limit in 24 hours, even across midnight."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from ledgerlight.functions.text import is_cash
from ledgerlight.monitoring.cash import REPORTING_LIMIT
from ledgerlight.operators.joins import prefilter_by_key
from ledgerlight.operators.ledger import (
    get_account_holders,
    roll_up_totals,
    aggregate_by_account_mapping,
)
from ledgerlight.schemas import TRANSACTIONS
from ledgerlight.sources.folder import BankTables
from ledgerlight.streaming.feed import Feed
from ledgerlight.streaming.state import (
    LandingTable,
    ChangelogTable,
    Span,
    TimeIndexedLog,
)

WINDOW_HOURS = 24
SLIDE_HOURS = 6


class CashAlertFeed(Feed):
    """Maintains one alert per customer and sliding window whose deposits exceed the limit.

    Deposits are pre-aggregated per customer into time slots the size of the slide interval. Each
    micro-batch appends its totals and re-evaluates the windows for its customers and time range.
    """

    def __init__(
        self, bank: BankTables, folder: str | None = None, limit: int = REPORTING_LIMIT
    ):
        super().__init__(bank.spark, folder)
        self.bank = bank
        self.limit = limit
        self.deposits = LandingTable(self.spark, f"{self.folder}/deposits")
        self.slots = TimeIndexedLog(
            self.spark, f"{self.folder}/slot_totals", time="slot_start"
        )
        self.alerts = ChangelogTable(
            self.spark, f"{self.folder}/alerts", time="window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deposits = stream.filter(is_cash() & (col("amount") > 0)).dropna(
            subset="account_id"
        )
        return deposits.select("transaction_id", "account_id", "amount", "posted_at")

    def apply(self, batch: DataFrame, label: str) -> None:
        deposits = self.deposits.land(batch, label)
        self.slots.append(self._total_slots(deposits), label)
        if not self.alerts.exists():
            self.alerts.revise(None, self._judge(self.slots.read()), label)
            return

        window_size = timedelta(hours=WINDOW_HOURS)
        start_range = Span.of(deposits).widened(window_size)
        customer_ids = self.slots.batch(label).select("customer_id").distinct()
        slot_totals = self.slots.read(start_range.widened(window_size)).join(
            customer_ids, "customer_id", "left_semi"
        )
        old_alerts = self.alerts.read(start_range).join(
            customer_ids, "customer_id", "left_semi"
        )
        self.alerts.revise(
            old_alerts,
            self._judge(slot_totals).filter(start_range.contains("window_start")),
            label,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _total_slots(self, deposits: DataFrame) -> DataFrame:
        tumbling_window = window("posted_at", f"{SLIDE_HOURS} hours")
        holders = get_account_holders(
            prefilter_by_key(self.bank.accounts, deposits, "account_id")
        )
        windowed_deposits = deposits.withColumn("slot_start", tumbling_window.start)
        return aggregate_by_account_mapping(windowed_deposits, holders, "slot_start")

    def _judge(self, slot_totals: DataFrame) -> DataFrame:
        sliding_window = window(
            "slot_start", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"
        )
        windowed_totals = slot_totals.withColumn("window_start", sliding_window.start)
        return (
            roll_up_totals(windowed_totals, "customer_id", "window_start")
            .withColumnRenamed("total_transactions", "deposits")
            .filter(col("total_amount") > self.limit)
        )


def stream_cash_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Alert on customers whose incoming cash deposits exceed the limit in a 24-hour window."""
    bank = BankTables(spark, folder)
    return CashAlertFeed(bank, output).catch_up(bank.stream(TRANSACTIONS))
