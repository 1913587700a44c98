"""Ingest an at-least-once transaction feed and maintain control totals per business day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlight.functions.money import credit_total, debit_total, total
from ledgerlight.schemas import TRANSACTIONS
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.tables import StoredTable
from ledgerlight.streaming.feed import Feed
from ledgerlight.streaming.state import LandingTable


class DailyTotalsFeed(Feed):
    """Ingests deduplicated transactions with all their columns and updates the daily totals.

    Each transaction counts toward its transaction date, however late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.landing = LandingTable(spark, f"{self.folder}/transactions")
        self.totals = StoredTable(spark, f"{self.folder}/daily_totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, label: str) -> None:
        daily_totals = (
            self.landing.land(batch, label)
            .groupBy("transaction_date")
            .agg(
                count("*").alias("transactions"),
                credit_total().alias("credit_amount"),
                debit_total().alias("debit_amount"),
                F.max("posted_at").alias("last_posted_at"),
            )
        )
        if self.totals.exists():
            daily_totals = _sum_daily_totals(
                daily_totals.unionByName(self.totals.read())
            )
        self.totals.replace(daily_totals, label)

    def read(self) -> DataFrame:
        return self.totals.read()


def _sum_daily_totals(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.groupBy("transaction_date").agg(
        F.sum("transactions").alias("transactions"),
        total("credit_amount").alias("credit_amount"),
        total("debit_amount").alias("debit_amount"),
        F.max("last_posted_at").alias("last_posted_at"),
    )


def stream_daily_control_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate new transactions, and update control totals per business day."""
    return DailyTotalsFeed(spark, output).catch_up(
        BankTables(spark, folder).stream(TRANSACTIONS)
    )
