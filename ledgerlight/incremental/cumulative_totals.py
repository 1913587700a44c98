"""Cumulative branch totals, seeded from a stored report and upserted from transaction batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from ledgerlight.functions.money import total
from ledgerlight.operators.rows import get_latest_rows
from ledgerlight.plans.branch_summary import (
    BRANCH_KEY,
    TOTALS_COLUMNS,
    aggregate_by_branch,
)
from ledgerlight.schemas import MONEY_TOTAL
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import new_scratch_path
from ledgerlight.storage.tables import StoredTable

TOTALS_TABLE = "cumulative_branch_totals"


class CumulativeTotals:
    """A stored table of cumulative totals, keyed by branch id and name.

    Opening amounts are doubles. Increments are accumulated separately as exact decimals, so the
    result doesn't depend on how the transactions were split into batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def open_from(self, stored_report: DataFrame) -> None:
        """Seed the table from a report, keeping each key's highest totals. No-op if seeded."""
        order_by = ["total_transactions", "total_amount"]
        opening = get_latest_rows(
            stored_report.select(*TOTALS_COLUMNS), BRANCH_KEY, order_by
        ).select(
            *BRANCH_KEY,
            col("total_transactions").alias("opening_transactions"),
            col("total_amount").alias("opening_amount"),
            lit(None).cast("long").alias("added_transactions"),
            lit(None).cast(MONEY_TOTAL).alias("added_amount"),
        )
        self.table.replace(opening, label="opening")

    def merge(
        self,
        batch: str,
        transactions: DataFrame,
        accounts: DataFrame,
        branches: DataFrame,
    ) -> None:
        """Upsert a batch into the branch totals. No-op if the batch name was already merged."""
        batch_totals = aggregate_by_branch(
            transactions, accounts, branches
        ).withColumnsRenamed(
            {"total_transactions": "added_transactions", "total_amount": "added_amount"}
        )
        merged = (
            self.table.read()
            .unionByName(batch_totals, allowMissingColumns=True)
            .groupBy(*BRANCH_KEY)
            .agg(
                F.max("opening_transactions").alias("opening_transactions"),
                F.max("opening_amount").alias("opening_amount"),
                F.sum("added_transactions").alias("added_transactions"),
                total("added_amount").alias("added_amount"),
            )
        )
        self.table.replace(merged, label=f"batch-{batch}")

    def read(self) -> DataFrame:
        """Return the current totals, with each row's ``merge_action`` since the initial load."""
        opening = col("opening_amount")
        added = col("added_amount").cast("double")
        total_count = zeroifnull("opening_transactions") + zeroifnull(
            "added_transactions"
        )
        action = (
            when(col("opening_transactions").isNull(), "inserted")
            .when(col("added_transactions").isNull(), "kept")
            .otherwise("updated")
        )
        return self.table.read().select(
            *BRANCH_KEY,
            total_count.alias("total_transactions"),
            coalesce(opening + added, opening, added).alias("total_amount"),
            action.alias("merge_action"),
        )


def branch_totals_add_batch(
    spark: SparkSession, folder: str, output: str | None = None, batch: str = "first"
) -> DataFrame:
    """Add the folder's transactions to the cumulative branch totals. Idempotent per batch name."""
    bank = BankTables(spark, folder)
    totals = CumulativeTotals(
        spark, f"{output or new_scratch_path(spark, 'totals')}/{TOTALS_TABLE}"
    )
    totals.open_from(bank.stored_report)
    totals.merge(batch, bank.transactions, bank.accounts, bank.branches)
    return totals.read()
