"""Streaming regulatory reports. Each micro-batch reuses the batch report's transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from ledgerlight.operators.joins import prefilter_by_key
from ledgerlight.operators.ledger import roll_up_totals
from ledgerlight.operators.rows import CHANGE_ORDER, get_latest_rows
from ledgerlight.plans.aml import AML_TABLE, TRANSACTION_COLUMNS, build_aml_report
from ledgerlight.plans.branch_summary import (
    ACTIVE_ONLY_COLUMNS,
    BRANCH_KEY,
    SUMMARY_COLUMNS,
    SUMMARY_TABLE,
    TOTALS_COLUMNS,
    mask_inactive,
    build_summary_from_totals,
    aggregate_by_branch,
)
from ledgerlight.schemas import DETAIL_CHANGES, TRANSACTIONS
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.tables import StoredTable
from ledgerlight.streaming.feed import Feed


class AmlFeed(Feed):
    """Builds and appends AML report rows for each micro-batch of transactions."""

    def __init__(self, bank: BankTables, folder: str | None = None):
        super().__init__(bank.spark, folder)
        self.bank = bank
        self.report = StoredTable(self.spark, f"{self.folder}/{AML_TABLE}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TRANSACTION_COLUMNS)

    def apply(self, batch: DataFrame, label: str) -> None:
        accounts = prefilter_by_key(self.bank.accounts, batch, "account_id")
        self.report.append(
            build_aml_report(self.bank.customers, accounts, batch), label
        )

    def read(self) -> DataFrame:
        return self.report.read()


class BranchSummaryFeed(Feed):
    """Merges each micro-batch into the exact branch totals and rebuilds the summary from them."""

    def __init__(self, bank: BankTables, folder: str | None = None):
        super().__init__(bank.spark, folder)
        self.bank = bank
        self.totals = StoredTable(self.spark, f"{self.folder}/exact_totals")
        self.summary = StoredTable(self.spark, f"{self.folder}/{SUMMARY_TABLE}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("account_id", "amount")

    def apply(self, batch: DataFrame, label: str) -> None:
        accounts = prefilter_by_key(self.bank.accounts, batch, "account_id")
        totals = aggregate_by_branch(batch, accounts, self.bank.branches)
        if self.totals.exists():
            totals = roll_up_totals(totals.unionByName(self.totals.read()), *BRANCH_KEY)
        self.totals.replace(totals, label)
        self.summary.replace(
            build_summary_from_totals(self.totals.read(), self.bank.branch_details),
            label,
        )

    def read(self) -> DataFrame:
        return self.summary.read()


class ReportRefreshFeed(Feed):
    """Applies a CDC stream of branch details to a working copy of the stored report.

    The latest change per branch is persisted so an older, late-arriving change can't overwrite it.
    The original report is also retained, so a branch reverts to it when its details are deleted.
    """

    def __init__(self, stored_report: DataFrame, folder: str | None = None):
        super().__init__(stored_report.sparkSession, folder)
        self.stored_report = stored_report
        self.original = StoredTable(self.spark, f"{self.folder}/original_report")
        self.latest = StoredTable(self.spark, f"{self.folder}/latest_changes")
        self.report = StoredTable(self.spark, f"{self.folder}/{SUMMARY_TABLE}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        details = when(col("change_type") != "D", struct(*ACTIVE_ONLY_COLUMNS))
        return mask_inactive(stream).select(
            "branch_id", *CHANGE_ORDER, details.alias("shown")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.original.replace(self.stored_report.select(*SUMMARY_COLUMNS), "original")
        changes = (
            batch.unionByName(self.latest.read()) if self.latest.exists() else batch
        )
        self.latest.replace(get_latest_rows(changes, ["branch_id"]), label)
        refreshed_report = (
            self.original.read()
            .join(self.latest.read(), "branch_id", "left")
            .withColumn("shown", coalesce("shown", struct(*ACTIVE_ONLY_COLUMNS)))
            .select(*TOTALS_COLUMNS, "shown.*", "change_id")
        )
        self.report.replace(refreshed_report, label)

    def read(self) -> DataFrame:
        return self.report.read()


def stream_aml_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new transactions into the AML table."""
    bank = BankTables(spark, folder)
    return AmlFeed(bank, output).catch_up(bank.stream(TRANSACTIONS))


def stream_branch_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored branch summary with new transactions."""
    bank = BankTables(spark, folder)
    return BranchSummaryFeed(bank, output).catch_up(bank.stream(TRANSACTIONS))


def stream_report_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply new branch detail changes to the stored report without recomputing totals."""
    bank = BankTables(spark, folder)
    return ReportRefreshFeed(bank.stored_report, output).catch_up(
        bank.stream(DETAIL_CHANGES)
    )
