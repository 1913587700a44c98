"""Partition the AML table by business month and overwrite only the changed partitions."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerlight.functions.dates import month_start
from ledgerlight.functions.money import total_or_zero
from ledgerlight.plans.aml import AML_TABLE, build_aml_report
from ledgerlight.quality.reconciliation import measure_aml_coverage
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import new_scratch_path
from ledgerlight.storage.tables import PartitionedTable

log = logging.getLogger(__name__)

MONTH = "month_start"


def monthly_aml_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the AML table under ``folder``, partitioned by month of ``transaction_date``."""
    return PartitionedTable(spark, f"{folder}/{AML_TABLE}", MONTH)


def restate_months(
    table: PartitionedTable,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Overwrite partitions changed by late postings and return a monthly before/after comparison.

    A month is stale if its row count has changed, including to zero. Account holder changes can
    leave the count the same; see ``aml_amendment_feed`` for those.
    """
    month = month_start("transaction_date")

    def build_report(condition: Column) -> DataFrame:
        return build_aml_report(
            customers, accounts, transactions.filter(condition)
        ).withColumn(MONTH, month)

    if not table.exists():
        table.replace(build_report(lit(True)))
        return _compare_months(table.read().filter(lit(False)), table.read())

    before = table.read()
    stale = _find_stale_months(
        before, measure_aml_coverage(transactions, accounts, customers)
    )
    log.info("%d months of %s are new or have changed", len(stale), table.path)
    if stale:
        table.replace_partitions(build_report(_is_in_months(stale)), also=stale)
    return _compare_months(before, table.read())


def _is_in_months(months: list[date | None]) -> Column:
    """Build a filter for transactions in ``months``. The lower bound enables file skipping."""
    day = col("transaction_date")
    starts = [start for start in months if start is not None]
    in_months = (day >= min(starts, default=None)) & month_start(
        "transaction_date"
    ).isin(starts)
    return in_months | day.isNull() if None in months else in_months


def _find_stale_months(existing: DataFrame, coverage: DataFrame) -> list[date | None]:
    """Collect the months whose stored row count differs from the expected count."""
    negated_counts = existing.groupBy(MONTH).agg((-count("*")).alias("report_rows"))
    by_month = (
        coverage.select(MONTH, "report_rows").unionByName(negated_counts).groupBy(MONTH)
    )
    stale = by_month.agg(F.sum("report_rows").alias("rows")).filter(col("rows") != 0)
    return [row[MONTH] for row in stale.collect()]


def _compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    is_after = col("is_after")
    tagged = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    monthly_totals = tagged.groupBy(MONTH).agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        total_or_zero(when(~is_after, col("amount"))).alias("amount_before"),
        total_or_zero(when(is_after, col("amount"))).alias("amount_after"),
    )
    status = (
        when(col("rows_before") == 0, "new")
        .when(col("rows_before") == col("rows_after"), "untouched")
        .otherwise("restated")
    )
    return monthly_totals.withColumn("status", status)


def aml_restate_changed_months(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restate the AML months changed by late postings and return a before/after comparison."""
    bank = BankTables(spark, folder)
    table = monthly_aml_table(spark, output or new_scratch_path(spark, "aml-months"))
    return restate_months(table, bank.customers, bank.accounts, bank.transactions)
