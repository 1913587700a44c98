"""Purge rows past their retention date from the AML table, except those under a legal hold.

A purge is a regular table write, so purged rows remain in the previous version's files until those
files are deleted. ``StoredTable.obsolete_files`` lists them.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.dates import month_start
from ledgerlight.functions.money import coalesce_zero, total
from ledgerlight.incremental.restatement import MONTH
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import ACCOUNT_KEY
from ledgerlight.plans.aml import AML_TABLE
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage import files
from ledgerlight.storage.catalog import Target
from ledgerlight.storage.scratch import Scratch
from ledgerlight.storage.tables import (
    PartitionedTable,
    StoredTable,
    Table,
    open_table,
    write_sealed,
)

log = logging.getLogger(__name__)

RETENTION_CUTOFF = date(2024, 4, 1)
RECORDS_FOLDER = "aml_purge_records"

# The ledger's placeholder for an unknown business date.
_NULL_DATE_SENTINEL = date(1970, 1, 1)


def is_expired(keep_from: date = RETENTION_CUTOFF) -> Column:
    """Return a predicate for rows dated before ``keep_from``. Null and sentinel dates never expire."""
    transaction_date = col("transaction_date")
    return (
        transaction_date.isNotNull()
        & (transaction_date < keep_from)
        & (transaction_date != _NULL_DATE_SENTINEL)
    )


def find_accounts_on_hold(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return accounts with at least one holder who has been reported or has an open case."""
    outcome = col("outcome")
    held_customers = reviews.filter(outcome.isNull() | (outcome == "REPORTED")).select(
        "customer_id"
    )
    holdings = accounts.select("account_id", "customer_id")
    held_accounts = skew_join(
        holdings, held_customers.distinct(), ["customer_id"], "left_semi"
    )
    return held_accounts.select("account_id").distinct()


def purge_expired(
    table: Table,
    held_accounts: DataFrame,
    audit_folder: str,
    keep_from: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Purge expired rows, except those of ``held_accounts``, and return the audit record.

    The record has one row per month and is written to a new numbered folder in ``audit_folder``.
    If the table is partitioned by month, only affected partitions are overwritten. If there is
    nothing to purge, the table is not written.
    """
    spark = held_accounts.sparkSession
    df = table.read()
    expired = is_expired(keep_from)
    with Scratch(spark) as scratch:
        held_accounts = scratch.keep(held_accounts.select("account_id").distinct())
        plan = scratch.keep(_plan_purge(df, held_accounts, expired))
        # Safe to collect: the plan has only one row per calendar month.
        months = [row[MONTH] for row in plan.filter(col("purged_rows") > 0).collect()]
        log.info("%d months have rows to purge from before %s", len(months), keep_from)

        if months:
            held_rows = skew_join(
                df.filter(expired), held_accounts, ACCOUNT_KEY, "left_semi"
            )
            _rewrite_table(table, df.filter(~expired).unionByName(held_rows), months)

        audit_path = files.next_numbered_path(spark, audit_folder, "purge")
        write_sealed(_add_post_purge_totals(plan, table.read()), audit_path)
    return spark.read.parquet(audit_path)


def aml_purge_expired(
    spark: SparkSession, folder: str, output: str, keep_from: date = RETENTION_CUTOFF
) -> DataFrame:
    """Purge expired rows not under legal hold from the published AML table and write an audit record."""
    bank = BankTables(spark, folder)
    table = open_table(spark, f"{output}/{AML_TABLE}")
    # Only tables written by incremental jobs have notes metadata. Resolve others via the catalog.
    if not table.notes():
        table = Target(output).table(spark, AML_TABLE)
    held_accounts = find_accounts_on_hold(bank.accounts, bank.customer_reviews)
    return purge_expired(table, held_accounts, f"{output}/{RECORDS_FOLDER}", keep_from)


def _rewrite_table(table: Table, retained_rows: DataFrame, months: list[date]) -> None:
    if isinstance(table, PartitionedTable) and table.column == MONTH:
        table.replace_partitions(
            retained_rows.filter(col(MONTH).isin(months)), also=months
        )
    elif isinstance(table, StoredTable):
        # The notes track incremental load progress; losing them would trigger a full reload.
        table.replace(retained_rows, notes=table.notes())
    else:
        table.replace(retained_rows)


def _plan_purge(df: DataFrame, held_accounts: DataFrame, expired: Column) -> DataFrame:
    """Count total, purgeable and held rows per month, pre-aggregating to avoid skew in the join."""
    counts = df.groupBy(
        month_start("transaction_date").alias(MONTH),
        expired.alias("expired"),
        when(expired, col("account_id")).alias("account_id"),
    ).count()
    flagged_counts = counts.join(
        held_accounts.withColumn("hold", lit(True)), "account_id", "left"
    )
    return flagged_counts.groupBy(MONTH).agg(
        F.sum("count").alias("rows_before"),
        count_where(col("expired") & col("hold").isNull(), "count").alias(
            "purged_rows"
        ),
        count_where(col("expired") & col("hold"), "count").alias("held_rows"),
    )


def _add_post_purge_totals(plan: DataFrame, retained_rows: DataFrame) -> DataFrame:
    monthly_totals = retained_rows.groupBy(
        month_start("transaction_date").alias("month")
    ).agg(count("*").alias("rows"), total("amount").alias("amount"))
    return plan.join(
        monthly_totals, col(MONTH).eqNullSafe(col("month")), "left"
    ).select(
        *plan.columns,
        coalesce("rows", lit(0)).alias("rows_after"),
        coalesce_zero("amount").alias("amount_after"),
    )
