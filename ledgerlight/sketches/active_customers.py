"""Estimate active customer counts with HyperLogLog sketches mergeable across branch and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from ledgerlight.functions.dates import month_start
from ledgerlight.operators.ledger import get_branch_holdings
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import new_scratch_path
from ledgerlight.storage.tables import StoredTable

SKETCH_TABLE = "active_customer_sketches"

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_REGISTER_BITS = 14


def sketch_customers(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of customers with account activity per branch and posting month."""
    return (
        transactions.select("account_id", month_start("posted_at").alias("month_start"))
        .distinct()
        .join(get_branch_holdings(accounts), "account_id")
        .groupBy("branch_id", "month_start")
        .agg(hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"))
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into distinct customer estimates at branch-month, branch and bank level."""
    level = (
        when(grouping("branch_id") == 1, "bank")
        .when(grouping("month_start") == 1, "branch")
        .otherwise("branch_month")
    )
    customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.rollup("branch_id", "month_start")
        .agg(level.alias("level_name"), customer_count.alias("customers"))
        .select("level_name", "branch_id", "month_start", "customers")
    )


def distinct_customers_approx(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store active customer sketches and estimate counts at branch-month, branch and bank level."""
    bank = BankTables(spark, folder)
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'sketches')}/{SKETCH_TABLE}"
    )
    table.replace(sketch_customers(bank.transactions, bank.accounts))
    return estimate_customers(table.read())
