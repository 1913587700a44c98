"""Branch totals by day, by region and by transaction type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, grouping, lit, when

from ledgerlight.functions.dates import month_start
from ledgerlight.functions.money import total, total_or_zero
from ledgerlight.functions.text import TRANSACTION_TYPES, is_active, known_type
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    count_and_sum,
    select_ledger_entries,
)
from ledgerlight.plans.branch_summary import BRANCH_KEY, aggregate_by_branch
from ledgerlight.schemas import MONEY_TOTAL
from ledgerlight.sources.folder import BankTables


def aggregate_by_day(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute the published totals per business day, with month-to-date metrics for dated rows."""
    # The window runs over daily totals, so a window partition never exceeds 31 rows.
    month_window = Window.partitionBy(*BRANCH_KEY, month_start("transaction_date"))
    mtd_window = month_window.orderBy("transaction_date")
    has_date = col("transaction_date").isNotNull()
    return aggregate_by_branch(
        transactions, accounts, branches, "transaction_date"
    ).withColumns(
        {
            "mtd_transactions": when(
                has_date, F.sum("total_transactions").over(mtd_window)
            ),
            "mtd_amount": when(has_date, F.sum("total_amount").over(mtd_window)).cast(
                MONEY_TOTAL
            ),
        }
    )


def roll_up_regions(
    transactions: DataFrame, accounts: DataFrame, branch_details: DataFrame
) -> DataFrame:
    """Compute transaction totals and distinct account counts at branch, region and bank level.

    Only active branches have a region. If a branch has several, the first in code point order is used.
    """
    regions = (
        branch_details.filter(is_active())
        .groupBy("branch_id")
        .agg(F.min("region").alias("region"))
    )
    level = (
        when(grouping("region") == 1, "bank")
        .when(grouping("branch_id") == 1, "region")
        .otherwise("branch")
    )
    metrics = {
        "total_transactions": F.sum("total_transactions"),
        "total_amount": total("total_amount"),
        "accounts": count_distinct("account_id"),
    }
    account_branches = skew_join(
        get_account_branches(accounts), regions, ["branch_id"], "left"
    )
    branch_entries = join_distinct_transactions(
        select_ledger_entries(transactions, "amount"), account_branches
    )
    return (
        count_and_sum(branch_entries, "account_id", "branch_id", "region")
        .rollup("region", "branch_id")
        .agg(
            level.alias("level_name"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .select("level_name", "region", "branch_id", *metrics)
    )


def aggregate_by_type(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pivot net amounts by type per branch and business month, grouping unknown types as OTHER."""
    month = month_start("transaction_date")
    entries = select_ledger_entries(
        transactions, "amount", "transaction_type", month_start=month
    )
    branch_entries = join_distinct_transactions(entries, get_account_branches(accounts))
    normalized_type = coalesce(known_type(), lit("OTHER"))

    def sum_amount_for_type(type_name: str) -> Column:
        amount = when(normalized_type == type_name, col("total_amount"))
        return total_or_zero(amount).alias(f"{type_name.lower()}_amount")

    return (
        count_and_sum(branch_entries, "branch_id", "month_start", "transaction_type")
        .groupBy("branch_id", "month_start")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            *[
                sum_amount_for_type(type_name)
                for type_name in (*TRANSACTION_TYPES, "OTHER")
            ],
        )
    )


def branch_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Break the branch totals down by business day, with month-to-date metrics."""
    bank = BankTables(spark, folder)
    return aggregate_by_day(bank.transactions, bank.accounts, bank.branches)


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll transactions up from branch to region to the whole bank."""
    bank = BankTables(spark, folder)
    return roll_up_regions(bank.transactions, bank.accounts, bank.branch_details)


def branch_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's monthly net amount, with one column per transaction type."""
    bank = BankTables(spark, folder)
    return aggregate_by_type(bank.transactions, bank.accounts)
