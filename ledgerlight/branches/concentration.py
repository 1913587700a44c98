"""Customer concentration: the share of each branch's turnover from its largest customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from ledgerlight.functions.money import total, turnover
from ledgerlight.operators.ledger import (
    join_distinct_transactions,
    get_branch_holdings,
    get_customer_names,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables


def rank_customers(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each branch's top customers by turnover, with their share of its customer turnover."""
    entries = select_ledger_entries(transactions.filter(col("amount") != 0), "amount")
    customer_totals = (
        join_distinct_transactions(entries, get_branch_holdings(accounts))
        .groupBy("branch_id", "customer_id")
        .agg(turnover().alias("turnover"))
    )
    branch_totals = customer_totals.groupBy("branch_id").agg(
        total("turnover").alias("branch_turnover")
    )

    # Spark applies the row_number limit per task first, which avoids shuffling all of a branch's rows.
    rank_window = Window.partitionBy("branch_id").orderBy(
        desc("turnover"), "customer_id"
    )
    share = col("turnover").cast("double") / col("branch_turnover").cast("double")
    return (
        customer_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(branch_totals, "branch_id")
        .join(get_customer_names(customers), "customer_id", "left")
        .withColumn("turnover_share", share)
        .select(
            "branch_id", "place", "customer_id", "name", "turnover", "turnover_share"
        )
    )


def branch_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by turnover for each branch."""
    bank = BankTables(spark, folder)
    return rank_customers(bank.transactions, bank.accounts, bank.customers)
