"""Approximate quantiles of transaction amounts, for setting monitoring thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from ledgerlight.functions.text import canonical_type
from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables

QUANTILES = {"p50_amount": 0.5, "p95_amount": 0.95, "p99_amount": 0.99}


def estimate_quantiles(
    transactions: DataFrame, accounts: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate absolute amount quantiles per branch and type, with a rank error of 1 / accuracy."""
    with_amount = transactions.dropna(subset="amount")
    entries = select_ledger_entries(
        with_amount, size=F.abs("amount"), transaction_type=canonical_type()
    )
    estimates = percentile_approx("size", list(QUANTILES.values()), accuracy)
    return (
        join_distinct_transactions(entries, get_account_branches(accounts))
        .groupBy("branch_id", "transaction_type")
        .agg(
            count("*").alias("transactions"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of amounts per branch and type."""
    bank = BankTables(spark, folder)
    return estimate_quantiles(bank.transactions, bank.accounts)
