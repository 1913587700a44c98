"""Shared transformations of the ledger and master data.

The ledger may deliver an entry more than once, but never updates one: rows with the same
``transaction_id`` are duplicates. The account table has one row per holder and may also contain
duplicates.

An *account mapping* is any table of attributes by ``account_id``, such as branches or holders.
``join_distinct_transactions`` and ``aggregate_by_account_mapping`` join the ledger to one with a
single shuffle of the ledger, without sending a high-volume account to a single task.

A *movement* is the total ``amount`` of one or more same-sign ``entries`` on one account. Monitoring
rules take movements, so they can evaluate both individual transactions and daily totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerlight.functions.money import total
from ledgerlight.operators.joins import fits_broadcast, deduplicate_and_join, skew_join
from ledgerlight.operators.rows import get_latest_rows

ACCOUNT_KEY = ("account_id",)


def select_ledger_entries(
    transactions: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select transaction and account ids plus the named and derived columns, keeping duplicates."""
    derived_columns = [column.alias(name) for name, column in derived.items()]
    return transactions.select(
        "transaction_id", "account_id", *columns, *derived_columns
    )


def join_distinct_transactions(
    entries: DataFrame, mapping: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate transactions, adding a ``copies`` count, and join them to an account mapping."""
    return deduplicate_and_join(entries, mapping, ACCOUNT_KEY, "transaction_id", how)


def singly(entries: DataFrame) -> DataFrame:
    """Convert transactions to single-entry movements."""
    return entries.withColumn("entries", lit(1))


def aggregate_by_account_mapping(
    transactions: DataFrame, mapping: DataFrame, *by: str, how: str = "inner"
) -> DataFrame:
    """Aggregate ledger rows, including duplicates, by the mapping's non-key columns and ``by``."""
    keys = [*mapping.drop("account_id").columns, *by]
    if by or fits_broadcast(mapping):
        entries = transactions.select("account_id", "amount", *by)
        return count_and_sum(skew_join(entries, mapping, ACCOUNT_KEY, how), *keys)
    # The ledger must be shuffled by account anyway, and pre-aggregating removes account skew.
    account_totals = count_and_sum(transactions, "account_id")
    return roll_up_totals(account_totals.join(mapping, "account_id", how), *keys)


def count_and_sum(transactions: DataFrame, *by: Column | str) -> DataFrame:
    """Compute ``total_transactions`` and the exact ``total_amount`` per key."""
    return transactions.groupBy(*by).agg(
        count("*").alias("total_transactions"), total("amount").alias("total_amount")
    )


def roll_up_totals(
    totals: DataFrame, *by: Column | str, times: str | None = None
) -> DataFrame:
    """Roll totals up to coarser keys, optionally weighted by the column named by ``times``."""
    transactions = col("total_transactions")
    amount = col("total_amount")
    if times:
        transactions = transactions * col(times)
        amount = amount * col(times)
    return totals.groupBy(*by).agg(
        F.sum(transactions).alias("total_transactions"),
        total(amount).alias("total_amount"),
    )


def get_account_branches(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null (account, branch) pairs."""
    return accounts.select("account_id", "branch_id").dropna().distinct()


def get_account_holders(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null (account, holder) pairs."""
    return accounts.select("account_id", "customer_id").dropna().distinct()


def get_branch_holdings(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null (account, branch, holder) combinations."""
    return accounts.select("account_id", "branch_id", "customer_id").dropna().distinct()


def get_customer_names(customers: DataFrame) -> DataFrame:
    """Return one name per customer, choosing the first in code point order."""
    return customers.groupBy("customer_id").agg(F.min("name").alias("name"))


def get_latest_review_outcomes(reviews: DataFrame) -> DataFrame:
    """Return ``review_date`` and ``is_reported`` for each customer's latest decided review."""
    decided_reviews = reviews.filter(col("outcome").isin("REPORTED", "CLEARED"))
    return get_latest_rows(
        decided_reviews, ["customer_id"], ["review_date", "review_id"]
    ).select(
        "customer_id",
        "review_date",
        (col("outcome") == "REPORTED").alias("is_reported"),
    )


def is_payment(min_amount: int = 0) -> Column:
    """Return a predicate for debits of at least ``min_amount`` to another account at the bank."""
    meets_minimum = (
        col("amount") <= -min_amount if min_amount > 0 else col("amount") < 0
    )
    return meets_minimum & (col("account_id") != col("counterparty_account_id"))


def payments(transactions: DataFrame, min_amount: int = 0) -> DataFrame:
    """Return distinct payments: ``transaction_id``, ``posted_at``, ``payer``, ``payee``, ``value``."""
    debits = transactions.filter(is_payment(min_amount))
    return debits.select(
        "transaction_id",
        "posted_at",
        col("account_id").alias("payer"),
        col("counterparty_account_id").alias("payee"),
        (-col("amount")).alias("value"),
    ).distinct()
