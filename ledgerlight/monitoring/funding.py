"""Source of funds: FIFO allocation of credits to debits.

Running totals map an account's credits to consecutive intervals, and likewise its debits. A credit
funds a debit by the amount their intervals overlap. Every overlap begins at the start of one of the
two intervals, so a single ordered scan finds them all without joining debits to credits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from ledgerlight.functions.dates import to_calendar_date
from ledgerlight.operators.ledger import ACCOUNT_KEY, select_ledger_entries
from ledgerlight.operators.ordered import forward_fill, with_running_sums
from ledgerlight.operators.skew import Groups
from ledgerlight.schemas import MONEY
from ledgerlight.sources.folder import BankTables


def match_funding(transactions: DataFrame) -> DataFrame:
    """Allocate credits to each debit, returning the ``amount`` and ``held_days`` per allocation.

    Overdrafts are funded by later credits, so ``held_days`` may be negative. Any unfunded remainder
    gets a row with a null ``credit_id``. Transactions are deduplicated, and unspent credit is omitted.
    """
    amount = col("amount")
    is_debit = col("is_debit")
    valid_transactions = transactions.filter(
        col("account_id").isNotNull() & (amount != 0)
    )
    entries = select_ledger_entries(
        valid_transactions, "amount", "posted_at", is_debit=amount < 0
    )
    # Sort credits first so that every debit row carries the account's total credits.
    running_totals = with_running_sums(
        Groups.of(entries, ACCOUNT_KEY).distinct(),
        ["is_debit", "posted_at", "transaction_id"],
        {"credited": when(~is_debit, amount), "debited": when(is_debit, -amount)},
    )
    interval = struct("transaction_id", "day", "end")
    filled = forward_fill(
        running_totals.transform(_add_cumulative_intervals),
        ["start", "is_debit"],
        {"debit": when(is_debit, interval), "credit": when(~is_debit, interval)},
    )
    overlap = when(
        col("credit").isNotNull(), least("debit.end", "credit.end") - filled["start"]
    )
    allocations = array(
        _part(
            col("credit.transaction_id"), overlap, datediff("debit.day", "credit.day")
        ),
        _part(lit(None), col("uncovered"), lit(None)),
    )
    return (
        filled.filter(col("debit").isNotNull())
        .select(
            "account_id",
            col("debit.transaction_id").alias("debit_id"),
            inline(allocations),
        )
        .filter(amount > 0)
        .withColumn("amount", amount.cast(MONEY))
    )


def debit_funding_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Show which credits funded each debit of an account, and how long the funds were held."""
    return match_funding(BankTables(spark, folder).transactions)


def _add_cumulative_intervals(summed: DataFrame) -> DataFrame:
    """Compute each entry's cumulative ``start`` and ``end``, and the amount beyond total credits."""
    end = when(col("is_debit"), col("debited")).otherwise(col("credited"))
    start = end - F.abs("amount")
    return summed.select(
        "account_id",
        "transaction_id",
        "is_debit",
        to_calendar_date("posted_at").alias("day"),
        start.alias("start"),
        end.alias("end"),
        (end - greatest(start, col("credited"))).alias("uncovered"),
    )


def _part(credit_id: Column, amount: Column, held_days: Column) -> Column:
    return struct(
        credit_id.alias("credit_id"),
        amount.alias("amount"),
        held_days.alias("held_days"),
    )
