"""Checks for missing, duplicate and unbalanced ledger entries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    col,
    count_if,
    inline,
    shiftleft,
    shiftrightunsigned,
    when,
)

from ledgerlight.functions.bits import block_start, bitmask_agg, bitmask_to_array
from ledgerlight.functions.dates import micros_between
from ledgerlight.functions.money import total
from ledgerlight.operators.ledger import select_ledger_entries
from ledgerlight.operators.ordered import previous_values
from ledgerlight.operators.skew import Groups
from ledgerlight.sources.folder import BankTables


def find_id_gaps(df: DataFrame, column: str) -> DataFrame:
    """Find the ranges of integers missing between a column's minimum and maximum."""
    id_ranges = previous_values(
        Groups.of(_find_id_ranges(df, column), []), ["first"], {"before": "last"}
    )
    missing_count = col("first") - col("before") - 1
    return id_ranges.filter(missing_count > 0).select(
        (col("before") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
    )


def _find_id_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return contiguous id ranges from ``first`` to ``last``, split at multiples of 64.

    Ids are packed into 64-bit masks before the shuffle. This deduplicates them and leaves only a
    small fraction of a dense sequence to be sorted.
    """
    id_col = col(column).cast("long")
    masks = (
        df.filter(id_col.isNotNull())
        .groupBy(block_start(id_col).alias("start"))
        .agg(bitmask_agg(id_col).alias("mask"))
    )

    def get_boundary_ids(neighbor_mask: Column) -> Column:
        return bitmask_to_array(
            col("mask").bitwiseAND(bitwise_not(neighbor_mask)), col("start")
        )

    range_starts = get_boundary_ids(shiftleft("mask", 1)).alias("first")
    range_ends = get_boundary_ids(shiftrightunsigned("mask", 1)).alias("last")
    return masks.select(range_starts, range_ends).select(
        inline(arrays_zip("first", "last"))
    )


def find_double_postings(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find postings that repeat an account, amount, type and counterparty within ``max_gap``."""
    match_cols = ["account_id", "amount", "transaction_type", "counterparty_account_id"]
    postings = transactions.filter(col("account_id").isNotNull() & (col("amount") != 0))
    # Spark's fast prefix sort covers only the first column, so lead with a hash that rarely ties.
    entries = postings.select(
        "transaction_id", "posted_at", *match_cols, F.hash(*match_cols).alias("hash")
    )
    with_previous = previous_values(
        Groups.of(entries, ["hash", *match_cols]).distinct(),
        order=["posted_at", "transaction_id"],
        values={
            "previous_transaction_id": "transaction_id",
            "previous_posted_at": "posted_at",
        },
    )
    return with_previous.filter(
        col("posted_at") - col("previous_posted_at") <= max_gap
    ).select(
        "transaction_id",
        "previous_transaction_id",
        "account_id",
        "amount",
        micros_between("previous_posted_at", "posted_at").alias("gap_micros"),
    )


def find_unbalanced_legs(transactions: DataFrame) -> DataFrame:
    """Find mismatched debit and credit leg counts by payer, payee, business date and amount."""
    account = col("account_id")
    counterparty = col("counterparty_account_id")
    amount = col("amount")
    legs = transactions.filter(
        account.isNotNull() & counterparty.isNotNull() & (amount != 0)
    )
    return (
        select_ledger_entries(
            legs, "counterparty_account_id", "transaction_date", "amount"
        )
        .distinct()
        .groupBy(
            when(amount < 0, account).otherwise(counterparty).alias("payer_account_id"),
            when(amount < 0, counterparty).otherwise(account).alias("payee_account_id"),
            "transaction_date",
            F.abs(amount).alias("amount"),
        )
        .agg(
            count_if(amount < 0).alias("debit_legs"),
            count_if(amount > 0).alias("credit_legs"),
            total(amount).alias("open_amount"),
        )
        .filter(col("debit_legs") != col("credit_legs"))
    )


def transaction_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List gaps in the ledger's transaction id sequence as a completeness check."""
    return find_id_gaps(BankTables(spark, folder).transactions, "transaction_id")


def suspected_double_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that were probably posted twice under different ids."""
    return find_double_postings(BankTables(spark, folder).transactions)


def transfer_leg_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """List internal transfers whose debit and credit legs don't balance."""
    return find_unbalanced_legs(BankTables(spark, folder).transactions)
