"""Find each month's heavy-hitter accounts in a single pass, without shuffling by account."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, inline, lit

from ledgerlight.functions.dates import month_start
from ledgerlight.sources.folder import BankTables


def estimate_busy_accounts(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find all accounts with at least ``min_share`` of a posting month's rows.

    Accounts below half that share are never returned. Each task emits one frequent-items sketch
    per month. Its error is under a quarter of ``min_share``, so a threshold at three quarters
    satisfies both guarantees.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(20 / min_share))
    candidates = call_function(
        "approx_top_k", col("account_id"), top_k, max_items_tracked
    )
    return (
        transactions.dropna(subset="account_id")
        .groupBy(month_start("posted_at").alias("month_start"))
        .agg(candidates.alias("candidates"), count("*").alias("month_rows"))
        .select(
            "month_start",
            inline("candidates").alias("account_id", "estimated_rows"),
            "month_rows",
        )
        .filter(col("estimated_rows") >= col("month_rows") * (0.75 * min_share))
    )


def heavy_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts with at least 0.2% of a month's transactions."""
    return estimate_busy_accounts(BankTables(spark, folder).transactions)
