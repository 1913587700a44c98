"""Lag between transaction date and posting date, which determines when a period can be closed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.dates import to_calendar_date, month_start
from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables


def profile_posting_lag(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count each branch's transactions by lag category, with the exact p99 and maximum lag in days.

    The percentile is computed from a histogram with one bucket per day of lag. Its size is bounded
    by the date range, and a branch's transactions never need to be sorted.
    """
    entries = select_ledger_entries(
        transactions,
        lag=datediff(to_calendar_date("posted_at"), "transaction_date"),
        in_later_month=month_start("posted_at") > col("transaction_date"),
    )
    histogram = (
        join_distinct_transactions(entries, get_account_branches(accounts))
        .groupBy("branch_id", "lag")
        .agg(
            count("*").alias("rows"),
            count_if("in_later_month").alias("after_month_end"),
        )
    )

    lag = col("lag")
    branch_window = Window.partitionBy("branch_id")
    dated_count = F.sum(when(lag.isNotNull(), col("rows")))
    reaches_p99 = (
        dated_count.over(branch_window.orderBy(lag)) * 100
        >= dated_count.over(branch_window) * 99
    )
    return (
        histogram.withColumn("covers_99", reaches_p99)
        .groupBy("branch_id")
        .agg(
            F.sum("rows").alias("transactions"),
            count_where(lag.isNull(), "rows").alias("undated"),
            count_where(lag < 0, "rows").alias("dated_ahead"),
            count_where(lag > 0, "rows").alias("late"),
            F.sum("after_month_end").alias("after_month_end"),
            F.min(when(col("covers_99"), lag)).alias("p99_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def late_posting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile transaction posting lag for each branch."""
    bank = BankTables(spark, folder)
    return profile_posting_lag(bank.transactions, bank.accounts)
