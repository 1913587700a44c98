"""Monthly activity per customer, aggregated across all their accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    dayofmonth,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlight.functions.bits import bitmask_agg
from ledgerlight.functions.counts import count_where
from ledgerlight.functions.dates import month_number, month_start
from ledgerlight.functions.money import credit_total, debit_total, total, turnover
from ledgerlight.operators.ledger import (
    get_account_holders,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.operators.skew import Groups, is_large
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize


def summarise_months(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate counts and amounts per customer and business month."""
    entries = select_ledger_entries(
        transactions, "amount", "transaction_date", "counterparty_account_id"
    )
    customer_entries = join_distinct_transactions(
        entries, get_account_holders(accounts)
    ).drop("transaction_id", "copies")
    if not is_large(entries):
        return _aggregate_by_month(customer_entries)
    # Aggregating by party barely reduces the row count, so that step also needs small tasks.
    return (
        Groups.of(materialize(customer_entries), ["customer_id"])
        .transform(_aggregate_by_month)
        .rows()
    )


def _aggregate_by_month(booked: DataFrame) -> DataFrame:
    """Compute monthly metrics per customer from the given transactions.

    Two ``count_distinct`` calls in one aggregation would triple the row count. Instead, each row is
    aggregated under its own account, and only transfers get a second row for the counterparty.
    """
    parties = posexplode(array("account_id", "counterparty_account_id")).alias(
        "side", "party"
    )
    month = month_start("transaction_date").alias("month_start")
    is_own_account = col("side") == 0
    return (
        booked.select("customer_id", "transaction_date", "amount", parties)
        .dropna(subset="party")
        .withColumn("amount", when(is_own_account, col("amount")))
        .groupBy("customer_id", month, "side", "party")
        .agg(
            count("*").alias("rows"),
            bitmask_agg(dayofmonth("transaction_date")).alias("days"),
            credit_total().alias("credits"),
            debit_total().alias("debits"),
            F.max(F.abs("amount")).alias("largest"),
        )
        .groupBy("customer_id", "month_start")
        .agg(
            count_where(is_own_account, "rows").alias("transactions"),
            count_if(is_own_account).alias("accounts"),
            bit_count(bit_or("days")).cast("long").alias("active_days"),
            count_if(~is_own_account).alias("counterparties"),
            total("credits").alias("credit_amount"),
            total("debits").alias("debit_amount"),
            F.max("largest").alias("largest_amount"),
        )
    )


def find_activity_spikes(
    transactions: DataFrame, accounts: DataFrame, **thresholds: int
) -> DataFrame:
    """Run ``detect_spikes`` on the deduplicated ledger, by posting month."""
    valid_transactions = transactions.dropna(subset="amount")
    entries = select_ledger_entries(
        valid_transactions, "amount", month_start=month_start("posted_at")
    )
    return detect_spikes(
        join_distinct_transactions(entries, get_account_holders(accounts)), **thresholds
    )


def detect_spikes(
    movements: DataFrame,
    at_least: int = 10_000,
    factor: int = 5,
    baseline_months: int = 6,
) -> DataFrame:
    """Return months in which a customer's turnover exceeds ``factor`` times their trailing mean.

    Inactive months count as 0. A month is evaluated only once the customer has a full baseline.
    """
    monthly_totals = (
        movements.dropna(subset="amount")
        .groupBy("customer_id", "month_start")
        .agg(turnover().alias("turnover"))
        .withColumn("month", month_number("month_start"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    current_turnover = col("turnover")
    prior_turnover = col("moved_before")
    baseline = prior_turnover.cast("double") / baseline_months
    trailing_sum = F.sum(current_turnover).over(
        customer_window.rangeBetween(-baseline_months, -1)
    )
    return (
        monthly_totals.withColumns(
            {
                "moved_before": zeroifnull(trailing_sum),
                "first_month": F.min("month").over(customer_window),
            }
        )
        .filter(col("month") - col("first_month") >= baseline_months)
        .filter(
            (current_turnover >= at_least)
            & (current_turnover * baseline_months > prior_turnover * factor)
        )
        .select(
            "customer_id",
            "month_start",
            "turnover",
            baseline.alias("baseline"),
            try_divide(current_turnover.cast("double"), baseline).alias("ratio"),
        )
    )


def customer_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each customer's monthly activity, as the base profile for AML analysts."""
    bank = BankTables(spark, folder)
    return summarise_months(bank.transactions, bank.accounts)


def customer_activity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag months in which a customer's turnover is far above their own recent baseline."""
    bank = BankTables(spark, folder)
    return find_activity_spikes(bank.transactions, bank.accounts)
