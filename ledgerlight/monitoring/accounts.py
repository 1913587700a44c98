"""Account-level transaction monitoring over time.

Both rules apply window functions to daily aggregates, so the date range bounds the rows per account.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lit, unix_date

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.dates import to_calendar_date
from ledgerlight.functions.money import credit_total, debit_total, turnover
from ledgerlight.functions.text import canonical_type
from ledgerlight.operators.ledger import ACCOUNT_KEY, select_ledger_entries, singly
from ledgerlight.operators.ordered import add_running_sums
from ledgerlight.operators.skew import Groups, HeavyKeys
from ledgerlight.schemas import MONEY_TOTAL
from ledgerlight.sources.folder import BankTables

# The bank posts these automatically, so they don't count as customer activity.
AUTOMATIC_TYPES = ("FEE", "INTEREST")


def is_by_customer() -> Column:
    """Return a predicate that matches customer-initiated transactions."""
    return col("transaction_type").isNull() | ~canonical_type().isin(*AUTOMATIC_TYPES)


def find_pass_through(transactions: DataFrame, **thresholds: int) -> DataFrame:
    """Run ``detect_pass_through`` on the deduplicated ledger."""
    entries = select_ledger_entries(transactions, "amount", "transaction_date").dropna()
    return detect_pass_through(
        Groups.of(entries, ACCOUNT_KEY).distinct().transform(singly), **thresholds
    )


def detect_pass_through(
    accounts: Groups, at_least: int = 10_000, days: int = 2, tolerance_percent: int = 10
) -> DataFrame:
    """Return business days whose large inflow is matched by the outflow up to ``days`` later."""
    account_window = Window.partitionBy("account_id").orderBy(
        unix_date("transaction_date")
    )
    lookahead_window = account_window.rangeBetween(0, days)

    def aggregate_daily_flows(movements: DataFrame) -> DataFrame:
        valid_movements = movements.dropna(subset=["amount", "transaction_date"])
        return valid_movements.groupBy("account_id", "transaction_date").agg(
            credit_total().alias("inflow"),
            F.sum(debit_total())
            .over(lookahead_window)
            .cast(MONEY_TOTAL)
            .alias("outflow"),
            F.sum(count_where(col("amount") < 0, "entries"))
            .over(lookahead_window)
            .alias("debits"),
        )

    flows = accounts.transform(aggregate_daily_flows).rows()
    inflow = col("inflow")
    outflow = col("outflow")
    lower_bound = inflow * (100 - tolerance_percent)
    upper_bound = inflow * (100 + tolerance_percent)
    return flows.filter(
        (inflow >= at_least) & (outflow * 100).between(lower_bound, upper_bound)
    )


def find_reactivations(transactions: DataFrame, **thresholds: int) -> DataFrame:
    """Run ``detect_reactivations`` on the deduplicated customer-initiated transactions."""
    valid_transactions = transactions.dropna(subset="account_id")
    activity = select_ledger_entries(
        valid_transactions.filter(is_by_customer()),
        "amount",
        day=to_calendar_date("posted_at"),
    )
    accounts = Groups.of(
        activity, ACCOUNT_KEY, HeavyKeys(valid_transactions, ACCOUNT_KEY)
    )
    return detect_reactivations(accounts.distinct().transform(singly), **thresholds)


def detect_reactivations(
    accounts: Groups,
    idle_days: int = 180,
    lookahead_days: int = 30,
    at_least: int = 5_000,
) -> DataFrame:
    """Return the days on which a dormant account is reactivated and high turnover follows."""
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    lookahead_window = account_window.rangeBetween(0, lookahead_days - 1)
    previous_day = lag("day").over(account_window)

    def aggregate_daily_activity(movements: DataFrame) -> DataFrame:
        return (
            movements.groupBy("account_id", "day")
            .agg(F.sum("entries").alias("rows"), turnover().alias("moved"))
            .withColumn("day_number", unix_date("day"))
            .select(
                "account_id",
                col("day").alias("wake_date"),
                previous_day.alias("previous_date"),
                datediff("day", previous_day).alias("idle_days"),
                F.sum("rows").over(lookahead_window).alias("transactions"),
                F.sum("moved")
                .over(lookahead_window)
                .cast(MONEY_TOTAL)
                .alias("turnover"),
            )
        )

    daily_activity = accounts.transform(aggregate_daily_activity).rows()
    return daily_activity.filter(
        (col("idle_days") >= idle_days) & (col("turnover") >= at_least)
    )


def build_statements(transactions: DataFrame) -> DataFrame:
    """Number each account's transactions in posting order and add the running net amount."""
    entries = select_ledger_entries(
        transactions.dropna(subset="account_id"), "posted_at", "amount"
    )
    return add_running_sums(
        Groups.of(entries, ACCOUNT_KEY).distinct(),
        order=["posted_at", "transaction_id"],
        sums={"line_no": lit(1), "balance": col("amount")},
    )


def pass_through_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts where a large inflow is matched by a similar outflow within two days."""
    return find_pass_through(BankTables(spark, folder).transactions)


def dormant_account_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts with high turnover right after half a year without customer activity."""
    return find_reactivations(BankTables(spark, folder).transactions)


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every account's statement, with the running net amount, for investigators."""
    return build_statements(BankTables(spark, folder).transactions)
