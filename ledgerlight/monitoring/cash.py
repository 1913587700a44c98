"""Cash monitoring: totals above the reporting limit, structuring, and outliers within a branch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from ledgerlight.functions.money import credit_total, debit_total, total, turnover
from ledgerlight.functions.text import is_cash
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    get_account_branches,
    get_account_holders,
    join_distinct_transactions,
    get_customer_names,
    select_ledger_entries,
    singly,
)
from ledgerlight.operators.ordered import add_running_sums
from ledgerlight.operators.skew import Groups, HeavyKeys
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize

# Cash above this amount must be reported.
REPORTING_LIMIT = 10_000
# Deposits from this amount up to the reporting limit count as near-limit.
NEAR_LIMIT = 8_000


def find_large_cash_days(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    limit: int = REPORTING_LIMIT,
) -> DataFrame:
    """Return business days on which a customer's total cash in, or cash out, exceeds the limit."""
    cash = transactions.filter(is_cash()).dropna(subset=["amount", "transaction_date"])
    entries = select_ledger_entries(cash, "amount", "transaction_date")
    customer_entries = join_distinct_transactions(
        entries, get_account_holders(accounts)
    )
    return (
        detect_large_cash(singly(customer_entries), limit)
        .join(get_customer_names(customers), "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "transaction_date",
            "cash_in",
            "cash_out",
            "cash_transactions",
        )
    )


def detect_large_cash(cash: DataFrame, limit: int = REPORTING_LIMIT) -> DataFrame:
    """Sum cash in and out per ``customer_id`` and day, keeping days where either exceeds the limit."""
    return (
        cash.dropna(subset=["amount", "transaction_date"])
        .groupBy("customer_id", "transaction_date")
        .agg(
            credit_total().alias("cash_in"),
            debit_total().alias("cash_out"),
            F.sum("entries").alias("cash_transactions"),
        )
        .filter(greatest("cash_in", "cash_out") > limit)
    )


def find_structuring(
    transactions: DataFrame,
    accounts: DataFrame,
    amount_range: tuple[int, int] = (NEAR_LIMIT, REPORTING_LIMIT),
    window_days: int = 7,
    min_deposits: int = 3,
) -> DataFrame:
    """Return windows that end on a near-limit deposit and contain ``min_deposits`` or more of them."""
    deposits = transactions.filter(is_cash() & col("amount").between(*amount_range))
    entries = select_ledger_entries(deposits, "amount", "transaction_date")
    customer_entries = join_distinct_transactions(
        entries, get_account_holders(accounts)
    )
    return detect_structuring(singly(customer_entries), window_days, min_deposits)


def detect_structuring(
    deposits: DataFrame, window_days: int = 7, min_deposits: int = 3
) -> DataFrame:
    """Find structuring windows in near-limit deposit movements that have a ``customer_id``."""
    day = col("transaction_date")
    # Explode each day into its sliding windows to count distinct accounts without a per-customer list.
    return (
        deposits.groupBy("customer_id", "account_id", "transaction_date")
        .agg(F.sum("entries").alias("entries"), total("amount").alias("amount"))
        .withColumn("offset", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("customer_id", date_add(day, "offset").alias("window_end"))
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum("entries").alias("deposits"),
            count_distinct("account_id").alias("accounts"),
            total("amount").alias("total_amount"),
        )
        .filter(
            (col("last_date") == col("window_end")) & (col("deposits") >= min_deposits)
        )
        .drop("last_date")
    )


def find_peer_outliers(
    transactions: DataFrame, accounts: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return accounts whose cash turnover exceeds ``Q3 + iqr_multiplier * IQR`` for their branch.

    The quartiles are exact and computed over the branch's accounts that have cash transactions.
    """
    cash = transactions.filter(is_cash()).dropna(subset="amount")
    account_turnover = materialize(
        join_distinct_transactions(
            select_ledger_entries(cash, "amount"), get_account_branches(accounts)
        )
        .groupBy("branch_id", "account_id")
        .agg(turnover().alias("cash_turnover"))
    )
    branch_key = ["branch_id"]
    cash_turnover = col("cash_turnover")
    heavy_keys = HeavyKeys(account_turnover, branch_key)
    branch_groups = Groups.of(account_turnover, branch_key, heavy_keys)
    ranked = add_running_sums(
        branch_groups, [cash_turnover, "account_id"], {"position": lit(1)}
    )
    peer_counts = account_turnover.groupBy(*branch_key).agg(count("*").alias("peers"))

    def quartile(number: int) -> Column:
        return F.min(when(col("position") * 4 >= col("peers") * number, cash_turnover))

    quartiles = (
        skew_join(ranked, peer_counts, branch_key, heavy=heavy_keys)
        .groupBy(*branch_key, "peers")
        .agg(quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile"))
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return (
        skew_join(account_turnover, quartiles, branch_key, heavy=heavy_keys)
        .filter(cash_turnover > q3 + (q3 - q1) * iqr_multiplier)
        .select(*branch_key, "account_id", cash_turnover, q1, q3, "peers")
    )


def large_cash_days(spark: SparkSession, folder: str) -> DataFrame:
    """Report customers whose daily cash deposits or withdrawals exceed the reporting limit."""
    bank = BankTables(spark, folder)
    return find_large_cash_days(bank.transactions, bank.accounts, bank.customers)


def cash_structuring_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag customers who make several cash deposits at or just below the limit in one week."""
    bank = BankTables(spark, folder)
    return find_structuring(bank.transactions, bank.accounts)


def branch_peer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts whose cash turnover is far above that of their branch peers."""
    bank = BankTables(spark, folder)
    return find_peer_outliers(bank.transactions, bank.accounts)
