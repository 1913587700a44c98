"""Deposit guarantee report: total deposits and covered amount per depositor."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, when

from ledgerlight.functions.money import total, total_or_zero
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    ACCOUNT_KEY,
    get_account_holders,
    select_ledger_entries,
)
from ledgerlight.operators.ordered import add_running_sums
from ledgerlight.operators.skew import Groups, HeavyKeys
from ledgerlight.quality.controls import require_equal
from ledgerlight.schemas import MONEY_TOTAL
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.catalog import Target
from ledgerlight.storage.scratch import Scratch, new_scratch_path
from ledgerlight.storage.tables import Table

COVERAGE_TABLE = "depositor_coverage_report"
# Maximum guaranteed payout per depositor.
COVERAGE_LIMIT = Decimal("100000.00")

_CENT = Decimal("0.01")
_CENTS_TYPE = "decimal(30,0)"


def find_deposits(transactions: DataFrame) -> DataFrame:
    """Return accounts with a positive ``balance``, computed from deduplicated transactions."""
    entries = select_ledger_entries(transactions, "amount").dropna(
        subset=["account_id", "amount"]
    )
    balances = (
        entries.distinct().groupBy("account_id").agg(total("amount").alias("balance"))
    )
    return balances.filter(col("balance") > 0)


def share_deposits(deposits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Split each deposit equally among its account holders, returning each holder's ``share``.

    Shares are whole cents, and remainder cents are allocated one each to the lowest customer ids.
    A deposit with no holder is returned in full with a null ``customer_id``.
    """
    heavy_keys = HeavyKeys(accounts, ACCOUNT_KEY)
    holdings = accounts.select("account_id", "customer_id").dropna()
    holders = Groups.of(holdings, ACCOUNT_KEY, heavy_keys).distinct()
    ranked_holders = add_running_sums(holders, ["customer_id"], {"rank": lit(1)})
    holder_counts = (
        get_account_holders(accounts)
        .groupBy("account_id")
        .agg(count("*").alias("holders"))
    )
    deposits_with_counts = deposits.join(holder_counts, "account_id", "left")

    cents = (col("balance") * 100).cast(_CENTS_TYPE)
    remainder = cents % col("holders")
    cents_per_holder = ((cents - remainder) / col("holders")).cast(_CENTS_TYPE)
    share = (cents_per_holder + (col("rank") <= remainder).cast("int")) * lit(_CENT)
    allocated = skew_join(
        ranked_holders, deposits_with_counts, ACCOUNT_KEY, heavy=heavy_keys
    ).select("customer_id", "account_id", share.cast(MONEY_TOTAL).alias("share"))
    unallocated = deposits_with_counts.filter(col("holders").isNull()).select(
        "account_id", "balance"
    )
    return allocated.unionByName(
        unallocated.toDF("account_id", "share"), allowMissingColumns=True
    )


def compute_coverage(shares: DataFrame, limit: Decimal = COVERAGE_LIMIT) -> DataFrame:
    """Sum shares per customer (or per account if it has no holder) and cap coverage at ``limit``."""
    orphan_account_id = when(col("customer_id").isNull(), col("account_id"))
    depositors = shares.groupBy(
        "customer_id", orphan_account_id.alias("account_id")
    ).agg(count("*").alias("accounts"), total("share").alias("deposit_amount"))
    covered = least("deposit_amount", lit(limit)).cast(MONEY_TOTAL)
    uncovered = (col("deposit_amount") - covered).cast(MONEY_TOTAL)
    return depositors.withColumns(
        {"covered_amount": covered, "uncovered_amount": uncovered}
    )


def publish_coverage(
    transactions: DataFrame,
    accounts: DataFrame,
    table: Table,
    limit: Decimal = COVERAGE_LIMIT,
) -> None:
    """Overwrite the report if it reconciles to the ledger's positive balances; otherwise raise.

    Overdrafts are never netted against deposits.
    """
    with Scratch(transactions.sparkSession) as scratch:
        deposits = scratch.keep(find_deposits(transactions))
        report = scratch.keep(
            compute_coverage(share_deposits(deposits, accounts), limit)
        )
        require_equal(
            "The reported deposits",
            found=report.agg(total_or_zero("deposit_amount").alias("amount")),
            expected=deposits.agg(total_or_zero("balance").alias("amount")),
        )
        table.replace(report)


def depositor_coverage_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    limit: Decimal = COVERAGE_LIMIT,
) -> DataFrame:
    """Build and publish the deposit guarantee report of total and covered deposits per depositor."""
    bank = BankTables(spark, folder)
    table = Target(output or new_scratch_path(spark, "reports")).table(
        spark, COVERAGE_TABLE
    )
    publish_coverage(bank.transactions, bank.accounts, table, limit)
    return table.read()
