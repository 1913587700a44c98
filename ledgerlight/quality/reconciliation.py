"""Reconcile the ledger with the reports without rebuilding them.

The number of times a report counts a transaction depends only on its account. Each check therefore
aggregates the ledger first, then multiplies by the account's match count in the master data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.dates import month_start
from ledgerlight.functions.money import coalesce_zero, total, total_or_zero
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    join_distinct_transactions,
    count_and_sum,
    select_ledger_entries,
    aggregate_by_account_mapping,
)
from ledgerlight.operators.rows import count_copies
from ledgerlight.plans.branch_summary import BRANCH_KEY
from ledgerlight.sources.folder import BankTables


def count_account_matches(
    accounts: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Count matching (account, parent) row pairs per account as ``matches``, or 0 if unmatched."""
    return (
        skew_join(
            accounts.select("account_id", join_key),
            count_copies(parents, join_key),
            [join_key],
            "left",
        )
        .groupBy("account_id")
        .agg(zeroifnull(F.sum("copies")).alias("matches"))
    )


def reconcile_branch_totals(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute five control totals, where source + fan_out = report + no_account + no_branch."""
    matches = col("matches")
    multipliers = {
        "source": lit(1),
        "no_account": when(matches.isNull(), 1),
        "no_branch": when(matches == 0, 1),
        "report": matches,
        "fan_out": when(matches > 1, matches - 1),
    }
    buckets = [
        struct(
            lit(bucket).alias("bucket"),
            coalesce(F.sum(col("total_transactions") * multiplier), lit(0)).alias(
                "row_count"
            ),
            total_or_zero(col("total_amount") * multiplier).alias("total_amount"),
        )
        for bucket, multiplier in multipliers.items()
    ]
    account_matches = count_account_matches(accounts, branches, "branch_id")
    return (
        aggregate_by_account_mapping(transactions, account_matches, how="left")
        .agg(array(*buckets).alias("buckets"))
        .select(inline("buckets"))
    )


def measure_aml_coverage(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count source rows covered by the AML report per business month, and exclusions by reason."""
    entries = transactions.withColumns(
        {"month_start": month_start("transaction_date"), "amount": F.abs("amount")}
    )
    account_matches = count_account_matches(accounts, customers, "customer_id")
    matches = col("matches")
    count_col = "total_transactions"
    missing_amount = when(matches.isNull() | (matches == 0), col("total_amount"))
    return (
        aggregate_by_account_mapping(
            entries, account_matches, "month_start", how="left"
        )
        .groupBy("month_start")
        .agg(
            F.sum(count_col).alias("source_rows"),
            count_where(matches.isNull(), count_col).alias("no_account_rows"),
            count_where(matches == 0, count_col).alias("no_customer_rows"),
            count_where(matches > 0, count_col).alias("covered_rows"),
            zeroifnull(F.sum(col(count_col) * matches)).alias("report_rows"),
            total_or_zero(missing_amount).alias("missing_amount"),
        )
    )


def find_report_disagreements(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
) -> DataFrame:
    """Find accounts whose transaction counts differ between the AML report and branch totals."""
    aml_matches = count_account_matches(accounts, customers, "customer_id").toDF(
        "account_id", "aml"
    )
    branch_matches = count_account_matches(accounts, branches, "branch_id").toDF(
        "account_id", "branch"
    )
    discrepancies = aml_matches.join(branch_matches, "account_id").filter(
        col("aml") != col("branch")
    )
    row_count = col("total_transactions")
    amount = col("total_amount")
    return (
        count_and_sum(transactions, "account_id")
        .join(discrepancies, "account_id")
        .select(
            "account_id",
            (row_count * col("aml")).alias("aml_rows"),
            (row_count * col("branch")).alias("branch_rows"),
            coalesce_zero(amount * col("aml")).alias("aml_amount"),
            coalesce_zero(amount * col("branch")).alias("branch_amount"),
        )
    )


def measure_overcount(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compare each branch's reported totals with its totals over deduplicated transactions."""
    account_mapping = accounts.groupBy("account_id", "branch_id").agg(
        count("*").alias("account_rows")
    )
    branch_entries = join_distinct_transactions(
        select_ledger_entries(transactions, "amount"), account_mapping
    )
    pair_count = (col("copies") * col("account_rows")).alias("pairs")
    multiplier = col("pairs") * col("copies")
    excess = col("reported_transactions") - col("distinct_transactions")
    return (
        count_and_sum(branch_entries, "branch_id", pair_count)
        .join(count_copies(branches, *BRANCH_KEY), "branch_id")
        .groupBy(*BRANCH_KEY)
        .agg(
            F.sum(col("total_transactions") * multiplier).alias(
                "reported_transactions"
            ),
            total(col("total_amount") * multiplier).alias("reported_amount"),
            F.sum("total_transactions").alias("distinct_transactions"),
            total("total_amount").alias("distinct_amount"),
        )
        .withColumn("excess_transactions", excess)
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger with the branch totals, showing unmatched rows and join fan-out."""
    bank = BankTables(spark, folder)
    return reconcile_branch_totals(bank.transactions, bank.accounts, bank.branches)


def aml_completeness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly transaction coverage of the AML report, with exclusions by reason."""
    bank = BankTables(spark, folder)
    return measure_aml_coverage(bank.transactions, bank.accounts, bank.customers)


def cross_report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """List the accounts that the AML report and the branch totals count differently."""
    bank = BankTables(spark, folder)
    return find_report_disagreements(
        bank.transactions, bank.accounts, bank.customers, bank.branches
    )


def branch_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much joint accounts and duplicate rows inflate each branch's totals."""
    bank = BankTables(spark, folder)
    return measure_overcount(bank.transactions, bank.accounts, bank.branches)
