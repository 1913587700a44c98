"""Branch summary report: transaction count and amount per branch, with operational details.

Totals count every combination of matching transaction, account and branch rows, so a joint account
counts once per holder. Region and audit date are shown for active branches only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerlight.functions.text import is_active
from ledgerlight.operators.ledger import roll_up_totals, aggregate_by_account_mapping
from ledgerlight.operators.rows import count_copies
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.catalog import publish

SUMMARY_TABLE = "branch_summary_report"

# Report columns, in output order.
BRANCH_KEY = ("branch_id", "branch_name")
TOTALS_COLUMNS = (*BRANCH_KEY, "total_transactions", "total_amount")
DETAIL_COLUMNS = ("region", "manager_name", "last_audit_date", "is_active")
ACTIVE_ONLY_COLUMNS = ("region", "last_audit_date")
SUMMARY_COLUMNS = (*TOTALS_COLUMNS, *ACTIVE_ONLY_COLUMNS)

DETAILS_JOINS = ("left", "inner")


def aggregate_by_branch(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute exact totals by branch id, branch name and any extra transaction columns.

    Duplicate account or branch rows multiply the subtotals, giving the same result as a row-level
    join. This avoids fanning out ledger rows and prevents join skew from large branches.
    """
    account_mapping = count_copies(accounts, "account_id", "branch_id")
    subtotals = aggregate_by_account_mapping(transactions, account_mapping, *group_cols)
    with_branch_names = subtotals.join(branches.select(*BRANCH_KEY), "branch_id")
    return roll_up_totals(with_branch_names, *BRANCH_KEY, *group_cols, times="copies")


def cast_to_report_types(totals: DataFrame) -> DataFrame:
    """Cast totals to the report's types. Amounts stay exact until this final cast to double."""
    amount = col("total_amount").cast("double")
    return totals.withColumn("total_amount", amount).select(*TOTALS_COLUMNS)


def join_details(totals: DataFrame, details: DataFrame, how: str = "left") -> DataFrame:
    """Join totals to branch details, one row per match. ``how="inner"`` drops unmatched totals."""
    if how not in DETAILS_JOINS:
        raise ValueError(f"Details are joined 'left' or 'inner', not {how!r}")
    return cast_to_report_types(totals).join(
        details.select("branch_id", *DETAIL_COLUMNS), "branch_id", how
    )


def mask_inactive(df: DataFrame) -> DataFrame:
    """Set region and audit date to null unless the branch is active. All rows are kept."""
    masked = {name: when(is_active(), col(name)) for name in ACTIVE_ONLY_COLUMNS}
    return df.withColumns(masked)


def build_summary_from_totals(
    totals: DataFrame, details: DataFrame, how: str = "left", wide: bool = False
) -> DataFrame:
    """Build the report from branch totals. ``wide`` adds the manager and the active flag."""
    summary = mask_inactive(join_details(totals, details, how))
    return summary if wide else summary.select(*SUMMARY_COLUMNS)


def build_branch_summary(
    transactions: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    details: DataFrame,
    how: str = "left",
    wide: bool = False,
) -> DataFrame:
    """Build the branch summary from its four source tables."""
    return build_summary_from_totals(
        aggregate_by_branch(transactions, accounts, branches), details, how, wide
    )


def compute_current_totals(bank: BankTables) -> DataFrame:
    """Compute exact branch totals over all of the bank's transactions."""
    return aggregate_by_branch(bank.transactions, bank.accounts, bank.branches)


def build_current_summary(
    bank: BankTables, how: str = "left", wide: bool = False
) -> DataFrame:
    """Build the branch summary over all of the bank's transactions."""
    return build_summary_from_totals(
        compute_current_totals(bank), bank.branch_details, how, wide
    )


def branch_summary_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and publish the branch summary, with region and audit date for active branches."""
    return publish(
        build_current_summary(BankTables(spark, folder)), SUMMARY_TABLE, output
    )


def branch_summary_wide(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and publish the branch summary, including the manager and active flag."""
    summary = build_current_summary(BankTables(spark, folder), wide=True)
    return publish(summary, SUMMARY_TABLE, output)


def branch_summary_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Build the branch summary for only those branches that have operational details."""
    return build_current_summary(BankTables(spark, folder), how="inner")


def branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum transactions per branch, for consumers that don't need operational details."""
    return cast_to_report_types(compute_current_totals(BankTables(spark, folder)))


def branch_totals_left_details(spark: SparkSession, folder: str) -> DataFrame:
    """Left join branch totals to operational details, without masking inactive branches."""
    bank = BankTables(spark, folder)
    return join_details(compute_current_totals(bank), bank.branch_details)


def active_branch_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operational details with inactive branches masked for publication."""
    return mask_inactive(BankTables(spark, folder).branch_details)
