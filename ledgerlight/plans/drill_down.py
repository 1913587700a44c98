"""Row-level detail behind the branch totals, for tracing a published figure back to the ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators.joins import skew_join
from ledgerlight.plans.aml import TRANSACTION_COLUMNS
from ledgerlight.plans.branch_summary import BRANCH_KEY
from ledgerlight.sources.folder import BankTables


def join_transactions_to_accounts(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each transaction to every matching account row, keeping all account columns."""
    return skew_join(
        transactions.select(*TRANSACTION_COLUMNS), accounts, ["account_id"]
    )


def join_transactions_to_branches(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Join transactions to accounts and branches, returning the rows counted in branch totals."""
    account_branches = skew_join(
        accounts.select("account_id", "customer_id", "branch_id"),
        branches.select(*BRANCH_KEY),
        ["branch_id"],
    )
    account_branches = account_branches.select("account_id", "customer_id", *BRANCH_KEY)
    return join_transactions_to_accounts(transactions, account_branches)


def transaction_account_join(spark: SparkSession, folder: str) -> DataFrame:
    """List each transaction with its account's customer and branch ids, including orphan ids."""
    bank = BankTables(spark, folder)
    return join_transactions_to_accounts(bank.transactions, bank.accounts)


def transaction_account_branch_join(spark: SparkSession, folder: str) -> DataFrame:
    """List the transaction rows that make up each branch's totals."""
    bank = BankTables(spark, folder)
    return join_transactions_to_branches(
        bank.transactions, bank.accounts, bank.branches
    )
