"""The AML report: every transaction joined to each customer who holds its account.

The report uses the source data as is. Nothing is deduplicated, so duplicates fan out in the joins,
and unmatched rows are dropped; ``ledgerlight.quality`` accounts for both.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators.joins import fits_broadcast, skew_join
from ledgerlight.operators.ledger import ACCOUNT_KEY
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.catalog import publish

AML_TABLE = "aml_customer_transactions"

# Report columns, in filing order.
TRANSACTION_COLUMNS = (
    "account_id",
    "transaction_id",
    "amount",
    "transaction_type",
    "transaction_date",
)
AML_COLUMNS = ("customer_id", "name", *TRANSACTION_COLUMNS)

_HOLDING_COLUMNS = ("customer_id", "account_id")
_NAME_COLUMNS = ("customer_id", "name")


def join_customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join accounts to customers on ``customer_id``, keeping duplicates."""
    holdings = accounts.select(*_HOLDING_COLUMNS)
    names = customers.select(*_NAME_COLUMNS)
    return skew_join(holdings, names, ["customer_id"]).select(
        *_NAME_COLUMNS, "account_id"
    )


def build_aml_report(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build the AML report, shuffling the ledger once, or not at all if master data is small."""
    entries = transactions.select(*TRANSACTION_COLUMNS)
    holdings = accounts.select(*_HOLDING_COLUMNS)
    names = customers.select(*_NAME_COLUMNS)
    if fits_broadcast(holdings) and fits_broadcast(names):
        joined = entries.join(holdings, "account_id").join(names, "customer_id")
    else:
        joined = skew_join(
            entries, join_customer_accounts(customers, accounts), ACCOUNT_KEY
        )
    return joined.select(*AML_COLUMNS)


def aml_customer_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and publish the AML report of transactions joined to their account holders."""
    tables = BankTables(spark, folder)
    return publish(
        build_aml_report(tables.customers, tables.accounts, tables.transactions),
        AML_TABLE,
        output,
    )


def customer_account_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-to-account mapping used by the AML report."""
    tables = BankTables(spark, folder)
    return join_customer_accounts(tables.customers, tables.accounts)
