"""Apply account holder CDC events and compute the resulting AML report amendments.

A holding is an (account_id, customer_id) pair. Its latest change determines its state: no rows
after a delete, and exactly one row after any other change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.rows import get_latest_rows
from ledgerlight.plans.aml import AML_COLUMNS, TRANSACTION_COLUMNS
from ledgerlight.schemas import ACCOUNT_CHANGES, ACCOUNTS, TABLE_SCHEMAS
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize, new_scratch_path
from ledgerlight.storage.tables import StoredTable

HOLDING_KEY = ["account_id", "customer_id"]
AMENDMENTS_TABLE = "aml_amendments"

_CHANGE_COLUMNS = ("change_id", "change_type", "changed_at")


class AccountTable:
    """A stored copy of the account table, maintained by merging CDC logs.

    The latest change per holding is retained, including delete tombstones, so that an
    out-of-order change in a later log can't overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def open_from(self, accounts: DataFrame) -> None:
        """Initialize the table from an accounts snapshot. No-op if already initialized."""
        schema = TABLE_SCHEMAS[ACCOUNT_CHANGES]
        null_columns = {
            name: lit(None).cast(schema[name].dataType) for name in _CHANGE_COLUMNS
        }
        snapshot = accounts.select(*HOLDING_KEY, "branch_id").withColumns(null_columns)
        self.table.replace(snapshot, label="extract")

    def merge(self, changes: DataFrame) -> None:
        """Apply a CDC log of inserts, updates and deletes. The merge is idempotent."""
        existing = self.table.read()
        has_change = col("change_id").isNotNull()
        all_changes = existing.filter(has_change).unionByName(
            changes.select(existing.columns)
        )
        latest_changes = get_latest_rows(all_changes, HOLDING_KEY)
        changed_keys = changes.select(*HOLDING_KEY).distinct()
        unchanged = skew_join(
            existing.filter(~has_change), changed_keys, HOLDING_KEY, "left_anti"
        )
        self.table.replace(unchanged.unionByName(latest_changes))

    def read(self) -> DataFrame:
        """Return the non-deleted rows, each with its latest ``change_id``, if any."""
        not_deleted = ~col("change_type").eqNullSafe("D")
        return (
            self.table.read()
            .filter(not_deleted)
            .select(*HOLDING_KEY, "branch_id", "change_id")
        )


def compute_holding_deltas(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the change in account row count per holding, omitting zero deltas."""
    counts_before = accounts.groupBy(*HOLDING_KEY).agg(count("*").alias("rows_before"))
    rows_after = (col("change_type") != "D").cast("long")
    return (
        get_latest_rows(changes.select(*HOLDING_KEY, *_CHANGE_COLUMNS), HOLDING_KEY)
        .join(counts_before, HOLDING_KEY, "left")
        .select(
            *HOLDING_KEY, (rows_after - zeroifnull("rows_before")).alias("row_delta")
        )
        .filter(col("row_delta") != 0)
    )


def aml_amendments(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return the AML rows affected by the changes, with the row count change as ``row_delta``.

    The report is linear in the account rows, so only the account deltas need to be joined. This
    avoids building the full report before or after the changes.
    """
    deltas = materialize(compute_holding_deltas(accounts, changes))
    enriched = (
        skew_join(deltas, customers.select("customer_id", "name"), ["customer_id"])
        .groupBy("customer_id", "name", "account_id")
        .agg(F.sum("row_delta").alias("row_delta"))
    )
    # Materialize the small set of deltas so Spark knows its size and needn't shuffle the ledger.
    return (
        skew_join(
            transactions.select(*TRANSACTION_COLUMNS),
            materialize(enriched),
            ["account_id"],
        )
        .groupBy(*AML_COLUMNS)
        .agg(F.sum("row_delta").alias("row_delta"))
    )


def account_change_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge CDC events into a working copy of the account table, created on first use."""
    bank = BankTables(spark, folder)
    accounts = AccountTable(
        spark, f"{output or new_scratch_path(spark, 'accounts')}/{ACCOUNTS}"
    )
    accounts.open_from(bank.accounts)
    accounts.merge(bank.account_changes)
    return accounts.read()


def aml_amendment_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the rows to retract from or add to a filed AML report after account holder changes."""
    bank = BankTables(spark, folder)
    feed = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'amendments')}/{AMENDMENTS_TABLE}"
    )
    feed.replace(
        aml_amendments(
            bank.customers, bank.accounts, bank.transactions, bank.account_changes
        )
    )
    return feed.read()
