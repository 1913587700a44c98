"""Find orphan and duplicate keys, which drop or fan out report rows. Sources don't enforce keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerlight.operators.rows import count_copies, union_all
from ledgerlight.schemas import (
    ACCOUNTS,
    BRANCH_DETAILS,
    BRANCHES,
    CUSTOMERS,
    SOURCE_TABLES,
    TRANSACTIONS,
    get_primary_key,
)
from ledgerlight.sources.folder import BankTables

# Joins used by the reports, as (child, parent) tables. The child references the parent's key.
JOIN_EDGES = {
    "transaction_account": (TRANSACTIONS, ACCOUNTS),
    "account_customer": (ACCOUNTS, CUSTOMERS),
    "account_branch": (ACCOUNTS, BRANCHES),
    "branch_details": (BRANCHES, BRANCH_DETAILS),
}


def find_orphans(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return child keys with no matching parent row, including null, and their row counts."""
    child_counts = child.groupBy(col(join_key).alias("key_value")).agg(
        count("*").alias("orphan_rows")
    )
    parent_keys = parent.select(col(join_key).alias("key_value")).distinct()
    return child_counts.join(parent_keys, "key_value", "left_anti")


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Count rows per duplicate non-null key. A ``distinct_rows`` of 1 means exact duplicates."""
    return (
        count_copies(df.dropna(subset=key))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def _union_findings(findings: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in findings.items()
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List unmatched keys in the reports' joins, with the number of rows each affects."""
    bank = BankTables(spark, folder)
    orphans = {
        edge: find_orphans(bank.read(child), bank.read(parent), get_primary_key(parent))
        for edge, (child, parent) in JOIN_EDGES.items()
    }
    return _union_findings(orphans, "edge")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate keys in each source, distinguishing exact duplicates from conflicting rows."""
    bank = BankTables(spark, folder)
    tables = {table: bank.read(table) for table in SOURCE_TABLES}
    # Ledger rows sharing an id are always identical, so prune the largest table's other columns.
    tables[TRANSACTIONS] = tables[TRANSACTIONS].select("transaction_id")
    duplicates = {
        table: find_duplicates(df, get_primary_key(table))
        for table, df in tables.items()
    }
    return _union_findings(duplicates, "source_table")
