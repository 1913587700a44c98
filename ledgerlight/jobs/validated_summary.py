"""Deduplicated branch summary that is published only if it reconciles with the ledger.

In the regular summary, duplicate master data rows cause join fan-out. This job quarantines
conflicting master data and checks that every transaction is published or explicitly excluded.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerlight.functions.money import total_or_zero
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    ACCOUNT_KEY,
    roll_up_totals,
    count_and_sum,
    select_ledger_entries,
)
from ledgerlight.operators.rows import union_all
from ledgerlight.operators.skew import Groups
from ledgerlight.plans.branch_summary import (
    BRANCH_KEY,
    DETAIL_COLUMNS,
    build_summary_from_totals,
)
from ledgerlight.progress import logged
from ledgerlight.quality.controls import ReconciliationError
from ledgerlight.schemas import ACCOUNTS, BRANCH_DETAILS, BRANCHES
from ledgerlight.session import run_concurrently
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.catalog import Target
from ledgerlight.storage.scratch import materialize, new_scratch_path
from ledgerlight.storage.tables import StoredTable, Table

log = logging.getLogger(__name__)

VALIDATED_TABLE = "validated_branch_summary"


class ValidatedMasterData(NamedTuple):
    """Master data split into one row per consistent key and the rows of conflicting keys."""

    usable: DataFrame
    conflicts: DataFrame


def vet(df: DataFrame, key: str, *values: str) -> ValidatedMasterData:
    """Split master data by whether all rows for a key have equal values (null-safe comparison)."""
    value_struct = struct(*values)
    bounds = df.groupBy(key).agg(
        F.min(value_struct).alias("least"), F.max(value_struct).alias("greatest")
    )
    is_consistent = col("least") == col("greatest")
    return ValidatedMasterData(
        usable=bounds.filter(is_consistent).select(key, "least.*"),
        conflicts=df.distinct().join(bounds.filter(~is_consistent), key, "left_semi"),
    )


def reconcile(source: DataFrame, published: DataFrame, left_out: DataFrame) -> None:
    """Raise unless the published and excluded counts and amounts add up to the source totals."""
    signed_totals = union_all(
        totals.select(
            (col("total_transactions") * sign).alias("transactions"),
            (col("total_amount") * sign).alias("amount"),
        )
        for totals, sign in ((source, -1), (published, 1), (left_out, 1))
    )
    count_diff, amount_diff = signed_totals.agg(
        F.sum("transactions"), total_or_zero("amount")
    ).first()
    if count_diff or amount_diff:
        raise ReconciliationError(
            f"Published and left-out totals differ from the source by {count_diff} transactions "
            f"and an amount of {amount_diff}"
        )


def publish_validated_summary(
    transactions: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    details: DataFrame,
    summary_table: Table,
    quarantine_folder: str,
) -> None:
    """Quarantine conflicting master data, then overwrite the summary only if it reconciles."""
    spark = transactions.sparkSession
    validated = {
        ACCOUNTS: vet(accounts.dropna(subset="branch_id"), "account_id", "branch_id"),
        BRANCHES: vet(branches, *BRANCH_KEY),
        BRANCH_DETAILS: vet(details, "branch_id", *DETAIL_COLUMNS),
    }
    quarantine_writes = [
        partial(
            StoredTable(spark, f"{quarantine_folder}/{name}").replace, result.conflicts
        )
        for name, result in validated.items()
    ]
    entries = Groups.of(
        select_ledger_entries(transactions, "amount"), ACCOUNT_KEY
    ).distinct()
    account_totals = entries.transform(
        lambda df: count_and_sum(df, "account_id")
    ).rows()
    branch_lookup = skew_join(
        validated[ACCOUNTS].usable, validated[BRANCHES].usable, ["branch_id"]
    )
    source, branch_lookup, *_ = run_concurrently(
        spark,
        [
            partial(materialize, account_totals),
            partial(materialize, branch_lookup),
            *quarantine_writes,
        ],
    )

    published = materialize(
        roll_up_totals(source.join(branch_lookup, "account_id"), *BRANCH_KEY)
    )
    with logged(log, "reconcile the summary with the ledger"):
        reconcile(
            source,
            published,
            left_out=source.join(branch_lookup, "account_id", "left_anti"),
        )
    summary_table.replace(
        build_summary_from_totals(published, validated[BRANCH_DETAILS].usable)
    )


def validated_branch_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one reconciled row per branch, with each transaction counted once."""
    bank = BankTables(spark, folder)
    output = output or new_scratch_path(spark, "reports")
    summary_table = Target(output).table(spark, VALIDATED_TABLE)
    sources = bank.transactions, bank.accounts, bank.branches, bank.branch_details
    publish_validated_summary(*sources, summary_table, f"{output}/conflicts")
    return summary_table.read()
