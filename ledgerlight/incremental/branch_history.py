"""SCD Type 2 history and point-in-time totals built from the branch details change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerlight.functions.dates import month_start
from ledgerlight.functions.text import is_active
from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    count_and_sum,
    select_ledger_entries,
)
from ledgerlight.operators.ordered import next_values, previous_values
from ledgerlight.operators.rows import get_latest_rows
from ledgerlight.operators.skew import Groups, HeavyKeys
from ledgerlight.plans.branch_summary import DETAIL_COLUMNS
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.catalog import publish
from ledgerlight.storage.scratch import materialize

HISTORY_TABLE = "branch_details_history"


def build_validity_periods(
    changes: DataFrame, columns: tuple[str, ...] = DETAIL_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 versions of ``columns`` per branch, valid over ``[valid_from, valid_to)``.

    For changes with the same timestamp, only the highest ``change_id`` is kept. Changes that alter
    none of the columns are ignored, and a delete closes a version without opening a new one. The
    current version has a null ``valid_to``.
    """
    keys, order_by = ["branch_id"], ["changed_at"]
    heavy_keys = HeavyKeys(changes, keys)
    state = when(col("change_type") != "D", struct(*columns)).alias("state")
    events = changes.select("branch_id", "changed_at", "change_id", state)
    states = get_latest_rows(events, [*keys, *order_by], ["change_id"]).drop(
        "change_id"
    )
    transitions = (
        previous_values(
            Groups.of(states, keys, heavy_keys), order_by, {"state_before": "state"}
        )
        .filter(~col("state").eqNullSafe(col("state_before")))
        .drop("state_before")
    )
    return (
        next_values(
            Groups.of(transitions, keys, heavy_keys),
            order_by,
            {"valid_to": "changed_at"},
        )
        .filter(col("state").isNotNull())
        .select(
            "branch_id", "state.*", col("changed_at").alias("valid_from"), "valid_to"
        )
    )


def aggregate_by_effective_region(
    transactions: DataFrame, accounts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate transactions by posting month and branch status and region as of posting time."""
    entries = select_ledger_entries(transactions, "amount", "posted_at")
    postings = join_distinct_transactions(entries, get_account_branches(accounts))
    postings = postings.withColumn("month_start", month_start("posted_at"))

    periods = materialize(_explode_periods_by_month(changes, transactions))
    in_period = (
        (col("branch_id") == col("period_branch"))
        & (col("month_start") == col("period_month"))
        & (col("valid_from") <= col("posted_at"))
        & (col("valid_to").isNull() | (col("posted_at") < col("valid_to")))
    )
    status = coalesce("status", lit("no_details")).alias("status")
    return count_and_sum(
        postings.join(periods, in_period, "left"), "month_start", status, "region"
    )


def _explode_periods_by_month(changes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Explode each validity period into one row per posting month it overlaps.

    This limits the range join to periods of the same branch and month. Spark broadcasts the periods
    if they are small enough, and otherwise splits hot (branch, month) keys with a skew join.
    """
    status_changes = changes.withColumns(
        {
            "status": when(is_active(), "active").otherwise("inactive"),
            "region": when(is_active(), col("region")),
        }
    )
    month = month_start("posted_at")
    min_month, max_month = transactions.agg(F.min(month), F.max(month)).first()
    start = greatest(month_start("valid_from"), lit(min_month))
    end = least(month_start("valid_to"), lit(max_month))
    months = when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))
    return (
        build_validity_periods(status_changes, ("status", "region"))
        .withColumnRenamed("branch_id", "period_branch")
        .withColumn("period_month", explode(months))
    )


def branch_details_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish branch details as an SCD Type 2 history table for point-in-time queries."""
    history = build_validity_periods(BankTables(spark, folder).detail_changes)
    return publish(history, HISTORY_TABLE, output)


def region_totals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly transaction totals by branch region and status as of posting time."""
    bank = BankTables(spark, folder)
    return aggregate_by_effective_region(
        bank.transactions, bank.accounts, bank.detail_changes
    )
