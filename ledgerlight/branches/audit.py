"""Branch audit planning: prioritization of overdue audits and transaction sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    desc,
    lit,
    when,
    zeroifnull,
)

from ledgerlight.functions.money import coalesce_zero, turnover
from ledgerlight.functions.text import is_active
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.operators.ordered import add_running_sums
from ledgerlight.operators.skew import Groups
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import Scratch, materialize

REPORT_DAY = date(2024, 12, 31)


def rank_overdue_branch_audits(
    branch_details: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    report_day: date,
    due_after_days: int = 365,
) -> DataFrame:
    """Rank active branches that are overdue or never audited by their unaudited turnover."""
    audit_date = col("last_audit_date")
    transaction_date = col("transaction_date")
    overdue = (
        branch_details.filter(is_active() & col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.max(when(audit_date <= report_day, audit_date)).alias("last_audit_date"))
        .withColumn("days_since_audit", datediff(lit(report_day), audit_date))
        .filter(audit_date.isNull() | (col("days_since_audit") > due_after_days))
    )
    entries = select_ledger_entries(
        transactions.filter(transaction_date <= report_day),
        "amount",
        "transaction_date",
    )
    account_branches = skew_join(get_account_branches(accounts), overdue, ["branch_id"])
    unaudited = (
        join_distinct_transactions(entries, account_branches)
        .filter(audit_date.isNull() | (transaction_date > audit_date))
        .groupBy("branch_id")
        .agg(count("*").alias("rows"), turnover().alias("turnover"))
    )
    exposure = overdue.join(unaudited, "branch_id", "left").select(
        *overdue.columns,
        zeroifnull("rows").alias("unaudited_transactions"),
        coalesce_zero("turnover").alias("unaudited_turnover"),
    )
    sort_keys = [desc("unaudited_turnover"), "branch_id"]
    ranked = add_running_sums(Groups.of(exposure, []), sort_keys, {"priority": lit(1)})
    return ranked.withColumn("priority", col("priority").cast("int"))


def sample_monetary_units(
    transactions: DataFrame,
    accounts: DataFrame,
    interval: int = 100_000,
    first_point: int = 50_000,
) -> DataFrame:
    """Select the transactions at which a branch's cumulative turnover reaches a selection point.

    Transactions are ordered by id, with points at ``first_point`` and every ``interval`` after it.
    Selection probability is proportional to the absolute amount, and the sample is deterministic.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first selection point must lie within the first interval")
    entries = select_ledger_entries(transactions.filter(col("amount") != 0), "amount")
    abs_amount = F.abs("amount")
    interval_offset = (col("running_total") + (interval - first_point)) % interval
    with Scratch(transactions.sparkSession) as scratch:
        branch_entries = scratch.keep(
            join_distinct_transactions(entries, get_account_branches(accounts)).drop(
                "copies"
            )
        )
        branch_groups = Groups.of(branch_entries, ["branch_id"])
        return materialize(
            add_running_sums(
                branch_groups, ["transaction_id"], {"running_total": abs_amount}
            )
            .filter(interval_offset < abs_amount)
            .withColumn(
                "hits", ceil((abs_amount - interval_offset) / interval).cast("long")
            )
            .select(
                "branch_id",
                "transaction_id",
                "account_id",
                "amount",
                "running_total",
                "hits",
            )
        )


def overdue_branch_audits(
    spark: SparkSession, folder: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Rank active branches that are overdue for an audit by turnover since their last audit."""
    bank = BankTables(spark, folder)
    return rank_overdue_branch_audits(
        bank.branch_details, bank.transactions, bank.accounts, report_day
    )


def audit_monetary_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic audit sample per branch using monetary unit sampling."""
    bank = BankTables(spark, folder)
    return sample_monetary_units(bank.transactions, bank.accounts)
