"""Check operational details for drift and explain null regions in the branch summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlight.functions.dates import to_calendar_date
from ledgerlight.functions.money import total
from ledgerlight.functions.text import is_active, matching_condition_names
from ledgerlight.operators.rows import count_copies, get_latest_rows
from ledgerlight.plans.branch_summary import DETAIL_COLUMNS, compute_current_totals
from ledgerlight.sources.folder import BankTables

# Extract date of the operational details.
EXTRACT_DAY = date(2024, 12, 31)


def find_log_drift(
    details: DataFrame, changes: DataFrame, extract_day: date
) -> DataFrame:
    """Find branches whose details differ from the change log as of the end of ``extract_day``.

    A column differs if any of the branch's rows fails a null-safe comparison with the log.
    """
    log_state = (
        get_latest_rows(
            changes.filter(to_calendar_date("changed_at") <= extract_day), ["branch_id"]
        )
        .filter(col("change_type") != "D")
        .select("branch_id", "change_id", struct(*DETAIL_COLUMNS).alias("logged"))
    )
    extracted = count_copies(
        details.dropna(subset="branch_id"), "branch_id", *DETAIL_COLUMNS
    )
    diff_flags = {
        name: bool_or(~col(name).eqNullSafe(col("logged")[name]))
        for name in DETAIL_COLUMNS
    }
    branch_diffs = (
        extracted.join(log_state, "branch_id", "full")
        .groupBy("branch_id", "change_id")
        .agg(
            zeroifnull(F.sum("copies")).alias("details_rows"),
            matching_condition_names(diff_flags).alias("odd"),
        )
    )
    finding = (
        when(col("details_rows") == 0, "not_extracted")
        .when(col("change_id").isNull(), "not_in_log")
        .when(col("odd") != "", "differs")
    )
    return branch_diffs.filter(finding.isNotNull()).select(
        "branch_id",
        finding.alias("finding"),
        when(finding == "differs", col("odd")).alias("differing_columns"),
        "details_rows",
        "change_id",
    )


def explain_blank_regions(totals: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate summary row counts and exact totals by null-region reason, or ``shown`` if set."""
    flagged_details = details.select(
        "branch_id", "region", "is_active", lit(True).alias("has_details")
    )
    reason = (
        when(col("has_details").isNull(), "no_details")
        .when(is_active() & col("region").isNotNull(), "shown")
        .when(is_active(), "no_region")
        .when(col("is_active") == "N", "inactive")
        .otherwise("bad_flag")
    )
    return (
        totals.join(flagged_details, "branch_id", "left")
        .groupBy(reason.alias("reason"))
        .agg(
            count("*").alias("report_rows"),
            count_distinct("branch_id").alias("branches"),
            F.sum("total_transactions").alias("total_transactions"),
            total("total_amount").alias("total_amount"),
        )
    )


def details_log_drift(
    spark: SparkSession, folder: str, extract_day: date = EXTRACT_DAY
) -> DataFrame:
    """List the branches whose operational details don't match their change log."""
    bank = BankTables(spark, folder)
    return find_log_drift(bank.branch_details, bank.detail_changes, extract_day)


def blank_region_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the branch summary has a null region, by reason."""
    bank = BankTables(spark, folder)
    return explain_blank_regions(compute_current_totals(bank), bank.branch_details)
