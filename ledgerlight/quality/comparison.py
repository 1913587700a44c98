"""Diff a new branch report against the stored one to show the impact on consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.text import matching_condition_names
from ledgerlight.plans.branch_summary import SUMMARY_COLUMNS, build_current_summary
from ledgerlight.sources.folder import BankTables

COMPARED_COLUMNS = SUMMARY_COLUMNS[1:]


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Classify each branch id as added, removed, changed or unchanged, and list changed columns.

    A branch may have several rows, so each column is compared as a set of values. The comparison
    is null-safe, and amounts are rounded to the cent.
    """
    combined = (
        old_report.select(*SUMMARY_COLUMNS, lit(False).alias("is_new"))
        .unionByName(new_report.select(*SUMMARY_COLUMNS, lit(True).alias("is_new")))
        .withColumn("total_amount", F.round("total_amount", 2))
        .withColumns({name: col(name).cast("string") for name in COMPARED_COLUMNS})
    )
    value_counts = (
        combined.unpivot(
            ["branch_id", "is_new"], list(COMPARED_COLUMNS), "column", "value"
        )
        .groupBy("branch_id", "column", "value")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )

    is_unmatched = (col("old") == 0) | (col("new") == 0)
    diff_flags = {
        name: bool_or(is_unmatched & (col("column") == name))
        for name in COMPARED_COLUMNS
    }
    # Each report row unpivots to one value per column, so any single column gives the row count.
    is_first_column = col("column") == COMPARED_COLUMNS[0]
    branch_diffs = value_counts.groupBy("branch_id").agg(
        matching_condition_names(diff_flags).alias("differing"),
        count_where(is_first_column, "old").alias("old_rows"),
        count_where(is_first_column, "new").alias("new_rows"),
    )

    old_rows = col("old_rows")
    new_rows = col("new_rows")
    diff_columns = col("differing")
    status = (
        when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .when((diff_columns != "") | (old_rows != new_rows), "changed")
        .otherwise("unchanged")
    )
    changed_columns = when((old_rows > 0) & (new_rows > 0), diff_columns)
    return branch_diffs.select(
        "branch_id",
        status.alias("status"),
        changed_columns.alias("changed_columns"),
        old_rows,
        new_rows,
    )


def report_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored branch report with a newly built one before replacing it."""
    bank = BankTables(spark, folder)
    return compare_reports(bank.stored_report, build_current_summary(bank))
