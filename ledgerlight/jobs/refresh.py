"""Refresh the region and audit date of a stored branch report without reading the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlight.config import JobConfig
from ledgerlight.plans.branch_summary import (
    ACTIVE_ONLY_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_TABLE,
    TOTALS_COLUMNS,
    build_summary_from_totals,
)
from ledgerlight.schemas import BRANCH_DETAILS, STORED_REPORT, TABLE_SCHEMAS
from ledgerlight.sources.folder import BankTables, FolderSource
from ledgerlight.storage.catalog import NamedTable
from ledgerlight.storage.scratch import materialize, new_scratch_path
from ledgerlight.storage.tables import Table


def align_to_current_schema(existing: DataFrame) -> DataFrame:
    """Align a report to the six-column schema, null-filling detail columns older reports lack."""
    schema = TABLE_SCHEMAS[STORED_REPORT]
    missing_columns = set(ACTIVE_ONLY_COLUMNS) - {
        name.lower() for name in existing.columns
    }
    null_columns = {
        name: lit(None).cast(schema[name].dataType) for name in missing_columns
    }
    return existing.withColumns(null_columns).select(*SUMMARY_COLUMNS)


def build_refreshed_summary(existing: DataFrame, details: DataFrame) -> DataFrame:
    """Apply the current branch details to a stored report. Branches without details are unchanged.

    A branch with two details rows has two report rows. Totals are deduplicated before the join,
    otherwise join fan-out would double those rows on every refresh.
    """
    existing = align_to_current_schema(existing)
    unchanged = existing.join(
        details.select("branch_id").distinct(), "branch_id", "left_anti"
    )
    updated = build_summary_from_totals(
        existing.select(*TOTALS_COLUMNS).distinct(), details, how="inner"
    )
    return unchanged.unionByName(updated)


def refresh_report(report: Table, details: DataFrame) -> None:
    """Overwrite the report in place with its refreshed rows."""
    report.replace(build_refreshed_summary(report.read(), details))


def refresh_published_summary(
    config: JobConfig, spark: SparkSession | None = None
) -> None:
    """Refresh the published branch summary, reading the source's branch details only once."""
    if config.wide:
        raise ValueError(
            "Only the six-column summary can be refreshed; run the reports instead"
        )
    with config.session(spark) as session:
        details = materialize(config.source.read(session, BRANCH_DETAILS))
        refresh_report(config.target.table(session, SUMMARY_TABLE), details)


def stored_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored branch report and align it to the current six-column schema."""
    return align_to_current_schema(FolderSource(folder).read(spark, STORED_REPORT))


def branch_summary_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh region and audit date in a working copy of the report, created on first use."""
    bank = BankTables(spark, folder)
    path = f"{output or new_scratch_path(spark, 'reports')}/{SUMMARY_TABLE}"
    report = NamedTable(spark, SUMMARY_TABLE, path)
    if not report.stored.exists():
        report.stored.replace(bank.stored_report)
    refresh_report(report, bank.branch_details)
    return report.read()
