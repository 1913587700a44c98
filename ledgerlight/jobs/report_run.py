"""Nightly job that reads the five source tables and overwrites the AML table and branch summary."""

import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerlight.config import JobConfig
from ledgerlight.jobs.refresh import build_refreshed_summary
from ledgerlight.jobs.reload import REJECTS_TABLE, reload_table
from ledgerlight.plans.aml import AML_TABLE, TRANSACTION_COLUMNS, build_aml_report
from ledgerlight.plans.branch_summary import (
    BRANCH_KEY,
    DETAIL_COLUMNS,
    SUMMARY_TABLE,
    build_branch_summary,
)
from ledgerlight.progress import logged
from ledgerlight.schemas import (
    ACCOUNTS,
    BRANCH_DETAILS,
    BRANCH_SUMMARY_TARGET,
    BRANCHES,
    CUSTOMERS,
    TRANSACTIONS,
)
from ledgerlight.sources.folder import FolderSource, Source
from ledgerlight.sources.snapshot import take_snapshot
from ledgerlight.storage import files
from ledgerlight.storage.catalog import Target
from ledgerlight.storage.plain import PlainFolder
from ledgerlight.storage.scratch import new_scratch_path, shared_folder

log = logging.getLogger(__name__)

# Target name for the plain Parquet report folder.
REPORT_FOLDER = "report_folder"

# Columns that the two reports read from each source table.
REPORT_INPUTS = {
    CUSTOMERS: ("customer_id", "name"),
    ACCOUNTS: ("account_id", "customer_id", "branch_id"),
    TRANSACTIONS: TRANSACTION_COLUMNS,
    BRANCHES: BRANCH_KEY,
    BRANCH_DETAILS: ("branch_id", *DETAIL_COLUMNS),
}


def run_reports(
    config: JobConfig, spark: SparkSession | None = None, run_id: str | None = None
) -> None:
    """Overwrite both report tables from the same source data. Failures are logged and re-raised.

    A ``run_id`` makes the run resumable: the sources are snapshotted first, and a retry with the
    same id reuses the snapshot and skips tables that are already published. Without an id, file
    sources are read in place and only database sources are snapshotted. If set, ``report_folder``
    is refreshed last.
    """
    if run_id is not None and not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"A run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
        )
    with config.session(spark) as session, logged(log, "run the reports"):
        if run_id is None and config.source.repeatable:
            for name, build in _get_report_builders(
                session, config.source, config
            ).items():
                _publish(session, config, name, build())
        else:
            _run_from_snapshot(session, config, run_id or uuid.uuid4().hex)


def _run_from_snapshot(spark: SparkSession, config: JobConfig, run_id: str) -> None:
    work_folder = config.work_folder or f"{shared_folder(spark)}/{config.app_name}"
    run_folder = f"{work_folder}/{run_id}"
    log.info("Run %s keeps its snapshot and progress in %s", run_id, run_folder)
    snapshot = take_snapshot(
        spark, config.source, f"{run_folder}/sources", REPORT_INPUTS
    )
    for name, build in _get_report_builders(spark, snapshot, config).items():
        marker_path = f"{run_folder}/published/{name}"
        if files.exists(spark, marker_path):
            log.info("Skipped: run %s has already published %s", run_id, name)
            continue
        # A failure between these two steps is safe: the retry just rewrites the same rows.
        _publish(spark, config, name, build())
        files.create_text(spark, marker_path, "")


def _publish(spark: SparkSession, config: JobConfig, name: str, df: DataFrame) -> None:
    if name == REPORT_FOLDER:
        PlainFolder(spark, config.report_folder).replace(df)
    elif name == SUMMARY_TABLE and config.declared_types:
        table, rejects = (config.target.table(spark, t) for t in (name, REJECTS_TABLE))
        reload_table(df, BRANCH_SUMMARY_TARGET, table, rejects)
    else:
        config.target.table(spark, name).replace(df)


def _get_report_builders(
    spark: SparkSession, source: Source, config: JobConfig
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each target, in publish order."""
    customers, accounts, transactions, branches, details = (
        source.read(spark, table).select(*columns)
        for table, columns in REPORT_INPUTS.items()
    )
    builders = {
        AML_TABLE: lambda: build_aml_report(customers, accounts, transactions),
        SUMMARY_TABLE: lambda: build_branch_summary(
            transactions, accounts, branches, details, config.details_join, config.wide
        ),
    }
    if config.report_folder:
        report = PlainFolder(spark, config.report_folder)
        builders[REPORT_FOLDER] = lambda: build_refreshed_summary(
            report.read(), details
        )
    return builders


def compute_report_metrics(spark: SparkSession, target: Target) -> DataFrame:
    """Return one row of control totals for each of the two published tables."""
    aml = target.table(spark, AML_TABLE).read()
    summary = target.table(spark, SUMMARY_TABLE).read()
    aml_metrics = aml.agg(
        lit(AML_TABLE).alias("target_table"),
        count("*").alias("row_count"),
        count("*").alias("transactions"),
        F.sum("amount").cast("double").alias("total_amount"),
        lit(None).cast("long").alias("rows_with_region"),
    )
    summary_metrics = summary.agg(
        lit(SUMMARY_TABLE).alias("target_table"),
        count("*").alias("row_count"),
        coalesce(F.sum("total_transactions"), lit(0)).alias("transactions"),
        # Sum as decimals so the total doesn't depend on row order.
        F.sum(col("total_amount").cast("decimal(38,8)"))
        .cast("double")
        .alias("total_amount"),
        count("region").alias("rows_with_region"),
    )
    return aml_metrics.unionByName(summary_metrics)


def full_report_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the AML table and the branch summary, and return control totals for both."""
    config = JobConfig(
        FolderSource(folder), Target(output or new_scratch_path(spark, "reports"))
    )
    run_reports(config, spark)
    return compute_report_metrics(spark, config.target)
