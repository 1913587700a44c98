"""Migrate the branch summary schema with a full table reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlight.config import JobConfig
from ledgerlight.operators.conform import split_misfits
from ledgerlight.plans.branch_summary import SUMMARY_TABLE, build_branch_summary
from ledgerlight.schemas import (
    ACCOUNTS,
    BRANCH_DETAILS,
    BRANCH_SUMMARY_TARGET,
    BRANCHES,
    TRANSACTIONS,
)
from ledgerlight.sources.folder import FolderSource
from ledgerlight.storage.catalog import Target
from ledgerlight.storage.scratch import materialize, new_scratch_path
from ledgerlight.storage.tables import Table

REJECTS_TABLE = "branch_summary_rejects"


def reload_table(
    df: DataFrame, schema: StructType, table: Table, rejects: Table
) -> None:
    """Overwrite the table's data and schema, writing rows that can't be cast to ``rejects``.

    Rejects are written first so that no row is ever dropped without a record of it.
    """
    valid, rejected = split_misfits(materialize(df), schema)
    rejects.replace(rejected)
    table.replace(valid)


def reload_published_summary(
    config: JobConfig, spark: SparkSession | None = None
) -> None:
    """Rebuild the published branch summary from the source with its declared six-column schema."""
    with config.session(spark) as session:
        tables = TRANSACTIONS, ACCOUNTS, BRANCHES, BRANCH_DETAILS
        sources = [config.source.read(session, table) for table in tables]
        reload_table(
            build_branch_summary(*sources, how=config.details_join),
            BRANCH_SUMMARY_TARGET,
            table=config.target.table(session, SUMMARY_TABLE),
            rejects=config.target.table(session, REJECTS_TABLE),
        )


def branch_summary_reload(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reload the branch summary with its declared schema, rejecting rows that can't be cast."""
    target = Target(output or new_scratch_path(spark, "reports"))
    reload_published_summary(JobConfig(FolderSource(folder), target), spark)
    return target.table(spark, SUMMARY_TABLE).read()
