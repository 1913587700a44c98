"""Run the reports in place of a legacy pipeline and collect metrics on the published outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerlight.config import JobConfig
from ledgerlight.jobs.reload import REJECTS_TABLE
from ledgerlight.jobs.report_run import REPORT_FOLDER, run_reports
from ledgerlight.operators.rows import union_all
from ledgerlight.plans.aml import AML_TABLE
from ledgerlight.plans.branch_summary import SUMMARY_TABLE
from ledgerlight.storage.scratch import materialize


def run_and_collect_metrics(config: JobConfig, spark: SparkSession) -> DataFrame:
    """Run the nightly job and return metrics for each target as downstream consumers see it."""
    run_reports(config, spark)
    rejects = config.target.table(spark, REJECTS_TABLE)
    return collect_target_metrics(
        config, spark, rejects.read().count() if config.declared_types else 0
    )


def collect_target_metrics(
    config: JobConfig, spark: SparkSession, rejected_count: int = 0
) -> DataFrame:
    """Return one row of metrics per target, read by catalog name or path as a consumer would.

    The result is materialized so that a later run doesn't change it. ``rejected_count`` is the
    number of summary rows rejected by the last run.
    """
    aml, summary = (
        spark.table(config.target.name_of(t)) for t in (AML_TABLE, SUMMARY_TABLE)
    )
    metrics = [
        _compute_metrics(AML_TABLE, aml),
        _compute_metrics(SUMMARY_TABLE, summary, rejected_count),
    ]
    if config.report_folder:
        metrics.append(
            _compute_metrics(REPORT_FOLDER, spark.read.parquet(config.report_folder))
        )
    return materialize(union_all(metrics))


def _compute_metrics(target: str, df: DataFrame, rejected_count: int = 0) -> DataFrame:
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    amount = col("amount" if "amount" in dtypes else "total_amount")
    rows_with_region = count("region") if "region" in dtypes else lit(None)
    return df.agg(
        lit(target).alias("target"),
        count("*").alias("row_count"),
        # Sum as decimals so the total doesn't depend on row order.
        F.sum(amount.cast("decimal(38,8)")).cast("double").alias("total_amount"),
        rows_with_region.cast("long").alias("rows_with_region"),
        lit(dtypes.get("branch_id")).cast("string").alias("branch_id_type"),
        lit(rejected_count).cast("long").alias("rejected_rows"),
    )
