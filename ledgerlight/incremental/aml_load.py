"""Incremental, append-only loads of newly posted transactions into the AML table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgerlight.functions.dates import timestamp_ntz_literal
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.rows import repeat_rows
from ledgerlight.plans.aml import AML_TABLE, build_aml_report
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize, new_scratch_path
from ledgerlight.storage.tables import StoredTable

log = logging.getLogger(__name__)


def load_increment(
    table: StoredTable,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    load_no: int | None = None,
) -> None:
    """Append report rows that are not yet loaded, tagged with the given or next ``load_no``.

    ``transactions`` must be the full ledger to date. Each load records a watermark (the latest
    ``posted_at``) and the ledger row count. This metadata is committed atomically with the rows,
    so an interrupted load leaves the table unchanged and rerunning a completed load is a no-op.
    """
    last_load = table.notes()
    after_watermark = lit(True)
    if last_load.get("loaded_through"):
        after_watermark = col("posted_at") > timestamp_ntz_literal(
            last_load["loaded_through"]
        )
    new_watermark, total_count, new_count = transactions.agg(
        F.max("posted_at").cast("string"), count("*"), count_if(after_watermark)
    ).first()
    late_count = total_count - new_count - last_load.get("ledger_rows", 0)
    if late_count < 0:
        raise ValueError(
            f"The ledger lacks {-late_count} rows that {table.path} has loaded"
        )
    if last_load and not new_count and not late_count:
        log.info("Skipped: %s is up to date", table.path)
        return

    increment = build_aml_report(
        customers, accounts, transactions.filter(after_watermark)
    )
    if late_count:
        history = transactions.filter(~after_watermark)
        loaded = table.read().drop("load_no")
        increment = increment.unionByName(
            _find_late_arriving_rows(loaded, customers, accounts, history)
        )

    if load_no is None:
        load_no = last_load.get("load_no", 0) + 1
    table.append(
        increment.withColumn("load_no", lit(load_no)),
        notes={
            "load_no": load_no,
            "loaded_through": new_watermark,
            "ledger_rows": total_count,
        },
    )


def _find_late_arriving_rows(
    loaded: DataFrame, customers: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return report rows for late-arriving transactions and duplicates at or before the watermark.

    These can only be detected by comparing against the loaded table: new transactions by their
    missing ids, and the few duplicated ones by their row counts.
    """

    def compare_counts(source: DataFrame, target: DataFrame) -> DataFrame:
        tagged = source.withColumn("due", lit(1)).unionByName(
            target.withColumn("due", lit(0))
        )
        counts = F.sum("due").alias("due"), F.sum(1 - col("due")).alias("present")
        return tagged.groupBy(*source.columns).agg(*counts)

    key = "transaction_id"
    is_loaded = col("present") > 0
    ids = compare_counts(history.select(key), loaded.select(key))
    ids = materialize(ids.filter(~is_loaded | (col("due") > 1)))
    new_rows, duplicates = (
        build_aml_report(
            customers,
            accounts,
            skew_join(history, ids.filter(condition), [key], "left_semi"),
        )
        for condition in (~is_loaded, is_loaded)
    )
    row_counts = compare_counts(
        duplicates, skew_join(loaded, ids, [key], "left_semi")
    ).filter(is_loaded)
    missing = row_counts.select(
        *duplicates.columns, (col("due") - col("present")).alias("copies")
    )
    return new_rows.unionByName(
        repeat_rows(materialize(missing.filter(col("copies") > 0)), "copies")
    )


def aml_load_new_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append transactions that arrived since the last load to the AML table."""
    bank = BankTables(spark, folder)
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'aml-loads')}/{AML_TABLE}"
    )
    load_increment(table, bank.customers, bank.accounts, bank.transactions)
    return table.read()
