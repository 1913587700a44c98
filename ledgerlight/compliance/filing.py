"""Export the AML report as a regulatory filing of numbered CSV files and a manifest.

A filing is a folder containing ``files/aml-000001.csv`` and so on. Its ``manifest`` is written only
after the files are read back and validated against the report, so a filing without one must not be
submitted. Files are UTF-8 with a header. Nulls are empty fields, and empty strings are ``""``.
"""

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerlight.functions.money import total_or_zero
from ledgerlight.operators.ordered import add_row_numbers, row_index_in_partition
from ledgerlight.plans.aml import AML_COLUMNS, build_aml_report
from ledgerlight.progress import logged
from ledgerlight.quality.controls import require_equal
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage import files
from ledgerlight.storage.scratch import Scratch, new_scratch_path
from ledgerlight.storage.tables import write_sealed

log = logging.getLogger(__name__)

ROWS_PER_FILE = 20_000
# Rows that tie on these sort keys are duplicates, so their relative order doesn't matter.
FILING_ORDER = ("customer_id", "transaction_id", "name")

# Escape quotes by doubling them, and preserve whitespace and line breaks within values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CONTROL_COLUMNS = ("file_no", "row_count", "content_sum", "order_sum")


def export_filing(
    report: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the report as a filing in a new folder, validate it, and return the saved manifest.

    Only the last file may have fewer than ``rows_per_file`` rows. An empty report writes no CSV files.
    """
    spark = report.sparkSession
    report = report.select(*AML_COLUMNS)
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row")
    if files.names_in(spark, folder):
        raise FileExistsError(f"A filing needs a folder of its own: {folder}")
    with logged(log, f"file the report in {folder}"), Scratch(spark) as scratch:
        records = add_row_numbers(report, FILING_ORDER, "place", scratch).withColumns(
            {
                "file_no": (expr(f"place div {rows_per_file}") + 1).cast("int"),
                "place": col("place") % rows_per_file,
            }
        )
        _write_files(records, folder)
        actual_stats = scratch.keep(
            _compute_file_stats(read_filing(spark, folder, report.schema))
        )
        require_equal(
            f"The files in {folder}",
            found=actual_stats.select(*_CONTROL_COLUMNS),
            expected=_compute_file_stats(records).select(*_CONTROL_COLUMNS),
        )
        write_sealed(
            actual_stats.drop("content_sum", "order_sum"), f"{folder}/manifest"
        )
    return spark.read.parquet(f"{folder}/manifest")


def read_filing(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a filing, adding ``file_no`` and a row index ``place`` that increases within each file."""
    # Spark reads "" as null unless nullValue is overridden. A random sentinel won't match any value.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    records = reader.csv(f"{folder}/files", schema, multiLine=True, mode="FAILFAST")
    file_no = regexp_extract("_metadata.file_name", r"^aml-(\d+)\.csv$", 1).try_cast(
        "int"
    )
    return records.withColumns({"file_no": file_no, "place": row_index_in_partition()})


def aml_filing_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export the AML report as numbered CSV files, validate them, and return the filing's manifest."""
    bank = BankTables(spark, folder)
    report = build_aml_report(bank.customers, bank.accounts, bank.transactions)
    filing_path = files.next_numbered_path(
        spark, output or new_scratch_path(spark, "filings"), "filing"
    )
    return export_filing(report, filing_path, rows_per_file)


def _write_files(records: DataFrame, folder: str) -> None:
    """Write one CSV per ``file_no``, then rename them, since Spark can't set output file names."""
    spark = records.sparkSession
    sorted_records = records.repartition("file_no").sortWithinPartitions(
        "file_no", "place"
    )
    files.create_folder(spark, f"{folder}/files")
    with Scratch(spark, within=folder) as scratch, ThreadPoolExecutor() as pool:
        staging_path = scratch.new_path()
        sorted_records.drop("place").write.options(**_CSV_OPTIONS).partitionBy(
            "file_no"
        ).csv(staging_path)

        def rename_part_file(partition: str) -> None:
            (part_file,) = files.names_in(spark, f"{staging_path}/{partition}")
            name = f"aml-{int(partition.removeprefix('file_no=')):06d}.csv"
            files.rename(
                spark,
                f"{staging_path}/{partition}/{part_file}",
                f"{folder}/files/{name}",
            )

        partitions = [
            name
            for name in files.names_in(spark, staging_path)
            if name.startswith("file_no=")
        ]
        list(pool.map(rename_part_file, partitions))


def _compute_file_stats(records: DataFrame) -> DataFrame:
    """Compute per-file manifest statistics, plus checksums of the content and the row order."""
    null_flags = [col(column).isNull() for column in AML_COLUMNS]
    row_hash = xxhash64(*AML_COLUMNS, *null_flags).cast("decimal(19,0)")
    row_index = col("place").cast("decimal(10,0)")
    return records.groupBy("file_no").agg(
        count("*").alias("row_count"),
        min_by("customer_id", "place").alias("first_customer_id"),
        min_by("transaction_id", "place").alias("first_transaction_id"),
        max_by("customer_id", "place").alias("last_customer_id"),
        max_by("transaction_id", "place").alias("last_transaction_id"),
        total_or_zero("amount").alias("total_amount"),
        count_if(col("name").isNull()).alias("null_names"),
        coalesce(F.sum(length("name")), lit(0)).alias("name_characters"),
        F.sum(row_hash).alias("content_sum"),
        (F.sum(row_hash * row_index) - F.sum(row_hash) * F.min(row_index)).alias(
            "order_sum"
        ),
    )
