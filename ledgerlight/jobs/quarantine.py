"""Validate transactions for reporting and quarantine invalid or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, trim, when

from ledgerlight.functions.dates import to_calendar_date
from ledgerlight.functions.text import matching_condition_names
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import ACCOUNT_KEY
from ledgerlight.operators.rows import count_copies, repeat_rows
from ledgerlight.quality.keys import find_orphans
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize, new_scratch_path
from ledgerlight.storage.tables import StoredTable, Table

ACCEPTED_TABLE = "accepted_transactions"
QUARANTINE_TABLE = "quarantined_transactions"

_DUPLICATE_REASON = "repeated"


def validate_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of failed checks, empty for valid rows. Duplicates aren't checked."""
    # Orphan account ids are far fewer than valid ones, so this join rarely shuffles the ledger.
    orphans = materialize(find_orphans(transactions, accounts, "account_id"))
    flagged = skew_join(
        transactions, orphans.toDF("account_id", "_orphans"), ACCOUNT_KEY, "left"
    )
    business_date = col("transaction_date")
    reasons = matching_condition_names(
        {
            "no_account": col("account_id").isNull() | col("_orphans").isNotNull(),
            "no_amount": col("amount").isNull(),
            "no_type": coalesce(trim("transaction_type"), lit("")) == "",
            "bad_date": business_date.isNull()
            | (business_date > to_calendar_date("posted_at")),
        }
    )
    return flagged.select(*transactions.columns, reasons.alias("reasons"))


def quarantine_transactions(
    transactions: DataFrame, accounts: DataFrame, accepted: Table, quarantine: Table
) -> None:
    """Write each input row to exactly one of the accepted and quarantine tables.

    Valid transactions are deduplicated and accepted, with their input row count in ``copies``.
    Their extra copies are quarantined, along with all invalid rows.
    """
    validated = validate_transactions(transactions, accounts)
    is_duplicate = col("copies") > 1
    accepted.replace(
        count_copies(validated.filter(col("reasons") == "").drop("reasons"))
    )

    invalid = count_copies(validated.filter(col("reasons") != ""))
    invalid = invalid.withColumn(
        "reasons", concat_ws(",", "reasons", when(is_duplicate, _DUPLICATE_REASON))
    )
    duplicates = accepted.read().filter(is_duplicate)
    duplicates = duplicates.withColumns(
        {"reasons": lit(_DUPLICATE_REASON), "copies": col("copies") - 1}
    )
    quarantine.replace(
        repeat_rows(materialize(invalid.unionByName(duplicates)), "copies")
    )


def transaction_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the accepted and quarantine tables; return quarantined transactions with reasons."""
    bank = BankTables(spark, folder)
    output = output or new_scratch_path(spark, "quarantine")
    accepted = StoredTable(spark, f"{output}/{ACCEPTED_TABLE}")
    quarantine = StoredTable(spark, f"{output}/{QUARANTINE_TABLE}")
    quarantine_transactions(bank.transactions, bank.accounts, accepted, quarantine)
    return (
        quarantine.read()
        .groupBy("transaction_id", "account_id", "amount", "reasons")
        .agg(count("*").alias("quarantined_rows"))
    )
