"""Create a pseudonymized copy of the source tables that preserves report totals.

Hashed ids could collide, and a lookup table would have to be joined to the ledger and then secured.
Instead, ids are encrypted with a Feistel network, which permutes the 64-bit integers using keyed
SHA-256 as its round function. This is a narrow transformation of each table, with no shuffle.

Amounts, dates and transaction ids are unchanged, so the copy is pseudonymous, not anonymous.
"""

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    lit,
    sha2,
    shiftleft,
    shiftrightunsigned,
    substring,
)

from ledgerlight.functions.money import total
from ledgerlight.plans.aml import build_aml_report
from ledgerlight.progress import logged
from ledgerlight.quality.controls import require_equal
from ledgerlight.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerlight.sources.folder import BankTables, table_path
from ledgerlight.storage import files
from ledgerlight.storage.scratch import new_scratch_path
from ledgerlight.storage.tables import write_sealed

log = logging.getLogger(__name__)

# Spark redacts config values in its logs when the key contains "secret".
SECRET_SETTING = "spark.ledgerlight.masking.secret"
VALIDATION_MARKER_FILE = "_CHECKED"

# Per table: the id columns mapped to their entity types, and the PII columns to set to null.
ID_COLUMNS = {
    CUSTOMERS: {"customer_id": "customer"},
    ACCOUNTS: {"account_id": "account", "customer_id": "customer"},
    TRANSACTIONS: {"account_id": "account", "counterparty_account_id": "account"},
}
PERSONAL_COLUMNS = {
    CUSTOMERS: ("name", "birth_date"),
    ACCOUNTS: (),
    TRANSACTIONS: ("memo",),
}

_ROUNDS = 8
_KEY = "_key"


def pseudonymize(
    df: DataFrame, id_columns: Mapping[str, str], secret: str
) -> DataFrame:
    """Pseudonymize 64-bit id columns, using the same mapping for columns of the same entity type.

    Distinct ids never collide, and nulls are preserved.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).digest()
    # Pass the key as a scalar subquery; a literal would leak into query plans and event logs.
    df = df.withColumn(
        _KEY, df.sparkSession.createDataFrame([(key,)], "key binary").scalar()
    )
    for round_index in range(_ROUNDS):
        df = df.withColumns(
            {
                column: _feistel_round(column, f"{entity}:{round_index}:")
                for column, entity in id_columns.items()
            }
        )
    return df.drop(_KEY)


def copy_masked(bank: BankTables, folder: str, secret: str) -> BankTables:
    """Write masked customers, accounts and transactions to a new folder and validate them.

    Only declared columns are copied. A ``_CHECKED`` marker file is written once the copy's AML
    report matches the source's row count and total amount.
    """
    if files.names_in(bank.spark, folder):
        raise FileExistsError(f"A masked copy needs a folder of its own: {folder}")
    for table, id_columns in ID_COLUMNS.items():
        df = bank.read(table)
        null_columns = {
            c: lit(None).cast(df.schema[c].dataType) for c in PERSONAL_COLUMNS[table]
        }
        with logged(log, f"copy {table} under pseudonyms to {folder}"):
            masked = pseudonymize(df.withColumns(null_columns), id_columns, secret)
            write_sealed(masked, table_path(folder, table))
    masked_bank = BankTables(bank.spark, folder)
    require_equal(
        "The masked tables",
        found=_compute_aml_totals(masked_bank),
        expected=_compute_aml_totals(bank),
    )
    files.create_text(bank.spark, f"{folder}/{VALIDATION_MARKER_FILE}", "")
    return masked_bank


def masked_source_copy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pseudonymized customers, accounts and transactions, and return their AML report."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(
            f"Set {SECRET_SETTING} to a long random text, and keep it from the copy"
        )
    path = files.next_numbered_path(
        spark, output or new_scratch_path(spark, "masked"), "copy"
    )
    masked_bank = copy_masked(BankTables(spark, folder), path, secret)
    return build_aml_report(
        masked_bank.customers, masked_bank.accounts, masked_bank.transactions
    ).drop("name")


def _feistel_round(column: str, tweak: str) -> Column:
    """Apply one invertible round: XOR the high half with a keyed hash of the low half, then swap."""
    value = col(column).cast("long")
    high = shiftrightunsigned(value, 32)
    low = value.bitwiseAND(2**32 - 1)
    message = concat(col(_KEY), lit(tweak.encode()), low.cast("string").cast("binary"))
    round_hash = conv(substring(sha2(message, 256), 1, 8), 16, 10).cast("long")
    return shiftleft(low, 32).bitwiseOR(high.bitwiseXOR(round_hash))


def _compute_aml_totals(bank: BankTables) -> DataFrame:
    report = build_aml_report(bank.customers, bank.accounts, bank.transactions)
    return report.agg(
        count("*").alias("row_count"), total("amount").alias("total_amount")
    )
