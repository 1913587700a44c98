"""Expressions for normalizing the bank's codes and names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    upper,
    when,
)

# Valid ledger transaction types.
TRANSACTION_TYPES = ("CARD", "CASH", "TRANSFER", "DIRECT_DEBIT", "FEE", "INTEREST")


def canonical_type() -> Column:
    """Trim and uppercase ``transaction_type``."""
    return upper(trim("transaction_type"))


def known_type() -> Column:
    """Return the canonical type if it is in ``TRANSACTION_TYPES``, otherwise null."""
    return when(canonical_type().isin(*TRANSACTION_TYPES), canonical_type())


def is_cash() -> Column:
    """Check whether the transaction type is CASH, ignoring case and surrounding spaces."""
    return canonical_type() == "CASH"


def is_active() -> Column:
    """Check whether a branch is active. Only an exact 'Y' matches, not 'y', 'Y ' or null."""
    return col("is_active") == "Y"


def normalize_name(column: str) -> Column:
    """Normalize a name to Unicode NFC, lowercase, trim and collapse spaces. Null becomes empty."""
    name = coalesce(column, lit(""))
    # Spark has no Unicode normalization function, but it bundles ICU for collation support.
    normalizer = lit("com.ibm.icu.text.Normalizer")
    nfc_name = java_method(normalizer, lit("compose"), name, lit(False))
    is_ascii = octet_length(name) == length(name)
    return regexp_replace(
        trim(lower(when(is_ascii, name).otherwise(nfc_name))), " +", " "
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
