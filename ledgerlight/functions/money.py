"""Exact monetary aggregates. Decimal arithmetic keeps totals independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerlight.schemas import MONEY_TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``MONEY_TOTAL``."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def credit_total() -> Column:
    """Sum the credits (positive values of ``amount``)."""
    return total_or_zero(when(col("amount") > 0, col("amount")))


def debit_total() -> Column:
    """Sum the debits (negative values of ``amount``) as absolute values."""
    return total_or_zero(when(col("amount") < 0, -col("amount")))


def turnover() -> Column:
    """Sum the absolute values of ``amount`` across credits and debits."""
    return total_or_zero(F.abs("amount"))
