"""Benford's law first-digit test (Benford, 1938) for detecting fabricated or manipulated amounts.

Naturally occurring amounts start with digit d with probability log10(1 + 1/d): 30% for 1 and under
5% for 9. A deviation warrants review but is not a finding, and small branches deviate more.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_substr,
    try_divide,
    when,
)

from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables

EXPECTED_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
# Smaller amounts are usually excluded because small fixed fees would dominate the distribution.
DEFAULT_MIN_AMOUNT = 10


def compare_first_digits(
    transactions: DataFrame, accounts: DataFrame, at_least: int = DEFAULT_MIN_AMOUNT
) -> DataFrame:
    """Return each branch's mean absolute deviation from Benford's law and most overrepresented digit.

    Amounts that are zero or below ``at_least`` in absolute value are excluded from the test and
    counted in ``left_out``. A branch with only excluded amounts has null statistics.
    """
    abs_amount = F.abs("amount")
    first_digit = regexp_substr(abs_amount.cast("string"), lit("[1-9]")).cast("int")
    with_amount = transactions.dropna(subset="amount")
    entries = select_ledger_entries(
        with_amount, digit=when(abs_amount >= at_least, first_digit)
    )
    tested_count = count("digit")
    deviations = [
        try_divide(count_if(col("digit") == digit), tested_count) - expected_share
        for digit, expected_share in EXPECTED_SHARES.items()
    ]
    max_deviation = greatest(*deviations)
    return (
        join_distinct_transactions(entries, get_account_branches(accounts))
        .groupBy("branch_id")
        .agg(
            tested_count.alias("transactions"),
            (count("*") - tested_count).alias("left_out"),
            (sum(map(F.abs, deviations)) / len(deviations)).alias("mean_deviation"),
            array_position(array(*deviations), max_deviation)
            .cast("int")
            .alias("excess_digit"),
            max_deviation.alias("excess_share"),
        )
    )


def branch_first_digits(
    spark: SparkSession, folder: str, at_least: int = DEFAULT_MIN_AMOUNT
) -> DataFrame:
    """Test each branch's amounts (10 and above by default) against Benford's first-digit law."""
    bank = BankTables(spark, folder)
    return compare_first_digits(bank.transactions, bank.accounts, at_least)
