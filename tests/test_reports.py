"""Tests for the output and query plans of the AML and branch summary reports."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlight.plans.aml import build_aml_report
from ledgerlight.plans.branch_summary import (
    build_branch_summary,
    build_current_summary,
    compute_current_totals,
)
from ledgerlight.sources.folder import BankTables
from tests.banks import DAY, make_transaction
from tests.comparison import assert_rows, collect_row_counts


def test_duplicate_join_keys_fan_out_and_unmatched_rows_are_dropped(make_bank):
    bank = make_bank(
        bank_transaction=[
            make_transaction(1, 1, 10),
            make_transaction(2, 1, None),
            make_transaction(3, 2, -3),
            make_transaction(4, None, 7),
            make_transaction(5, 4, None),
        ],
        bank_account=[(1, 1, 1), (1, 1, 1), (2, 2, 2), (4, 4, 4)],
        bank_branch=[(1, "A"), (2, "B"), (2, "B "), (3, "Unused"), (4, None)],
    )
    expected = [(1, "A", 4, 20), (2, "B", 1, -3), (2, "B ", 1, -3), (4, None, 1, None)]
    assert_rows(compute_current_totals(bank), expected)


def test_region_and_audit_date_are_null_unless_flag_is_exactly_y(make_bank):
    flags = {1: "Y", 2: "N", 3: "y", 4: "Y ", 5: None}
    bank = make_bank(
        bank_transaction=[make_transaction(n, n, 1) for n in range(1, 7)],
        bank_account=[(n, n, n) for n in range(1, 7)],
        bank_branch=[(n, "B") for n in range(1, 7)],
        branch_operational_details=[
            (n, "East", "Kim", DAY, flag) for n, flag in flags.items()
        ],
    )
    selected_columns = ("branch_id", "region", "last_audit_date")
    matched_rows = [(1, "East", DAY), *[(n, None, None) for n in range(2, 6)]]
    assert_rows(
        build_current_summary(bank).select(*selected_columns),
        [*matched_rows, (6, None, None)],
    )
    assert_rows(
        build_current_summary(bank, how="inner").select(*selected_columns), matched_rows
    )
    assert (3, "B", 1, 1.0, None, "Kim", None, "y") in collect_row_counts(
        build_current_summary(bank, wide=True)
    )


def test_amounts_are_summed_as_decimal_before_cast_to_double(make_bank):
    amounts = ["9000000000000000.01", "0.01", "-9000000000000000.00"]
    bank = make_bank(
        bank_transaction=[
            make_transaction(n, 1, amount) for n, amount in enumerate(amounts)
        ],
        bank_account=[(1, 1, 1)],
        bank_branch=[(1, "A")],
    )
    assert build_current_summary(bank).first().total_amount == 0.02


def test_reports_handle_uppercase_and_overlapping_column_names(make_bank):
    bank = make_bank(
        bank_customer=[(1, "Ann", None)],
        bank_account=[(2, 1, 3)],
        bank_transaction=[make_transaction(4, 2, 5)],
        bank_branch=[(3, "A")],
        branch_operational_details=[(3, "East", "Kim", DAY, "Y")],
    )

    def add_and_uppercase_columns(df: DataFrame) -> DataFrame:
        extra_columns = {"customer_id", "branch_id", "name", "region", "amount"} - set(
            df.columns
        )
        wide_df = df.withColumns({name: lit(99) for name in extra_columns})
        return wide_df.toDF(*[name.upper() for name in wide_df.columns])

    tables = (
        bank.customers,
        bank.accounts,
        bank.transactions,
        bank.branches,
        bank.branch_details,
    )
    customers, accounts, transactions, branches, details = map(
        add_and_uppercase_columns, tables
    )
    aml_row = (1, "Ann", 2, 4, Decimal(5), "TRANSFER", DAY)
    assert_rows(build_aml_report(customers, accounts, transactions), [aml_row])
    summary = build_branch_summary(transactions, accounts, branches, details)
    assert_rows(summary, [(3, "A", 1, 5.0, "East", DAY)])


def test_summary_rejects_full_outer_join_with_details(spark, empty_folder):
    with pytest.raises(ValueError, match="full"):
        build_current_summary(BankTables(spark, empty_folder), how="full")


@pytest.mark.usefixtures("as_if_large")
def test_summary_scans_two_transaction_columns_once_and_aggregates_before_shuffle(
    spark, sample_folder, capsys
):
    build_current_summary(BankTables(spark, sample_folder)).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"ReadSchema: struct<(.*amount.*)>", plan) == [
        "account_id:bigint,amount:decimal(18,2)"
    ]
    assert re.search(
        r"Exchange hashpartitioning\(account_id.*\n.*HashAggregate.*partial_sum", plan
    )
    assert "Broadcast" not in plan
