"""Tests for data quality checks and reconciliations, with hand-calculated expected results."""

from datetime import datetime, timedelta

from ledgerlight import quality
from tests.banks import DAY, MICROSECOND, NOON, make_transaction
from tests.comparison import assert_rows


def test_control_totals_account_for_unmatched_rows_and_join_fan_out(spark, make_bank):
    bank = make_bank(
        bank_transaction=[
            make_transaction(1, 1, 1),
            make_transaction(2, 2, 20),
            make_transaction(3, 3, 300),
            make_transaction(4, None, None),
        ],
        bank_account=[(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 1, 99)],
        bank_branch=[(1, "A")],
    )
    assert_rows(
        quality.control_totals(spark, bank.folder),
        [
            ("source", 4, 321),
            ("no_account", 2, 300),
            ("no_branch", 1, 20),
            ("report", 3, 3),
            ("fan_out", 2, 2),
        ],
    )


def test_duplicate_keys_in_three_tables_multiply_overcount(spark, make_bank):
    bank = make_bank(
        bank_transaction=[make_transaction(1, 1, 7)] * 2,
        bank_account=[(1, customer_id, 1) for customer_id in range(3)],
        bank_branch=[(1, "A")] * 5,
    )
    assert_rows(
        quality.branch_overcount(spark, bank.folder), [(1, "A", 30, 210, 1, 7, 29)]
    )


def test_id_gaps_are_detected_across_zero_and_block_boundaries(spark, make_bank):
    transactions = [
        make_transaction(transaction_id, 1, 1)
        for transaction_id in (-65, -64, -1, 0, 0, 62, 63, 64, 66, 2**40)
    ]
    gaps = quality.transaction_id_gaps(
        spark, make_bank(bank_transaction=transactions).folder
    )
    assert_rows(
        gaps, [(-63, -2, 62), (1, 61, 61), (65, 65, 1), (67, 2**40 - 1, 2**40 - 67)]
    )


def test_double_posting_requires_different_id_within_one_minute(spark, make_bank):
    minute = timedelta(minutes=1)
    timestamps = [NOON, NOON, NOON + minute, NOON + 2 * minute + MICROSECOND]
    transactions = [
        make_transaction(transaction_id, 1, 5, posted_at)
        for transaction_id, posted_at in enumerate(timestamps)
    ]
    double_postings = quality.suspected_double_postings(
        spark, make_bank(bank_transaction=transactions * 2).folder
    )
    assert_rows(double_postings, [(1, 0, 1, 5, 0), (2, 1, 1, 5, 60_000_000)])


def test_report_diff_ignores_sub_cent_differences(spark, make_bank):
    stored_rows = [
        (1, "A", 1, 5.004, None),
        (2, "A", 2, 5.0, "East"),
        (4, "A", 1, 5.0, None),
    ]
    bank = make_bank(
        stored_branch_report=[(*row, None) for row in stored_rows],
        bank_transaction=[make_transaction(n, n, 5) for n in (1, 2, 3)],
        bank_account=[(n, 1, n) for n in (1, 2, 3)],
        bank_branch=[(n, "A") for n in (1, 2, 3)],
    )
    assert_rows(
        quality.report_diff(spark, bank.folder),
        [
            (1, "unchanged", "", 1, 1),
            (2, "changed", "total_transactions,region", 1, 1),
            (3, "added", None, 0, 1),
            (4, "removed", None, 1, 0),
        ],
    )


def test_details_are_compared_with_change_log_as_of_extract_time(spark, make_bank):
    extract_time = datetime(2025, 1, 1)
    change_log = [
        (1, "East", "I", NOON),
        (1, "West", "U", extract_time),
        (2, "West", "I", NOON),
    ]
    change_log += [
        (3, "East", "I", NOON),
        (3, None, "D", extract_time - MICROSECOND),
        (4, "East", "I", NOON),
    ]
    bank = make_bank(
        branch_operational_details=[
            (branch, "East", None, DAY, "Y") for branch in (1, 2, 2, 3)
        ],
        branch_detail_changes=[
            (change_id, branch, region, None, DAY, "Y", operation, changed_at)
            for change_id, (branch, region, operation, changed_at) in enumerate(
                change_log
            )
        ],
    )
    assert_rows(
        quality.details_log_drift(spark, bank.folder),
        [
            (2, "differs", "region", 2, 2),
            (3, "not_in_log", None, 1, None),
            (4, "not_extracted", None, 0, 5),
        ],
    )
