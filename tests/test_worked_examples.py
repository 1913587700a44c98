"""Test quality checks, breakdowns and alert cases on small inputs with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlight import branches, incremental, monitoring, quality
from tests.banks import DAY, MICROSECOND, NOON, make_transaction, make_payment
from tests.comparison import assert_rows

LEAP_DAY = date(2024, 2, 29)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def result(spark, make_bank):
    """Return a function that runs a query on bank tables built from the given rows."""
    return lambda query, **tables: query(spark, make_bank(**tables).folder)


def make_details_row(
    branch_id: int | None, is_active: str | None = "Y", region: str | None = "East"
) -> tuple:
    return branch_id, region, None, None, is_active


def test_orphan_keys_are_counted_per_relationship_and_nulls_never_match(result):
    actual_df = result(
        quality.orphan_keys,
        bank_transaction=[
            make_transaction(1, 1, 5),
            make_transaction(2, 9, 5),
            make_transaction(2, 9, 5),
            make_transaction(3, None, 5),
        ],
        bank_account=[(1, 1, 1), (1, 1, 1), (2, None, 7), (3, None, None), (4, 8, 2)],
        bank_customer=[(1, "Ann", None)] * 2,
        bank_branch=[(1, "A"), (2, "B"), (2, "b")],
        branch_operational_details=[make_details_row(1), make_details_row(None)],
    )
    assert_rows(
        actual_df,
        [
            ("transaction_account", 9, 2),
            ("transaction_account", None, 1),
            ("account_customer", None, 2),
            ("account_customer", 8, 1),
            ("account_branch", 7, 1),
            ("account_branch", None, 1),
            ("branch_details", 2, 2),
        ],
    )


def test_distinguishes_exact_duplicates_from_conflicting_rows(result):
    actual_df = result(
        quality.duplicate_keys,
        bank_transaction=[make_transaction(1, 1, None)] * 3
        + [make_transaction(2, 1, None)],
        bank_account=[(1, 1, 1), (1, 2, 1), (2, 1, 1)],
        bank_customer=[(1, None, None), (1, None, None), (1, "", None)],
        bank_branch=[(1, "A"), (1, "a"), (1, "A ")],
        branch_operational_details=[
            make_details_row(5),
            make_details_row(5),
            make_details_row(6),
        ],
    )
    assert_rows(
        actual_df,
        [
            ("bank_transaction", 1, 3, 1),
            ("bank_account", 1, 2, 2),
            ("bank_customer", 1, 3, 2),
            ("bank_branch", 1, 3, 3),
            ("branch_operational_details", 5, 2, 1),
        ],
    )


def test_domain_violations_start_one_character_over_length_limit(result):
    valid_rows = [
        (1, "𠮷" * 50, "é" * 100, None, "N"),
        make_details_row(2, region=None),
    ]
    all_violations_row = (None, " " * 51, "m" * 101, DAY, None)
    invalid_flag_rows = [make_details_row(3, flag) for flag in ("y", "Y ", "", "")]
    actual_df = result(
        quality.details_domain_violations,
        branch_operational_details=[
            *valid_rows,
            all_violations_row,
            *invalid_flag_rows,
        ],
    )
    all_rules = "null_branch_id,long_region,long_manager_name,bad_is_active"
    assert_rows(
        actual_df,
        [
            (*all_violations_row, all_rules),
            *[(*row, "bad_is_active") for row in invalid_flag_rows],
        ],
    )


def test_column_profile_counts_blanks_and_includes_empty_tables(result):
    names = [None, "", "  ", "\t", "a", "A", "A", "𠮷𠮷𠮷"]
    profile_df = result(
        quality.source_column_profile, bank_branch=[(1, name) for name in names]
    )
    assert profile_df.count() == 3 + 3 + 8 + 2 + 5
    assert_rows(
        profile_df.filter(
            "source_table = 'bank_branch' OR column_name IN ('memo', 'amount')"
        ),
        [
            ("bank_branch", "branch_id", 8, 0, 1, None, None),
            ("bank_branch", "branch_name", 8, 1, 6, 2, 3),
            ("bank_transaction", "amount", 0, 0, 0, None, None),
            ("bank_transaction", "memo", 0, 0, 0, 0, None),
        ],
    )


def test_each_missing_transaction_has_one_reason(result):
    actual_df = result(
        quality.aml_completeness_by_month,
        bank_transaction=[
            *[make_transaction(1, 1, 5)] * 2,
            make_transaction(2, 2, -7),
            make_transaction(3, 9, 11),
            make_transaction(4, None, None),
            make_transaction(5, 1, 1, transaction_date=LEAP_DAY),
            make_transaction(6, 2, None, transaction_date=None),
        ],
        bank_account=[(1, 1, 1), (1, 2, 1), (1, 8, 1), (2, None, 1)],
        bank_customer=[(1, "Ann", None), (1, "Anne", None), (2, "Bo", None)],
    )
    assert_rows(
        actual_df,
        [
            (MARCH, 5, 2, 1, 2, 6, 18),
            (FEBRUARY, 1, 0, 0, 1, 3, 0),
            (None, 1, 0, 1, 0, 0, 0),
        ],
    )


def test_cross_report_reconciliation_lists_only_mismatched_accounts(result):
    actual_df = result(
        quality.cross_report_reconciliation,
        bank_transaction=[
            make_transaction(1, 1, 5),
            make_transaction(2, 2, 7),
            make_transaction(3, 2, -2),
            make_transaction(4, 3, None),
        ],
        bank_account=[(1, 1, 1), (2, 1, 2), (3, None, 1), (4, None, 1)],
        bank_customer=[(1, "Ann", None)],
        bank_branch=[(1, "A"), (2, "B"), (2, "B")],
    )
    assert_rows(actual_df, [(2, 2, 4, 5, 10), (3, 0, 1, 0, 0)])


def test_transfer_legs_reconcile_only_on_same_date_and_amount(result):
    balanced = [
        make_payment(1, 1, 2, 50),
        make_payment(1, 1, 2, 50),
        make_transaction(2, 2, 50, other=1),
    ]
    double_debited = [
        make_payment(3, 3, 3, 8),
        make_payment(4, 3, 3, 8),
        make_transaction(5, 3, 8, other=3),
    ]
    undated = [
        make_payment(6, 1, 2, 9),
        make_transaction(7, 2, 9, other=1, transaction_date=None),
    ]
    non_legs = [
        make_transaction(8, 1, 0, other=2),
        make_transaction(9, 1, -4),
        make_transaction(10, None, -4, other=2),
    ]
    ledger = [*balanced, *double_debited, *undated, *non_legs]
    assert_rows(
        result(quality.transfer_leg_reconciliation, bank_transaction=ledger),
        [(3, 3, DAY, 8, 2, 1, -8), (1, 2, DAY, 9, 1, 0, -9), (1, 2, None, 9, 0, 1, 9)],
    )


def test_blank_regions_are_classified_by_reason(result):
    details_rows = [
        make_details_row(1),
        make_details_row(1),
        make_details_row(2, region=None),
        make_details_row(3, "N"),
    ]
    actual_df = result(
        quality.blank_region_reasons,
        bank_transaction=[
            make_transaction(n, n, 10 * n if n < 6 else None) for n in range(1, 7)
        ],
        bank_account=[(n, 1, n) for n in range(1, 7)],
        bank_branch=[(n, "A") for n in range(1, 8)],
        branch_operational_details=[
            *details_rows,
            make_details_row(4, "y"),
            make_details_row(5, None),
            make_details_row(7, "N"),
        ],
    )
    assert_rows(
        actual_df,
        [
            ("shown", 2, 1, 2, 20),
            ("no_region", 1, 1, 1, 20),
            ("inactive", 1, 1, 1, 30),
            ("bad_flag", 2, 2, 2, 90),
            ("no_details", 1, 1, 1, None),
        ],
    )


def test_amendments_use_latest_change_per_account_and_customer(result):
    changes = [
        (1, 1, "D"),
        (2, 2, "U"),
        (3, 3, "D"),
        (4, 3, "I"),
        (5, 4, "I"),
        (6, 4, "D"),
    ]
    actual_df = result(
        incremental.aml_amendment_feed,
        bank_transaction=[make_transaction(7, 1, None)] * 2,
        bank_account=[(1, 1, 1), *[(1, 2, 1)] * 3, (1, 5, 1)],
        bank_customer=[(n, None, None) for n in range(1, 6)],
        account_changes=[
            (n, 1, customer_id, 1, operation, NOON)
            for n, customer_id, operation in changes
        ],
    )
    deltas = {1: -2, 2: -4, 3: 2}
    assert_rows(
        actual_df,
        [(c, None, 1, 7, None, "TRANSFER", DAY, n) for c, n in deltas.items()],
    )


def test_details_change_is_effective_from_its_exact_timestamp(result):
    change_times = [NOON + timedelta(hours=n) for n in range(3)]
    changes = [
        ("West", "Y", "I", 0),
        ("East", "Y", "U", 0),
        ("East", "y", "U", 1),
        (None, None, "D", 2),
    ]
    posting_times = {
        1: NOON - MICROSECOND,
        2: NOON,
        4: change_times[1] - MICROSECOND,
        8: change_times[2],
    }
    actual_df = result(
        incremental.region_totals_as_of,
        bank_transaction=[
            make_transaction(n, 1, n, ts) for n, ts in posting_times.items()
        ]
        * 2
        + [make_transaction(9, 1, None, change_times[1]), make_transaction(10, 2, 99)],
        bank_account=[(1, 1, 1), (1, 2, 1), (2, 1, None)],
        branch_detail_changes=[
            (n, 1, region, None, None, flag, operation, change_times[hour])
            for n, (region, flag, operation, hour) in enumerate(changes)
        ],
    )
    expected = [
        ("no_details", None, 2, 9),
        ("active", "East", 2, 6),
        ("inactive", None, 1, None),
    ]
    assert_rows(actual_df, [(MARCH, *row) for row in expected])


def test_month_to_date_totals_reset_each_month(result):
    daily_amounts = [
        (LEAP_DAY, 5),
        (MARCH, None),
        (date(2024, 3, 2), 3),
        (date(2024, 3, 31), -1),
        (None, 7),
    ]
    actual_df = result(
        branches.branch_daily_summary,
        bank_transaction=[
            make_transaction(n, 1, a, transaction_date=d)
            for n, (d, a) in enumerate(daily_amounts)
        ],
        bank_account=[(1, 1, 1), (1, 2, 1)],
        bank_branch=[(1, None)],
    )
    expected_totals = [
        (10, 2, 10),
        (None, 2, None),
        (6, 4, 6),
        (-2, 6, 4),
        (14, None, None),
    ]
    assert_rows(
        actual_df,
        [
            (1, None, day, 2, *row)
            for (day, _), row in zip(daily_amounts, expected_totals)
        ],
    )


def test_transaction_types_are_normalized_and_unknown_types_grouped(result):
    txn_types = [
        " card ",
        "CASH",
        "Transfer",
        "DIRECT_DEBIT",
        "FEE",
        "INTEREST",
        "",
        None,
        "LOAN",
    ]
    ledger = [
        make_transaction(n, 1, -(2**n), kind=txn_type)
        for n, txn_type in enumerate(txn_types)
    ]
    actual_df = result(
        branches.branch_type_breakdown,
        bank_transaction=[
            *ledger,
            ledger[0],
            make_transaction(9, 1, None, transaction_date=None),
        ],
        bank_account=[(1, 1, 1), (1, 2, 1), (1, 3, None)],
    )
    assert_rows(
        actual_df,
        [(1, MARCH, 9, -1, -2, -4, -8, -16, -32, -448), (1, None, 1, *[0] * 7)],
    )


def test_customer_outside_top_ten_counts_toward_shares_but_is_not_listed(result):
    ledger = [make_transaction(n, n, 5) for n in range(1, 12)] + [
        make_transaction(20, 11, -45),
        make_transaction(21, 12, 0),
    ]
    actual_df = result(
        branches.branch_top_customers,
        bank_transaction=ledger * 2,
        bank_account=[(n, n, 1) for n in range(1, 13)],
        bank_customer=[(11, "b", None), (11, "Z", None), (11, None, None)],
    )
    tied_rows = [(1, n + 1, n, None, 5, 0.05) for n in range(1, 10)]
    assert_rows(actual_df, [(1, 1, 11, "Z", 50, 0.5), *tied_rows])


def test_flags_peer_outlier_one_cent_above_iqr_fence(result):
    amounts = [0, 10, 10, 15, 20, 20, 50, "-50.01"]
    ledger = [
        make_transaction(n, n, amount, kind=" cash") for n, amount in enumerate(amounts)
    ]
    actual_df = result(
        monitoring.branch_peer_outliers,
        bank_transaction=[
            *ledger,
            ledger[6],
            make_transaction(8, 8, None, kind="CASH"),
            make_transaction(9, 6, 999),
        ],
        bank_account=[(n, 1, 1) for n in range(9)],
    )
    assert_rows(actual_df, [(1, 7, Decimal("50.01"), 10, 20, 8)])


def make_alert_tables() -> dict[str, list]:
    """Build source tables that trigger each alert rule.

    Ann and Bo share a large cash transaction, Ann also structures deposits, and Cy reactivates
    a dormant account. Two pass-through accounts have no holder.
    """
    january = datetime(2024, 1, 5)
    august = datetime(2024, 8, 5)
    ledger = [
        *[make_transaction(1, 1, "10000.01", kind="CASH")] * 2,
        *[
            make_transaction(10 + n, 2, 8000, NOON + timedelta(3 * n + 10), kind="CASH")
            for n in range(3)
        ],
        make_transaction(20, 3, 1, january),
        make_transaction(21, 3, 10_000, august),
        *[make_transaction(30, 4, 10_000, kind="CASH")] * 2,
        *[
            make_transaction(10 * n + sign, n, sign * 10_000)
            for n in (8, 9)
            for sign in (1, -1)
        ],
    ]
    outcomes = [
        (1, "REPORTED"),
        (2, "REPORTED"),
        (3, "CLEARED"),
        (4, "REPORTED"),
        (2, None),
    ]
    return {
        "bank_transaction": ledger,
        "bank_account": [
            (1, 1, 1),
            (1, 2, 1),
            (2, 1, 1),
            (3, 3, 1),
            (4, 4, 1),
            (8, None, 1),
        ],
        "bank_customer": [(1, "Ann", None), (2, "Bo", None), (3, "Cy", None)],
        "customer_reviews": [
            (n, customer_id, DAY, outcome)
            for n, (customer_id, outcome) in enumerate(outcomes)
        ],
    }


def test_creates_one_case_per_alerted_customer_or_account_without_holder(result):
    assert_rows(
        result(monitoring.customer_alert_cases, **make_alert_tables()),
        [
            (1, "Ann", None, 2, DAY, date(2024, 3, 17), 1, 1, 0, 0, 0),
            (2, "Bo", None, 1, DAY, DAY, 1, 0, 0, 0, 0),
            (3, "Cy", None, 2, date(2024, 8, 1), date(2024, 8, 5), 0, 0, 1, 0, 1),
            (None, None, 8, 1, DAY, DAY, 0, 0, 0, 1, 0),
            (None, None, 9, 1, DAY, DAY, 0, 0, 0, 1, 0),
        ],
    )


def test_backtest_scores_rules_only_on_customers_with_review_outcomes(result):
    assert_rows(
        result(monitoring.alert_rule_backtest, **make_alert_tables()),
        [
            ("large_cash", 2, 2, 2, 1, 1.0, 2 / 3),
            ("structuring", 1, 1, 1, 0, 1.0, 1 / 3),
            ("activity_spike", 1, 1, 0, 0, 0.0, 0.0),
            ("pass_through", 0, 0, 0, 0, None, 0.0),
            ("reactivation", 1, 1, 0, 0, 0.0, 0.0),
            ("any_rule", 3, 3, 2, 1, 2 / 3, 2 / 3),
        ],
    )
