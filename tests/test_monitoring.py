"""Boundary tests for the transaction monitoring rules, with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from ledgerlight import monitoring
from tests.banks import DAY, NOON, make_transaction
from tests.comparison import assert_rows


def cash(transaction_id: int, account_id: int, amount: int | str, day_offset: int = 0):
    return make_transaction(
        transaction_id, account_id, amount, NOON + timedelta(day_offset), " cash "
    )


def test_cash_is_summed_across_accounts_without_netting(spark, make_bank):
    bank = make_bank(
        bank_transaction=[
            *[cash(1, 1, 6000), cash(2, 2, "4000.01"), cash(3, 2, -9000)],
            *[cash(4, 3, 10_000)] * 2,
        ],
        bank_account=[(1, 7, 1), (2, 7, 1), (3, 8, 1)],
        bank_customer=[(7, "Bo", None), (7, "Al", None)],
    )
    expected = (7, "Al", DAY, Decimal("10000.01"), 9000, 3)
    assert_rows(monitoring.large_cash_days(spark, bank.folder), [expected])


def test_structuring_alerts_use_seven_day_window(spark, make_bank):
    deposits = [
        cash(1, 1, 8000),
        cash(2, 2, 10_000, 3),
        cash(3, 1, 9000, 6),
        cash(4, 1, 9000, 10),
    ]
    bank = make_bank(
        bank_transaction=[
            *deposits,
            cash(5, 1, "7999.99", 10),
            cash(6, 1, "10000.01", 10),
        ],
        bank_account=[(1, 7, 1), (2, 7, 1)],
    )
    alerts = monitoring.cash_structuring_alerts(spark, bank.folder)
    assert_rows(alerts, [(7, DAY + timedelta(6), DAY, 3, 2, 27_000)])


def test_pass_through_flags_ninety_percent_outflow_within_two_days(spark, make_bank):
    inflows = [cash(account_id, account_id, 10_000) for account_id in (1, 2, 3)]
    outflows = [
        cash(4, 1, -4000),
        cash(5, 1, -5000, 2),
        cash(6, 2, -9000, 3),
        cash(7, 3, -11_001),
    ]
    bank = make_bank(bank_transaction=inflows + outflows * 2)
    assert_rows(
        monitoring.pass_through_accounts(spark, bank.folder),
        [(1, DAY, 10_000, 9000, 2)],
    )


def test_fees_do_not_reset_account_dormancy(spark, make_bank):
    fee = make_transaction(2, 1, -5, NOON + timedelta(90), "fee")
    reactivated_rows = [
        cash(1, 1, 1),
        fee,
        cash(3, 1, 2000, 180),
        cash(4, 1, -3000, 209),
        cash(5, 1, 9, 210),
    ]
    non_dormant_rows = [cash(6, 2, 1), cash(7, 2, 9000, 179)]
    bank = make_bank(bank_transaction=reactivated_rows + non_dormant_rows)
    reactivations = monitoring.dormant_account_reactivation(spark, bank.folder)
    assert_rows(reactivations, [(1, DAY + timedelta(180), DAY, 180, 2, 5000)])


def test_spike_baseline_includes_inactive_months(spark, make_bank):
    monthly_amounts = [
        (1, 1, 12_000),
        (1, 7, "10000.01"),
        (2, 1, 12_000),
        (2, 7, 10_000),
        (3, 7, 90_000),
    ]
    bank = make_bank(
        bank_transaction=[
            make_transaction(
                transaction_id, account_id, amount, NOON.replace(month=month)
            )
            for transaction_id, (account_id, month, amount) in enumerate(
                monthly_amounts
            )
        ],
        bank_account=[(account_id, account_id, 1) for account_id in (1, 2, 3)],
    )
    spikes = monitoring.customer_activity_spikes(spark, bank.folder).drop("ratio")
    assert_rows(spikes, [(1, date(2024, 7, 1), Decimal("10000.01"), 2000.0)])


def test_monthly_activity_counts_own_accounts_as_counterparties(spark, make_bank):
    transactions = [
        make_transaction(1, 1, -5, other=2),
        make_transaction(2, 2, 5, other=1),
        cash(3, 1, -9, 30),
    ]
    bank = make_bank(
        bank_transaction=transactions * 2, bank_account=[(1, 7, 1), (2, 7, 1)]
    )
    profile = monitoring.customer_monthly_activity(spark, bank.folder)
    assert_rows(profile, [(7, DAY, 3, 2, 2, 2, 5, 14, 9)])


def test_running_balance_breaks_timestamp_ties_by_id_and_keeps_null_amounts(
    spark, make_bank
):
    transactions = [
        make_transaction(9, 1, 10, NOON - timedelta(1)),
        make_transaction(2, 1, -4),
        make_transaction(1, 1, None),
    ]
    folder = make_bank(bank_transaction=transactions * 2).folder
    balances = monitoring.account_running_balance(spark, folder)
    expected = [(9, 1, 10), (1, 2, 10), (2, 3, 6)]
    assert_rows(balances.select("transaction_id", "line_no", "balance"), expected)
