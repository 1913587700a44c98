"""Tests for audit planning and branch reports on small inputs with hand-computed results."""

from datetime import timedelta

from ledgerlight import branches
from tests.banks import DAY, make_transaction, make_payment
from tests.comparison import assert_rows


def test_monetary_unit_sample_selects_transactions_reaching_selection_points(
    spark, make_bank
):
    amounts = ["49999.99", "-0.01", "0", "99999.99", "200000.01", None]
    ledger = [
        make_transaction(txn_id, 1, amount) for txn_id, amount in enumerate(amounts)
    ]
    bank = make_bank(bank_transaction=ledger, bank_account=[(1, 1, 1), (1, 2, 1)])
    sample_df = branches.audit_monetary_unit_sample(spark, bank.folder)
    expected = [(1, 50_000, 1), (4, 350_000, 3)]
    assert_rows(sample_df.select("transaction_id", "running_total", "hits"), expected)


def test_rollup_counts_multi_branch_account_once_at_bank_level(spark, make_bank):
    bank = make_bank(
        bank_transaction=[make_transaction(1, 1, 5)],
        bank_account=[(1, 1, 1), (1, 1, 2)],
        branch_operational_details=[
            (1, "East", None, None, "Y"),
            (2, "East", None, None, "N"),
        ],
    )
    assert_rows(
        branches.region_rollup(spark, bank.folder),
        [
            ("branch", "East", 1, 1, 5, 1),
            ("branch", None, 2, 1, 5, 1),
            ("region", "East", None, 1, 5, 1),
            ("region", None, None, 1, 5, 1),
            ("bank", None, None, 2, 10, 1),
        ],
    )


def test_p99_posting_lag_excludes_top_one_percent(spark, make_bank):
    ledger = [
        make_transaction(lag, 1, 1, transaction_date=DAY - timedelta(lag))
        for lag in range(-1, 99)
    ]
    undated = make_transaction(100, 1, 1, transaction_date=None)
    bank = make_bank(bank_transaction=[*ledger, undated], bank_account=[(1, 1, 1)])
    assert_rows(
        branches.late_posting_profile(spark, bank.folder),
        [(1, 101, 1, 1, 98, 98, 97, 98)],
    )


def test_net_flows_include_unknown_branch(spark, make_bank):
    ledger = [
        make_payment(1, 1, 9, 70),
        make_payment(2, 8, 1, 30),
        make_payment(3, 8, 9, 5),
    ]
    bank = make_bank(bank_transaction=ledger, bank_account=[(1, 1, 4), (1, 1, 6)])
    assert_rows(
        branches.inter_branch_flows(spark, bank.folder),
        [(4, None, 1, 70, 40), (None, 4, 1, 30, -40), (None, None, 1, 5, 0)],
    )


def test_first_digit_analysis_detects_structuring(spark, make_bank):
    benford_txns = [
        make_transaction(n, 1, f"{10 ** (1 + n / 250):.2f}") for n in range(1000)
    ]
    structured_txns = [make_transaction(n, 2, -9500) for n in range(1000, 1200)]
    accounts = [(1, 1, 1), (1, 1, 2), (2, 1, 2)]
    bank = make_bank(
        bank_transaction=benford_txns + structured_txns, bank_account=accounts
    )
    baseline, anomalous = sorted(
        branches.branch_first_digits(spark, bank.folder).collect()
    )
    assert baseline.mean_deviation < 0.006 < 0.03 < anomalous.mean_deviation
    assert anomalous.excess_digit == 9


def test_amounts_below_configurable_minimum_are_counted_as_excluded(spark, make_bank):
    ledger = [
        make_transaction(n, 1, amount)
        for n, amount in enumerate(["-0.07", "7.99", "0", None])
    ]
    folder = make_bank(bank_transaction=ledger, bank_account=[(1, 1, 1)]).folder
    assert_rows(
        branches.branch_first_digits(spark, folder), [(1, 0, 3, None, None, None)]
    )
    no_minimum_df = branches.branch_first_digits(spark, folder, at_least=0)
    assert_rows(
        no_minimum_df.select("transactions", "left_out", "excess_digit"), [(2, 1, 7)]
    )
