"""Tests that sketch estimates match exact results within their documented error bounds."""

import math

import pytest

from ledgerlight import sketches
from ledgerlight.sketches.active_customers import SKETCH_TABLE, estimate_customers
from ledgerlight.storage.tables import StoredTable
from tests.comparison import connect

ACTIVE_CUSTOMERS_SQL = """
SELECT branch_id, month_start, count(DISTINCT customer_id)
FROM (SELECT account_id, date_trunc('month', posted_at)::DATE AS month_start FROM bank_transaction)
JOIN bank_account USING (account_id)
WHERE branch_id IS NOT NULL AND customer_id IS NOT NULL AND {months}
GROUP BY ROLLUP (branch_id, month_start)
HAVING count(*) > 0
"""
SORTED_AMOUNTS_SQL = """
SELECT branch_id, upper(trim(transaction_type, ' ')), list_sort(list(abs(amount)))
FROM (SELECT DISTINCT * FROM bank_transaction)
JOIN (SELECT DISTINCT account_id, branch_id FROM bank_account) USING (account_id)
WHERE branch_id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
"""
ROWS_PER_ACCOUNT_SQL = """
SELECT month_start, account_id, count(*), sum(count(*)) OVER (PARTITION BY month_start)
FROM (SELECT account_id, date_trunc('month', posted_at)::DATE AS month_start FROM bank_transaction)
WHERE account_id IS NOT NULL
GROUP BY month_start, account_id
"""


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows: list) -> dict[tuple, tuple]:
    values_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def query_exact_results(folder: str, sql: str) -> dict[tuple, tuple]:
    return index_by_first_two_columns(connect(folder).sql(sql).fetchall())


def test_customer_counts_are_within_five_percent(spark, folder):
    exact = query_exact_results(folder, ACTIVE_CUSTOMERS_SQL.format(months="true"))
    estimates = sketches.distinct_customers_approx(spark, folder).collect()
    assert (
        index_by_first_two_columns([row[1:] for row in estimates]).keys()
        == exact.keys()
    )
    for level, branch, month, customer_count in estimates:
        assert level == (
            "bank" if branch is None else "branch_month" if month else "branch"
        )
        assert customer_count == pytest.approx(exact[branch, month][0], rel=0.05, abs=2)


def test_stored_sketches_merge_into_quarterly_estimate(spark, sample_folder, tmp_path):
    sketches.distinct_customers_approx(spark, sample_folder, str(tmp_path))
    stored_sketches = StoredTable(spark, f"{tmp_path}/{SKETCH_TABLE}").read()
    first_quarter = "month(month_start) <= 3"
    estimate = (
        estimate_customers(stored_sketches.filter(first_quarter))
        .filter("level_name = 'bank'")
        .first()
    )
    exact = query_exact_results(
        sample_folder, ACTIVE_CUSTOMERS_SQL.format(months=first_quarter)
    )
    assert estimate.customers == pytest.approx(exact[None, None][0], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = query_exact_results(folder, SORTED_AMOUNTS_SQL)
    estimates = index_by_first_two_columns(
        sketches.amount_quantiles_approx(spark, folder).collect()
    )
    assert estimates.keys() == exact.keys()
    for key, (count, *quantiles) in estimates.items():
        (amounts,) = exact[key]
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_reports_all_heavy_hitters_and_no_low_volume_accounts(spark, folder):
    exact = query_exact_results(folder, ROWS_PER_ACCOUNT_SQL)
    estimates = index_by_first_two_columns(
        sketches.heavy_accounts_approx(spark, folder).collect()
    )
    assert {
        key
        for key, (exact_count, month_total) in exact.items()
        if exact_count * 500 >= month_total
    } <= estimates.keys()
    for key, (estimate, reported_month_total) in estimates.items():
        exact_count, month_total = exact[key]
        assert reported_month_total == month_total
        assert exact_count * 1000 >= month_total
        assert abs(estimate - exact_count) * 1000 <= month_total
