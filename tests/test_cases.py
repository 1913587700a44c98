"""Alert cases and the rule backtest match the SQL definitions of the underlying monitors."""

import os

import pytest

from ledgerlight import monitoring
from ledgerlight.operators.skew import (
    DEFAULT_MIN_ROWS,
    MIN_ROWS_SETTING,
    TASK_BYTES_SETTING,
)
from ledgerlight.queries import get_sql_definition
from ledgerlight.schemas import TRANSACTIONS
from ledgerlight.sources.folder import table_path
from tests.comparison import assert_matches_sql

ALERTS_SQL = f"""
WITH on_accounts AS (
    SELECT account_id, 'pass_through' AS rule, transaction_date AS alert_date
    FROM ({get_sql_definition(monitoring.pass_through_accounts)})
    UNION ALL
    SELECT account_id, 'reactivation', wake_date
    FROM ({get_sql_definition(monitoring.dormant_account_reactivation)})
), holders AS (
    SELECT DISTINCT account_id, customer_id FROM bank_account WHERE customer_id IS NOT NULL
), alerts AS (
    SELECT customer_id, if(customer_id IS NULL, account_id, NULL) AS account_id, rule, alert_date
    FROM on_accounts LEFT JOIN holders USING (account_id)
    UNION ALL
    SELECT customer_id, NULL, 'large_cash', transaction_date
    FROM ({get_sql_definition(monitoring.large_cash_days)})
    UNION ALL
    SELECT customer_id, NULL, 'structuring', window_end
    FROM ({get_sql_definition(monitoring.cash_structuring_alerts)})
    UNION ALL
    SELECT customer_id, NULL, 'activity_spike', month_start
    FROM ({get_sql_definition(monitoring.customer_activity_spikes)})
)
"""
CASES_SQL = f"""{ALERTS_SQL}
SELECT customer_id, name, account_id, count(DISTINCT rule)::INTEGER AS rules_fired,
       min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date,
       count(*) FILTER (rule = 'large_cash') AS large_cash_alerts,
       count(*) FILTER (rule = 'structuring') AS structuring_alerts,
       count(*) FILTER (rule = 'activity_spike') AS activity_spike_alerts,
       count(*) FILTER (rule = 'pass_through') AS pass_through_alerts,
       count(*) FILTER (rule = 'reactivation') AS reactivation_alerts
FROM alerts
LEFT JOIN (SELECT customer_id, min(name) AS name FROM bank_customer GROUP BY 1) USING (customer_id)
GROUP BY customer_id, name, account_id
"""
BACKTEST_SQL = f"""{ALERTS_SQL}, outcomes AS (
    SELECT customer_id, outcome
    FROM customer_reviews
    WHERE outcome IN ('REPORTED', 'CLEARED')
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY review_date DESC, review_id DESC) = 1
), alerted AS (
    SELECT customer_id, count(DISTINCT rule) AS rules,
           unnest(list(DISTINCT rule) || ['any_rule']) AS rule
    FROM alerts
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), every_rule AS (
    SELECT unnest(['large_cash', 'structuring', 'activity_spike', 'pass_through', 'reactivation',
                   'any_rule']) AS rule
)
SELECT rule, count(customer_id) AS alerted, count(outcome) AS decided,
       count(*) FILTER (outcome = 'REPORTED') AS reported,
       count(*) FILTER (outcome = 'REPORTED' AND rules = 1) AS only_rule,
       reported / nullif(decided, 0) AS precision,
       reported / nullif((SELECT count(*) FROM outcomes WHERE outcome = 'REPORTED'), 0) AS recall
FROM every_rule
LEFT JOIN alerted USING (rule)
LEFT JOIN outcomes USING (customer_id)
GROUP BY rule
"""

pytestmark = pytest.mark.parametrize(
    ("query", "sql"),
    [
        (monitoring.customer_alert_cases, CASES_SQL),
        (monitoring.alert_rule_backtest, BACKTEST_SQL),
    ],
    ids=["cases", "backtest"],
)


@pytest.mark.parametrize("bank", ["sample_folder", "odd_folder", "empty_folder"])
def test_aggregated_alerts_match_individual_monitors(spark, request, bank, query, sql):
    folder = request.getfixturevalue(bank)
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.usefixtures("as_if_large")
def test_aggregated_alerts_include_skewed_accounts(spark, odd_folder, query, sql):
    assert assert_matches_sql(query(spark, odd_folder), sql, odd_folder) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_rows", [1, DEFAULT_MIN_ROWS], ids=["heavy", "light"])
def test_shared_daily_totals_produce_same_alerts(
    spark, configure, odd_folder, query, sql, min_rows
):
    table_bytes = os.path.getsize(table_path(odd_folder, TRANSACTIONS))
    configure(
        {TASK_BYTES_SETTING: str(table_bytes // 10), MIN_ROWS_SETTING: str(min_rows)}
    )
    assert assert_matches_sql(query(spark, odd_folder), sql, odd_folder) > 0
