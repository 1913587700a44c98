"""Rule-based AML monitoring of customers and accounts.

Each transaction is counted once per account holder, with the full amount attributed to each joint
holder. Windows run over daily or monthly aggregates, so their size is bounded by the date range.
"""

from ledgerlight.monitoring.accounts import (
    account_running_balance,
    dormant_account_reactivation,
    pass_through_accounts,
)
from ledgerlight.monitoring.cases import alert_rule_backtest, customer_alert_cases
from ledgerlight.monitoring.cash import (
    branch_peer_outliers,
    cash_structuring_alerts,
    large_cash_days,
)
from ledgerlight.monitoring.customers import (
    customer_activity_spikes,
    customer_monthly_activity,
)
from ledgerlight.monitoring.funding import debit_funding_sources

__all__ = [
    "customer_monthly_activity",
    "customer_activity_spikes",
    "large_cash_days",
    "cash_structuring_alerts",
    "branch_peer_outliers",
    "pass_through_accounts",
    "dormant_account_reactivation",
    "account_running_balance",
    "debit_funding_sources",
    "customer_alert_cases",
    "alert_rule_backtest",
]
