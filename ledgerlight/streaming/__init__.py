"""Streaming reports and alerts that produce the same results as their batch equivalents."""

from ledgerlight.streaming.bursts import stream_account_bursts
from ledgerlight.streaming.cash_alerts import stream_cash_alerts
from ledgerlight.streaming.daily_totals import stream_daily_control_totals
from ledgerlight.streaming.reports import (
    stream_aml_transactions,
    stream_branch_summary,
    stream_report_refresh,
)
from ledgerlight.streaming.transfers import stream_unmatched_transfers

__all__ = [
    "stream_aml_transactions",
    "stream_branch_summary",
    "stream_report_refresh",
    "stream_daily_control_totals",
    "stream_cash_alerts",
    "stream_account_bursts",
    "stream_unmatched_transfers",
]
