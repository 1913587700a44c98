"""Breakdowns of branch activity for management and audit.

These reports count each transaction once per branch associated with its account. The exception is
the daily summary, which reconciles to the published totals.
"""

from ledgerlight.branches.audit import audit_monetary_unit_sample, overdue_branch_audits
from ledgerlight.branches.breakdowns import (
    branch_daily_summary,
    branch_type_breakdown,
    region_rollup,
)
from ledgerlight.branches.concentration import branch_top_customers
from ledgerlight.branches.first_digits import branch_first_digits
from ledgerlight.branches.flows import inter_branch_flows
from ledgerlight.branches.posting_lag import late_posting_profile

__all__ = [
    "branch_daily_summary",
    "region_rollup",
    "branch_type_breakdown",
    "overdue_branch_audits",
    "audit_monetary_unit_sample",
    "branch_first_digits",
    "late_posting_profile",
    "branch_top_customers",
    "inter_branch_flows",
]
