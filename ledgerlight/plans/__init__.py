"""DataFrame plans for the two regulatory reports and their underlying joins."""

from ledgerlight.plans.aml import aml_customer_transactions, customer_account_join
from ledgerlight.plans.branch_summary import (
    active_branch_mask,
    branch_summary_inner,
    branch_summary_report,
    branch_summary_wide,
    branch_totals,
    branch_totals_left_details,
)
from ledgerlight.plans.drill_down import (
    transaction_account_branch_join,
    transaction_account_join,
)

__all__ = [
    "aml_customer_transactions",
    "branch_summary_report",
    "branch_summary_wide",
    "branch_summary_inner",
    "branch_totals",
    "branch_totals_left_details",
    "active_branch_mask",
    "customer_account_join",
    "transaction_account_join",
    "transaction_account_branch_join",
]
