"""Incremental table updates from new postings and change logs, without a full rebuild."""

from ledgerlight.incremental.account_changes import (
    account_change_merge,
    aml_amendment_feed,
)
from ledgerlight.incremental.aml_load import aml_load_new_postings
from ledgerlight.incremental.branch_history import (
    branch_details_history,
    region_totals_as_of,
)
from ledgerlight.incremental.cumulative_totals import branch_totals_add_batch
from ledgerlight.incremental.restatement import aml_restate_changed_months

__all__ = [
    "aml_load_new_postings",
    "aml_restate_changed_months",
    "branch_totals_add_batch",
    "account_change_merge",
    "aml_amendment_feed",
    "branch_details_history",
    "region_totals_as_of",
]
