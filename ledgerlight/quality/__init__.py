"""Source data quality checks, plus source-to-report and cross-report reconciliations."""

from ledgerlight.quality.comparison import report_diff
from ledgerlight.quality.customers import duplicate_customer_candidates
from ledgerlight.quality.details import blank_region_reasons, details_log_drift
from ledgerlight.quality.domains import details_domain_violations, source_column_profile
from ledgerlight.quality.keys import duplicate_keys, orphan_keys
from ledgerlight.quality.postings import (
    suspected_double_postings,
    transaction_id_gaps,
    transfer_leg_reconciliation,
)
from ledgerlight.quality.reconciliation import (
    aml_completeness_by_month,
    branch_overcount,
    control_totals,
    cross_report_reconciliation,
)

__all__ = [
    "orphan_keys",
    "duplicate_keys",
    "details_domain_violations",
    "details_log_drift",
    "blank_region_reasons",
    "source_column_profile",
    "control_totals",
    "aml_completeness_by_month",
    "cross_report_reconciliation",
    "branch_overcount",
    "report_diff",
    "transaction_id_gaps",
    "suspected_double_postings",
    "transfer_leg_reconciliation",
    "duplicate_customer_candidates",
]
