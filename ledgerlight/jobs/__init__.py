"""Batch jobs that publish, refresh and reload the report tables."""

from ledgerlight.jobs.quarantine import transaction_quarantine
from ledgerlight.jobs.refresh import branch_summary_refresh, stored_report_scan
from ledgerlight.jobs.reload import branch_summary_reload
from ledgerlight.jobs.report_run import full_report_run
from ledgerlight.jobs.validated_summary import validated_branch_summary

__all__ = [
    "full_report_run",
    "branch_summary_refresh",
    "stored_report_scan",
    "branch_summary_reload",
    "transaction_quarantine",
    "validated_branch_summary",
]
