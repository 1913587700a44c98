"""Compliance jobs: regulatory filing, data retention, deposit guarantee coverage and data masking."""

from ledgerlight.compliance.depositors import depositor_coverage_report
from ledgerlight.compliance.filing import aml_filing_export
from ledgerlight.compliance.masking import masked_source_copy
from ledgerlight.compliance.retention import aml_purge_expired

__all__ = [
    "aml_filing_export",
    "aml_purge_expired",
    "depositor_coverage_report",
    "masked_source_copy",
]
