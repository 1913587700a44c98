"""Approximate queries using fixed-size sketches to avoid expensive shuffles and sorts."""

from ledgerlight.sketches.active_customers import distinct_customers_approx
from ledgerlight.sketches.amounts import amount_quantiles_approx
from ledgerlight.sketches.busy_accounts import heavy_accounts_approx

__all__ = [
    "distinct_customers_approx",
    "amount_quantiles_approx",
    "heavy_accounts_approx",
]
