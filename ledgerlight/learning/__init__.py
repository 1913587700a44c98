"""Models trained on the ledger, using Spark aggregates as features and MLlib for fitting."""

from ledgerlight.learning.anomalies import transaction_anomaly_scores
from ledgerlight.learning.forecast import branch_volume_forecast
from ledgerlight.learning.risk import customer_risk_model
from ledgerlight.learning.segments import customer_segments
from ledgerlight.learning.type_repair import transaction_type_repair

__all__ = [
    "customer_risk_model",
    "customer_segments",
    "branch_volume_forecast",
    "transaction_type_repair",
    "transaction_anomaly_scores",
]
