"""Graph analyses of shared accounts and payments."""

from ledgerlight.network.flow_rank import account_flow_rank
from ledgerlight.network.groups import joint_holder_groups, transfer_rings
from ledgerlight.network.round_trips import round_trip_transfers
from ledgerlight.network.tracing import funds_trace

__all__ = [
    "joint_holder_groups",
    "transfer_rings",
    "round_trip_transfers",
    "funds_trace",
    "account_flow_rank",
]
