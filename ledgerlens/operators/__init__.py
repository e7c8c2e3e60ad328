"""Reusable operators: size-checked address matching, rankings, components and ancestors."""

from ledgerlens.operators.ancestors import ancestor_jumps
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, listings, maybe_broadcast
from ledgerlens.operators.topk import top_k, top_k_per_group

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "ancestor_jumps",
    "connected_components",
    "fits_broadcast",
    "listings",
    "maybe_broadcast",
    "top_k",
    "top_k_per_group",
]
