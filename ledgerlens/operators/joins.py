"""Address matching between transactions and a listing (contracts or scams).

A listing can be broadcast only when its size is proven small, which
`fits_broadcast` does with a plain distributed count. When the listing fits, transactions are matched map-side with no shuffle of the large
side. When it does not, transactions are first aggregated by address (plus
any grouping key), which collapses a hot address to one row per map task,
and only then shuffle-joined; the join is then free of skew because each
side has one row per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 64 MB of (address, count) pairs in a broadcast hash relation.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(listing: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when `listing` now has at most `limit` rows.

    The count is distributed (each task sends one number) and is never
    remembered, so a listing that was rewritten in place is counted anew.
    """
    return limit > 0 and listing.count() <= limit


def listings(listing: DataFrame, address: str = "address", as_name: str = "address") -> DataFrame:
    """One row per listed address with `listings`, its number of rows (repeats included)."""
    return (listing.where(F.col(address).isNotNull())
            .groupBy(F.col(address).alias(as_name))
            .agg(F.count(F.lit(1)).alias("listings")))


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df
