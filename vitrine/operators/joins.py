"""Joining small per-key tables onto large row sets.

A per-key table (one row per brand, per class, per delivery...) is usually
small, but its size grows with the number of keys, so it is measured before
it is broadcast. It is first stored, which makes the count cheap, keeps the key
table from being computed twice and leaves the rest of the plan short. Beyond the limit the join is an
ordinary shuffle join, and adaptive execution splits any hot key of the
large side over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored_once

# Per-key tables up to this many rows are broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    on: Sequence[str] | Column | list[Column],
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``per_key`` (at most one row per key) onto ``rows``.

    The per-key side is stored and counted; it is broadcast only when it has
    at most ``limit`` rows.
    """
    stored = stored_once(per_key)
    side = F.broadcast(stored) if stored.count() <= limit else stored
    return rows.join(side, on, how)
