"""Choice of join side by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a side of narrow rows for broadcast if it has at most ``rows`` rows; else leave it to a shuffle.

    ``side`` should be checkpointed or stored, as its rows are counted first.
    """
    return F.broadcast(side) if side.count() <= rows else side.hint("shuffle_hash")
