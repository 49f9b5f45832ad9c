"""Broadcasting a side of a join only after its size was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark `df` for broadcasting if its rows, of about `row_bytes` each, fit in `max_bytes`.

    A larger table is returned as it is; the join then shuffles both sides, and adaptive
    execution splits hot keys. `df` should be cheap to count: written, checkpointed or
    narrow."""
    most = max_bytes // row_bytes
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
