"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a small side may have to be shipped to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as soon
    as the bound is passed.  Beyond the bound the frame is returned unchanged,
    so the join falls back to a shuffle join (with AQE's skew splitting).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
