"""Join helpers: broadcast a side only once its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes above which a side is joined by shuffle instead of broadcast.
BROADCAST_MAX_BYTES = 256 * 1024**2


def data_bytes(side: DataFrame) -> int:
    """Size of all rows of ``side`` as text, plus a word per column; one pass over them."""
    row = F.octet_length(F.to_json(F.struct("*"))) + F.lit(8 * len(side.columns))
    return side.agg(F.sum(row.cast("long"))).first()[0] or 0


def broadcast_if_small(side: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``side`` with a broadcast hint when its rows take at most ``max_bytes``, else unchanged.

    A larger side is left to a shuffle join, which adaptive execution can still convert.
    """
    return F.broadcast(side) if data_bytes(side) <= max_bytes else side
