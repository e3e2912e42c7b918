"""Join helpers that broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it holds at most this many rows and, measured as
# JSON text, at most this many bytes (an upper estimate of its in-memory size).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (and ``max_bytes`` bytes of row text).

    One aggregation: each task sends on a count and a sum, never rows.
    """
    size = F.lit(0) if max_bytes is None else F.octet_length(F.to_json(F.struct("*")))
    rows, total = df.select(size.alias("size")).agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return rows <= max_rows and (max_bytes is None or total <= max_bytes)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when the side is proven small; otherwise leave the join to the planner,
    which shuffles both sides (and splits skewed keys under adaptive execution)."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if has_at_most(df, max_rows, max_bytes) else df
