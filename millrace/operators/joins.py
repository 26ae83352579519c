"""Joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 MB for rows of a short string or two.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The row count is checked with a job of its own, so a dimension table
    that grows past the bound falls back to a shuffle join instead of
    overwhelming executors.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
