"""Left interval lookup (range join) on integer points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Interval tables up to this many rows are broadcast; larger ones are joined
# with a shuffle on the bucket key instead.  Disjoint intervals add at most
# 65,536 exploded rows, so at about 100 bytes a row the broadcast side stays
# near 60 MB.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def lookup_intervals(
    df: DataFrame,
    point: str | Column,
    intervals: DataFrame,
    payload: Sequence[str],
    start: str = "start_ip",
    end: str = "end_ip",
    bucket_bits: int = 16,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    prefix: str = "",
) -> DataFrame:
    """Attach ``payload`` columns of the interval ``[start, end]`` holding ``point``.

    A bare BETWEEN join plans as a nested loop.  Instead each interval is
    exploded over the ``point >> bucket_bits`` buckets it covers and joined on
    bucket equality plus the bounds, which plans as a hash join.  Intervals
    must be disjoint, so a point matches at most one; points with no interval
    (or a NULL point) keep NULL payload.  Disjoint intervals add fewer than
    ``2**(32 - bucket_bits)`` exploded rows, so the interval side is bounded
    by its row count, which is checked before it is broadcast.
    """
    pcol = F.col(point) if isinstance(point, str) else point
    iv = intervals.select(
        F.col(start).alias("_iv_start"),
        F.col(end).alias("_iv_end"),
        *[F.col(c).alias(f"_iv_{c}") for c in payload],
    ).withColumn(
        "_iv_bucket",
        F.explode(F.sequence(F.shiftright("_iv_start", bucket_bits), F.shiftright("_iv_end", bucket_bits))),
    )
    if intervals.count() <= max_broadcast_rows:
        iv = F.broadcast(iv)
    left = df.withColumn("_pt", pcol).withColumn("_pt_bucket", F.shiftright("_pt", bucket_bits))
    cond = (
        (F.col("_pt_bucket") == F.col("_iv_bucket"))
        & (F.col("_pt") >= F.col("_iv_start"))
        & (F.col("_pt") <= F.col("_iv_end"))
    )
    joined = left.join(iv, cond, "left")
    return joined.select(
        *df.columns, *[F.col(f"_iv_{c}").alias(prefix + c) for c in payload]
    )
