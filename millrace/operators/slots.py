"""Half-open time-of-day slots from hour bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_day(df: DataFrame, ts_col: str | Column, day) -> DataFrame:
    """Rows whose timestamp falls on ``day`` (a date or ``'yyyy-MM-dd'``),
    as written in the record: ``day <= ts < day + 1``, no zone involved."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return df.where((ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY")))


def slot_label(start: int, end: int) -> str:
    """``'07-17'`` style label of the slot ``[start, end)``."""
    return f"{start:02d}-{end:02d}"


def assign_time_slots(df: DataFrame, ts_col: str | Column, bounds: Sequence[int]) -> DataFrame:
    """Add ``slot``, ``slot_start`` and ``slot_end`` for the hour of ``ts_col``.

    Bounds are increasing hours; the first slot starts at 0 and each later
    slot starts at the previous bound.  Hours at or past the last bound, and
    NULL times, get NULL slot columns.
    """
    bounds = [int(b) for b in bounds]
    if not bounds or any(b <= a for a, b in zip([0] + bounds, bounds)):
        raise ValueError("bounds must be increasing hours above 0")
    hour = F.hour(ts_col)
    chosen: Column | None = None
    start = 0
    for end in bounds:
        value = F.struct(
            F.lit(slot_label(start, end)).alias("slot"),
            F.lit(start).alias("slot_start"),
            F.lit(end).alias("slot_end"),
        )
        chosen = F.when(hour < end, value) if chosen is None else chosen.when(hour < end, value)
        start = end
    tmp = "_slot_struct"
    return (
        df.withColumn(tmp, chosen)
        .withColumn("slot", F.col(f"{tmp}.slot"))
        .withColumn("slot_start", F.col(f"{tmp}.slot_start"))
        .withColumn("slot_end", F.col(f"{tmp}.slot_end"))
        .drop(tmp)
    )
