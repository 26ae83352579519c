"""Strict wall-clock timestamp parsing into ``timestamp_ntz``.

Log times are local wall-clock values with no usable zone, so they are kept
as ``timestamp_ntz`` and never pass through the session time zone (a zoned
value would shift times that fall in a daylight-saving gap).  Parsing is
strict: impossible dates such as 30 February give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "dd/MMM/yyyy:HH:mm:ss")


def wall_clock(c: Column | str, layout: str) -> Column:
    """Parse text in one of the supported layouts into ``timestamp_ntz``.

    Returns NULL unless the whole text matches the layout strictly and names
    a real calendar date and time; month abbreviations match in any case.
    ``try_to_timestamp`` checks validity without failing the query, and
    ``to_timestamp_ntz`` then reads the same text as a zone-free wall clock.
    """
    if layout not in _LAYOUTS:
        raise ValueError(f"unsupported layout {layout!r}")
    c = F.col(c) if isinstance(c, str) else c
    fmt = F.lit(layout)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since the start of the timestamp's own day, as bigint."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("bigint")
