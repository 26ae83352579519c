"""Mobile-network station records: ``POS`` (position) and ``NET`` (data
session) files in one table, laid out by file-name prefix."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import field_count, nth_field, wall_clock
from millrace.operators.slots import assign_time_slots
from millrace.sources.lines import distinct_lines

PARSED_COLUMNS = [
    "file_name", "offset", "source", "imsi", "phone", "station", "time_text", "ts", "url",
    "n_fields",
]

TAG_COLUMNS = [
    "file_name", "offset", "source", "imsi", "phone", "station", "ts", "slot", "slot_start",
    "slot_end", "reject_reason",
]

DEFAULT_BOUNDS = (7, 17, 24)

MIN_FIELDS = 5


def parse_station_records(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Union POS and NET lines into one record table.

    ``source`` comes from the file-name prefix; any other prefix fails the
    job.  POS: imsi 0, phone 1, station 3, time 4.  NET: imsi 0, phone 1,
    station 2, time 3, url 4.  IDs stay text.  ``ts`` is NULL unless the time
    is a real ``yyyy-MM-dd HH:mm:ss``.  No row is dropped.
    """
    name = F.col("file_name")
    source = (
        F.when(name.startswith("POS"), F.lit("POS"))
        .when(name.startswith("NET"), F.lit("NET"))
        .otherwise(F.raise_error(F.concat(F.lit("station file with unknown layout: "), name)))
    )
    line = F.col("line")
    staged = lines.select(
        "file_name", "offset", "line", source.alias("source"),
        field_count(line, "\t").alias("n_fields"),
    )

    def f(i: int) -> Column:
        return nth_field(line, "\t", i, F.col("n_fields"))

    pos = F.col("source") == "POS"
    staged = staged.withColumn("time_text", F.when(pos, f(4)).otherwise(f(3)))
    parsed = staged.select(
        "file_name",
        "offset",
        "source",
        f(0).alias("imsi"),
        f(1).alias("phone"),
        F.when(pos, f(3)).otherwise(f(2)).alias("station"),
        "time_text",
        wall_clock(F.col("time_text"), "yyyy-MM-dd HH:mm:ss").alias("ts"),
        F.when(~pos, f(4)).alias("url"),
        "n_fields",
    )
    return distinct_lines(parsed) if distinct else parsed


def tag_station_rejects(
    records: DataFrame,
    day: str | dt.date | None,
    bounds: Sequence[int] = DEFAULT_BOUNDS,
) -> DataFrame:
    """Tag each record with the first reason it is unusable, and its slot.

    With a ``day``: fewer than 5 fields is ``bad_line``; a time not starting
    with the day is ``out_of_time``; an unreadable time is ``bad_time``; an
    hour at or past the last bound is ``out_of_time``.  With ``day=None``
    every record is checked against the day written in its own time, which
    tags the accepted records of every day at once.  A ``day`` column (the
    date of ``ts`` on accepted rows) is added either way.
    """
    ts_hour = F.hour("ts")
    starts_with_day = (
        F.lit(True) if day is None else F.col("time_text").startswith(str(day))
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, "bad_line")
        .when(~starts_with_day, "out_of_time")
        .when(F.col("ts").isNull(), "bad_time")
        .when(ts_hour >= bounds[-1], "out_of_time")
    )
    tagged = assign_time_slots(records.withColumn("reject_reason", reason), "ts", bounds)
    ok = F.col("reject_reason").isNull()
    return tagged.select(
        *[c for c in tagged.columns if c not in ("slot", "slot_start", "slot_end")],
        *[F.when(ok, F.col(c)).alias(c) for c in ("slot", "slot_start", "slot_end")],
    ).withColumn("day", F.when(ok, F.to_date("ts")))


def accepted_records(
    records: DataFrame, day: str | dt.date | None, bounds: Sequence[int] = DEFAULT_BOUNDS
) -> DataFrame:
    """The records a day's station reports use (all days when ``day`` is None)."""
    return tag_station_rejects(records, day, bounds).where(F.col("reject_reason").isNull())


def union_station_sources(pos_lines: DataFrame, net_lines: DataFrame, distinct: bool = True) -> DataFrame:
    """One record table from separate POS and NET line tables (each file's
    layout still follows its name prefix)."""
    return parse_station_records(pos_lines.unionByName(net_lines), distinct=distinct)
