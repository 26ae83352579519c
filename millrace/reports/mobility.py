"""Mobile-network station reports over parsed station records.

Input ``records`` is ``sources.parse_station_records``.  Day reports take a
``day`` and slot ``bounds``; with ``day=None`` they cover every day written
in the records' own times and carry a ``day`` column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from millrace.functions import approx_distinct, seconds_of_day
from millrace.operators import assign_time_slots, cumulative_distinct, reject_counts, top_k_per_group
from millrace.sources.lines import distinct_lines
from millrace.sources.stations import DEFAULT_BOUNDS, TAG_COLUMNS, accepted_records, tag_station_rejects

Day = str | dt.date | None

# Longest gap between two records still credited as time spent at a station.
MAX_GAP_SECONDS = 3600


def _keys(day: Day, *cols: str) -> list[str]:
    return (["day"] if day is None else []) + list(cols)


def time_slot_assignment(records: DataFrame, bounds: Sequence[int] = (7, 9, 17, 24)) -> DataFrame:
    """``(file_name, offset, imsi, ts, slot, slot_start, slot_end)`` for every
    record with a readable time."""
    rows = distinct_lines(
        records.where(F.col("ts").isNotNull()).select("file_name", "offset", "imsi", "ts")
    )
    return assign_time_slots(rows, "ts", bounds)


def station_reject_tags(records: DataFrame, day: Day, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Every record, once, with its slot or its first reject reason."""
    rows = distinct_lines(records)
    return tag_station_rejects(rows, day, bounds).select(*TAG_COLUMNS)


def station_reject_counts(records: DataFrame, day: Day, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``(reject_reason, n)``: skipped lines per reason."""
    rows = distinct_lines(
        records.select("file_name", "offset", "n_fields", "time_text", "ts")
    )
    return reject_counts(tag_station_rejects(rows, day, bounds))


def station_slot_users(records: DataFrame, day: Day, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``([day,] station, slot, users)``: distinct IMSIs per station and slot."""
    acc = accepted_records(records, day, bounds)
    return acc.groupBy(*_keys(day, "station", "slot")).agg(
        F.count_distinct("imsi").alias("users")
    )


def approx_station_slot_users(records: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``(day, station, slot, users_estimate)`` from HyperLogLog sketches."""
    acc = accepted_records(records, None, bounds)
    return acc.groupBy("day", "station", "slot").agg(approx_distinct("imsi").alias("users_estimate"))


def cumulative_station_slot_users(records: DataFrame, day: str | dt.date,
                                  bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``(station, slot, cumulative_users)``: distinct IMSIs over this pair and
    every pair before it, ordered by station then slot as text."""
    acc = accepted_records(records, day, bounds).select("station", "slot", "imsi")
    return cumulative_distinct(acc, ["station", "slot"], "imsi", "cumulative_users")


def network_totals(records: DataFrame, day: Day, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``([day,] stations, phones)``: distinct stations and phone numbers."""
    acc = accepted_records(records, day, bounds)
    aggs = [F.count_distinct("station").alias("stations"), F.count_distinct("phone").alias("phones")]
    if day is None:
        return acc.groupBy("day").agg(*aggs)
    return acc.agg(*aggs)


def multi_sim_phones(records: DataFrame, min_sims: int = 2) -> DataFrame:
    """``(phone, imsis, n_records)``: phones used with ``min_sims`` or more
    IMSIs over all records with 2+ fields, any day or source."""
    rows = distinct_lines(
        records.where(F.col("n_fields") >= 2).select("file_name", "offset", "phone", "imsi")
    )
    g = rows.groupBy("phone").agg(
        F.sort_array(F.collect_set("imsi")).alias("imsis"), F.count(F.lit(1)).alias("n_records")
    )
    return g.where(F.size("imsis") >= min_sims)


def frequent_sites(records: DataFrame, min_visits: int = 5) -> DataFrame:
    """``(imsi, url, visits)``: NET sessions per subscriber and exact URL text,
    kept when at least ``min_visits``."""
    rows = distinct_lines(
        records.where((F.col("source") == "NET") & (F.col("n_fields") == 5))
        .select("file_name", "offset", "imsi", "url")
    )
    g = rows.groupBy("imsi", "url").agg(F.count(F.lit(1)).alias("visits"))
    return g.where(F.col("visits") >= min_visits)


def deduplicated_positions(records: DataFrame, day: str | dt.date,
                           bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``(imsi, ts, source, station)``: one record per subscriber and second;
    the greatest ``(source, station)`` wins, so POS beats NET."""
    acc = accepted_records(records, day, bounds)
    best = acc.groupBy("imsi", "ts").agg(F.max(F.struct("source", "station")).alias("w"))
    return best.select("imsi", "ts", F.col("w.source").alias("source"), F.col("w.station").alias("station"))


def _later_buckets(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_bucket").rangeBetween(1, Window.unboundedFollowing)


def dwell_time(records: DataFrame, day: Day, bounds: Sequence[int] = DEFAULT_BOUNDS,
               max_gap_seconds: int = MAX_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """``([day,] imsi, slot, station, seconds, minutes)``: time spent at each
    station per subscriber and slot.

    Records of one ``(day, imsi, slot)`` are ordered by time, then source and
    station.  Each record's gap runs to the next record, or to the slot end
    for the last one, and is credited to its station when it lasts 1 to
    ``max_gap_seconds`` seconds; longer gaps are dropped.  Records sharing a
    second with a later one in that order get a zero gap, so only the
    greatest ``(source, station)`` of a second is credited, without a
    separate deduplication.  Time before a slot's first record is not
    counted.

    The ordered scan is split into ``bucket_seconds`` time buckets so that a
    subscriber with a huge share of the records is spread over many tasks:
    gaps are taken inside each ``(day, imsi, slot, bucket)``, which leaves one
    row per bucket and station.  Over these rows, a bucket's last record runs
    to the first record of the next non-empty bucket.
    """
    out = time_at_stations(accepted_records(records, day, bounds).select(
        "day", "imsi", "slot", "slot_end", "source", "station", seconds_of_day("ts").alias("sod"),
    ), max_gap_seconds, bucket_seconds)
    return out.select(*_keys(day, *[c for c in out.columns if c != "day"]))


def time_at_stations(positions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS,
                     bucket_seconds: int = 3600) -> DataFrame:
    """``(day, imsi, slot, station, seconds, minutes)`` of ``dwell_time`` from
    accepted records ``(day, imsi, slot, slot_end, source, station, sod)``,
    where ``sod`` is the second of the day."""
    keys = ["day", "imsi", "slot"]
    acc = positions.withColumn("_bucket", F.floor(F.col("sod") / bucket_seconds).cast("int"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("sod", "source", "station")
    gap = F.col("_next") - F.col("sod")
    stays = acc.withColumn("_next", F.lead("sod").over(inside)).groupBy(*keys, "slot_end", "_bucket", "station").agg(
        F.sum(F.when(gap.between(1, max_gap_seconds), gap)).alias("_inside"),
        F.min("sod").alias("_first"),
        F.max(F.when(F.col("_next").isNull(), F.col("sod"))).alias("_last"),
    )
    end = F.coalesce(F.min("_first").over(_later_buckets(keys)), F.col("slot_end").cast("bigint") * 3600)
    gap = F.col("_end") - F.col("_last")
    credited = stays.withColumn("_end", end).select(
        *keys, "station", "_inside", F.when(gap.between(1, max_gap_seconds), gap).alias("_after")
    ).where("_inside IS NOT NULL OR _after IS NOT NULL")
    seconds = F.coalesce("_inside", F.lit(0)) + F.coalesce("_after", F.lit(0))
    out = credited.groupBy(*keys, "station").agg(F.sum(seconds).cast("bigint").alias("seconds"))
    return out.withColumn("minutes", F.col("seconds") / 60.0)


def top_dwell_stations(dwell: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` longest-dwell stations per ``([day,] imsi, slot)``, ties by
    station, with ``rank``."""
    group = [c for c in ("day", "imsi", "slot") if c in dwell.columns]
    top = top_k_per_group(dwell, group, [F.desc("seconds"), F.asc("station")], k)
    return top.withColumn("rank", F.col("rank").cast("int"))


def station_handovers(records: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS,
                      max_gap_seconds: int = MAX_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """``(day, from_station, to_station, handovers)``: how often subscribers
    move between two stations, for every day in the records.

    Each subscriber keeps one position per second (the greatest ``(source,
    station)``, as in ``dwell_time``).  A handover is a pair of consecutive
    kept positions in the same slot at different stations, at most
    ``max_gap_seconds`` apart.  The ordered scan is split into time buckets
    like ``dwell_time``, so a hot subscriber is spread over tasks.
    """
    keys = ["day", "imsi", "slot"]
    acc = accepted_records(records, None, bounds).select(
        *keys, "source", "station", seconds_of_day("ts").alias("sod")
    )
    kept = acc.groupBy(*keys, "sod").agg(F.max(F.struct("source", "station")).alias("_w")).select(
        *keys, "sod", F.col("_w.station").alias("station"),
        F.floor(F.col("sod") / bucket_seconds).cast("int").alias("_bucket"),
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy("sod")
    gap = F.col("_next.sod") - F.col("sod")
    moves = (
        kept.withColumn("_next", F.lead(F.struct("sod", "station")).over(inside))
        .groupBy(*keys, "_bucket", "station", F.col("_next.station").alias("_to"))
        .agg(
            F.count_if(gap <= max_gap_seconds).alias("_n"),
            F.min(F.struct("sod", "station")).alias("_first"),
            F.max("sod").alias("_last"),
        )
    )
    # A bucket's last record has no successor inside it.
    moves = moves.withColumn("_after", F.min("_first").over(_later_buckets(keys)))
    across = F.when(F.col("_after.sod") - F.col("_last") <= max_gap_seconds, 1).otherwise(0)
    moves = moves.select(
        "day", F.col("station").alias("from_station"), F.coalesce("_to", "_after.station").alias("to_station"),
        F.when(F.col("_to").isNull(), across).otherwise(F.col("_n")).alias("_n"),
    ).where("_n > 0 AND from_station <> to_station")
    return moves.groupBy("day", "from_station", "to_station").agg(F.sum("_n").alias("handovers"))
