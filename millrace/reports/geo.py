"""IPv4 geolocation reports over valid access-log requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import ipv4_to_number, number_to_ipv4
from millrace.operators import lookup_intervals, share_of_total
from millrace.reports.weblog import _as_date, address_history, is_crawler
from millrace.sources.lines import distinct_lines

# Placeholders for an address with no range or an unreadable address
# ("unknown country", "unknown area").
UNKNOWN_COUNTRY = "未知国家"
UNKNOWN_AREA = "未知地区"


def geolocate(df: DataFrame, ranges: DataFrame, prefix_bits: int = 32,
              addr: str = "remote_addr") -> DataFrame:
    """Add ``ip_number``, ``country``, ``area``, ``address`` and ``location``.

    ``ip_number`` is the IPv4 number of ``addr`` (NULL if unreadable).  The
    range lookup uses its top ``prefix_bits`` bits (32 = the whole address,
    24 = the ``a.b.c.0`` lookup).  A miss gives the unknown placeholders.
    ``address`` is ``country + ' ' + area`` without surrounding spaces and
    ``location`` is its text before the first space.
    """
    num = ipv4_to_number(addr)
    with_num = df.withColumn("ip_number", num)
    point = F.col("ip_number")
    if prefix_bits < 32:
        drop = 32 - prefix_bits
        point = F.shiftleft(F.shiftright(point, drop), drop)
    found = lookup_intervals(with_num, point, ranges, ["country", "area"], prefix="_geo_")
    matched = F.col("_geo_country").isNotNull()
    country = F.when(matched, F.col("_geo_country")).otherwise(F.lit(UNKNOWN_COUNTRY))
    area = F.when(matched, F.col("_geo_area")).otherwise(F.lit(UNKNOWN_AREA))
    out = found.select(*with_num.columns, country.alias("country"), area.alias("area"))
    address = F.trim(F.concat(F.col("country"), F.lit(" "), F.col("area")))
    out = out.withColumn("address", address)
    return out.withColumn("location", F.substring_index(F.col("address"), " ", 1))


def geolocated_requests(valid: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(file_name, offset, remote_addr, ip_number, country, area, address)``."""
    rows = distinct_lines(valid.select("file_name", "offset", "remote_addr"))
    return geolocate(rows, ranges).drop("location")


def location_share(valid: DataFrame, ranges: DataFrame, prefix_bits: int = 32) -> DataFrame:
    """``(location, n, share)`` of valid request lines."""
    rows = distinct_lines(valid.select("file_name", "offset", "remote_addr"))
    per_addr = rows.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(geolocate(per_addr, ranges, prefix_bits), ["location"], weight="n")


def crawler_traffic_by_location(valid: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(location, crawler_requests, other_requests, crawler_share)``."""
    rows = distinct_lines(valid.select("file_name", "offset", "remote_addr", "user_agent"))
    crawler = F.coalesce(is_crawler("user_agent"), F.lit(False))
    per_addr = rows.groupBy("remote_addr").agg(
        F.count_if(crawler).alias("_crawler"), F.count_if(~crawler).alias("_other")
    )
    g = geolocate(per_addr, ranges).groupBy("location").agg(
        F.sum("_crawler").alias("crawler_requests"), F.sum("_other").alias("other_requests")
    )
    total = F.col("crawler_requests") + F.col("other_requests")
    return g.withColumn("crawler_share", F.col("crawler_requests") / total)


def location_daily_visitors(valid: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(day, location, visitors, views)`` per logged day and location."""
    rows = distinct_lines(valid.select("file_name", "offset", "ts", "remote_addr"))
    per_addr = rows.groupBy(F.to_date("ts").alias("day"), "remote_addr").agg(
        F.count(F.lit(1)).alias("views")
    )
    located = geolocate(per_addr, ranges)
    return located.groupBy("day", "location").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("views").cast("bigint").alias("views")
    )


def new_visitors_by_location(valid: DataFrame, ranges: DataFrame, day: str | dt.date) -> DataFrame:
    """``(location, visitors, new_visitors, new_ratio)`` for one day; an
    address is new with no valid request before the day's midnight."""
    d = _as_date(day)
    addrs = valid.where(F.to_date("ts") == d).select("remote_addr").distinct()
    flagged = addrs.join(address_history(valid), "remote_addr", "left").withColumn(
        "is_new", F.col("first_day") >= d
    )
    g = geolocate(flagged, ranges).groupBy("location").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("is_new").alias("new_visitors")
    )
    return g.withColumn(
        "new_ratio", F.try_divide(F.col("new_visitors").cast("double"), F.col("visitors"))
    )


def ip_ranges_by_place(ranges: DataFrame, place: str) -> DataFrame:
    """``(start_ip, end_ip, start, end, country, area)`` of the ranges whose
    country or area contains ``place`` (case-sensitive), bounds dotted."""
    hit = ranges.where(F.col("country").contains(place) | F.col("area").contains(place))
    return hit.select(
        "start_ip", "end_ip",
        number_to_ipv4("start_ip").alias("start"), number_to_ipv4("end_ip").alias("end"),
        "country", "area",
    )
