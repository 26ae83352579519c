"""Geolocation jobs over ``access_log`` and the ``ip_ranges`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.common import publish, run_dir, table_of
from millrace.plans.web import REPORT_DAY, _valid
from millrace.reports import geo as G

# Place searched by default: "province", which every province name contains.
PROVINCE = "省"


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_of(spark, tables_dir, "ip_ranges")


def geolocated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request with its IPv4 number, country, area and display address."""
    return G.geolocated_requests(_valid(spark, tables_dir), _ranges(spark, tables_dir))


def ip_ranges_by_place(spark: SparkSession, tables_dir: str, place: str = PROVINCE) -> DataFrame:
    """IP ranges whose country or area contains the place, with dotted bounds."""
    return G.ip_ranges_by_place(_ranges(spark, tables_dir), place)


def location_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of valid requests per client location, published."""
    out = output_dir or run_dir(spark, "location_share")
    report = G.location_share(_valid(spark, tables_dir), _ranges(spark, tables_dir))
    return publish(report, out, "location_share")


def location_share_prefix24(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location share looking each address up with its last byte cleared."""
    return G.location_share(_valid(spark, tables_dir), _ranges(spark, tables_dir), prefix_bits=24)


def location_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors and request lines per logged day and location."""
    return G.location_daily_visitors(_valid(spark, tables_dir), _ranges(spark, tables_dir))


def new_visitors_by_location(spark: SparkSession, tables_dir: str,
                             day: str | dt.date = REPORT_DAY) -> DataFrame:
    """One day's visitors and first-time visitors per location."""
    return G.new_visitors_by_location(_valid(spark, tables_dir), _ranges(spark, tables_dir), day)


def crawler_traffic_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler and other request lines per location, with the crawler share."""
    return G.crawler_traffic_by_location(_valid(spark, tables_dir), _ranges(spark, tables_dir))
