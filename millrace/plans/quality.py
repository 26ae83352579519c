"""Data-quality tally across all line parsers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import reject_counts
from millrace.plans.common import lines_of
from millrace.sources import (
    distinct_lines,
    parse_access_log,
    parse_search_log,
    parse_station_records,
    parse_weather_readings,
    tag_station_rejects,
)
from millrace.sources.stations import DEFAULT_BOUNDS


def ingest_reject_counts(spark: SparkSession, tables_dir: str, day: str | dt.date = "2023-03-14",
                         bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``(dataset, reject_reason, n)``: rejected lines per dataset and reason,
    each line once; station records are checked for ``day`` and ``bounds``."""

    def tally(name: str, parsed: DataFrame) -> DataFrame:
        rows = distinct_lines(parsed.select("file_name", "offset", "reject_reason"))
        return reject_counts(rows).select(F.lit(name).alias("dataset"), "reject_reason", "n")

    stations = parse_station_records(lines_of(spark, tables_dir, "station_log"), distinct=False)
    parts = [
        tally("access_log", parse_access_log(lines_of(spark, tables_dir, "access_log"), distinct=False)),
        tally("search_log", parse_search_log(lines_of(spark, tables_dir, "search_log"), distinct=False)),
        tally("weather_readings",
              parse_weather_readings(lines_of(spark, tables_dir, "weather_readings"), distinct=False)),
        tally("station_log", tag_station_rejects(stations, day, bounds)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
