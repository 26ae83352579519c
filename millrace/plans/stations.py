"""Mobile-network station jobs over the ``station_log`` table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.common import publish, run_dir, table_path
from millrace.reports import mobility as M
from millrace.reports.presence import (
    home_work_flows, site_audience_overlap, station_peak_load, station_silences, station_stays,
)
from millrace.sources import parse_station_records as parse_lines
from millrace.scratch import keep
from millrace.sources import read_lines, write_report
from millrace.sources.stations import DEFAULT_BOUNDS

REPORT_DAY = "2023-03-14"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(read_lines(spark, table_path(tables_dir, "station_log")), distinct=False)


def parse_station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS and NET records in one table, one row per line."""
    return parse_lines(read_lines(spark, table_path(tables_dir, "station_log")))


def station_reject_tags(spark: SparkSession, tables_dir: str, day: str | dt.date = REPORT_DAY,
                        bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Every record with its slot or first reject reason for one day."""
    return M.station_reject_tags(_records(spark, tables_dir), day, bounds)


def time_slot_assignment(spark: SparkSession, tables_dir: str,
                         bounds: Sequence[int] = (7, 9, 17, 24)) -> DataFrame:
    """Records with a readable time and their slot under the given bounds."""
    return M.time_slot_assignment(_records(spark, tables_dir), bounds)


def station_reject_counts(spark: SparkSession, tables_dir: str, day: str | dt.date = REPORT_DAY,
                          bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Skipped lines per reject reason for one day."""
    return M.station_reject_counts(_records(spark, tables_dir), day, bounds)


def deduplicated_positions(spark: SparkSession, tables_dir: str, day: str | dt.date = REPORT_DAY,
                           bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """One position per subscriber and second for one day, POS over NET."""
    return M.deduplicated_positions(_records(spark, tables_dir), day, bounds)


def dwell_time_all_days(spark: SparkSession, tables_dir: str,
                        bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Dwell seconds and minutes per day, subscriber, slot and station."""
    return M.dwell_time(_records(spark, tables_dir), None, bounds)


def top_dwell_stations_all_days(spark: SparkSession, tables_dir: str,
                                bounds: Sequence[int] = DEFAULT_BOUNDS, k: int = 3) -> DataFrame:
    """The k longest-dwell stations per day, subscriber and slot."""
    return M.top_dwell_stations(M.dwell_time(_records(spark, tables_dir), None, bounds), k)


def station_slot_users_all_days(spark: SparkSession, tables_dir: str,
                                bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Distinct subscribers per day, station and slot."""
    return M.station_slot_users(_records(spark, tables_dir), None, bounds)


def approx_station_slot_users(spark: SparkSession, tables_dir: str,
                              bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Estimated distinct subscribers per day, station and slot."""
    return M.approx_station_slot_users(_records(spark, tables_dir), bounds)


def cumulative_station_slot_users(spark: SparkSession, tables_dir: str, day: str | dt.date = REPORT_DAY,
                                  bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Distinct subscribers over each (station, slot) and all pairs before it."""
    return M.cumulative_station_slot_users(_records(spark, tables_dir), day, bounds)


def network_totals_by_day(spark: SparkSession, tables_dir: str,
                          bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Distinct stations and phone numbers per day."""
    return M.network_totals(_records(spark, tables_dir), None, bounds)


# --- published report jobs ----------------------------------------------

def run_station_dwell_time(spark: SparkSession, input_path: str, output_dir: str,
                           day: str | dt.date = REPORT_DAY,
                           bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Station lines (POS and NET layouts by file-name prefix) to the day's
    dwell report ``imsi|station|slot|minutes`` and a reject tally."""
    records = keep(parse_lines(read_lines(spark, input_path), distinct=False).drop("url", "phone"), "station-records")
    publish(M.station_reject_counts(records, day, bounds), output_dir, "reject_counts")
    dwell = publish(M.dwell_time(records, day, bounds), output_dir, "dwell_table")
    write_report(dwell.select("imsi", "station", "slot", "minutes"), f"{output_dir}/dwell", sep="|")
    return dwell


def station_dwell_time_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           day: str | dt.date = REPORT_DAY,
                           bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """One day's dwell report from the station table, with its reject tally."""
    return run_station_dwell_time(
        spark, table_path(tables_dir, "station_log"), output_dir or run_dir(spark, "dwell_time"),
        day, bounds,
    )


def top_dwell_stations_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           day: str | dt.date = REPORT_DAY, bounds: Sequence[int] = DEFAULT_BOUNDS,
                           k: int = 3) -> DataFrame:
    """Write the dwell report, then the top-``k`` report computed from it."""
    out = output_dir or run_dir(spark, "top_dwell_stations")
    dwell = run_station_dwell_time(spark, table_path(tables_dir, "station_log"), out, day, bounds)
    return publish(M.top_dwell_stations(dwell, k), out, "top_dwell_stations")


def station_slot_users_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           day: str | dt.date = REPORT_DAY,
                           bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """One day's distinct subscribers per station and slot, published."""
    out = output_dir or run_dir(spark, "station_slot_users")
    return publish(M.station_slot_users(_records(spark, tables_dir), day, bounds), out, "station_slot_users")


def network_totals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       day: str | dt.date = REPORT_DAY,
                       bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """One day's distinct stations and phone numbers, published."""
    out = output_dir or run_dir(spark, "network_totals")
    return publish(M.network_totals(_records(spark, tables_dir), day, bounds), out, "network_totals",
                   parts=1)


def multi_sim_phones_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         min_sims: int = 2) -> DataFrame:
    """Phones used with several IMSIs, with their IMSIs and record counts, published."""
    out = output_dir or run_dir(spark, "multi_sim_phones")
    return publish(M.multi_sim_phones(_records(spark, tables_dir), min_sims), out, "multi_sim_phones")


def frequent_sites_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       min_visits: int = 5) -> DataFrame:
    """Sites a subscriber visited at least min_visits times, published."""
    out = output_dir or run_dir(spark, "frequent_sites")
    return publish(M.frequent_sites(_records(spark, tables_dir), min_visits), out, "frequent_sites")


def station_handovers(spark: SparkSession, tables_dir: str,
                      bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Moves between two stations per day, from consecutive positions in a slot."""
    return M.station_handovers(_records(spark, tables_dir), bounds)


def station_peak_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """The most subscribers present at once at every station and day, and when, published."""
    out = output_dir or run_dir(spark, "station_peak_load")
    stays = station_stays(_records(spark, tables_dir), bounds)
    return publish(station_peak_load(stays), out, "station_peak_load", order=["day", "station"])


def home_work_flows_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Subscribers by home and work station, published with the largest flows first."""
    out = output_dir or run_dir(spark, "home_work_flows")
    flows = home_work_flows(M.dwell_time(_records(spark, tables_dir), None, DEFAULT_BOUNDS))
    return publish(flows, out, "home_work_flows", order=[F.desc("subscribers"), "home_station", "work_station"])


def station_silences_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The longest time each station recorded nothing, beside its usual pause, published with the longest first."""
    out = output_dir or run_dir(spark, "station_silences")
    return publish(station_silences(_records(spark, tables_dir)), out, "station_silences",
                   order=[F.desc("longest_pause"), "station"])


def site_audience_overlap_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pairs of web sites with subscribers in common, published."""
    out = output_dir or run_dir(spark, "site_audience_overlap")
    return publish(site_audience_overlap(_records(spark, tables_dir)), out, "site_audience_overlap")
