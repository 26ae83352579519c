"""Physical plan checks: the jobs stay in the JVM and shuffle as intended."""

from __future__ import annotations

from millrace.plans import geo, stations, web
from millrace.reports import mobility
from millrace.sources import parse_access_log, parse_station_records, read_lines, read_valid_requests
from millrace.plans.common import table_path
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_no_python(spark):
    d = tables_dir("sf0.001")
    for job in (web.page_views_all_pages, web.page_visitor_stats_all_days, geo.location_share_prefix24,
                stations.dwell_time_all_days):
        p = plan(job(spark, d))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def times_read(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp(")


def test_requests_read_each_log_time_once(spark):
    lines = read_lines(spark, table_path(tables_dir("sf0.001"), "access_log"))
    parsed = parse_access_log(lines, distinct=False)
    # one check that the time is valid and one reading of it
    assert times_read(parsed) == 2
    assert times_read(parsed.where("status >= 400 AND reject_reason IS NULL AND ts IS NOT NULL")) == 2
    assert times_read(read_valid_requests(lines)) == 2


def test_referer_share_reads_each_log_time_once_per_scan(spark):
    report = web.referer_share(spark, tables_dir("sf0.001"))
    scans = report._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    assert scans and times_read(report) == 2 * scans


def test_geolocation_is_a_hash_join(spark):
    p = plan(geo.geolocated_requests(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in p and "NestedLoop" not in p


def test_dwell_shuffles_the_records_once(spark):
    d = tables_dir("sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        records = parse_station_records(read_lines(spark, table_path(d, "station_log")), distinct=False)
        p = plan(mobility.top_dwell_stations(mobility.dwell_time(records, None)))
        lines = p.splitlines()
        # exchanges of whole record rows (not of partial aggregates) keyed by bucket
        raw = [
            line for line, child in zip(lines, lines[1:])
            if "Exchange hashpartitioning" in line and "_bucket" in line and "partial_" not in child
        ]
        assert len(raw) == 1
        assert "NestedLoop" not in p and "CartesianProduct" not in p
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
