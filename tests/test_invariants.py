"""Laws the reports must obey on real-sized tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.plans import geo, sales, stations, web
from millrace.reports import weblog
from millrace.sources import read_lines, read_valid_requests
from millrace.plans.common import table_path
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.01")


@pytest.mark.parametrize("job", [web.user_agent_share_job, geo.location_share_job, sales.vehicle_use_share_job,
                                 sales.buyer_gender_share_job, sales.monthly_sales_share_job,
                                 sales.model_ownership_share])
def test_shares_sum_to_one(spark, d, job):
    assert job(spark, d).agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_city_and_county_totals_agree(spark, d):
    county = sales.county_sales_job(spark, d).agg(F.sum("quantity")).first()[0]
    city = sales.city_sales_job(spark, d).agg(F.sum("quantity")).first()[0]
    assert county == city


def test_visitor_counts_are_ordered(spark, d):
    bad = web.page_visitor_stats_all_days(spark, d).where(
        (F.col("new_visitors") > F.col("visitors")) | (F.col("visitors") > F.col("views"))
    )
    assert bad.count() == 0
    by_day = web.site_visitor_totals_by_day(spark, d).agg(F.sum("new_visitors")).first()[0]
    everyone = web.valid_requests(spark, d).select("remote_addr").distinct().count()
    assert by_day == everyone


def test_dwell_fits_in_its_slot(spark, d):
    dwell = stations.dwell_time_all_days(spark, d)
    per_slot = dwell.groupBy("day", "imsi", "slot").agg(F.sum("seconds").alias("s"))
    length = (F.split("slot", "-")[1].cast("int") - F.split("slot", "-")[0].cast("int")) * 3600
    assert per_slot.where(F.col("s") > length).count() == 0


def test_cumulative_reach_ends_at_all_addresses(spark, d):
    reach = web.cumulative_daily_reach(spark, d).orderBy(F.desc("day")).first().cumulative_visitors
    assert reach == web.valid_requests(spark, d).select("remote_addr").distinct().count()
    rows = web.cumulative_page_reach(spark, d).orderBy("request").collect()
    assert all(a.cumulative_ips <= b.cumulative_ips for a, b in zip(rows, rows[1:]))


def test_partitioning_does_not_change_results(spark, d):
    lines = read_lines(spark, table_path(d, "access_log"))
    a = sorted(map(tuple, weblog.page_views(read_valid_requests(lines)).collect()))
    b = sorted(map(tuple, weblog.page_views(read_valid_requests(lines.repartition(3, "offset"))).collect()))
    assert a == b
