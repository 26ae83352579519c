"""Every job that DuckDB can restate, compared row for row.

Each case runs the Spark job over a table folder and the DuckDB statement
over the same raw tables; both must give the same multiset of rows.  The
``odd`` folder carries nulls, repeated lines and repeated keys.
"""

from __future__ import annotations

import pytest

from millrace.plans import geo, geo_sql, quality, readings, readings_sql, sales, sales_sql
from millrace.plans import stations, stations_sql, web, web_sql
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (web.parse_access_log, web_sql.PARSE_ACCESS_LOG_SQL),
    (web.valid_requests, web_sql.VALID_REQUESTS_SQL),
    (web.tracked_page_requests, web_sql.TRACKED_PAGE_REQUESTS_SQL),
    (web.page_views_all_pages, web_sql.PAGE_VIEWS_ALL_PAGES_SQL),
    (web.page_unique_ips_all_pages, web_sql.PAGE_UNIQUE_IPS_ALL_PAGES_SQL),
    (web.top_pages_per_day, web_sql.TOP_PAGES_PER_DAY_SQL),
    (web.hourly_page_views, web_sql.HOURLY_PAGE_VIEWS_SQL),
    (web.daily_crawler_share, web_sql.DAILY_CRAWLER_SHARE_SQL),
    (web.crawler_flags, web_sql.CRAWLER_FLAGS_SQL),
    (web.crawler_free_page_views, web_sql.CRAWLER_FREE_PAGE_VIEWS_SQL),
    (web.page_crawler_share_case_sensitive, web_sql.PAGE_CRAWLER_SHARE_CASE_SENSITIVE_SQL),
    (web.cumulative_crawler_share, web_sql.CUMULATIVE_CRAWLER_SHARE_SQL),
    (web.cumulative_daily_reach, web_sql.CUMULATIVE_DAILY_REACH_SQL),
    (web.cumulative_page_reach, web_sql.CUMULATIVE_PAGE_REACH_SQL),
    (web.agent_first_page, web_sql.AGENT_FIRST_PAGE_SQL),
    (web.page_agent_pairs, web_sql.PAGE_AGENT_PAIRS_SQL),
    (web.new_visitor_flags, web_sql.NEW_VISITOR_FLAGS_SQL),
    (web.page_visitor_stats_other_days, web_sql.PAGE_VISITOR_STATS_OTHER_DAYS_SQL),
    (web.page_visitor_stats_all_days, web_sql.PAGE_VISITOR_STATS_ALL_DAYS_SQL),
    (web.site_visitor_totals_distinct, web_sql.SITE_VISITOR_TOTALS_DISTINCT_SQL),
    (web.site_visitor_totals_by_day, web_sql.SITE_VISITOR_TOTALS_BY_DAY_SQL),
    (web.page_report_by_length, web_sql.PAGE_REPORT_BY_LENGTH_SQL),
    (web.page_views_job, web_sql.PAGE_VIEWS_JOB_SQL),
    (web.page_unique_ips_job, web_sql.PAGE_UNIQUE_IPS_JOB_SQL),
    (web.page_user_agents_job, web_sql.PAGE_USER_AGENTS_JOB_SQL),
    (web.user_agent_share_job, web_sql.USER_AGENT_SHARE_JOB_SQL),
    (web.daily_unique_visitors_job, web_sql.DAILY_UNIQUE_VISITORS_JOB_SQL),
    (web.page_crawler_share_job, web_sql.PAGE_CRAWLER_SHARE_JOB_SQL),
    (web.page_visitor_stats_job, web_sql.PAGE_VISITOR_STATS_JOB_SQL),
    (web.site_visitor_totals_job, web_sql.SITE_VISITOR_TOTALS_JOB_SQL),
    (web.status_class_counts, web_sql.STATUS_CLASS_COUNTS_SQL),
    (geo.geolocated_requests, geo_sql.GEOLOCATED_REQUESTS_SQL),
    (geo.ip_ranges_by_place, geo_sql.IP_RANGES_BY_PLACE_SQL),
    (geo.location_share_job, geo_sql.LOCATION_SHARE_JOB_SQL),
    (geo.location_share_prefix24, geo_sql.LOCATION_SHARE_PREFIX24_SQL),
    (geo.location_daily_visitors, geo_sql.LOCATION_DAILY_VISITORS_SQL),
    (geo.new_visitors_by_location, geo_sql.NEW_VISITORS_BY_LOCATION_SQL),
    (geo.crawler_traffic_by_location, geo_sql.CRAWLER_TRAFFIC_BY_LOCATION_SQL),
    (sales.parse_vehicle_registrations, sales_sql.PARSE_VEHICLE_REGISTRATIONS_SQL),
    (sales.vehicle_use_share_job, sales_sql.VEHICLE_USE_SHARE_JOB_SQL),
    (sales.monthly_sales_share_job, sales_sql.MONTHLY_SALES_SHARE_JOB_SQL),
    (sales.county_sales_job, sales_sql.COUNTY_SALES_JOB_SQL),
    (sales.city_sales_job, sales_sql.CITY_SALES_JOB_SQL),
    (sales.buyer_gender_share_job, sales_sql.BUYER_GENDER_SHARE_JOB_SQL),
    (sales.model_ownership_counts_job, sales_sql.MODEL_OWNERSHIP_COUNTS_JOB_SQL),
    (sales.monthly_county_sales, sales_sql.MONTHLY_COUNTY_SALES_SQL),
    (sales.city_county_rollup, sales_sql.CITY_COUNTY_ROLLUP_SQL),
    (sales.county_sales_all_rows, sales_sql.COUNTY_SALES_ALL_ROWS_SQL),
    (sales.model_ownership_share, sales_sql.MODEL_OWNERSHIP_SHARE_SQL),
    (sales.county_sales_share, sales_sql.COUNTY_SALES_SHARE_SQL),
    (sales.report_round_trip, sales_sql.REPORT_ROUND_TRIP_SQL),
    (sales.province_monthly_sales_job, sales_sql.PROVINCE_MONTHLY_SALES_JOB_SQL),
    (sales.vehicle_type_sales_job, sales_sql.VEHICLE_TYPE_SALES_JOB_SQL),
    (stations.parse_station_records, stations_sql.PARSE_STATION_RECORDS_SQL),
    (stations.station_reject_tags, stations_sql.STATION_REJECT_TAGS_SQL),
    (stations.time_slot_assignment, stations_sql.TIME_SLOT_ASSIGNMENT_SQL),
    (stations.station_reject_counts, stations_sql.STATION_REJECT_COUNTS_SQL),
    (stations.deduplicated_positions, stations_sql.DEDUPLICATED_POSITIONS_SQL),
    (stations.station_dwell_time_job, stations_sql.STATION_DWELL_TIME_JOB_SQL),
    (stations.top_dwell_stations_job, stations_sql.TOP_DWELL_STATIONS_JOB_SQL),
    (stations.station_slot_users_job, stations_sql.STATION_SLOT_USERS_JOB_SQL),
    (stations.network_totals_job, stations_sql.NETWORK_TOTALS_JOB_SQL),
    (stations.multi_sim_phones_job, stations_sql.MULTI_SIM_PHONES_JOB_SQL),
    (stations.frequent_sites_job, stations_sql.FREQUENT_SITES_JOB_SQL),
    (stations.dwell_time_all_days, stations_sql.DWELL_TIME_ALL_DAYS_SQL),
    (stations.top_dwell_stations_all_days, stations_sql.TOP_DWELL_STATIONS_ALL_DAYS_SQL),
    (stations.station_slot_users_all_days, stations_sql.STATION_SLOT_USERS_ALL_DAYS_SQL),
    (stations.cumulative_station_slot_users, stations_sql.CUMULATIVE_STATION_SLOT_USERS_SQL),
    (stations.network_totals_by_day, stations_sql.NETWORK_TOTALS_BY_DAY_SQL),
    (stations.station_handovers, stations_sql.STATION_HANDOVERS_SQL),
    (readings.parse_weather_readings, readings_sql.PARSE_WEATHER_READINGS_SQL),
    (readings.monthly_top_temperatures_job, readings_sql.MONTHLY_TOP_TEMPERATURES_JOB_SQL),
    (readings.yearly_hottest_reading, readings_sql.YEARLY_HOTTEST_READING_SQL),
    (readings.parse_search_log, readings_sql.PARSE_SEARCH_LOG_SQL),
    (readings.searches_per_user_job, readings_sql.SEARCHES_PER_USER_JOB_SQL),
    (readings.searches_per_day, readings_sql.SEARCHES_PER_DAY_SQL),
    (readings.top_searchers, readings_sql.TOP_SEARCHERS_SQL),
    (readings.word_count_job, readings_sql.WORD_COUNT_JOB_SQL),
    (web.visit_sessions_job, web_sql.VISIT_SESSIONS_JOB_SQL),
    (web.visitor_retention_job, web_sql.VISITOR_RETENTION_JOB_SQL),
    (web.broken_links_job, web_sql.BROKEN_LINKS_JOB_SQL),
    (sales.brand_market_share_job, sales_sql.BRAND_MARKET_SHARE_JOB_SQL),
    (stations.station_peak_load_job, stations_sql.STATION_PEAK_LOAD_JOB_SQL),
    (stations.home_work_flows_job, stations_sql.HOME_WORK_FLOWS_JOB_SQL),
    (readings.monthly_temperature_normals_job, readings_sql.MONTHLY_TEMPERATURE_NORMALS_JOB_SQL),
    (readings.query_clicks_job, readings_sql.QUERY_CLICKS_JOB_SQL),
    (web.page_transitions_job, web_sql.PAGE_TRANSITIONS_JOB_SQL),
    (web.request_bursts_job, web_sql.REQUEST_BURSTS_JOB_SQL),
    (readings.trending_queries_job, readings_sql.TRENDING_QUERIES_JOB_SQL),
    (readings.temperature_trend_job, readings_sql.TEMPERATURE_TREND_JOB_SQL),
    (sales.brand_buyer_profile_job, sales_sql.BRAND_BUYER_PROFILE_JOB_SQL),
    (stations.station_silences_job, stations_sql.STATION_SILENCES_JOB_SQL),
    (stations.site_audience_overlap_job, stations_sql.SITE_AUDIENCE_OVERLAP_JOB_SQL),
    (readings.word_index_job, readings_sql.WORD_INDEX_JOB_SQL),
    (quality.ingest_reject_counts, readings_sql.INGEST_REJECT_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_duckdb(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


APPROX = [
    (web.approx_page_unique_ips, web.page_unique_ips_all_pages, ["request"], "unique_ips_estimate", "unique_ips"),
    (web.approx_daily_unique_visitors, web.daily_unique_visitors_job, ["day"], "visitors_estimate", "visitors"),
    (stations.approx_station_slot_users, stations.station_slot_users_all_days, ["day", "station", "slot"],
     "users_estimate", "users"),
]


@pytest.mark.parametrize("approx,exact,keys,est,value", APPROX, ids=[a.__name__ for a, *_ in APPROX])
def test_estimates_within_five_percent(spark, approx, exact, keys, est, value):
    d = tables_dir("sf0.01")
    a = {tuple(r[k] for k in keys): r[est] for r in approx(spark, d).collect()}
    e = {tuple(r[k] for k in keys): r[value] for r in exact(spark, d).collect()}
    assert a.keys() == e.keys()
    assert all(abs(a[k] - e[k]) <= 0.05 * e[k] for k in e)
