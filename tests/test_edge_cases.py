"""Parsers and reports on small invented rows with known answers.

All lines below are made up for the tests: addresses come from documentation
ranges, and names, stations and phone numbers are placeholders.
"""

from __future__ import annotations

import datetime as dt

import pytest

from millrace.reports import geo, mobility, sales, search, text, weather, weblog
from millrace.sources import (
    LINE_SCHEMA,
    parse_access_log,
    parse_search_log,
    parse_station_records,
    parse_vehicle_registrations,
    parse_weather_readings,
    read_valid_requests,
    valid_requests,
)


def lines(spark, name, rows, copies=()):
    """A line table; ``copies`` lists offsets delivered twice."""
    data = [(name, i, r) for i, r in enumerate(rows)]
    data += [(name, i, rows[i]) for i in copies]
    return spark.createDataFrame(data, LINE_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_keeps_case_and_punctuation(spark):
    df = lines(spark, "t.txt", ["to be or  not\tto be", "To be,", "", "　ｆｕｌｌ café　"])
    got = as_dict(text.word_count(df), "word", "n")
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "To": 1, "be,": 1,
                   "　ｆｕｌｌ": 1, "café　": 1}


SEARCH = [
    "20200101000001\tu1\t天气\t1\t1\thttp://example.com/a",
    "20200101000002\tu1\tmaps\t2\t1\thttp://example.com/b",
    "20200101000003\tu2\tnews\t1\t1\thttp://example.com/c",
    "20200101000004\t \tblank user\t1\t1\thttp://example.com/d",
    "20200101000005\tu3\tempty url\t1\t1\t",
    "20200101000006\tu4\textra field\t1\t1\thttp://example.com/e\tx",
    "20200230000007\t u1\tbad date\tx\t1\thttp://example.com/f",
]


def test_search_log(spark):
    parsed = parse_search_log(lines(spark, "s.log", SEARCH, copies=[0]))
    reasons = as_dict(parsed, "offset", "reject_reason")
    assert [reasons[i] for i in range(7)] == [None, None, None, "blank_uid", "bad_line", "bad_line", None]
    odd = parsed.where("offset = 6").first()
    assert odd.ts is None and odd.uid == " u1" and odd.result_rank is None and odd.click_order == 1
    assert as_dict(search.searches_per_user(parsed), "uid", "searches") == {"u1": 2, "u2": 1, " u1": 1}


WEATHER = [
    "2001-03-02 08:00:00\t5c",
    "2001-03-01 08:00:00\t5c",
    "2001-03-01 14:00:00\t9c",
    "1940-12-31 08:00:00\t-3c",
    "not-a-date\t4c",
    "2001-03-03 08:00:00\t40",
    "2001-02-30 08:00:00\t7c",
    "2001/03/04 08:00:00\t7c",
    "2001-03-05 08:00:00\t+7c",
    "2001-03-05 08:00:00",
    "2001-03-06 08:00:00\tn/a\t",
]


def test_weather_parse_and_top_readings(spark):
    parsed = parse_weather_readings(lines(spark, "w.txt", WEATHER))
    reasons = [r.reject_reason for r in parsed.orderBy("offset").collect()]
    assert reasons == [None, None, None, None, "bad_time", "bad_degree", "bad_time", "bad_time",
                       "bad_degree", "bad_line", "bad_degree"]
    top = {tuple(r) for r in weather.monthly_top_temperatures(parsed).collect()}
    assert top == {(1940, 12, 31, -3, 1), (2001, 3, 1, 9, 1), (2001, 3, 1, 5, 2)}
    hottest = {tuple(r) for r in weather.yearly_hottest_reading(parsed).collect()}
    assert hottest == {(1940, 12, 31, -3), (2001, 3, 1, 9)}


def _sale(month, city, county, model, ownership, usage, qty, tail):
    fields = ["P", month, city, county, "2013", model, "", "", "", ownership, usage, qty] + [""] * 24
    return ",".join(fields + tail)


SALES = [
    _sale("4", "A", "A1", "M1", "个人", "非营运", "1", ["van", "1980", "男性"]),
    _sale("04", "A", "A2", "M1", "个人", "非营运", "2", ["van", "1990", "女性"]),
    _sale("4", "B", "B1", "M2", "单位", "公路客运", "3", ["bus", "", ""]),
    " " + _sale("5", "B", "B1", "M1", "个人", "非营运", "4", ["van", "1975", "男性"]) + "\r",
    _sale("", "C", "C1", "M3", "个人", "", "?", ["car", "1970", "未知"]),
]


def test_vehicle_reports(spark):
    parsed = parse_vehicle_registrations(lines(spark, "r.csv", SALES, copies=[1]))
    assert [r.n_fields for r in parsed.orderBy("offset").collect()] == [39, 39, 37, 39, 39]
    use = {r.vehicle_class: (r.n, r.share) for r in sales.vehicle_use_share(parsed).collect()}
    assert use == {"passenger": (3, 0.6), "commercial": (2, 0.4)}
    month = {r.month: (r.quantity, r.share) for r in sales.monthly_sales_share(parsed).collect()}
    assert month == {4: (6, 0.6), 5: (4, 0.4)}
    county = {(r.city, r.county): r.quantity for r in sales.county_sales(parsed).collect()}
    assert county == {("A", "A1"): 1, ("A", "A2"): 2}
    every = {(r.city, r.county): r.quantity for r in sales.county_sales(parsed, complete_only=False).collect()}
    assert every == {("A", "A1"): 1, ("A", "A2"): 2, ("B", "B1"): 3}
    assert as_dict(sales.city_sales(sales.county_sales(parsed)), "city", "quantity") == {"A": 3}
    gender = {r.gender: (r.n, r.share) for r in sales.buyer_gender_share(parsed).collect()}
    assert gender["男性"][0] == 2 and gender["女性"][0] == 1
    assert gender["男性"][1] == pytest.approx(2 / 3)
    models = {(r.model, r.ownership): r.n for r in sales.model_ownership_counts(parsed).collect()}
    assert models == {("M1", "个人"): 3, ("M3", "个人"): 1}
    rollup = {(r.level, r.city, r.county): r.quantity
              for r in sales.city_county_rollup(sales.county_sales(parsed)).collect()}
    assert rollup == {("county", "A", "A1"): 1, ("county", "A", "A2"): 2, ("city", "A", None): 3}


ACCESS = [
    '192.0.2.11 - - [18/Sep/2013:10:00:00 +0000] "GET / HTTP/1.1" 200 10 "-" "Mozilla/5.0 (X11)"',
    '192.0.2.11 - - [19/Sep/2013:10:00:00 +0000] "GET /aa HTTP/1.1" 304 0 "-" "Mozilla/5.0 (X11)"',
    '192.0.2.1 - - [19/Sep/2013:10:01:00 +0000] "GET /aa HTTP/1.1" 200 - "-" "examplebot/1.0"',
    '192.0.2.1 - - [19/Sep/2013:10:02:00 +0000] "GET /bb HTTP/1.1" 200 10 "-" "ExampleSpider/2.0',
    '198.51.100.7 - - [19/Sep/2013:23:59:59 -0800] "GET /bb HTTP/1.1" 200 10 "-" "Mozilla/5.0 (X11)"',
    '203.0.113.9 - - [19/Sep/2013:10:03:00 +0000] "GET /bb HTTP/1.1" 400 0 "-" "Mozilla/5.0 (X11)"',
    "short line",
    '192.0.2.1 - - [30/Feb/2013:10:00:00 +0000] "GET /cc HTTP/1.1" 200 1 "-" "x"',
    '192.0.2.1 - - [19/Sep/2013:10:00:00 +0000] "GET /cc HTTP/1.1" - 1 "-" "x"',
    "",
]


@pytest.fixture
def access(spark):
    return lines(spark, "access-20130919-n000.log", ACCESS, copies=[2, 4])


def test_access_log_parse(access):
    parsed = parse_access_log(access)
    assert parsed.count() == len(ACCESS)
    reasons = as_dict(parsed, "offset", "reject_reason")
    assert [reasons[i] for i in (6, 7, 8, 9)] == ["bad_line", "bad_time", "bad_status", "bad_line"]
    row = parsed.where("offset = 3").first()
    assert row.user_agent == "ExampleSpider/2.0" and row.referer == '"-"'
    assert row.ts == dt.datetime(2013, 9, 19, 10, 2, 0) and row.status == 200
    assert parsed.where("offset = 2").first().body_bytes_sent is None
    rejected = parsed.where("offset = 7").first()
    assert rejected.remote_addr is None and rejected.ts is None


def test_fast_valid_path_matches_parsed_path(access):
    a = valid_requests(parse_access_log(access, distinct=False)).collect()
    b = read_valid_requests(access).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_web_reports(access):
    valid = read_valid_requests(access)
    assert as_dict(weblog.page_views(valid), "request", "views") == {"/": 1, "/aa": 2, "/bb": 2}
    assert as_dict(weblog.page_unique_ips(valid), "request", "unique_ips") == {"/": 1, "/aa": 2, "/bb": 2}
    share = as_dict(weblog.user_agent_share(valid), "user_agent", "share")
    assert share["Mozilla/5.0 (X11)"] == pytest.approx(0.6)
    days = as_dict(weblog.daily_unique_visitors(valid), "day", "visitors")
    assert days == {dt.date(2013, 9, 18): 1, dt.date(2013, 9, 19): 3}
    crawl = as_dict(weblog.page_crawler_share(valid), "request", "crawler_share")
    assert crawl == {"/": 0.0, "/aa": 0.5, "/bb": 0.5}
    cum = as_dict(weblog.cumulative_crawler_share(valid), "request", "crawler_share")
    assert cum["/"] == 0.0 and cum["/aa"] == pytest.approx(1 / 3) and cum["/bb"] == pytest.approx(1 / 5)
    reach = as_dict(weblog.cumulative_page_reach(valid), "request", "cumulative_ips")
    assert reach == {"/": 1, "/aa": 2, "/bb": 3}


def test_status_classes_and_referers(spark):
    rows = [
        '192.0.2.1 - - [19/Sep/2013:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "http://example.com/x" "a"',
        '192.0.2.1 - - [19/Sep/2013:10:00:01 +0000] "GET / HTTP/1.1" 503 1 "-" "a"',
        '192.0.2.1 - - [19/Sep/2013:10:00:02 +0000] "GET / HTTP/1.1" 302 1 "http://example.com/y" "a"',
        '192.0.2.1 - - [19/Sep/2013:10:00:03 +0000] "GET / HTTP/1.1" 42 1 "-" "a"',
    ]
    parsed = parse_access_log(lines(spark, "a.log", rows), distinct=False)
    classes = {r.status_class: r.requests for r in weblog.status_class_counts(parsed).collect()}
    assert classes == {"2xx": 1, "5xx": 1, "3xx": 1, "other": 1}
    hosts = {r.referer_host: r.n for r in weblog.referer_share(parsed).collect()}
    assert hosts == {"example.com": 2, "-": 1}


def test_visitor_reports(access):
    valid = read_valid_requests(access)
    stats = {r.request: tuple(r)[1:] for r in weblog.page_visitor_stats(valid, "2013-09-19").collect()}
    assert stats == {"/aa": (2, 2, 1, 0.5), "/bb": (2, 2, 2, 1.0)}
    totals = weblog.site_visitor_totals(weblog.page_visitor_stats(valid, "2013-09-19")).first()
    assert tuple(totals) == (4, 4, 3, 0.75)
    distinct = weblog.site_visitor_totals_distinct(valid, "2013-09-19").first()
    assert tuple(distinct)[:3] == (3, 4, 2) and distinct.new_ratio == pytest.approx(2 / 3)
    other = {r.request: r.new_visitors for r in
             weblog.page_visitor_stats(valid, "2013-09-19", history="other").collect()}
    assert other == {"/aa": 1, "/bb": 2}
    by_len = [(r.position, r.request) for r in
              weblog.page_report_by_length(weblog.page_visitor_stats(valid, "2013-09-19")).collect()]
    assert sorted(by_len) == [(1, "/aa"), (2, "/bb")]


def test_geolocation_and_prefix_lookup(spark, access):
    ranges = spark.createDataFrame(
        [(3221225984, 3221225994, "Alpha", "East"), (3221225995, 3221226239, "Beta", " CZ88.NET")],
        "start_ip bigint, end_ip bigint, country string, area string",
    )
    valid = read_valid_requests(access)
    full = as_dict(geo.location_share(valid, ranges), "location", "share")
    assert full == pytest.approx({"Alpha": 0.4, "Beta": 0.4, "未知国家": 0.2})
    p24 = as_dict(geo.location_share(valid, ranges, prefix_bits=24), "location", "share")
    assert p24 == pytest.approx({"Alpha": 0.8, "未知国家": 0.2})
    found = geo.ip_ranges_by_place(ranges, "eta").first()
    assert (found.start, found.end) == ("192.0.2.11", "192.0.2.255")


POS = [
    "001\t555\t0\tA\t2021-07-01 04:00:00",
    "001\t555\t0\tB\t2021-07-01 05:00:00",
    "001\t555\t0\tC\t2021-07-01 06:00:01",
    "002\t555\t0\tA\t2021-07-01 23:30:00",
    "003\t777\t0\tA\t2021-07-02 01:00:00",
    "003\t777\t0\tA\t2021-07-01 xx",
    "003\t777",
]
NET = [
    "001\t555\tD\t2021-07-01 06:20:01\ta.example.com",
    "001\t555\tE\t2021-07-01 06:40:31\ta.example.com",
    "001\t555\tA\t2021-07-01 07:00:00\tb.example.com",
    "002\t555\tB\t2021-07-01 23:30:00\tb.example.com",
]


@pytest.fixture
def records(spark):
    data = [("POS.txt", i, r) for i, r in enumerate(POS)] + [("NET.txt", i, r) for i, r in enumerate(NET)]
    data += [("NET.txt", 1, NET[1]), ("POS.txt", 0, POS[0])]  # re-delivered lines
    return parse_station_records(spark.createDataFrame(data, LINE_SCHEMA), distinct=False)


def test_dwell_rules(records):
    day = "2021-07-01"
    dwell = {(r.imsi, r.slot, r.station): r.seconds for r in mobility.dwell_time(records, day).collect()}
    assert dwell == {("001", "00-07", "A"): 3600, ("001", "00-07", "C"): 1200,
                     ("001", "00-07", "D"): 1230, ("001", "00-07", "E"): 1169,
                     ("002", "17-24", "A"): 1800}
    top = {(r.imsi, r.rank): r.station for r in
           mobility.top_dwell_stations(mobility.dwell_time(records, day)).collect()}
    assert top == {("001", 1): "A", ("001", 2): "D", ("001", 3): "C", ("002", 1): "A"}


def test_station_reports(records):
    day = "2021-07-01"
    users = mobility.station_slot_users(records, day).collect()
    assert len(users) == 8 and {r.users for r in users} == {1}
    assert tuple(mobility.network_totals(records, day).first()) == (5, 1)
    phones = {r.phone: (r.imsis, r.n_records) for r in mobility.multi_sim_phones(records).collect()}
    assert phones == {"555": (["001", "002"], 8)}
    assert mobility.frequent_sites(records).count() == 0
    two = {(r.imsi, r.url): r.visits for r in mobility.frequent_sites(records, min_visits=2).collect()}
    assert two == {("001", "a.example.com"): 2}
    rejects = as_dict(mobility.station_reject_counts(records, day), "reject_reason", "n")
    assert rejects == {"bad_line": 1, "bad_time": 1, "out_of_time": 1}
    pos = {(r.imsi, r.ts): (r.source, r.station) for r in mobility.deduplicated_positions(records, day).collect()}
    assert pos[("002", dt.datetime(2021, 7, 1, 23, 30))] == ("POS", "A")


def test_station_handovers(records):
    moves = {(r.from_station, r.to_station): r.handovers for r in mobility.station_handovers(records).collect()}
    # 001: A->B (3600 s), C->D, D->E; B->C is 3601 s apart; E->A crosses into the next slot
    assert moves == {("A", "B"): 1, ("C", "D"): 1, ("D", "E"): 1}


def test_unknown_station_layout_fails(spark):
    df = spark.createDataFrame([("GPS.txt", 0, "1\t2\t3\t4\t5")], LINE_SCHEMA)
    with pytest.raises(Exception, match="unknown layout"):
        parse_station_records(df).collect()


def test_time_slots_with_four_bounds(records):
    slots = {r.slot for r in mobility.time_slot_assignment(records, (7, 9, 17, 24)).collect()}
    assert slots == {"00-07", "07-09", "17-24"}
