"""Visits, returning visitors, broken links, station load and commuting on small
invented rows, and against plain Python on random ones.

Addresses, subscribers and stations are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from millrace.reports import presence, sales, search, visits, weather
from millrace.sources import (
    LINE_SCHEMA, parse_access_log, parse_search_log, parse_station_records, parse_vehicle_registrations, parse_weather_readings,
)

DAY = dt.datetime(2023, 3, 14)
VALID = "file_name string, offset long, remote_addr string, ts timestamp_ntz, request string"


def _requests(spark, rows):
    """``rows`` of address, seconds after the day began, and page; every tenth is delivered twice."""
    data = [("a.log", i, a, DAY + dt.timedelta(seconds=s), p) for i, (a, s, p) in enumerate(rows)]
    return spark.createDataFrame(data + data[::10], VALID)


def _visits_of(rows):
    by_address = defaultdict(list)
    for i, (a, s, p) in enumerate(rows):
        by_address[a].append((s, i, p))
    out = []
    for a, seen in by_address.items():
        visit = []
        for r in sorted(seen):
            if visit and r[0] - visit[-1][0] > 1800:
                out.append((a, visit))
                visit = []
            visit.append(r)
        out.append((a, visit))
    return sorted((a, v[0][0], v[-1][0], len(v), len({p for *_, p in v}), v[0][2], v[-1][2]) for a, v in out)


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_match_a_plain_scan(spark, seed):
    rng = random.Random(seed)
    # One address has most of the requests, at all hours of several days.
    rows = [(rng.choice(["192.0.2.1"] * 5 + ["192.0.2.2", "192.0.2.3"]), rng.randrange(0, 400_000, 50), rng.choice("abcd"))
            for _ in range(600)]
    # Exactly the longest pause, one second more, and a visit over midnight.
    rows += [("192.0.2.9", s, "x") for s in (100, 1900, 3701, 86_000, 86_500, 88_000)]
    got = visits.visit_sessions(_requests(spark, rows)).collect()
    seconds = [(r.remote_addr, (r.started - DAY).total_seconds(), (r.ended - DAY).total_seconds(), r.views, r.pages, r.entry_page, r.exit_page)
               for r in got]
    assert sorted(seconds) == _visits_of(rows)
    assert all(r.seconds == (r.ended - r.started).total_seconds() for r in got)

    moves = Counter()
    for address in {a for a, *_ in rows}:
        seen = sorted((s, i, p) for i, (a, s, p) in enumerate(rows) if a == address)
        for (s, _, p), following in zip(seen, [*seen[1:], None]):
            moves[p, following[2] if following and following[0] - s <= 1800 else None] += 1
    paths = visits.page_transitions(_requests(spark, rows)).collect()
    assert {(r.page, r.next_page): r.moves for r in paths} == moves
    assert sum(r.share for r in paths) == pytest.approx(len({p for *_, p in rows}))


def test_bursts_cross_hours_and_count_every_status(spark):
    rng = random.Random(4)
    seconds = sorted(rng.choice([3500, 3600, 7200, 86_390]) + rng.randrange(0, 130) for _ in range(300))
    rows = [("a.log", i, "192.0.2.1", DAY + dt.timedelta(seconds=s), None) for i, s in enumerate(seconds)]
    rows += [("a.log", 900, "192.0.2.2", DAY, None), ("a.log", 901, "192.0.2.2", DAY + dt.timedelta(seconds=60), None), ("a.log", 902, "x", DAY, "bad_line")]
    parsed = spark.createDataFrame(rows + rows[:50], "file_name string, offset long, remote_addr string, ts timestamp_ntz, reject_reason string")
    peak = max((sum(s <= t < s + 60 for t in seconds), -s) for s in seconds)
    got = {r.remote_addr: (r.requests, r.peak_requests, (r.peak_at - DAY).total_seconds()) for r in visits.request_bursts(parsed).collect()}
    assert got == {"192.0.2.1": (300, peak[0], -peak[1]), "192.0.2.2": (2, 1, 0)}


def test_retention(spark):
    day = 86_400
    rows = [("a", 5, "p"), ("a", day, "p"), ("a", 3 * day, "p"), ("b", 9, "q"), ("b", 3 * day, "q"), ("c", day + 7, "p")]
    got = {(str(r.first_day), r.days_later): (r.visitors, r.share) for r in visits.visitor_retention(_requests(spark, rows)).collect()}
    assert got == {("2023-03-14", 0): (2, 1.0), ("2023-03-14", 1): (1, 0.5), ("2023-03-14", 3): (2, 1.0), ("2023-03-15", 0): (1, 1.0)}


def _log(spark, rows):
    lines = [f'{a} - - [14/Mar/2023:08:00:{i:02d} +0800] "GET {p} HTTP/1.1" {s} 12 "{r}" "Mozilla/5.0"' for i, (a, p, s, r) in enumerate(rows)]
    return spark.createDataFrame([("a.log", i, x) for i, x in enumerate(lines)] + [("a.log", 0, lines[0])], LINE_SCHEMA)


def test_broken_links_count_copies_once_and_know_pages_that_work(spark):
    log = _log(spark, [("192.0.2.1", "/gone", 404, "-"), ("192.0.2.1", "/gone", 404, "-"), ("192.0.2.2", "/gone", 404, "http://example.com/"),
                       ("192.0.2.3", "/at-times", 404, "-"), ("192.0.2.3", "/at-times", 200, "-"), ("192.0.2.4", "/at-times", 302, "-"),
                       ("192.0.2.4", "/broken", 500, "-")])
    got = {(r.request, r.referer): (r.requests, r.visitors, r.last_seen.second, r.page_views)
           for r in visits.broken_links(parse_access_log(log, distinct=False)).collect()}
    assert got == {("/gone", "-"): (2, 1, 1, 0), ("/gone", "http://example.com/"): (1, 1, 2, 0), ("/at-times", "-"): (1, 1, 3, 2)}


def _positions(spark, rows):
    lines = [f"{i}\t{p}\t1\t{s}\t{(DAY + dt.timedelta(seconds=t)):%Y-%m-%d %H:%M:%S}" for i, p, s, t in rows]
    return parse_station_records(spark.createDataFrame([("POS_1.txt", i, x) for i, x in enumerate(lines)], LINE_SCHEMA), distinct=False)


def test_peak_load_matches_counting_every_second(spark):
    rng = random.Random(3)
    rows = [(f"s{rng.choice([1, 1, 1, 2, 3, 4])}", "p", rng.choice("AB"), rng.randrange(20_000, 40_000, 20)) for _ in range(300)]
    rows += [("late", "p", "A", 86_399), ("early", "p", "C", 0)]
    stays = presence.station_stays(_positions(spark, rows))
    kept = {}
    for imsi, _, station, t in rows:
        kept[imsi, t] = max(station, kept.get((imsi, t), ""))
    present, order = Counter(), defaultdict(list)
    for (imsi, t), station in sorted(kept.items()):
        order[imsi, 0 if t < 7 * 3600 else 7 if t < 17 * 3600 else 17].append((t, station))
    for (_, slot), seen in order.items():
        ends = [t for t, _ in seen[1:]] + [{0: 7, 7: 17, 17: 24}[slot] * 3600]
        for (t, station), end in zip(seen, ends):
            if 1 <= end - t <= 3600:
                present.update((station, x) for x in range(t, end))
    want = {}
    for (station, t), n in present.items():
        want[station] = max(want.get(station, (0, 0)), (n, -t))
    got = {r.station: (r.peak_users, -int((r.peak_at - DAY).total_seconds())) for r in presence.station_peak_load(stays).collect()}
    assert got == want and "A" in got and "C" not in got


def test_home_and_work_stations(spark):
    dwell = spark.createDataFrame(
        [("a", "00-07", "H", 50), ("a", "00-07", "H", 20), ("a", "00-07", "X", 60), ("a", "07-17", "W", 5), ("a", "07-17", "V", 5),
         ("b", "00-07", "H", 1), ("b", "07-17", "V", 1), ("c", "00-07", "H", 9), ("c", "17-24", "W", 9)],
        "imsi string, slot string, station string, seconds long")
    assert [tuple(r) for r in presence.home_work_flows(dwell).collect()] == [("H", "V", 2)]


def test_line_breaks_after_digits_are_no_numbers(spark):
    def table(*lines):
        return spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], LINE_SCHEMA)

    reading = parse_weather_readings(table("2001-01-01 08:00:00\t12\rc")).first()
    assert reading.reject_reason == "bad_degree"
    request = 'a - - [14/Mar/2023:08:00:00 +0800] "GET / HTTP/1.1" 200\r 12 "-" "x"'
    assert parse_access_log(table(request)).first().reject_reason == "bad_status"
    assert parse_search_log(table("20230101000000\tu\tq\t1\r\t2\thttp://example.com/")).first().result_rank is None
    fields = ["P", "4\r", "C"] + ["1"] * 36
    assert parse_vehicle_registrations(table(",".join(fields))).first().month is None


def test_clicked_results(spark):
    lines = [f"20230101000000\t{u}\t{q}\t{r}\t1\t{url}" for u, q, r, url in [
        ("u1", "maps", 1, "b"), ("u1", "maps", 3, "a"), ("u2", "maps", "x", "b"), ("u2", "maps", 2, "a"), ("u2", "", "x", "z")]]
    parsed = parse_search_log(spark.createDataFrame([("s", i, x) for i, x in enumerate(lines)] + [("s", 0, lines[0])], LINE_SCHEMA), distinct=False)
    got = {r.query: tuple(r)[1:] for r in search.query_clicks(parsed).collect()}
    assert got == {"maps": (4, 2, 2.0, "a", 2), "": (1, 1, None, "z", 1)}


def test_normals_weigh_readings_not_months(spark):
    lines = ["1991-01-01 08:00:00\t0c", "1992-01-01 08:00:00\t9c", "1992-01-02 08:00:00\t9c", "2022-01-01 08:00:00\t40c", "2022-02-01 08:00:00\t1c"]
    parsed = parse_weather_readings(spark.createDataFrame([("w", i, x) for i, x in enumerate(lines)], LINE_SCHEMA), distinct=False)
    got = {(r.year, r.month): (r.readings, r.mean_degree, r.normal_degree) for r in weather.monthly_temperature_normals(parsed).collect()}
    assert got == {(1991, 1): (1, 0.0, 6.0), (1992, 1): (2, 9.0, 6.0), (2022, 1): (1, 40.0, 6.0), (2022, 2): (1, 1.0, None)}


def test_market_share_knows_no_sales_from_no_data(spark):
    def sale(year, month, brand, n):
        return ",".join(["P", str(month), "C", "D", str(year), "M", "F", brand, "T", "", "", str(n), "end"])

    lines = [sale(2013, 12, "A", 3), sale(2014, 1, "A", 1), sale(2014, 1, "B", 3), sale(2014, 3, "A", 0), sale(2014, 13, "A", 5)]
    parsed = parse_vehicle_registrations(spark.createDataFrame([("v", i, x) for i, x in enumerate(lines)], LINE_SCHEMA), distinct=False, details=True)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales.brand_market_share(parsed).collect()}
    assert got == {(2013, 12, "A"): (3, 1.0, None), (2014, 1, "A"): (1, 0.25, 3), (2014, 1, "B"): (3, 0.75, 0), (2014, 3, "A"): (0, None, None)}


def _stations(spark, rows):
    """``rows`` of file name and line fields; the first one is delivered twice."""
    data = [(f"{kind}_20230314_a.txt", i, "\t".join(fields)) for i, (kind, *fields) in enumerate(rows)]
    return parse_station_records(spark.createDataFrame(data + data[:1], LINE_SCHEMA), distinct=False)


def test_silences_across_days_ties_and_the_end(spark):
    def at(station, time):
        return ("POS", "1", "2", "0", station, time)

    records = _stations(spark, [
        at("A", "2023-03-14 23:00:00"), at("A", "2023-03-14 23:00:00"), at("A", "2023-03-15 01:00:00"),
        at("A", "2023-03-15 03:00:00"), at("B", "2023-03-14 00:00:00"), at("C", "2023-03-15 03:00:00"),
        at("D", "2023-03-15 xx:00:00"),
    ])
    got = {r.station: tuple(r)[1:] for r in presence.station_silences(records).collect()}
    hour, day = 3600, dt.datetime(2023, 3, 14)
    assert got == {
        # Pauses of 0, 2, 2 and 0 hours: the earliest of the longest counts.
        "A": (4, hour, 2 * hour, day.replace(hour=23), dt.datetime(2023, 3, 15, 1)),
        "B": (1, 27 * hour, 27 * hour, day, dt.datetime(2023, 3, 15, 3)),
        "C": (1, 0, 0, dt.datetime(2023, 3, 15, 3), dt.datetime(2023, 3, 15, 3)),
    }


def test_sites_with_common_users(spark):
    def visit(user, url):
        return ("NET", user, "2", "s", "2023-03-14 10:00:00", url)

    records = _stations(spark, [
        visit("1", "A.example/x"), visit("1", "a.example"), visit("1", "b.example/"), visit("2", "b.example"),
        visit("2", "a.EXAMPLE/y"), visit("3", "b.example"), visit("4", "/path"), visit("4", "b.example"),
    ])
    got = sorted(tuple(r) for r in presence.site_audience_overlap(records).collect())
    assert got == [("", "b.example", 1, 1, 4, 0.25), ("a.example", "b.example", 2, 2, 4, 0.5)]
