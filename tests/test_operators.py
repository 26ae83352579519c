"""Operators and column functions against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from millrace.functions import display_number, field_count, ipv4_to_number, nth_field, number_to_ipv4, split_fields, wall_clock
from millrace.operators import cumulative_distinct, filter_day, lookup_intervals, running_sum
from millrace.sources import read_lines, read_report, write_report, write_split


def test_field_splitting_drops_trailing_empty_fields(spark):
    rows = ["", "\t\t", "a\t", "\ta", "a\t\tb\t", "a"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    out = df.select(
        field_count("line", "\t").alias("n"),
        F.size(split_fields("line", "\t")).alias("m"),
        nth_field("line", "\t", 1, field_count("line", "\t")).alias("second"),
    ).collect()
    expected_counts = [0, 0, 1, 2, 3, 1]
    assert [r.n for r in out] == expected_counts
    assert [r.m for r in out] == expected_counts
    assert [r.second for r in out] == [None, None, None, "a", "", None]


def test_wall_clock_is_strict(spark):
    cases = {
        "09/Mar/2023:04:18:11": dt.datetime(2023, 3, 9, 4, 18, 11),
        "09/mar/2023:04:18:11": dt.datetime(2023, 3, 9, 4, 18, 11),
        "9/Mar/2023:04:18:11": None,
        "30/Feb/2023:04:18:11": None,
        "09/Mar/2023:04:18:60": None,
        "12/Mar/2023:02:30:00": dt.datetime(2023, 3, 12, 2, 30),
        "09/Mar/2023:04:18:11 ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", wall_clock("s", "dd/MMM/yyyy:HH:mm:ss").alias("t")).collect()}
    assert got == cases
    assert str(df.select(wall_clock("s", "dd/MMM/yyyy:HH:mm:ss")).schema[0].dataType) == "TimestampNTZType()"


def test_ipv4_round_trip(spark):
    cases = {"192.0.2.1": 3221225985, "0.0.0.0": 0, "255.255.255.255": 4294967295,
             "010.0.0.1": 167772161, "256.1.1.1": None, "1.2.3": None, "::1": None, "a.b.c.d": None}
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.n for r in df.select("a", ipv4_to_number("a").alias("n")).collect()}
    assert got == cases
    back = df.select(number_to_ipv4(ipv4_to_number("a")).alias("b")).where("b != ''").collect()
    assert {r.b for r in back} >= {"192.0.2.1", "0.0.0.0", "255.255.255.255", "10.0.0.1"}


def test_running_sum_matches_cumulative_sum(spark):
    rng = random.Random(7)
    keys = sorted({"".join(rng.choice("ab/é中") for _ in range(rng.randint(0, 6))) for _ in range(300)})
    vals = [rng.randint(0, 9) for _ in keys]
    df = spark.createDataFrame(list(zip(keys, vals)), "k string, v bigint").repartition(5)
    got = {r.k: r.cum for r in running_sum(df, ["k"], ["v"], ["cum"], partitions=6).collect()}
    total, expected = 0, {}
    for k, v in sorted(zip(keys, vals), key=lambda kv: kv[0].encode("utf-8")):
        total += v
        expected[k] = total
    assert got == expected


def test_cumulative_distinct_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("pqrstu"), rng.choice("ABCDEFGHIJ")) for _ in range(200)]
    df = spark.createDataFrame(rows, "page string, who string")
    got = {r.page: r.cumulative_n for r in cumulative_distinct(df, ["page"], "who").collect()}
    for page in got:
        assert got[page] == len({w for p, w in rows if p <= page})


def test_interval_lookup_matches_brute_force(spark):
    rng = random.Random(11)
    bounds, start = [], 0
    while start < 2**32 - 1 and len(bounds) < 60:
        end = min(start + rng.randint(0, 2**27), 2**32 - 1)
        if rng.random() < 0.8:
            bounds.append((start, end, f"r{len(bounds)}"))
        start = end + 1 + rng.randint(0, 2**20)
    points = [rng.randint(0, 2**32 - 1) for _ in range(500)] + [b[0] for b in bounds] + [b[1] for b in bounds]
    iv = spark.createDataFrame(bounds, "start_ip bigint, end_ip bigint, name string")
    pts = spark.createDataFrame([(p,) for p in points] + [(None,)], "p bigint")
    for limit in (10**6, 0):
        got = {(r.p, r.name) for r in lookup_intervals(pts, "p", iv, ["name"], max_broadcast_rows=limit).collect()}
        expected = {(p, next((n for s, e, n in bounds if s <= p <= e), None)) for p in points} | {(None, None)}
        assert got == expected


def test_report_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up values chosen to need quoting: separators, quotes, backslashes, newlines.
    rows = [("tab\there", 1), ('quote "x"', 2), ("back\\slash", 3), ("new\nline", 4), ("", 5),
            (None, 6), ("城市", 7), ('"', 8), (" a", 9), ("a ", 10), ("a", 11), (" ", 12)]
    df = spark.createDataFrame(rows, "city string, quantity bigint")
    path = write_report(df, str(tmp_path / "report"), parts=3)
    (tmp_path / "report" / "notes.txt").write_text("not a part file\n")
    back = read_report(spark, path, "city string, quantity bigint").collect()
    assert sorted(map(tuple, back), key=lambda r: r[1]) == rows
    assert len([p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-")]) == 3


def test_split_writer_puts_each_key_in_one_file(spark, tmp_path):
    df = spark.createDataFrame([(" " * (i % 3) + f"u{i % 37}" + " " * (i % 2), i) for i in range(500)], "uid string, n bigint")
    write_split(df, str(tmp_path / "split"), 2, ["uid"], sort_by=["uid"])
    parts = sorted(p for p in (tmp_path / "split").iterdir() if p.name.startswith("part-"))
    assert len(parts) == 2
    seen = {}
    for p in parts:
        uids = [line.split("\t")[0] for line in p.read_text().splitlines()]
        assert uids == sorted(uids)
        for u in set(uids):
            assert seen.setdefault(u, p.name) == p.name


def test_filter_day_and_display(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 3, 18, 23, 59, 59),), (dt.datetime(2023, 3, 19, 0, 0),),
         (dt.datetime(2023, 3, 19, 23, 59, 59),), (dt.datetime(2023, 3, 20, 0, 0),)],
        "t timestamp_ntz",
    )
    assert filter_day(df, "t", "2023-03-19").count() == 2
    shown = spark.createDataFrame([(0.625,), (2 / 3,)], "x double").select(display_number("x").alias("s"))
    assert [r.s for r in shown.collect()] == ["0.62", "0.67"]


def test_text_files_keep_equal_lines_apart(spark, tmp_path):
    from millrace.reports import text, weblog
    from millrace.sources import read_valid_requests

    # made-up log lines; the same request appears twice in one file
    line = '192.0.2.1 - - [19/Sep/2013:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "agent"'
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(f"{line}\n{line}\nshort\n")
    (tmp_path / "logs" / "b.log").write_text(f"{line}\n")
    lines = read_lines(spark, str(tmp_path / "logs"), fmt="text")
    assert lines.count() == 4 and lines.select("offset").distinct().count() == 4
    assert {r.request: r.views for r in weblog.page_views(read_valid_requests(lines)).collect()} == {"/a": 3}
    assert {r.word: r.n for r in text.word_count(lines).collect()}["short"] == 1


def test_reading_lines_starts_no_job(spark, tmp_path):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    spark.createDataFrame([("f", 0, "x")], "file_name string, offset long, line string").write.parquet(f"{tmp_path}/t")
    spark.sparkContext.setJobGroup("reading", "reading")
    lines = [read_lines(spark, str(tmp_path / "a.log"), fmt="text"), read_lines(spark, f"{tmp_path}/t")]
    # Spark itself starts a job to read the schema of a table only when none is declared.
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("reading")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [x.count() for x in lines] == [2, 1]
    assert read_lines(spark, f"{tmp_path}/t", spread=3).rdd.getNumPartitions() == 3


def test_running_sum_numbers_a_large_table_without_gaps(spark):
    n = 1_000_000
    keys = spark.range(n).select((F.col("id") * 7_919 % n).alias("k"), F.lit(1).alias("one"), F.uuid().alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        wrong = running_sum(keys, ["k"], ["one"], ["position"]).where("position <> k + 1").count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0
