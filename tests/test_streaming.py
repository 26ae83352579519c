"""Streaming jobs give the batch answers, and a restart adds nothing."""

from __future__ import annotations

import os
import tempfile

from millrace import streaming
from millrace.plans import readings, stations, web
from tests.conftest import tables_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_page_views_equals_batch_and_survives_restart(spark):
    d = tables_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = rows(streaming.stream_page_views(spark, d, out))
    assert first == rows(web.page_views_all_pages(spark, d))
    assert rows(streaming.stream_page_views(spark, d, out)) == first


def test_stream_ingest_equals_parse(spark):
    d = tables_dir("odd")
    got = streaming.stream_access_log_ingest(spark, d)
    parsed = web.parse_access_log(spark, d).select(*got.columns)
    assert rows(got) == rows(parsed)


def test_stream_counts_equal_batch(spark):
    d = tables_dir("odd")
    assert rows(streaming.stream_daily_unique_visitors(spark, d)) == rows(web.daily_unique_visitors_job(spark, d))
    assert rows(streaming.stream_searches_per_user(spark, d)) == rows(readings.searches_per_user_job(spark, d))
    assert rows(streaming.stream_station_slot_users(spark, d)) == rows(stations.station_slot_users_all_days(spark, d))
    assert rows(streaming.stream_multi_sim_phones(spark, d)) == rows(stations.multi_sim_phones_job(spark, d))


def test_stream_dwell_emits_closed_slots_with_batch_values(spark):
    d = tables_dir("sf0.001")
    streamed = rows(streaming.stream_dwell_time(spark, d))
    batch = set(rows(stations.dwell_time_all_days(spark, d)))
    assert streamed and set(streamed) <= batch
    closed_days = {r[0] for r in streamed}
    assert {r for r in batch if r[0] < max(closed_days)} <= set(streamed)


def test_lines_delivered_again_in_a_later_batch_count_once(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    src = pq.read_table(f"{tables_dir('odd')}/access_log.parquet")
    half = src.num_rows // 2
    table = tmp_path / "access_log.parquet"
    table.mkdir()
    pq.write_table(src.slice(0, half), table / "part-0.parquet")
    # the second delivery repeats a stretch of lines from the first
    pq.write_table(pa.concat_tables([src.slice(half), src.slice(0, min(200, half))]), table / "part-1.parquet")
    d = str(tmp_path)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = rows(streaming.stream_page_views(spark, d, out, max_files_per_trigger=1))
    assert streamed == rows(web.page_views_all_pages(spark, tables_dir("odd")))
    searches = tmp_path / "search_log.parquet"
    searches.mkdir()
    s = pq.read_table(f"{tables_dir('odd')}/search_log.parquet")
    pq.write_table(s, searches / "part-0.parquet")
    pq.write_table(s.slice(0, s.num_rows // 3), searches / "part-1.parquet")
    got = rows(streaming.stream_searches_per_user(spark, d, max_files_per_trigger=1))
    assert got == rows(readings.searches_per_user_job(spark, tables_dir("odd")))


def test_stream_dwell_links_time_buckets(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.test_edge_cases import NET, POS

    names = ["POS.txt"] * len(POS) + ["NET.txt"] * len(NET)
    offsets = list(range(len(POS))) + list(range(len(NET)))
    table = pa.table({"file_name": names, "offset": pa.array(offsets, pa.int64()), "line": POS + NET})
    folder = tmp_path / "station_log.parquet"
    folder.mkdir()
    pq.write_table(table, folder / "part-0.parquet")
    got = streaming.stream_dwell_time(spark, str(tmp_path), lateness="0 seconds")
    dwell = {(r.imsi, r.slot, r.station): r.seconds for r in got.collect() if str(r.day) == "2021-07-01"}
    assert dwell == {("001", "00-07", "A"): 3600, ("001", "00-07", "C"): 1200,
                     ("001", "00-07", "D"): 1230, ("001", "00-07", "E"): 1169,
                     ("002", "17-24", "A"): 1800}


def test_stream_dwell_flush_gives_the_whole_report(spark):
    d = tables_dir("sf0.001")
    got = rows(streaming.stream_dwell_time(spark, d, flush_open=True))
    assert got == rows(stations.dwell_time_all_days(spark, d))


def test_stream_dwell_runs_no_python_per_subscriber(spark):
    d = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = streaming.start_dwell_time(spark, d, out, trigger="available_now")
    report.query.awaitTermination()
    operators = [o["operatorName"] for p in report.query.recentProgress for o in p["stateOperators"]]
    assert operators and "applyInPandasWithState" not in operators


def test_stream_dwell_counts_records_of_later_files_in_open_slots(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "station_log.parquet"
    folder.mkdir()
    # made-up positions: the second file is older than the first, the third closes the slot
    for i, (station, time) in enumerate([("A", "01 08:30:00"), ("B", "01 08:10:00"), ("C", "03 08:00:00")]):
        line = f"001\t100\tx\t{station}\t2021-07-{time}"
        table = pa.table({"file_name": ["POS.txt"], "offset": pa.array([i], pa.int64()), "line": [line]})
        pq.write_table(table, folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1000 + i, 1000 + i))
    options = {"bounds": [7, 9, 24], "max_files_per_trigger": 1}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streaming.stream_dwell_time(spark, str(tmp_path), out, **options)
    assert [(r.slot, r.station, r.seconds) for r in got.orderBy("station").collect()] == [
        ("07-09", "A", 1800), ("07-09", "B", 1200),
    ]
    both = streaming.stream_dwell_time(spark, str(tmp_path), out, **options, flush_open=True)
    assert {(r.station, r.seconds) for r in both.collect()} == {("A", 1800), ("B", 1200), ("C", 3600)}


def test_ingest_and_dwell_restart_add_nothing(spark):
    d = tables_dir("sf0.001")
    out_a = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_b = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest = rows(streaming.stream_access_log_ingest(spark, d, out_a))
    assert rows(streaming.stream_access_log_ingest(spark, d, out_a)) == ingest
    dwell = rows(streaming.stream_dwell_time(spark, d, out_b))
    assert rows(streaming.stream_dwell_time(spark, d, out_b)) == dwell


def test_running_stream_counts_new_files_until_stopped(spark, tmp_path):
    import pyarrow.parquet as pq

    src = pq.read_table(f"{tables_dir('odd')}/access_log.parquet")
    half = src.num_rows // 2
    table = tmp_path / "access_log.parquet"
    table.mkdir()
    report = streaming.start_page_views(
        spark, str(tmp_path), tempfile.mkdtemp(prefix="run-", dir="/tmp"), trigger="1 second"
    )
    try:
        assert rows(report.result()) == []
        pq.write_table(src.slice(0, half), table / "part-0.parquet")
        report.query.processAllAvailable()
        first = rows(report.result())
        pq.write_table(src.slice(half), table / "part-1.parquet")
        report.query.processAllAvailable()
        assert first and rows(report.result()) != first
        assert rows(report.result()) == rows(web.page_views_all_pages(spark, tables_dir("odd")))
    finally:
        report.query.stop()
    assert not report.query.isActive


def test_change_log_reads_totals_and_later_batches(spark, tmp_path):
    from pyspark.sql import types as T

    from millrace.streaming.sinks import ChangeLog, latest

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    log = ChangeLog(str(tmp_path), schema, latest(["k"], ["n"]), totals_every=2)
    for batch, changes in enumerate([[("a", 1)], [("b", 1), (None, 5)], [("a", 2)], [("c", 1)], [("b", 4)]]):
        log.write(spark.createDataFrame(changes, schema), batch)
    log.write(spark.createDataFrame([("c", 1)], schema), 3)  # a batch repeated after a restart
    assert {tuple(r) for r in log.read(spark).collect()} == {("a", 2), ("b", 4), ("c", 1), (None, 5)}
    assert sorted(p.name for p in (tmp_path / "totals").iterdir()) == ["batch=1", "batch=3"]
