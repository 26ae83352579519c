"""Jobs that publish reports write the files their reports promise."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from millrace.plans import readings, stations, web
from tests.conftest import tables_dir


def part_files(folder):
    return sorted(glob.glob(f"{folder}/**/part-*", recursive=True))


def test_temperatures_written_as_three_files_by_year(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    top = readings.monthly_top_temperatures_job(spark, tables_dir("sf0.001"), out)
    files = part_files(f"{out}/monthly_top_temperatures")
    assert len(files) == 3
    years_in = {}
    for f in files:
        for line in open(f, encoding="utf-8"):
            years_in.setdefault(line.split("\t")[0], set()).add(f)
    assert all(len(v) == 1 for v in years_in.values())
    assert {str(r.year) for r in top.collect()} == set(years_in)


def test_searches_written_as_two_sorted_files(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    per_user = readings.searches_per_user_job(spark, tables_dir("sf0.001"), out)
    files = part_files(f"{out}/searches_per_user")
    assert len(files) == 2
    seen = []
    for f in files:
        uids = [line.split("\t")[0] for line in open(f, encoding="utf-8")]
        assert uids == sorted(uids)
        seen += uids
    assert len(seen) == len(set(seen)) == per_user.count()


def test_word_count_refuses_an_existing_report(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings.word_count_job(spark, tables_dir("sf0.001"), out)
    with pytest.raises(Exception):
        readings.word_count_job(spark, tables_dir("sf0.001"), out)


def test_dwell_report_lines_and_reject_tally(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dwell = stations.station_dwell_time_job(spark, tables_dir("sf0.001"), out)
    lines = [line.rstrip("\n") for f in part_files(f"{out}/dwell") for line in open(f, encoding="utf-8")]
    assert len(lines) == dwell.count()
    assert all(len(line.split("|")) == 4 for line in lines)
    assert os.path.isdir(f"{out}/reject_counts")


def test_page_views_job_replaces_earlier_output(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(map(tuple, web.page_views_job(spark, tables_dir("sf0.001"), out).collect()))
    again = sorted(map(tuple, web.page_views_job(spark, tables_dir("sf0.001"), out).collect()))
    assert first == again
    assert sum(1 for f in part_files(f"{out}/page_views") for _ in open(f, encoding="utf-8")) == len(first)
