"""Web traffic jobs over the ``access_log`` and ``tracked_pages`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import reject_counts
from millrace.plans.common import lines_of, publish, run_dir, table_of, table_path
from millrace.reports import visits as V
from millrace.reports import weblog as W
from millrace.scratch import keep
from millrace.sources import (
    distinct_lines,
    parse_access_log as parse_lines,
    read_lines,
    read_report,
    read_table,
    read_valid_requests,
    save_table,
)

REPORT_DAY = "2023-03-19"


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests, line copies still present (reports drop them as needed)."""
    return read_valid_requests(lines_of(spark, tables_dir, "access_log"))


def _pages(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    return W.allow_list(table_of(spark, tables_dir, "tracked_pages"), list_name)


def parse_access_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse every log line, keeping rejects tagged, and save the parsed table
    partitioned by logged day, so day reports over it read only their day.

    Rows are gathered by day before the write; a busy day is split over tasks."""
    out = output_dir or run_dir(spark, "parse_access_log")
    parsed = parse_lines(lines_of(spark, tables_dir, "access_log"))
    keyed = parsed.withColumn("day", F.to_date("ts")).hint("rebalance", F.col("day"))
    return save_table(keyed, f"{out}/parsed_access_log", partition_by=["day"]).drop("day")


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed requests with status below 400, one row per line."""
    return distinct_lines(_valid(spark, tables_dir))


def tracked_page_requests(spark: SparkSession, tables_dir: str, list_name: str = "page_views") -> DataFrame:
    """Valid requests whose path is on the named allow-list (default the page-view list)."""
    return W.tracked_page_requests(_valid(spark, tables_dir), _pages(spark, tables_dir, list_name))


def page_views_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines per page over all valid requests, copies counted once."""
    return W.page_views(_valid(spark, tables_dir))


def page_unique_ips_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses per page over all valid requests."""
    return W.page_unique_ips(_valid(spark, tables_dir))


def approx_page_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per page, from HLL sketches."""
    return W.approx_page_unique_ips(_valid(spark, tables_dir))


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per logged day, from HLL sketches."""
    return W.approx_daily_unique_visitors(_valid(spark, tables_dir))


def top_pages_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed pages of every logged day, ties by path."""
    return W.top_pages_per_day(_valid(spark, tables_dir), k)


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid request lines per logged day and hour."""
    return W.hourly_page_views(_valid(spark, tables_dir))


def daily_crawler_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: requests, crawler requests, crawler addresses and crawler share."""
    return W.daily_crawler_share(_valid(spark, tables_dir))


def crawler_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request with its crawler flag (markers matched ignoring case)."""
    return W.crawler_flags(_valid(spark, tables_dir))


def crawler_free_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of the page-view allow-list without crawler requests."""
    return W.crawler_free_page_views(_valid(spark, tables_dir), _pages(spark, tables_dir, "page_views"))


def page_crawler_share_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-page crawler share with markers matched case-sensitively."""
    return W.page_crawler_share(_valid(spark, tables_dir), ignore_case=False)


def cumulative_crawler_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running crawler share over pages in code point order (case-sensitive markers)."""
    return W.cumulative_crawler_share(_valid(spark, tables_dir), ignore_case=False)


def cumulative_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors up to and including each logged day."""
    return W.cumulative_daily_reach(_valid(spark, tables_dir))


def cumulative_page_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses over each allow-listed page and all pages before it."""
    return W.cumulative_page_reach(_valid(spark, tables_dir), _pages(spark, tables_dir, "unique_ips"))


def agent_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user agent, the first page in code point order it requested."""
    return W.agent_first_page(_valid(spark, tables_dir))


def page_agent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines per (page, user agent) pair."""
    return W.page_agent_pairs(_valid(spark, tables_dir))


def new_visitor_flags(spark: SparkSession, tables_dir: str, day: str | dt.date = REPORT_DAY) -> DataFrame:
    """One day's valid requests flagged new when the address has no earlier valid request."""
    return W.new_visitor_flags(_valid(spark, tables_dir), day)


def page_visitor_stats_other_days(spark: SparkSession, tables_dir: str,
                                  day: str | dt.date = REPORT_DAY) -> DataFrame:
    """One day's per-page visitors, where new means seen on no other day."""
    return W.page_visitor_stats(_valid(spark, tables_dir), day, history="other")


def page_visitor_stats_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and page: visitors, views, first-time visitors and their ratio."""
    return W.page_visitor_stats_all_days(_valid(spark, tables_dir))


def site_visitor_totals_distinct(spark: SparkSession, tables_dir: str,
                                 day: str | dt.date = REPORT_DAY) -> DataFrame:
    """One day's site totals counting each address once across pages."""
    return W.site_visitor_totals_distinct(_valid(spark, tables_dir), day)


def site_visitor_totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct visitors, views, first-time visitors and their ratio."""
    return W.site_visitor_totals_by_day(_valid(spark, tables_dir))


def page_report_by_length(spark: SparkSession, tables_dir: str, day: str | dt.date = REPORT_DAY) -> DataFrame:
    """One day's per-page visitors and views, numbered by descending path length."""
    return W.page_report_by_length(W.page_visitor_stats(_valid(spark, tables_dir), day))


# --- published report jobs ----------------------------------------------

def _tagged_valid(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Publish the reject tally of tagged lines and return the pages and
    addresses of valid requests; the lines are parsed once for both."""
    parsed = keep(
        parsed.select(
            "file_name", "offset", "reject_reason", (F.col("status") < 400).alias("ok"), "request", "remote_addr"
        ),
        "parsed-log",
    )
    rows = distinct_lines(parsed.select("file_name", "offset", "reject_reason"))
    publish(reject_counts(rows), output_dir, "reject_counts")
    return parsed.where("reject_reason IS NULL AND ok")


def run_page_views(spark: SparkSession, log_path: str, pages_path: str, output_dir: str,
                   list_name: str = "page_views") -> DataFrame:
    """Raw log lines to a page-view report for one allow-list, replacing
    earlier output; lines are parsed with reject tagging and the reject tally
    is published beside the report."""
    parsed = parse_lines(read_lines(spark, log_path), distinct=False)
    valid = _tagged_valid(parsed, output_dir)
    pages = W.allow_list(read_table(spark, pages_path), list_name)
    return publish(W.page_views(valid, pages), output_dir, "page_views", mode="overwrite")


def page_views_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Page views of the page-view allow-list, published with the reject tally."""
    return run_page_views(
        spark, table_path(tables_dir, "access_log"), table_path(tables_dir, "tracked_pages"),
        output_dir or run_dir(spark, "page_views"),
    )


def page_unique_ips_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct addresses of the unique-address allow-list pages, published with the reject tally."""
    out = output_dir or run_dir(spark, "page_unique_ips")
    valid = _tagged_valid(parse_lines(lines_of(spark, tables_dir, "access_log"), distinct=False), out)
    report = W.page_unique_ips(valid, _pages(spark, tables_dir, "unique_ips"))
    return publish(report, out, "page_unique_ips")


def page_user_agents_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sorted distinct user agents per page, published."""
    out = output_dir or run_dir(spark, "page_user_agents")
    return publish(W.page_user_agents(_valid(spark, tables_dir)), out, "page_user_agents")


def user_agent_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of valid requests per full user-agent string, published."""
    out = output_dir or run_dir(spark, "user_agent_share")
    return publish(W.user_agent_share(_valid(spark, tables_dir)), out, "user_agent_share")


def daily_unique_visitors_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct client addresses per logged day, published in day order."""
    out = output_dir or run_dir(spark, "daily_unique_visitors")
    return publish(W.daily_unique_visitors(_valid(spark, tables_dir)), out, "daily_unique_visitors",
                   order=["day"])


def page_crawler_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-page crawler share and its complement, published."""
    out = output_dir or run_dir(spark, "page_crawler_share")
    return publish(W.page_crawler_share(_valid(spark, tables_dir)), out, "page_crawler_share")


def page_visitor_stats_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           day: str | dt.date = REPORT_DAY) -> DataFrame:
    """One day's per-page visitors, views, first-time visitors and ratio, published."""
    out = output_dir or run_dir(spark, "page_visitor_stats")
    return publish(W.page_visitor_stats(_valid(spark, tables_dir), day), out, "page_visitor_stats")


PAGE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("request", T.StringType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("new_visitors", T.LongType()),
        T.StructField("new_ratio", T.DoubleType()),
    ]
)


def site_visitor_totals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            day: str | dt.date = REPORT_DAY) -> DataFrame:
    """Write the per-page report, read it back from its part files, and
    write the one-line site totals computed from it."""
    out = output_dir or run_dir(spark, "site_visitor_totals")
    publish(W.page_visitor_stats(_valid(spark, tables_dir), day), out, "page_visitor_stats")
    pages = read_report(spark, f"{out}/page_visitor_stats", PAGE_STATS_SCHEMA)
    return publish(W.site_visitor_totals(pages), out, "site_visitor_totals", parts=1)


def status_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted request lines per logged day and status class."""
    return W.status_class_counts(parse_lines(lines_of(spark, tables_dir, "access_log"), distinct=False))


def referer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid requests per referer host."""
    return W.referer_share(parse_lines(lines_of(spark, tables_dir, "access_log"), distinct=False))


def visit_sessions_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every visit with its length, pages, entry and exit page, published."""
    out = output_dir or run_dir(spark, "visit_sessions")
    return publish(V.visit_sessions(_valid(spark, tables_dir)), out, "visit_sessions")


def visitor_retention_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many of each day's new visitors come back on later days, published in order."""
    out = output_dir or run_dir(spark, "visitor_retention")
    return publish(V.visitor_retention(_valid(spark, tables_dir)), out, "visitor_retention", order=["first_day", "days_later"])


def broken_links_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pages not found by the page that links to them, published with the most requested first."""
    out = output_dir or run_dir(spark, "broken_links")
    links = V.broken_links(parse_lines(lines_of(spark, tables_dir, "access_log"), distinct=False))
    return publish(links, out, "broken_links", order=[F.desc("requests"), "request", "referer"])


def page_transitions_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What visitors open after each page and where they leave, published."""
    out = output_dir or run_dir(spark, "page_transitions")
    return publish(V.page_transitions(_valid(spark, tables_dir)), out, "page_transitions")


def request_bursts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The most requests of each address within a minute, published with the largest first."""
    out = output_dir or run_dir(spark, "request_bursts")
    bursts = V.request_bursts(parse_lines(lines_of(spark, tables_dir, "access_log"), distinct=False))
    return publish(bursts, out, "request_bursts", order=[F.desc("peak_requests"), "remote_addr"])
