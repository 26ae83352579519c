"""Web traffic reports over valid access-log requests.

Input ``valid`` is the output of ``sources.valid_requests``: file_name,
offset, remote_addr, ts, request, status, body_bytes_sent, user_agent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import approx_distinct
from millrace.operators import (
    bounded_broadcast,
    cumulative_distinct,
    running_sum,
    share_of_total,
    top_k_per_group,
)
from millrace.scratch import keep
from millrace.sources.lines import distinct_lines

# Substrings of a user agent that mark crawler traffic.
CRAWLER_MARKERS = ("python", "bot", "spider")


def is_crawler(agent: str | Column = "user_agent", markers: Sequence[str] = CRAWLER_MARKERS,
               ignore_case: bool = True) -> Column:
    """True when the agent contains any marker (case-insensitive by default)."""
    a = F.col(agent) if isinstance(agent, str) else agent
    if ignore_case:
        a = F.lower(a)
        markers = [m.lower() for m in markers]
    cond = None
    for m in markers:
        cond = a.contains(m) if cond is None else cond | a.contains(m)
    return F.coalesce(cond, F.lit(False))


def _day(ts: str = "ts") -> Column:
    return F.to_date(F.col(ts))


def allow_list(tracked_pages: DataFrame, list_name: str) -> DataFrame:
    """Pages of one named allow-list as a one-column ``request`` table."""
    return (
        tracked_pages.where(F.col("list_name") == list_name)
        .select(F.col("page").alias("request"))
        .distinct()
    )


def filter_pages(valid: DataFrame, pages: DataFrame | None) -> DataFrame:
    """Requests whose path equals a page of ``pages`` exactly (query string
    included); all requests when ``pages`` is None.  A semi join, so repeated
    pages in the list never repeat rows."""
    if pages is None:
        return valid
    return valid.join(bounded_broadcast(pages), "request", "left_semi")


def page_views(valid: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``(request, views)``: request lines per page, copies counted once."""
    rows = distinct_lines(filter_pages(valid, pages).select("file_name", "offset", "request"))
    return rows.groupBy("request").agg(F.count(F.lit(1)).alias("views"))


def page_unique_ips(valid: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``(request, unique_ips)``: distinct client addresses per page."""
    return filter_pages(valid, pages).groupBy("request").agg(
        F.count_distinct("remote_addr").alias("unique_ips")
    )


def approx_page_unique_ips(valid: DataFrame) -> DataFrame:
    """``(request, unique_ips_estimate)`` from HyperLogLog sketches, whose
    bounded partial states merge map-side whatever the page's traffic."""
    return valid.groupBy("request").agg(approx_distinct("remote_addr").alias("unique_ips_estimate"))


def page_user_agents(valid: DataFrame) -> DataFrame:
    """``(request, agents)``: sorted distinct full agent strings per page.

    Pairs are made distinct first, so each page's list is built from at most
    one row per agent and input partition, not from every request line.
    """
    pairs = valid.select("request", "user_agent").distinct()
    return pairs.groupBy("request").agg(
        F.sort_array(F.collect_list("user_agent")).alias("agents")
    )


def page_agent_pairs(valid: DataFrame) -> DataFrame:
    """``(request, user_agent, n)``: request lines per page and agent."""
    rows = distinct_lines(valid.select("file_name", "offset", "request", "user_agent"))
    return rows.groupBy("request", "user_agent").agg(F.count(F.lit(1)).alias("n"))


def agent_first_page(valid: DataFrame) -> DataFrame:
    """``(user_agent, first_request)``: smallest page (code point order) per agent."""
    return valid.groupBy("user_agent").agg(F.min("request").alias("first_request"))


def user_agent_share(valid: DataFrame) -> DataFrame:
    """``(user_agent, n, share)`` of all valid request lines."""
    rows = distinct_lines(valid.select("file_name", "offset", "user_agent"))
    return share_of_total(rows, ["user_agent"])


def daily_unique_visitors(valid: DataFrame) -> DataFrame:
    """``(day, visitors)``: distinct addresses per day of the logged time."""
    return valid.groupBy(_day().alias("day")).agg(
        F.count_distinct("remote_addr").alias("visitors")
    )


def approx_daily_unique_visitors(valid: DataFrame) -> DataFrame:
    """``(day, visitors_estimate)`` from HyperLogLog sketches."""
    return valid.groupBy(_day().alias("day")).agg(approx_distinct("remote_addr").alias("visitors_estimate"))


def hourly_page_views(valid: DataFrame) -> DataFrame:
    """``(day, hour, views)``: request lines per logged day and hour."""
    rows = distinct_lines(valid.select("file_name", "offset", "ts"))
    return rows.groupBy(_day().alias("day"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("views")
    )


def crawler_flags(valid: DataFrame, ignore_case: bool = True) -> DataFrame:
    """``(file_name, offset, user_agent, is_crawler)``, one row per request."""
    rows = distinct_lines(valid.select("file_name", "offset", "user_agent"))
    return rows.withColumn("is_crawler", is_crawler("user_agent", ignore_case=ignore_case))


def page_crawler_share(valid: DataFrame, ignore_case: bool = True) -> DataFrame:
    """``(request, crawler_share, other_share)`` per page."""
    rows = distinct_lines(valid.select("file_name", "offset", "request", "user_agent"))
    g = rows.groupBy("request").agg(
        F.count_if(is_crawler("user_agent", ignore_case=ignore_case)).alias("c"),
        F.count(F.lit(1)).alias("n"),
    )
    share = F.col("c") / F.col("n")
    return g.select("request", share.alias("crawler_share"), (1 - share).alias("other_share"))


def cumulative_crawler_share(valid: DataFrame, ignore_case: bool = False) -> DataFrame:
    """``(request, crawler_share, other_share)`` over this page and every page
    before it in code point order; case-sensitive markers by default."""
    rows = distinct_lines(valid.select("file_name", "offset", "request", "user_agent"))
    g = rows.groupBy("request").agg(
        F.count_if(is_crawler("user_agent", ignore_case=ignore_case)).cast("bigint").alias("c"),
        F.count(F.lit(1)).alias("n"),
    )
    cum = running_sum(g, ["request"], ["c", "n"], ["cum_c", "cum_n"])
    share = F.col("cum_c") / F.col("cum_n")
    return cum.select("request", share.alias("crawler_share"), (1 - share).alias("other_share"))


def crawler_free_page_views(valid: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``(request, views)`` counting only requests not flagged as crawlers."""
    return page_views(valid.where(~is_crawler("user_agent")), pages)


def daily_crawler_share(valid: DataFrame) -> DataFrame:
    """``(day, requests, crawler_requests, crawler_addresses, crawler_share)``.

    Two grouping levels (day and address, then day) replace a mix of
    distinct and plain aggregates, so no row is expanded.
    """
    rows = distinct_lines(valid.select("file_name", "offset", "ts", "remote_addr", "user_agent"))
    per_addr = rows.groupBy(_day().alias("day"), "remote_addr").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_crawler("user_agent")).alias("c"),
    )
    g = per_addr.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("c").cast("bigint").alias("crawler_requests"),
        F.count_if(F.col("c") > 0).cast("bigint").alias("crawler_addresses"),
    )
    return g.withColumn("crawler_share", F.col("crawler_requests") / F.col("requests"))


def top_pages_per_day(valid: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, request, views)``: the ``k`` most viewed pages per day,
    ties by request in code point order."""
    rows = distinct_lines(valid.select("file_name", "offset", "ts", "request"))
    views = rows.groupBy(_day().alias("day"), "request").agg(F.count(F.lit(1)).alias("views"))
    top = top_k_per_group(views, ["day"], [F.desc("views"), F.asc("request")], k)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "request", "views")


def tracked_page_requests(valid: DataFrame, pages: DataFrame) -> DataFrame:
    """``(file_name, offset, remote_addr, ts, request)`` of allow-listed pages."""
    return distinct_lines(
        filter_pages(valid, pages).select("file_name", "offset", "remote_addr", "ts", "request")
    )


def cumulative_page_reach(valid: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``(request, cumulative_ips)``: distinct addresses on this page or any
    page before it in code point order."""
    return cumulative_distinct(
        filter_pages(valid, pages), ["request"], "remote_addr", "cumulative_ips"
    )


def cumulative_daily_reach(valid: DataFrame) -> DataFrame:
    """``(day, cumulative_visitors)``: distinct addresses up to each day."""
    return cumulative_distinct(
        valid.select(_day().alias("day"), "remote_addr"), ["day"], "remote_addr",
        "cumulative_visitors",
    )


# --- first-time visitors -------------------------------------------------

def address_history(valid: DataFrame) -> DataFrame:
    """``(remote_addr, first_day, last_day)`` over all valid requests.

    Partial aggregation keeps this to one row per address and input
    partition however busy the address is; it grows with the log, so it is
    never broadcast.
    """
    return valid.groupBy("remote_addr").agg(
        F.min(_day()).alias("first_day"), F.max(_day()).alias("last_day")
    )


def _new_flag(day: Column, history: str) -> Column:
    if history == "before":
        return F.col("first_day") >= day
    if history == "other":
        return (F.col("first_day") == day) & (F.col("last_day") == day)
    raise ValueError("history must be 'before' or 'other'")


def _as_date(day: str | dt.date) -> Column:
    return F.lit(str(day)).cast("date")


def new_visitor_flags(valid: DataFrame, day: str | dt.date, history: str = "before") -> DataFrame:
    """``(file_name, offset, remote_addr, request, is_new)`` for one day.

    ``is_new``: no valid request from the address before the day's midnight
    (``history='before'``), or on any other day (``history='other'``).
    """
    d = _as_date(day)
    rows = distinct_lines(
        valid.where(_day() == d).select("file_name", "offset", "remote_addr", "request")
    )
    flagged = rows.join(keep(address_history(valid), "address-history"), "remote_addr", "left")
    return flagged.select(
        "file_name", "offset", "remote_addr", "request", _new_flag(d, history).alias("is_new")
    )


def _visits(valid: DataFrame, day: str | dt.date | None, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Views per day, ``columns`` and address, copies dropped, and the first
    and last day of every address.

    The log is read once.  For one ``day`` only its lines are kept apart; of
    other days each address leaves one row.  Both results are tables of their
    own, so the join on a busy address can be split.
    """
    line = F.struct("file_name", "offset", *columns)
    if day is not None:
        line = F.when(_day() == _as_date(day), line)
    seen = valid.select(_day().alias("day"), "remote_addr", line.alias("_line")).distinct()
    per = seen.groupBy("day", "remote_addr", *[F.col(f"_line.{c}").alias(c) for c in columns]).agg(
        F.count("_line").alias("views")
    )
    per = keep(per, "visits")
    history = per.groupBy("remote_addr").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return per.where("views > 0"), keep(history, "address-history")


def _visitor_stats(per_addr: DataFrame, keys: Sequence[str]) -> DataFrame:
    g = per_addr.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("views").cast("bigint").alias("views"),
        F.count_if("is_new").alias("new_visitors"),
    )
    return g.withColumn(
        "new_ratio", F.try_divide(F.col("new_visitors").cast("double"), F.col("visitors"))
    )


def page_visitor_stats(valid: DataFrame, day: str | dt.date, history: str = "before") -> DataFrame:
    """``(request, visitors, views, new_visitors, new_ratio)`` for one day."""
    per, seen = _visits(valid, day, "request")
    per = per.join(seen, "remote_addr", "left").withColumn("is_new", _new_flag(F.col("day"), history))
    return _visitor_stats(per, ["request"])


def page_visitor_stats_all_days(valid: DataFrame) -> DataFrame:
    """``(day, request, visitors, views, new_visitors, new_ratio)`` for every day;
    an address is new on the first day it made a valid request."""
    per, seen = _visits(valid, None, "request")
    per = per.join(seen, "remote_addr", "left").withColumn("is_new", _new_flag(F.col("day"), "before"))
    return _visitor_stats(per, ["day", "request"])


def site_visitor_totals(page_stats: DataFrame) -> DataFrame:
    """``(visitors, views, new_visitors, new_ratio)`` summed over the per-page
    report; an address on two pages counts twice, as in the page sums."""
    g = page_stats.agg(
        F.sum("visitors").cast("bigint").alias("visitors"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("new_visitors").cast("bigint").alias("new_visitors"),
    )
    return g.withColumn(
        "new_ratio", F.try_divide(F.col("new_visitors").cast("double"), F.col("visitors"))
    )


def _site_address_views(valid: DataFrame, day: str | dt.date | None) -> DataFrame:
    per, seen = _visits(valid, day)
    return per.join(seen, "remote_addr", "left").withColumn("is_new", _new_flag(F.col("day"), "before"))


def site_visitor_totals_distinct(valid: DataFrame, day: str | dt.date) -> DataFrame:
    """One day's ``(visitors, views, new_visitors, new_ratio)`` counting each
    address once across pages."""
    g = _site_address_views(valid, day).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.count_if("is_new").alias("new_visitors"),
    )
    return g.withColumn(
        "new_ratio", F.try_divide(F.col("new_visitors").cast("double"), F.col("visitors"))
    )


def site_visitor_totals_by_day(valid: DataFrame) -> DataFrame:
    """``(day, visitors, views, new_visitors, new_ratio)`` for every day."""
    return _visitor_stats(_site_address_views(valid, None), ["day"])


def page_report_by_length(page_stats: DataFrame) -> DataFrame:
    """``(position, request, visitors, views)`` ordered by descending request
    length, then request; ``position`` is the 1-based place in that order,
    numbered in parallel over range partitions."""
    keyed = page_stats.select(
        F.length("request").alias("_len"), "request", "visitors", "views", F.lit(1).alias("_one")
    )
    pos = running_sum(keyed, [F.desc("_len"), F.asc("request")], ["_one"], ["position"])
    return pos.select(F.col("position").cast("int").alias("position"), "request", "visitors", "views")


def status_class_counts(parsed: DataFrame) -> DataFrame:
    """``(day, status_class, requests)``: accepted request lines per logged day
    and status class (``2xx`` ... ``5xx``, ``other`` outside 100-599), the
    error-rate view of the log.  Input: ``parse_access_log`` rows, rejects
    included (they are skipped)."""
    rows = distinct_lines(
        parsed.where(F.col("reject_reason").isNull()).select("file_name", "offset", "ts", "status")
    )
    cls = F.when(
        F.col("status").between(100, 599),
        F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx")),
    ).otherwise(F.lit("other"))
    return rows.groupBy(_day().alias("day"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def referer_share(parsed: DataFrame) -> DataFrame:
    """``(referer_host, n, share)`` over valid requests: the host of the
    quoted referer field, ``'-'`` when there is no readable URL."""
    valid = parsed.where(F.col("reject_reason").isNull() & (F.col("status") < 400))
    rows = distinct_lines(valid.select("file_name", "offset", "referer"))
    url = F.regexp_replace(F.col("referer"), '^"|"$', "")
    host = F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.lit("-"))
    return share_of_total(rows.withColumn("referer_host", host), ["referer_host"])
