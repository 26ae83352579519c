"""Visits, returning visitors and broken links over parsed access-log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.scratch import keep
from millrace.sources.lines import distinct_lines

# A longer pause between two requests of an address ends its visit.
MAX_PAUSE_SECONDS = 1800


def _epoch(column: str) -> Column:
    """Seconds of a wall-clock time, for differences."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))


def _requests_by_hour(valid: DataFrame) -> DataFrame:
    """``remote_addr, at, hour`` and ``line``, by which an address's requests are ordered."""
    rows = distinct_lines(valid.select("file_name", "offset", "remote_addr", "ts", "request"))
    rows = rows.select("remote_addr", _epoch("ts").alias("at"), F.struct("ts", "file_name", "offset", "request").alias("line"))
    return rows.withColumn("hour", F.floor(F.col("at") / 3600))


def visit_sessions(valid: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """``(remote_addr, started, ended, seconds, views, pages, entry_page, exit_page)``,
    one row per visit.

    An address's requests are ordered by time, then file and offset; a request
    more than ``max_pause_seconds`` after the one before begins a new visit.

    Requests are ordered within an address and hour only, so a crawler's are
    spread over many tasks.  What an hour must know of earlier ones (when its
    address was last seen, and when that visit began) comes from one row for
    each address and hour.
    """
    rows = _requests_by_hour(valid)
    inside = Window.partitionBy("remote_addr", "hour").orderBy("at")
    begins = F.when(F.col("at") - F.lag("at").over(inside) > max_pause_seconds, F.col("at"))
    rows = keep(rows.withColumn("begins", begins), "requests-by-hour")

    hours = rows.groupBy("remote_addr", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("begins").alias("latest")
    )
    # One row for each hour of an address.
    before = Window.partitionBy("remote_addr").orderBy("hour")
    seen = F.lag("last").over(before)
    opens = F.when(seen.isNull() | (F.col("first") - seen > max_pause_seconds), F.col("first"))
    hours = hours.withColumn("opens", opens).withColumn("latest", F.coalesce("latest", "opens"))
    carried = F.last("latest", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1))
    hours = keep(hours.select("remote_addr", "hour", F.coalesce("opens", carried).alias("open_visit")), "address-hours")

    upto = Window.partitionBy("remote_addr", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("begins", F.max("begins").over(upto)).join(hours, ["remote_addr", "hour"])
    pages = rows.groupBy("remote_addr", F.coalesce("begins", "open_visit").alias("visit"), "line.request").agg(
        F.count(F.lit(1)).alias("views"), F.min("line").alias("entry"), F.max("line").alias("exit")
    )
    visits = pages.groupBy("remote_addr", "visit").agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages")
    )
    return visits.select(
        "remote_addr", F.col("entry.ts").alias("started"), F.col("exit.ts").alias("ended"),
        F.timestamp_diff("SECOND", F.col("entry.ts"), F.col("exit.ts")).alias("seconds"), "views", "pages",
        F.col("entry.request").alias("entry_page"), F.col("exit.request").alias("exit_page"),
    )


def visitor_retention(valid: DataFrame) -> DataFrame:
    """``(first_day, days_later, visitors, share)``: of the addresses that first
    came on a day, how many came again so many days later.

    Built on distinct addresses and days, so an address has one row a day
    however busy it is.
    """
    days = valid.select("remote_addr", F.to_date("ts").alias("day")).distinct()
    days = days.withColumn("first_day", F.min("day").over(Window.partitionBy("remote_addr")))
    counts = days.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    # All visitors of a first day are there on that day.
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


def broken_links(parsed: DataFrame, status: int = 404) -> DataFrame:
    """``(request, referer, requests, visitors, last_seen, page_views)``: requests
    answered with ``status`` by page and referer (without its quotes), and how
    often the same page was served to anybody.

    The log is read once: lines are first counted by page, referer and address,
    with one group of its own for the successful requests of each page.
    """
    broken = F.col("status") == status
    rows = parsed.where(F.col("reject_reason").isNull() & (broken | (F.col("status") < 400))).select(
        "file_name", "offset", "request", broken.alias("broken"),
        *[F.when(broken, c).alias(name) for name, c in (
            ("referer", F.replace("referer", F.lit('"'), F.lit(""))), ("remote_addr", F.col("remote_addr")), ("ts", F.col("ts")),
        )],
    )
    counts = keep(distinct_lines(rows).groupBy("request", "broken", "referer", "remote_addr").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_seen")
    ), "request-counts")
    links = counts.where("broken").groupBy("request", "referer").agg(
        F.sum("n").alias("requests"), F.count("remote_addr").alias("visitors"), F.max("last_seen").alias("last_seen")
    )
    views = counts.where("NOT broken").select("request", F.col("n").alias("page_views"))
    return links.join(views, "request", "left").fillna(0, "page_views")


def page_transitions(valid: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """``(page, next_page, moves, share)``: what visitors request directly after each
    page of a visit, and the share of the page's requests; NULL is the visit's end.

    Visits are those of ``visit_sessions``.  Requests are paired within an
    address and hour; the last one of an hour is paired with the first one of
    the address's next hour, from one row for each.
    """
    inside = Window.partitionBy("remote_addr", "hour").orderBy("line")
    rows = keep(_requests_by_hour(valid).withColumn("next", F.lead(F.struct("at", "line.request")).over(inside)), "requests-by-hour")
    ends = rows.groupBy("remote_addr", "hour").agg(
        F.min(F.struct("line", "at")).alias("first"), F.max(F.struct("line", "at")).alias("last")
    )
    following = F.lead(F.struct("first.at", "first.line.request")).over(Window.partitionBy("remote_addr").orderBy("hour"))
    ends = ends.select(F.col("last.at").alias("at"), F.col("last.line.request").alias("page"), following.alias("next"))
    pairs = rows.where("next IS NOT NULL").select("at", F.col("line.request").alias("page"), "next").union(ends)
    in_visit = F.col("next.at") - F.col("at") <= max_pause_seconds
    moves = keep(pairs.groupBy("page", F.when(in_visit, F.col("next.request")).alias("next_page")).agg(
        F.count(F.lit(1)).alias("moves")
    ), "moves")
    totals = moves.groupBy("page").agg(F.sum("moves").alias("total"))
    return moves.join(totals, "page").select("page", "next_page", "moves", (F.col("moves") / F.col("total")).alias("share"))


def request_bursts(parsed: DataFrame, seconds: int = 60) -> DataFrame:
    """``(remote_addr, requests, peak_requests, peak_at)``: the most lines, of any
    status, that an address has within ``seconds``, and when that first began.

    Lines are counted by second first.  Spans are summed up within an address
    and hour; seconds that an earlier hour's last spans reach are given to that
    hour as well.
    """
    rows = distinct_lines(parsed.where(F.col("reject_reason").isNull()).select("file_name", "offset", "remote_addr", "ts"))
    counts = rows.groupBy("remote_addr", "ts").agg(F.count(F.lit(1)).alias("n")).withColumn("at", _epoch("ts"))
    hour = F.floor(F.col("at") / 3600)
    hours = F.when(F.col("at") % 3600 < seconds - 1, F.array(hour, hour - 1)).otherwise(F.array(hour))
    counts = counts.select("*", hour.alias("own_hour"), F.explode(hours).alias("hour"))
    span = Window.partitionBy("remote_addr", "hour").orderBy("at").rangeBetween(0, seconds - 1)
    spans = counts.withColumn("in_span", F.sum("n").over(span)).where("hour = own_hour")
    best = spans.groupBy("remote_addr").agg(
        F.sum("n").alias("requests"), F.max(F.struct("in_span", (-F.col("at")).alias("before"), "ts")).alias("_best")
    )
    return best.select("remote_addr", "requests", F.col("_best.in_span").alias("peak_requests"), F.col("_best.ts").alias("peak_at"))
