"""Web server access log (combined log format) parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import compute_once, parse_int, parse_long, wall_clock
from millrace.sources.lines import distinct_lines

PARSED_COLUMNS = [
    "file_name", "offset", "remote_addr", "remote_user", "ts", "request", "status",
    "body_bytes_sent", "referer", "user_agent", "reject_reason",
]

VALID_COLUMNS = [
    "file_name", "offset", "remote_addr", "ts", "request", "status",
    "body_bytes_sent", "user_agent",
]

LOG_TIME_LAYOUT = "dd/MMM/yyyy:HH:mm:ss"


# A usable line has this many tokens; the last one here holds the rest of the line.
MIN_TOKENS = 12


def _token(i: int) -> Column:
    return F.get("_tokens", F.lit(i))


def _stage_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with their first tokens, whether there are enough of them, and
    the status and time, each worked out once per line whatever is filtered or
    selected later."""
    staged = compute_once(lines.select("file_name", "offset", "line"), _tokens=F.split("line", " ", MIN_TOKENS))
    # Trailing empty tokens do not count, so the last one needs more than spaces.
    # A missing line is not a short one: it has no status.
    complete = F.when(
        F.col("line").isNotNull(), F.coalesce(F.rtrim(_token(MIN_TOKENS - 1)) != "", F.lit(False))
    )
    time = _token(3).substr(F.lit(2), F.length(_token(3)))
    return compute_once(
        staged,
        _complete=complete,
        _status=F.when(complete, parse_int(_token(8))),
        _ts=F.when(complete, wall_clock(time, LOG_TIME_LAYOUT)),
    )


def parse_access_log(lines: DataFrame, distinct: bool = True, keep_line: bool = False) -> DataFrame:
    """Parse access-log lines into typed request fields, tagging rejects.

    The line is split on single spaces (empty tokens count, trailing empty
    tokens are dropped).  First failing check wins: fewer than 12 tokens is
    ``bad_line``; token 8 not an integer is ``bad_status``; token 3 without
    its leading ``[`` not a real ``dd/MMM/yyyy:HH:mm:ss`` time is
    ``bad_time``.  The zone token is ignored: ``ts`` is the wall clock as
    written.  The user agent is the text after the last double quote once
    trailing double quotes are removed, so a missing closing quote is fine.

    Rejected lines keep their key and reason with NULL parsed columns.  With
    ``distinct=True`` there is one row per ``(file_name, offset)``;
    ``keep_line`` also returns the raw line (for quarantining rejects).
    """
    line = F.col("line")
    staged = _stage_lines(lines)
    reason = (
        F.when(~F.col("_complete"), "bad_line")
        .when(F.col("_status").isNull(), "bad_status")
        .when(F.col("_ts").isNull(), "bad_time")
    )
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    agent = F.substring_index(F.rtrim(line, F.lit('"')), '"', -1)
    parsed = staged.select(
        "file_name",
        "offset",
        F.when(ok, _token(0)).alias("remote_addr"),
        F.when(ok, _token(1)).alias("remote_user"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, _token(6)).alias("request"),
        F.when(ok, F.col("_status")).alias("status"),
        F.when(ok, parse_long(_token(9))).alias("body_bytes_sent"),
        F.when(ok, _token(10)).alias("referer"),
        F.when(ok, agent).alias("user_agent"),
        "reject_reason",
        *(["line"] if keep_line else []),
    )
    return distinct_lines(parsed) if distinct else parsed


def read_valid_requests(lines: DataFrame) -> DataFrame:
    """Valid requests straight from raw lines, without the reject columns.

    Same rows and values as ``valid_requests(parse_access_log(lines,
    distinct=False))``.  Copies of re-delivered lines are kept.
    """
    return valid_requests(parse_access_log(lines, distinct=False))


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Accepted requests with status below 400 (redirects and 304 count).

    Keeps whatever line copies ``parsed`` holds; reports that count lines
    drop copies themselves after projecting the columns they need.
    """
    return parsed.where(F.col("reject_reason").isNull() & (F.col("status") < 400)).select(
        *VALID_COLUMNS
    )
