"""Search engine query log parser (six tab-separated fields)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import field_count, is_blank, nth_field, parse_int, wall_clock
from millrace.sources.lines import distinct_lines

PARSED_COLUMNS = [
    "file_name", "offset", "ts", "uid", "query", "result_rank", "click_order", "url",
    "reject_reason",
]


def parse_search_log(lines: DataFrame, distinct: bool = True, keep_line: bool = False) -> DataFrame:
    """Parse search-log lines; ``bad_line`` unless exactly 6 fields, then
    ``blank_uid`` when the user id is blank.

    ``ts`` (``yyyyMMddHHmmss``) and the two integer fields are NULL when
    unreadable without rejecting the line; ``uid`` is kept untrimmed.
    ``keep_line`` also returns the raw line (for quarantining rejects).
    """
    line = F.col("line")
    staged = lines.select("file_name", "offset", "line", field_count(line, "\t").alias("n"))

    def f(i: int) -> Column:
        return nth_field(line, "\t", i, F.col("n"))

    reason = F.when(F.col("n") != 6, "bad_line").when(is_blank(f(1)), "blank_uid")
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    parsed = staged.select(
        "file_name",
        "offset",
        F.when(ok, wall_clock(f(0), "yyyyMMddHHmmss")).alias("ts"),
        F.when(ok, f(1)).alias("uid"),
        F.when(ok, f(2)).alias("query"),
        F.when(ok, parse_int(f(3))).alias("result_rank"),
        F.when(ok, parse_int(f(4))).alias("click_order"),
        F.when(ok, f(5)).alias("url"),
        "reject_reason",
        *(["line"] if keep_line else []),
    )
    return distinct_lines(parsed) if distinct else parsed
