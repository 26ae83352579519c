"""Temperature reading parser: ``yyyy-MM-dd HH:mm:ss<TAB><degrees>c``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import field_count, nth_field, parse_int, wall_clock
from millrace.sources.lines import distinct_lines

PARSED_COLUMNS = ["file_name", "offset", "ts", "degree", "reject_reason"]


def parse_weather_readings(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Parse readings, first failing check wins: fewer than 2 fields is
    ``bad_line``; an unreal or malformed time is ``bad_time``; a degree field
    without ``c``, or whose text before the last ``c`` is not an integer
    (optional minus, no spaces), is ``bad_degree``.
    """
    line = F.col("line")
    n = field_count(line, "\t")
    staged = lines.select("file_name", "offset", "line", n.alias("n")).select(
        "file_name",
        "offset",
        "n",
        wall_clock(nth_field(line, "\t", 0, F.col("n")), "yyyy-MM-dd HH:mm:ss").alias("_ts"),
        nth_field(line, "\t", 1, F.col("n")).alias("_deg"),
    )
    before_last_c = F.regexp_extract(F.col("_deg"), r"(?s)^(.*)c", 1)
    degree = F.when(F.col("_deg").contains("c"), parse_int(before_last_c, r"^-?[0-9]+\z"))
    staged = staged.withColumn("_degree", degree)
    reason = (
        F.when(F.col("n") < 2, "bad_line")
        .when(F.col("_ts").isNull(), "bad_time")
        .when(F.col("_degree").isNull(), "bad_degree")
    )
    ok = reason.isNull()
    parsed = staged.select(
        "file_name",
        "offset",
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_degree")).alias("degree"),
        reason.alias("reject_reason"),
    )
    return distinct_lines(parsed) if distinct else parsed
