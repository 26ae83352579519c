"""Temperature reports over parsed weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators import top_k_per_group
from millrace.sources.lines import distinct_lines


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def monthly_top_temperatures(parsed: DataFrame, k: int = 2) -> DataFrame:
    """``(year, month, day, degree, rank)``: the ``k`` hottest readings per
    year and month, ties by earlier time; each reading keeps its own day."""
    rows = distinct_lines(_accepted(parsed).select("file_name", "offset", "ts", "degree"))
    keyed = rows.select(
        F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        "ts", "degree",
    )
    top = top_k_per_group(keyed, ["year", "month"], [F.desc("degree"), F.asc("ts")], k)
    return top.select("year", "month", "day", "degree", F.col("rank").cast("int").alias("rank"))


def yearly_hottest_reading(parsed: DataFrame) -> DataFrame:
    """``(year, month, day, degree)`` of each year's hottest reading, ties by
    earliest time; a grouped min over a struct, so no window is needed."""
    best = _accepted(parsed).groupBy(F.year("ts").alias("year")).agg(
        F.min(F.struct((-F.col("degree").cast("bigint")).alias("neg"), F.col("ts"))).alias("b")
    )
    return best.select(
        "year",
        F.month("b.ts").alias("month"),
        F.dayofmonth("b.ts").alias("day"),
        (-F.col("b.neg")).cast("int").alias("degree"),
    )


def monthly_temperature_normals(parsed: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """``(year, month, readings, mean_degree, normal_degree)``: every month's mean
    beside that of its calendar month over the reference years.

    Both means come from sums and counts of readings, so a reading weighs the
    same in a month with few of them.  Without reference readings the normal is NULL.
    """
    rows = distinct_lines(_accepted(parsed).select("file_name", "offset", "ts", "degree"))
    months = rows.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("degree").alias("degrees")
    )
    # At most one row per year in each calendar month.
    calendar_month = Window.partitionBy("month")
    reference = F.col("year").between(first_year, last_year)
    degrees, readings = (F.sum(F.when(reference, F.col(c))).over(calendar_month) for c in ("degrees", "readings"))
    return months.select(
        "year", "month", "readings", (F.col("degrees") / F.col("readings")).alias("mean_degree"),
        F.try_divide(degrees, readings).alias("normal_degree"),
    )


def temperature_trend(normals: DataFrame) -> DataFrame:
    """``(month, years, degrees_per_decade)``: the slope of a straight line through
    the yearly means of every calendar month, each year weighing the same; NULL
    for a single year.  Input: ``monthly_temperature_normals``."""
    return normals.groupBy("month").agg(
        F.count(F.lit(1)).alias("years"),
        (10 * F.regr_slope("mean_degree", F.col("year").cast("double"))).alias("degrees_per_decade"),
    )
