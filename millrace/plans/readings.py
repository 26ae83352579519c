"""Weather, search and free-text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.common import lines_of, publish, run_dir
from millrace.reports import search as Q
from millrace.reports import text as X
from millrace.reports import weather as H
from millrace.sources import parse_search_log as parse_search
from millrace.sources import parse_weather_readings as parse_weather
from millrace.sources import save_table, write_report, write_split


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_weather(lines_of(spark, tables_dir, "weather_readings"), distinct=False)


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_search(lines_of(spark, tables_dir, "search_log"), distinct=False)


def parse_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings parsed into time and degrees with reject reasons, one row per line."""
    return parse_weather(lines_of(spark, tables_dir, "weather_readings"))


def monthly_top_temperatures_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                 k: int = 2, files: int = 3) -> DataFrame:
    """Top readings per year and month, written as ``files`` files grouped by
    year (every year in exactly one file, rows sorted within it)."""
    out = output_dir or run_dir(spark, "monthly_top_temperatures")
    top = save_table(H.monthly_top_temperatures(_weather(spark, tables_dir), k), f"{out}/top.parquet")
    grouped = top.withColumn("year_group", F.pmod(F.col("year"), F.lit(files)))
    write_split(grouped, f"{out}/monthly_top_temperatures", files, ["year_group"],
                sort_by=["year", "month", "rank"], folder_key="year_group")
    return top


def yearly_hottest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hottest reading of every year, ties by earliest time."""
    return H.yearly_hottest_reading(_weather(spark, tables_dir))


def parse_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search lines parsed into typed fields with reject reasons, one row per line."""
    return parse_search(lines_of(spark, tables_dir, "search_log"))


def searches_per_user_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          files: int = 2) -> DataFrame:
    """Searches per user, written as ``files`` files split by user hash, each
    sorted by user id."""
    out = output_dir or run_dir(spark, "searches_per_user")
    per_user = save_table(Q.searches_per_user(_searches(spark, tables_dir)), f"{out}/per_user.parquet")
    write_split(per_user, f"{out}/searches_per_user", files, ["uid"], sort_by=["uid"])
    return per_user


def searches_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted searches and distinct users per day."""
    return Q.searches_per_day(_searches(spark, tables_dir))


def top_searchers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most accepted searches."""
    return Q.top_searchers(Q.searches_per_user(_searches(spark, tables_dir)), k)


def word_count_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Token counts of the text lines; fails if the report folder exists."""
    out = output_dir or run_dir(spark, "word_count")
    counts = save_table(X.word_count(lines_of(spark, tables_dir, "text_lines")), f"{out}/word_count.parquet")
    write_report(counts, f"{out}/word_count", mode="errorifexists")
    return counts


def monthly_temperature_normals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every month's mean temperature beside the 1991-2020 normal of its calendar month, published in order."""
    out = output_dir or run_dir(spark, "monthly_temperature_normals")
    return publish(H.monthly_temperature_normals(_weather(spark, tables_dir)), out, "monthly_temperature_normals",
                   order=["year", "month"])


def query_clicks_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Searches, users, mean result rank and most chosen result of every query, published."""
    out = output_dir or run_dir(spark, "query_clicks")
    return publish(Q.query_clicks(_searches(spark, tables_dir)), out, "query_clicks")


def trending_queries_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """The queries that gained most users since the day before, published by day and rank."""
    out = output_dir or run_dir(spark, "trending_queries")
    return publish(Q.trending_queries(_searches(spark, tables_dir), k), out, "trending_queries", order=["day", "rank"])


def temperature_trend_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Degrees per decade by which each calendar month has changed, published in order."""
    out = output_dir or run_dir(spark, "temperature_trend")
    months = H.monthly_temperature_normals(_weather(spark, tables_dir))
    return publish(H.temperature_trend(months), out, "temperature_trend", order=["month"])


def word_index_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every word the files that hold it, with a score for text search, published."""
    out = output_dir or run_dir(spark, "word_index")
    return publish(X.word_index(lines_of(spark, tables_dir, "text_lines")), out, "word_index")
