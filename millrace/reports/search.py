"""Search activity reports over parsed search-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import top_k, top_k_per_group
from millrace.scratch import keep
from millrace.sources.lines import distinct_lines


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def searches_per_user(parsed: DataFrame) -> DataFrame:
    """``(uid, searches)``: accepted lines per user id exactly as written."""
    rows = distinct_lines(_accepted(parsed).select("file_name", "offset", "uid"))
    return rows.groupBy("uid").agg(F.count(F.lit(1)).alias("searches"))


def searches_per_day(parsed: DataFrame) -> DataFrame:
    """``(day, searches, users)`` over accepted lines with a readable time."""
    rows = distinct_lines(
        _accepted(parsed).where(F.col("ts").isNotNull()).select("file_name", "offset", "ts", "uid")
    )
    per_user = rows.groupBy(F.to_date("ts").alias("day"), "uid").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("searches"), F.count(F.lit(1)).alias("users")
    )


def top_searchers(per_user: DataFrame, k: int = 10) -> DataFrame:
    """``(uid, searches, rank)`` of the ``k`` busiest users, ties by uid."""
    top = top_k(per_user, [F.desc("searches"), F.asc("uid")], k)
    return top.select("uid", "searches", F.col("rank").cast("int").alias("rank"))


def query_clicks(parsed: DataFrame) -> DataFrame:
    """``(query, searches, users, mean_rank, top_url, top_url_searches)`` per exact
    query text; ``top_url`` is the result chosen most, ties by url.

    ``mean_rank`` leaves unreadable ranks out and is NULL if none is readable.
    Everything is taken from counts by query, url and user, so a popular query
    never has its lines in one task.
    """
    rows = distinct_lines(_accepted(parsed).select("file_name", "offset", "query", "url", "uid", "result_rank"))
    counts = keep(rows.groupBy("query", "url", "uid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("result_rank").alias("ranks"), F.count("result_rank").alias("n_ranks")
    ), "search-counts")
    urls = counts.groupBy("query", "url").agg(F.sum("n").alias("n"), F.sum("ranks").alias("ranks"), F.sum("n_ranks").alias("n_ranks"))
    queries = urls.groupBy("query").agg(
        F.sum("n").alias("searches"), F.try_divide(F.sum("ranks"), F.sum("n_ranks")).alias("mean_rank"),
        F.min(F.struct((-F.col("n")).alias("order"), "url")).alias("_top"),
    )
    users = counts.select("query", "uid").distinct().groupBy("query").agg(F.count(F.lit(1)).alias("users"))
    return queries.join(users, "query").select(
        "query", "searches", "users", "mean_rank", F.col("_top.url").alias("top_url"), (-F.col("_top.order")).alias("top_url_searches")
    )


def trending_queries(parsed: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, query, users, previous_users)``: the ``k`` queries of every day
    that gained most users since the calendar day before, ties by query.

    A day without any search on the day before has no rows.
    """
    pairs = _accepted(parsed).where("ts IS NOT NULL").select(F.to_date("ts").alias("day"), "query", "uid").distinct()
    users = keep(pairs.groupBy("day", "query").agg(F.count(F.lit(1)).alias("users")), "query-users")
    before = users.select(F.date_add("day", 1).alias("day"), "query", F.col("users").alias("previous_users"))
    gained = users.join(before.select("day").distinct(), "day", "left_semi").join(before, ["day", "query"], "left")
    gained = gained.fillna(0, "previous_users").where("users > previous_users")
    top = top_k_per_group(gained, ["day"], [F.desc(F.col("users") - F.col("previous_users")), F.asc("query")], k)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "query", "users", "previous_users")
