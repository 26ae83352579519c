"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import bounded_broadcast
from millrace.plans.common import run_dir
from millrace.sources.reports import save_table

MIN_SITES = 10

# 2 ** 9 registers err by 4.6 percent, so estimates within a quarter of the
# threshold are more than five standard errors wide and are counted exactly.
SKETCH_BITS = 9
UNSURE_SHARE = 0.25


def shared_lines(lines: DataFrame, work_dir: str, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines that occur on ``min_sites`` distinct sites or more.

    ``lines`` has ``line`` and ``site``, both hashes.  Each task sketches the
    sites of its lines and the sketches are merged per line, so a line that is
    everywhere costs one row a task.  Only lines near the threshold have their
    sites counted one by one.
    """
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    sketched = lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= min_sites * (1 - UNSURE_SHARE))
    sketched = save_table(sketched, f"{work_dir}/sketched.parquet")
    sure = F.col("sites") > min_sites * (1 + UNSURE_SHARE)
    unsure = bounded_broadcast(sketched.where(~sure).select("line"))
    exact = (
        lines.join(unsure, "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites)
    )
    return save_table(sketched.where(sure).select("line").union(exact.select("line")), f"{work_dir}/shared.parquet")


def _flags(places: Column) -> Column:
    """Sorted places as an array that is true at each of them, up to the last."""
    before = F.slice(F.concat(F.array(F.lit(-1)), places), F.lit(1), F.size(places))
    return F.flatten(
        F.transform(
            F.arrays_zip(places.alias("at"), before.alias("before")),
            lambda x: F.concat(F.array_repeat(F.lit(False), x["at"] - x["before"] - 1), F.array(F.lit(True))),
        )
    )


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without boilerplate lines: ``row``, a struct of its columns
    with the new ``text``, and ``n_removed``.

    A line is boilerplate when it occurs on ``min_sites`` distinct values of
    ``site`` or more; lines without a word are left alone, and a NULL site is
    a site like others.  A document without a line of its own is a copy of a
    page, which near-duplicate detection handles: it stays whole.  NULL and
    empty texts stay as they are.
    """
    work = run_dir(docs.sparkSession, "site-lines")
    key = F.xxhash64("doc_id", "text")
    # Counted before the lines are taken apart, so once a document.
    counted = docs.select(
        key.alias("_key"), F.xxhash64(site).alias("site"), "text",
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D][^\n]*")).alias("n_lines"),
    )
    lines = counted.select(
        "_key", "site", "n_lines", F.posexplode(F.split("text", "\n", -1)).alias("at", "words")
    ).where(F.col("words").rlike(r"[^\x20\x09-\x0D]"))
    lines = save_table(
        lines.select("_key", "site", "n_lines", "at", F.xxhash64("words").alias("line")), f"{work}/lines.parquet"
    )
    shared = bounded_broadcast(shared_lines(lines, work, min_sites))
    # Copies of a row share a key and give each of their lines once.
    found = lines.join(shared, "line", "left_semi").select("_key", "n_lines", "at").distinct()
    removed = (
        found.groupBy("_key").agg(F.collect_list("at").alias("_at"), F.first("n_lines").alias("n_lines"))
        .where(F.size("_at") < F.col("n_lines"))
        .select("_key", F.size("_at").alias("n_removed"), _flags(F.sort_array("_at")).alias("_gone"))
    )
    removed = save_table(removed, f"{work}/removed.parquet")
    rest = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda line, i: ~F.coalesce(F.get("_gone", i), F.lit(False))), "\n"
    )
    # What is removed grows with the corpus, so it is never broadcast.
    removed = removed.hint("merge")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)
    return docs.select(F.struct("*").alias("row"), key.alias("_key"), "text").join(removed, "_key", "left").select(
        F.col("row").withField("text", text).alias("row"), F.coalesce("n_removed", F.lit(0)).alias("n_removed")
    )
