"""Connected components over links held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.reports import save_table


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has ``a`` and ``b``; the smallest nodes themselves get no row.  Every round ties the neighbours of a node
    to the smallest of them, first all larger neighbours and then the smaller
    ones, so paths shorten by a constant factor each round.  Tables under
    ``work_dir`` hold the rounds, so a lost executor costs one step.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = save_table(links, f"{work_dir}/links-0.parquet")
    i = 0
    while True:
        i += 1
        both = links.union(links.select("b", "a"))
        nearest = save_table(
            both.groupBy("a").agg(
                F.least(F.min("b"), F.col("a")).alias("m"),
                F.count_if(F.col("b") < F.col("a")).alias("smaller"), F.count_if(F.col("b") > F.col("a")).alias("larger"),
            ),
            f"{work_dir}/nearest-{i}.parquet",
        )
        # Done when every node is either the smallest of its neighbours or tied to one such node alone.
        if nearest.where("smaller > 1 OR smaller = 1 AND larger > 0").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        nearest = nearest.select("a", "m")
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = save_table(large.union(nearest.where("a <> m")).distinct(), f"{work_dir}/larger-{i}.parquet")
        smallest = save_table(large.groupBy("a").agg(F.min("b").alias("m")), f"{work_dir}/smallest-{i}.parquet")
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = save_table(small.union(smallest).distinct(), f"{work_dir}/links-{i}.parquet")
