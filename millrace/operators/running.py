"""Running totals over a total order, computed in parallel.

A plain ``sum(...) OVER (ORDER BY k)`` has no partition key, so Spark runs it
in a single task.  ``running_sum`` instead range-partitions the rows on the
order, sums inside each range, and adds the totals of all earlier ranges.
The only thing gathered in one place is one row per range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.scratch import keep

_PART = "_range_part"


def _sort_col(c: str | Column) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def running_sum(
    df: DataFrame,
    order: Sequence[str | Column],
    values: Sequence[str],
    names: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each column in ``values``, its sum over this row and all rows
    before it in ``order``.

    ``order`` must be a total order (unique per row); strings compare by code
    point.  ``names`` gives the output column names (default ``cum_<value>``).

    The range of each row is written down once: Spark samples the bounds, so
    ranging the rows twice could give two divisions.
    """
    names = list(names) if names else [f"cum_{v}" for v in values]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [_sort_col(c) for c in order]
    ranged = keep(df.repartitionByRange(n, *sort).withColumn(_PART, F.spark_partition_id()), "ranges")

    inside = Window.partitionBy(_PART).orderBy(*sort).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        *df.columns,
        F.col(_PART),
        *[F.sum(v).over(inside).alias(f"_local_{i}") for i, v in enumerate(values)],
    )
    totals = ranged.groupBy(_PART).agg(
        *[F.sum(v).alias(f"_total_{i}") for i, v in enumerate(values)]
    )
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        *[
            F.coalesce(F.sum(f"_total_{i}").over(earlier), F.lit(0)).alias(f"_offset_{i}")
            for i in range(len(values))
        ],
    )
    # offsets has one row per range partition, so broadcasting it is bounded.
    joined = local.join(F.broadcast(offsets), _PART, "left")
    return joined.select(
        *df.columns,
        *[
            (F.col(f"_local_{i}") + F.coalesce(F.col(f"_offset_{i}"), F.lit(0))).alias(name)
            for i, name in enumerate(names)
        ],
    )


def first_seen(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For each ``value``, the smallest ``keys`` tuple it occurs under.

    One grouped ``min`` over a struct: partial aggregation keeps the shuffle
    at one row per value and input partition, however skewed the values are.
    """
    first = df.groupBy(value).agg(F.min(F.struct(*keys)).alias("_first"))
    return first.select(value, *[F.col(f"_first.{k}").alias(k) for k in keys])


def cumulative_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "cumulative_n",
    partitions: int | None = None,
) -> DataFrame:
    """Distinct ``value``s seen under each key or any earlier key.

    Every value is counted once, at the first key it occurs under; a running
    sum of those counts over the ordered keys gives the cumulative distinct
    count.  Keys without new values still get a row.  Both come from a table of
    the distinct (key, value) pairs, so the input is read once.
    """
    pairs = keep(df.select(*keys, value).distinct(), "pairs")
    firsts = first_seen(pairs, keys, value)
    new_per_key = firsts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_new"))
    all_keys = pairs.select(*keys).distinct()
    full = all_keys.join(new_per_key, list(keys), "left").select(
        *keys, F.coalesce(F.col("_new"), F.lit(0)).cast("bigint").alias("_new")
    )
    out = running_sum(full, list(keys), ["_new"], [name], partitions)
    return out.select(*keys, F.col(name).cast("bigint").alias(name))
