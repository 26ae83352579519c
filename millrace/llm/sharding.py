"""Dealing records to shards through a fixed number of virtual slots.

A record's slot depends on its key alone.  A small versioned table says which
shard holds each slot; rebalancing edits that table and moves whole slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096

SLOT_MAP_COLUMNS = "version int, virtual_slot int, shard int"


def virtual_slot(key: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its key (NULL is a key like others)."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, size: str = "size") -> dict[int, int]:
    """Total size of each slot in use: at most one row per slot."""
    rows = records.groupBy("virtual_slot").agg(F.sum(size).alias("size")).collect()
    return {r["virtual_slot"]: r["size"] for r in rows}


def assign_slots(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first slot map: the largest slots first, each to the emptiest shard.

    Slots without records are dealt out too, so later records have a shard.
    """
    heap = [(0, 0, s) for s in range(shards)]
    shard_of = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        total, n, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (total + sizes.get(slot, 0), n + 1, shard))
    return shard_of


def rebalance(
    shard_of: Mapping[int, int], sizes: Mapping[int, int], shards: int, tolerance: float = 0.02
) -> dict[int, int]:
    """An edited slot map for grown data or another number of shards.

    Slots of shards that no longer exist move, and the fullest shard gives
    slots to the emptiest while it exceeds the mean by more than
    ``tolerance``.  All other slots stay where they are.
    """
    edited = dict(shard_of)
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    homeless = []
    for slot, shard in edited.items():
        held[shard].append(slot) if shard < shards else homeless.append(slot)
    load = {s: sum(sizes.get(x, 0) for x in held[s]) for s in held}

    def move(slot: int, to: int) -> None:
        edited[slot] = to
        held[to].append(slot)
        load[to] += sizes.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: -sizes.get(s, 0)):
        move(slot, min(load, key=load.get))
    mean = sum(load.values()) / shards
    for _ in range(len(edited)):
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        fitting = [x for x in held[full] if 0 < sizes.get(x, 0) < gap]
        if load[full] <= mean * (1 + tolerance) or not fitting:
            break
        slot = min(fitting, key=lambda x: abs(gap / 2 - sizes[x]))
        held[full].remove(slot)
        load[full] -= sizes[slot]
        move(slot, empty)
    return edited


def save_slot_map(spark: SparkSession, path: str, shard_of: Mapping[int, int], version: int) -> DataFrame:
    """Append a version of the slot map to its table and return that version."""
    rows = [(version, slot, shard) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(rows, SLOT_MAP_COLUMNS).coalesce(1).write.mode("append").parquet(path)
    return read_slot_map(spark, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the slot map: ``virtual_slot, shard``."""
    table = spark.read.schema(SLOT_MAP_COLUMNS).parquet(path)
    return table.where(F.col("version") == version).select("virtual_slot", "shard")


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add each record's ``shard`` and its place there, ``slot``, from 0 without gaps.

    ``records`` has ``virtual_slot``.  Places count through the virtual slots
    of a shard, so no task handles more than one slot's records.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    # One row per virtual slot.
    starts = F.broadcast(
        slot_map.join(F.broadcast(counts), "virtual_slot").withColumn(
            "_start", F.coalesce(F.sum("_n").over(before), F.lit(0))
        ).drop("_n")
    )
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return records.withColumn("_inside", inside).join(starts, "virtual_slot").select(
        *records.columns, "shard", (F.col("_start") + F.col("_inside")).alias("slot")
    )
