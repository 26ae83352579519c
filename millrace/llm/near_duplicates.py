"""Near-duplicate documents by min-max hashing of word shingles.

Each hash function gives two signature values, the smallest and the largest
hash of a document's shingles, so a signature takes half the hash evaluations.
Documents that agree on a band of values are candidates; a candidate link
counts only after both full shingle sets were compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.graphs import connected_components
from millrace.llm.words import Texts, hash_spans, mix, shingles, text_groups, words_of
from millrace.operators.joins import bounded_broadcast
from millrace.plans.common import run_dir
from millrace.sources.reports import save_table

# Rounds that compare each band with one leader. They join most of a large
# group at little cost; what they leave apart is compared exactly.
LEADER_ROUNDS = 3


@dataclass(frozen=True)
class Similarity:
    """Documents are near-duplicates when ``100 * intersection >= percent *
    union`` for their sets of ``words``-word shingles.

    With 32 bands of 5 values, a pair at 80 percent goes unseen with a
    probability of 3 in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their text's position, A-Z taken as a-z.

    A text with fewer than ``size`` words has one shingle, all its words.
    """
    words = words_of(texts)
    hashes = hash_spans(texts, words, fold_case=True)
    keys, whole = shingles(words, hashes, size)
    text = words.text
    count = np.diff(words.bounds)
    parts, owners = [keys[whole]], [text[whole]]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            parts.append(shingles(words, hashes, n)[0][words.bounds[:-1][short]])
            owners.append(short)
    keys, text = np.concatenate(parts), np.concatenate(owners)
    _, first = np.unique(mix(keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
    first = first[np.argsort(text[first], kind="stable")]
    return keys[first], text[first]


def _sign(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id``, the set's size, two keys that equal sets share, and its bands."""
    functions = -(-similarity.bands * similarity.rows // 2)
    factors = mix(np.arange(1, 2 * functions + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(1)):
                keys, text = shingle_sets(texts, similarity.words)
                size = np.bincount(text, minlength=len(texts))
                full = np.flatnonzero(size)
                values = np.zeros((2 * functions, len(full)), dtype=np.uint64)
                set_keys = np.zeros((2, len(texts)), dtype=np.uint64)
                if len(full):
                    first = (np.cumsum(size) - size)[full]
                    for i in range(functions):
                        hashed = (keys ^ factors[i]) * factors[functions + i]
                        np.minimum.reduceat(hashed, first, out=values[2 * i])
                        np.maximum.reduceat(hashed, first, out=values[2 * i + 1])
                    set_keys[0, full] = np.add.reduceat(mix(keys), first)
                    set_keys[1, full] = np.add.reduceat(mix(keys ^ factors[0]), first)
                bands = np.zeros((len(full), similarity.bands), dtype=np.uint64)
                for b in range(similarity.bands):
                    for row in values[b * similarity.rows: (b + 1) * similarity.rows]:
                        bands[:, b] = mix(bands[:, b] + row + np.uint64(b + 1))
                offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, similarity.bands, 0))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(size, pa.int64()),
                        *[pa.array(k.view(np.int64)) for k in set_keys],
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>"
    )


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node`` and its sorted shingle hashes as bytes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(1)):
                keys, text = shingle_sets(texts, size)
                cuts = np.searchsorted(text, np.arange(1, len(texts)))
                sets = [np.sort(k).tobytes() for k in np.split(keys, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sets, pa.binary())], ["node", "shingles"]
                )

    return docs.select("doc_id", "text").mapInArrow(build, "node long, shingles binary")


def _confirm(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return pairs.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _shingle_lists(sets: DataFrame) -> DataFrame:
    """``node``, ``component`` and the set as an array."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *lists]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                ["node", "component", "shingles"],
            )

    return sets.select("node", "component", "shingles").mapInArrow(
        unpack, "node long, component long, shingles array<long>"
    )


def _with_partners(heads: DataFrame, percent: int, work_dir: str) -> DataFrame:
    """The rows of ``heads`` whose shingle some set of another component may
    share closely enough.

    Pages of one template all hold its shingles, yet too little of each set
    follows them.  The smallest size and the largest rest among the sets of
    similar size show this without comparing the pages with each other.
    """
    # Similar sets differ in size by less than one class.
    width = F.lit(1.01 * 100 / percent)
    classed = heads.withColumn("class", F.floor(F.log("size") / F.log(width)))
    bounds = (
        classed.groupBy("shingle", "class")
        .agg(
            F.min("size").alias("size"), F.max("rest").alias("rest"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        )
        .select("shingle", F.explode(F.array(*[F.col("class") + i for i in (-1, 0, 1)])).alias("class"),
                F.struct("size", "rest", "low", "high").alias("bound"))
        .groupBy("shingle", "class").agg(F.collect_list("bound").alias("bounds"))
    )
    bounds = save_table(bounds, f"{work_dir}/bounds.parquet")
    size, rest, component = F.col("size"), F.col("rest"), F.col("component")
    partner = F.exists(
        "bounds",
        lambda b: ((b["low"] != component) | (b["high"] != component))
        & (F.least(rest, b["rest"]) * (100 + percent) >= (size + b["size"]) * percent),
    )
    return classed.join(bounds, ["shingle", "class"]).where(partner).select(heads.columns)


def _possible_pairs(sets: DataFrame, percent: int, work_dir: str) -> DataFrame:
    """Every pair of nodes in different components that may be similar enough:
    ``a, b`` and their components ``low, high``.

    All sets are put in one order: first the shingles that one component alone
    holds, then rare ones before common ones.  Similar sets meet within the
    first few shingles of this order, and at the first one that they share,
    enough of both sets must still follow.
    """
    held = _shingle_lists(sets).select(
        "node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    held = save_table(held, f"{work_dir}/held.parquet")
    mixed = (
        held.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("shingle", "n")
    )
    # Tables of their own, so that joins can split a shingle that many nodes share.
    mixed = save_table(mixed, f"{work_dir}/mixed.parquet")
    of_node = Window.partitionBy("node")
    # How much of the set follows, the shingle itself included.
    rest = F.count(F.lit(1)).over(of_node) - F.row_number().over(of_node.orderBy("n", "shingle")) + 1
    heads = save_table(
        held.join(mixed, "shingle").withColumn("rest", rest).where(F.col("rest") * 100 >= F.col("size") * percent)
        .select("shingle", "node", "component", "size", "rest"),
        f"{work_dir}/heads.parquet",
    )
    heads = save_table(_with_partners(heads, percent, work_dir), f"{work_dir}/near.parquet")
    x, y = heads.alias("x"), heads.alias("y")
    enough = F.least("x.rest", "y.rest") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & enough)
    return pairs.select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"),
        F.col("x.component").alias("low"), F.col("y.component").alias("high"),
    ).distinct()


def group_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Texts without words, NULL among them, are linked
    with nothing.  Rows that repeat a ``doc_id`` count as one document; rows
    without one are not linked and get a NULL component.

    Documents with equal sets are one node.  In each band, every node is
    compared with one leader, never with all others, and the leader leaves the
    band.  Further rounds compare nodes of one band that are still apart, under
    leaders drawn anew for each band.  Nodes of bands that then still hold
    several components are compared with every node that may be similar.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "near-duplicates")
    signed = save_table(_sign(docs, similarity), f"{work}/signed.parquet")
    nodes = save_table(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("key_1", "key_2")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
        f"{work}/nodes.parquet",
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    banded = save_table(banded.join(shared.select("band"), "band"), f"{work}/banded.parquet")

    components = save_table(
        banded.select("node", F.col("node").alias("component")).distinct(), f"{work}/candidates.parquet"
    )
    candidates = components.select(F.col("node").alias("doc_id"))
    texts = docs.join(bounded_broadcast(candidates), "doc_id", "left_semi")
    sets = save_table(_full_sets(texts, similarity.words), f"{work}/sets.parquet")

    def similar(pairs: DataFrame, step: str) -> DataFrame:
        """For linked components, the one they become part of."""
        pairs = save_table(pairs, f"{work}/pairs-{step}.parquet")
        both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        both = both.select(F.col("low").alias("a"), F.col("high").alias("b"), "x", "y")
        found = save_table(_confirm(both, similarity.percent), f"{work}/found-{step}.parquet")
        # Only components are linked further, so later rounds work on few rows.
        return connected_components(found, f"{work}/components-{step}").toDF("component", "into")

    component = F.coalesce("into", "component").alias("component")
    banded = banded.withColumn("component", F.col("node"))
    for i in range(LEADER_ROUNDS):
        rank = F.col("node") if i == 0 else F.xxhash64("node", "band", F.lit(i))
        leaders = (
            banded.groupBy("band")
            .agg(
                F.min(F.struct(rank.alias("rank"), "node", "component")).alias("leader"),
                F.min("component").alias("low"), F.max("component").alias("high"),
            )
            .where("low < high")
            .select("band", F.col("leader.node").alias("leader"), F.col("leader.component").alias("leader_component"))
        )
        # A table of its own, so that the join can split a band that many nodes share.
        leaders = save_table(leaders, f"{work}/leaders-{i}.parquet")
        led = save_table(banded.join(leaders, "band").where("node <> leader"), f"{work}/led-{i}.parquet")
        pairs = led.where("component <> leader_component").select(
            F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"),
            F.least("component", "leader_component").alias("low"),
            F.greatest("component", "leader_component").alias("high"),
        ).distinct()
        merged = similar(pairs, str(i))
        components = save_table(
            components.join(merged, "component", "left").select("node", component), f"{work}/merged-{i}.parquet"
        )
        banded = save_table(
            led.join(merged, "component", "left").select("band", "node", component), f"{work}/banded-{i}.parquet"
        )

    apart = banded.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = save_table(apart.select("band"), f"{work}/apart.parquet")
    if not apart.isEmpty():
        left = save_table(banded.join(apart, "band").select("node", "component").distinct(), f"{work}/left.parquet")
        merged = similar(_possible_pairs(sets.join(left, "node"), similarity.percent, work), "left")
        components = save_table(
            components.join(merged, "component", "left").select("node", component), f"{work}/merged-left.parquet"
        )

    grouped = nodes.select("key_1", "key_2", "node").join(components, "node", "left").select(
        "key_1", "key_2", F.coalesce("component", "node").alias("component_id")
    )
    grouped = save_table(grouped, f"{work}/grouped.parquet")
    return signed.drop("bands").join(grouped, ["key_1", "key_2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
