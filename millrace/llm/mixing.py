"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source_size`` times in the
mix.  The expected copies are summed up along the source, one random offset is
added, and a document is taken once for every whole number that its part of the
sum crosses.  So a document's copies never differ by more than one from what is
expected, and a source needs no random number per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import bounded_broadcast
from millrace.operators.running import running_sum
from millrace.scratch import keep

# A word: characters other than ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"

# Offsets are multiples of one part in so many, which adds exactly to any position.
_OFFSETS = 1024

_BY_SOURCE = F.asc_nulls_last


def measure_documents(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``row`` (the named columns), ``source``, ``size`` in words and a unique ``place``.

    A NULL text has no words.  The result is a table of its own, so the texts
    are read once.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return keep(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "source", size.alias("size"),
                    F.monotonically_increasing_id().alias("place")),
        "document-sizes",
    )


def source_sizes(documents: DataFrame) -> DataFrame:
    """``source, source_size, n_docs``: words and documents with words; NULL is a source."""
    return documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs")
    )


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by name, NULL last."""
    ranked = running_sum(sources.withColumn("_one", F.lit(1)), [_BY_SOURCE("source")], ["_one"], ["_rank"])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(cycle, (F.col("_rank") - 1) % len(weights))).select(*sources.columns, "weight")


def share_out(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: words to take of each source, by weight.

    The targets sum to the words of all sources.  None is above ``max_repeats``
    times its source; what a source can't take goes to the others by weight.
    So every target is the smaller of that limit and ``level * weight``.  Put in
    the order in which rising levels reach their limits, the sources before
    each one give a lower bound of the level, and the highest bound is the level.
    """
    limit = F.col("source_size") * max_repeats
    weighted = sources.where("weight > 0").withColumn("_limit", limit.cast("double"))
    order = [F.col("_limit") / F.col("weight"), _BY_SOURCE("source")]
    filled = running_sum(weighted, order, ["_limit", "weight"], ["_limits", "_weights"])
    total = sources.agg(F.sum("source_size")).scalar()
    all_weights = weighted.agg(F.sum("weight")).scalar()
    level = filled.agg(F.max(
        (total - F.col("_limits") + F.col("_limit")) / (all_weights - F.col("_weights") + F.col("weight"))
    )).scalar()
    return sources.withColumn("target", F.coalesce(F.least(limit.cast("double"), level * F.col("weight")), F.lit(0.0)))


def draw_copies(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``row, size, source_size, target, copies`` of every document.

    A source's documents are ranked by size and stand in line by rank: the odd
    ranks upwards, then the even ones downwards.  Neighbours are then of nearly
    equal size, so a source's words come within a long document of its target.
    Documents without words are never taken.  The same input and ``seed`` give
    the same copies.
    """
    ranked = running_sum(
        documents.withColumn("_one", (F.col("size") > 0).cast("long")),
        [_BY_SOURCE("source"), "size", "place"], ["_one"], ["_rank"],
    )
    starts = running_sum(targets, [_BY_SOURCE("source")], ["n_docs"], ["_upto"])
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(_OFFSETS)) / _OFFSETS
    starts = keep(starts.select(
        F.col("source").alias("_source"), "source_size", "target", "n_docs", (F.col("_upto") - F.col("n_docs")).alias("_start"),
        F.try_divide("target", "source_size").alias("_expected"), offset.alias("_offset"),
    ), "source-targets")
    joined = ranked.join(bounded_broadcast(starts), F.col("source").eqNullSafe(F.col("_source")))
    rank = F.col("_rank") - F.col("_start")
    position = F.when(rank % 2 == 1, (rank + 1) / 2).otherwise(F.col("n_docs") + 1 - rank / 2)
    after = F.floor(position * F.col("_expected") + F.col("_offset"))
    before = F.floor((position - 1) * F.col("_expected") + F.col("_offset"))
    copies = F.when(F.col("size") > 0, after - before).otherwise(0).cast("long")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(drawn: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``row``, one output row for each copy."""
    return drawn.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
