"""Hard negatives for training embeddings: close vectors with another label.

Scores are inner products of whole-number vectors, found by matrix products in
a residue number system: every component is reduced modulo a few small primes,
the products are taken in 32-bit floats, whose sums stay exact, and the Chinese
remainder theorem gives the signed scores back.  Which prime numbers are needed
follows from the lengths of the vectors.

Anchors meet all vectors in blocks: each pair of an anchor block and a vector
block is one small task that returns its best candidates only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import top_k_per_group
from millrace.scratch import keep

# The six largest primes below 1024.  Residues are at most 510 either way, so 64
# products add up to less than 2**24, where 32-bit floats are still exact.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
_DEPTH = 64

# Vectors of at most this squared length take part; scores then fit the primes.
MAX_SQUARED_LENGTH = 2**57

# Beyond every score.
_ANY = 2**62

# Components in a block of vectors; a block takes some 20 bytes for each.
BLOCK_COMPONENTS = 4_000_000

# Anchors and vectors compared at once.
_TILE = 2048

# Blocks for each task slot, so that small tables use the whole cluster too.
_BLOCKS_PER_SLOT = 2


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    return x - np.float32(prime) * np.rint(x * np.float32(1 / prime))


class Residues:
    """Whole-number vectors, one per row, as residues modulo the primes."""

    def __init__(self, vectors: np.ndarray, primes: tuple[int, ...]):
        half = [p // 2 for p in primes]
        self.parts = [((vectors + h) % p - h).astype(np.float32) for p, h in zip(primes, half)]
        self.primes = primes

    def __getitem__(self, rows) -> Residues:
        out = object.__new__(Residues)
        out.parts, out.primes = [p[rows] for p in self.parts], self.primes
        return out

    def products(self, other: Residues) -> np.ndarray:
        """The exact inner products of all rows with all rows of ``other``."""
        digits: list[np.ndarray] = []
        score, radix = np.int64(0), 1
        for prime, a, b in zip(self.primes, self.parts, other.parts):
            rest = np.float32(0)
            for i in range(0, a.shape[1], _DEPTH):
                rest = rest + _centred(a[:, i: i + _DEPTH] @ b[:, i: i + _DEPTH].T, prime)
            # A score is a sum of digits times the product of the primes before.
            weight = 1
            for earlier, digit in zip(self.primes, digits):
                rest = rest - _centred(digit * np.float32(weight), prime)
                weight = weight * earlier % prime
            digit = _centred(_centred(rest, prime) * np.float32(pow(radix, -1, prime)), prime)
            digits.append(digit)
            score = score + digit.astype(np.int64) * radix
            radix *= prime
        return score


def primes_for(a: np.ndarray, b: np.ndarray) -> tuple[int, ...]:
    """As many primes as the inner products of two sets of vectors can need."""
    longest = [math.sqrt(float((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for x in (a, b)]
    room = 2.1 * longest[0] * longest[1] + 3
    n = 1
    while math.prod(PRIMES[:n]) < room:
        n += 1
    return PRIMES[:n]


class _Best:
    """The first ``k`` candidates of every window: highest score first, then smallest id.

    ``low`` and ``high`` bound the scores of each window; a row of them belongs
    to one anchor, and unused windows are empty.  Candidates come in the order
    of their ids, so a later one never wins a tie.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.windows = low.shape[1]
        self.found = np.zeros((3, 0), dtype=np.int64)  # window, score, id

    def add(self, scores: np.ndarray, first: int, ids: np.ndarray, allowed: Callable) -> None:
        """Offer a tile of scores; its rows belong to the anchors from ``first``."""
        rows = slice(first, first + len(scores))
        low, high = self.low[rows], self.high[rows]
        at, of = np.nonzero((scores >= low.min(axis=1)[:, None]) & (scores <= high.max(axis=1)[:, None]))
        kept = allowed(at + first, of)
        at, of = at[kept], of[kept]
        score = scores[at, of]
        for w in range(self.windows):
            inside = (score >= low[at, w]) & (score <= high[at, w])
            new = np.stack([(at[inside] + first) * self.windows + w, score[inside], ids[of[inside]]])
            self.found = np.concatenate([self.found, new], axis=1)
        window, score, _ = self.found = self.found[:, np.lexsort((self.found[2], -self.found[1], self.found[0]))]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        # From now on only what beats a full window's last score matters.
        last = place == self.k - 1
        self.low.reshape(-1)[window[last]] = score[last] + 1
        self.found = self.found[:, place < self.k]


def _matrix(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Scaled and rounded down vectors; components that a vector lacks are 0."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    return out


def _tiles(n: int) -> Iterator[slice]:
    """Growing slices: the first ones fill the windows, which spares later work."""
    start, size = 0, _TILE // 8
    while start < n:
        yield slice(start, start + size)
        start, size = start + size, min(2 * size, _TILE)


_FOUND = "anchor_id long, low long, high long, vec_id long, score long"


def _compare(k: int, same_label: bool, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` vectors of a block for every anchor of a block and each of its windows."""

    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        width = max([0, *(pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in (anchors, vectors))])
        a, v = (_matrix(t.column("vector"), scale, width) for t in (anchors, vectors))
        (a_id, a_label), (v_id, v_label) = ([t.column(c).to_numpy() for c in ("vec_id", "label")] for t in (anchors, vectors))
        v, v_id, v_label = (x[np.argsort(v_id)] for x in (v, v_id, v_label))
        windows = anchors.column("windows").to_pylist()
        bounds = np.full((len(a), max(map(len, windows), default=0) or 1, 2), [_ANY, -_ANY], dtype=np.int64)
        for i, w in enumerate(windows):
            for j, x in enumerate(w):
                bounds[i, j] = x["low"], x["high"]
        best = _Best(bounds[:, :, 0], bounds[:, :, 1], k)
        primes = primes_for(a, v)
        a, v = Residues(a, primes), Residues(v, primes)
        for columns in _tiles(len(v_id)):
            block, ids, labels = v[columns], v_id[columns], v_label[columns]
            for first in range(0, len(a_id), _TILE):
                best.add(a[first: first + _TILE].products(block), first, ids,
                         lambda i, j: ((a_label[i] == labels[j]) == same_label) & (a_id[i] != ids[j]))
        window, score, vec_id = best.found
        anchor, w = np.divmod(window, best.windows)
        low, high = bounds[anchor, w].T
        return pa.table({"anchor_id": a_id[anchor], "low": low, "high": high, "vec_id": vec_id, "score": score})

    return run


def _best_of_all(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """The best ``k`` vectors for each anchor and window: ``anchor_id, low, high, vec_id, score, rank``.

    Each vector block meets each anchor block.  Anchors are few next to vectors,
    so their blocks are as large as memory allows and vectors are rarely sent twice.
    """
    counts = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_vectors, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    rows = max(1, BLOCK_COMPONENTS // max(1, width or 0, counts[1] or 0))
    slots = anchors.sparkSession.sparkContext.defaultParallelism
    n_blocks, n_anchor_blocks = max(_BLOCKS_PER_SLOT * slots, -(-n_vectors // rows)), max(1, -(-counts[0] // rows))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.select("*", block(n_anchor_blocks).alias("anchor_block"), every(n_blocks).alias("block"))
    right = vectors.select("*", block(n_blocks).alias("block"), every(n_anchor_blocks).alias("anchor_block"))
    keys = ["anchor_block", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(k, same_label, scale), _FOUND)
    return top_k_per_group(found, ["anchor_id", "low", "high"], [F.desc("score"), F.asc("vec_id")], k)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, one for each id.

    Left out are rows with a NULL id, label or vector, with a NULL or non-finite
    component, and vectors too long for 64-bit scores.  Of rows that share an
    id, the one with the smallest label and vector stays.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    squares = F.aggregate(x, F.lit(0.0), lambda s, c: s + F.pow(F.floor(c.cast("double") * scale).cast("double"), F.lit(2.0)))
    kept = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
    kept = kept.where(squares <= float(MAX_SQUARED_LENGTH))
    kept = kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row"))
    return kept.select("vec_id", F.col("_row.label").cast("long").alias("label"), F.col("_row.vector").alias("vector"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id, label, vector``; see ``usable_vectors`` for the rows
    that take part.  A score is the inner product of two vectors whose components
    were multiplied by ``scale`` and rounded down.  An anchor's positives are its
    ``positives`` best other vectors of the same label; a positive's negatives are
    the ``negatives`` best vectors of other labels that score between
    ``low_percent`` and ``high_percent`` of it.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; positives without negatives have no row.
    """
    rows = keep(usable_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(-_ANY), F.lit(_ANY)))
    best = _best_of_all(anchors.withColumn("windows", everything), rows, positives, True, scale)
    # Whole-number bounds of low * score / 100 and high * score / 100.
    score = F.col("score").cast("decimal(20,0)")
    low, high = F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100)
    best = keep(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                            window(low, high).alias("window")), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("window").alias("windows"))
    found = _best_of_all(keep(anchors.join(windows, "vec_id"), "anchors"), rows, negatives, False, scale)
    found = found.select("anchor_id", window(F.col("low"), F.col("high")).alias("window"), F.col("rank").cast("int").alias("rank"),
                         F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
