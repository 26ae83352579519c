"""Packing documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so the packing is solved on the
number of pieces of each length: a table of at most ``capacity`` rows, whatever
the corpus holds.  Every piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tokens import encoder, groups
from millrace.plans.common import run_dir
from millrace.sources.reports import save_table

# Pieces of one length are ranked in this many groups, so a length that many
# documents share is spread over tasks.
RANK_GROUPS = 64

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(
    docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int, text: str = "text"
) -> DataFrame:
    """Each document's ids and ``end_id``, in pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids`` with ``ids`` as little-endian
    unsigned 32-bit integers.  Only longer documents are cut; all their pieces
    but the first are full.  NULL and empty texts give the end id alone.
    Repeated ``doc_id`` values and a NULL ``doc_id`` are kept as they are.
    """
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        _cutter(tokenizer, end_id, capacity), PIECE_COLUMNS
    )


def _cutter(tokenizer: Broadcast, end_id: int, capacity: int) -> Callable:
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, texts in groups(batch.column(1).to_pylist()):
                rows: list[tuple] = []
                for key, ids in zip(keys[at:], encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    begin, stop, piece = 0, (n - 1) % capacity + 1, 0
                    while begin < n:
                        rows.append((key, piece, begin, stop - begin, ids[4 * begin: 4 * stop]))
                        begin, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[i] for r in rows], t)
                        for i, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return cut


@dataclass
class PackingPlan:
    """Where the pieces of each length go.

    Run ``i`` sends the pieces of length ``length[i]`` with ranks from
    ``first_rank[i]`` on, up to the next run of that length, to one sequence
    each from ``first_sequence[i]`` on, at ``offset[i]``.  Runs are sorted by
    length and rank.
    """

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int


@dataclass
class _Builder:
    used: np.ndarray
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def add(self, lengths: tuple[int, ...], n: int) -> None:
        """``n`` sequences that each hold one piece of each of ``lengths``."""
        offset = 0
        for length in lengths:
            self.runs.append((length, int(self.used[length]), self.sequences, offset))
            self.used[length] += n
            offset += length
        self.sequences += n


class _SumIndex:
    """Which available lengths sum to a number: one, two or three of them.

    ``left[n]`` pieces of length ``n`` are available.  ``shorter[total]`` is the
    shorter length of a pair that sums to ``total``, 0 if there is none; a
    triple is a length and an indexed pair.  Pieces only become fewer, so an
    entry holds until one of its lengths runs out and is then looked up anew.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.totals = np.arange(len(left))
        self.shorter = np.zeros(len(left), dtype=np.int64)
        for total in range(2, len(left)):
            self._refresh(total)

    def _refresh(self, total: int) -> None:
        pair = _pair(self.left, total)
        self.shorter[total] = pair[1] if pair else 0

    def available(self, lengths: tuple[int, ...]) -> int:
        """How many times all of ``lengths`` can be taken together."""
        return min(int(self.left[x]) // lengths.count(x) for x in set(lengths))

    def take(self, lengths: tuple[int, ...], n: int) -> None:
        for x in lengths:
            self.left[x] -= n

    def complement(self, length: int, gap: int) -> tuple[int, ...] | None:
        """Up to three lengths that sum to ``gap`` and are available beside a
        piece of ``length``, the longest first."""
        if gap == 0:
            return ()
        if self.available((length, gap)):
            return (gap,)
        pair = self._pair_beside((length,), gap)
        if pair:
            return pair
        longest = np.flatnonzero((self.left[:gap] > 0) & (self.shorter[gap - self.totals[:gap]] > 0))
        for x in longest[3 * longest >= gap][::-1].tolist():
            pair = self._pair_beside((length, x), gap - x)
            if pair:
                return (x, *pair)
        return None

    def _pair_beside(self, taken: tuple[int, ...], total: int) -> tuple[int, int] | None:
        short = int(self.shorter[total])
        if short and not self.available((total - short, short)):
            self._refresh(total)
            short = int(self.shorter[total])
        if not short or not self.available(taken):
            return None
        if self.available((*taken, total - short, short)):
            return total - short, short
        # The indexed pair needs a piece that is taken; another may not.
        free = self.left[: total + 1].copy()
        for x in taken:
            if x <= total:
                free[x] -= 1
        return _pair(free, total)


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Pack ``counts[n]`` pieces of each length ``n`` into few sequences.

    From the longest length down, the gap that a piece leaves is filled
    exactly by one, two or three available pieces whose lengths sum to it.
    Each such combination is used as often as its rarest member allows, so at
    most a few thousand combinations are looked up.  What has no exact
    complement is then packed by best fit, longest first.
    """
    left = counts.astype(np.int64).copy()
    built = _Builder(np.zeros(capacity + 1, dtype=np.int64))
    sums = _SumIndex(left)
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            others = sums.complement(length, capacity - length)
            if others is None:
                break
            combination = (length, *others)
            n = sums.available(combination)
            sums.take(combination, n)
            built.add(combination, n)
    _best_fit(left, capacity, built)
    runs = np.array(sorted(built.runs), dtype=np.int64).reshape(-1, 4)
    return PackingPlan(runs[:, 0], runs[:, 1], runs[:, 2], runs[:, 3], built.sequences)


def _pair(free: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths that sum to ``total``, the longest first."""
    short = np.arange(1, total // 2 + 1)
    found = (free[short] > 0) & (free[total - short] > 0)
    if total % 2 == 0 and len(short):
        found[-1] = free[total // 2] > 1
    at = int(np.argmax(found)) if found.any() else -1
    return None if at < 0 else (total - at - 1, at + 1)


def _best_fit(left: np.ndarray, capacity: int, built: _Builder) -> None:
    """Best fit, longest first, over groups of equally filled sequences."""
    open_at: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(left[1:])[::-1] + 1:
        n, length = int(left[length]), int(length)
        gap = length
        while n > 0 and gap <= capacity:
            if not open_at[gap]:
                gap += 1
                continue
            lengths, group = open_at[gap].pop()
            put = min(n, group)
            if group > put:
                open_at[gap].append((lengths, group - put))
            open_at[gap - length].append(((*lengths, length), put))
            n -= put
            gap = length if gap - length >= length else gap
        each = capacity // length
        if n >= each:
            open_at[capacity - each * length].append(((length,) * each, n // each))
        if n % each:
            open_at[capacity - n % each * length].append(((length,) * (n % each), 1))
    for groups_ in open_at:
        for lengths, n in groups_:
            built.add(lengths, n)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns, of any names but those added, pass through.  Offsets in
    a sequence are gapless from 0.  Repeated rows are separate pieces.  An
    empty table gives an empty one.
    """
    spark = pieces.sparkSession
    saved = save_table(
        pieces.select(
            F.struct("*").alias("row"), "doc_id", "piece", "length",
            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int").alias("group"),
        ),
        f"{run_dir(spark, 'pieces')}/pieces.parquet",
    )
    # At most capacity * RANK_GROUPS rows.
    sizes = saved.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n")).toPandas()
    table = np.zeros((capacity + 1, RANK_GROUPS), dtype=np.int64)
    table[sizes["length"], sizes["group"]] = sizes["n"]
    before = np.cumsum(table, axis=1) - table
    shared = spark.sparkContext.broadcast((before, plan_packing(table.sum(axis=1), capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        before, plan = shared.value
        length, rank = length.to_numpy(), rank.to_numpy() + before[length, group]
        wide = np.int64(1) << 48
        run = np.searchsorted(plan.length * wide + plan.first_rank, length * wide + rank, side="right") - 1
        return pd.DataFrame(
            {"sequence_id": plan.first_sequence[run] + rank - plan.first_rank[run], "offset": plan.offset[run]}
        )

    same = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    ranked = saved.select("row", "length", "group", (F.row_number().over(same) - 1).alias("rank"))
    return ranked.select("row", place("length", "group", "rank").alias("place")).select(
        "row.*", "place.sequence_id", "place.offset"
    )
