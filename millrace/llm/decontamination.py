"""Benchmark passages that leaked into documents, copied or edited.

The CGK embedding turns edit distance into Hamming distance: a random walk
reads a text, and after each character a random bit of that character decides
whether the walk stays or moves on.  Two edited copies soon walk in step again,
so they agree on most of what the walk reads.  Sampling some of its steps gives a
signature, taken from the start of every word.  An item is entered into as many
independent walks as its stated recall needs.  Where signatures of a document
and an item meet, the item-sized window around them is compared by exact edit
distance.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.words import SPACE, Spans, Texts, hash_spans, mix, text_groups
from millrace.scratch import keep

# The share of an item's characters that edits may change.
MAX_EDIT_SHARE = 0.2

# The share of copies with that many edits that the search is to find.
TARGET_RECALL = 0.9

# Steps of a walk, and how many of them are sampled.  A walk moves on at every
# second step on average.
STEPS = 36
SAMPLES = 24

# Items with fewer places to start from, or hardly longer than a walk, are
# searched word for word.
MIN_STARTS = 6
MIN_BYTES = 40

# The benchmark is searched in blocks of this many characters; an index takes
# some 20 bytes for each.
BLOCK_CHARS = 2_000_000

# Texts are searched in groups of this size, which fit a processor's cache.
GROUP_BYTES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.arange(1, 257, dtype=np.uint64)
# Bytes that a walk may read beyond the end of the last text.
_MARGIN = np.zeros(STEPS + 1, dtype=np.uint8)


def walks_needed(starts: int) -> int:
    """How many walks find an item with so many places to start from.

    A walk from one place meets an edited copy if what it reads, half as many
    characters as steps, is unchanged.
    """
    unchanged = (1 - MAX_EDIT_SHARE) ** (STEPS / 2)
    return math.ceil(math.log(1 - TARGET_RECALL) / (starts * math.log(1 - unchanged)))


@dataclass
class Walk:
    """One walk's signatures of a block of items: sorted ``keys`` with the item
    and the byte that each starts from, and filters for the key at two earlier steps."""

    keys: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    filters: dict[int, np.ndarray]


@dataclass
class ItemIndex:
    """A block of items.  ``trigrams`` is a filter for pairs of an item and three
    bytes in a row; ``verbatim`` has the short items by length in bytes."""

    ids: list[int]
    texts: list[str]
    sizes: np.ndarray
    edits: np.ndarray
    slack: np.ndarray
    shared_trigrams: np.ndarray
    trigrams: np.ndarray
    walks: list[Walk]
    verbatim: dict[int, dict[int, int]]


def _starts(texts: Texts) -> np.ndarray:
    """Where words begin, and every character of scripts that may have no spaces."""
    inner = ~SPACE[texts.data]
    after_space = np.ones(len(inner), dtype=bool)
    after_space[1:] = ~inner[:-1]
    after_space[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(inner & after_space | (texts.data >= 0xE0))


def _filter_for(keys: np.ndarray) -> np.ndarray:
    """A table of yes and no, small enough for a processor's cache, that says
    yes to all ``keys`` and to few others."""
    made = np.zeros(1 << max(12, (16 * len(keys)).bit_length()), dtype=bool)
    made[_filter_place(keys, made)] = True
    return made


def _filter_place(keys: np.ndarray, made: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(made).bit_length())).astype(np.int64)


def _sign(data: np.ndarray, at: np.ndarray, walk: int, filters: dict[int, np.ndarray] | None) -> tuple:
    """Walk from the bytes ``at``: the key of each, its start and its end.

    With ``filters``, starts whose key so far is no item's are left out early;
    without, the filters are made and returned as well.
    """
    # Bit ``t`` of a byte's number says whether step ``t`` moves past it.
    bits = mix(_CODES * _MIX + np.uint64(walk * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
    sampled = {0, *random.Random(walk).sample(range(1, STEPS), SAMPLES - 1)}
    start, place, key, made = at, at.copy(), np.zeros(len(at), dtype=np.uint64), {}
    for step in range(STEPS):
        read = data[place]
        if step in sampled:
            key ^= key >> np.uint64(29)
            key *= _MIX
            key += _CODES[read]
        place += (bits >> np.uint64(step) & np.uint64(1)).astype(np.int64)[read]
        if step in (STEPS // 2, 3 * STEPS // 4):
            if filters is None:
                made[step] = _filter_for(key * _MIX)
            else:
                kept = filters[step][_filter_place(key * _MIX, filters[step])]
                start, place, key = start[kept], place[kept], key[kept]
    return key, start, place, made


def _trigrams(data: np.ndarray, at: np.ndarray, item: np.ndarray) -> np.ndarray:
    """A number for the three bytes at ``at`` and the item with which they are looked up."""
    code = data[at].astype(np.uint64) << np.uint64(16) | data[at + 1].astype(np.uint64) << np.uint64(8) | data[at + 2]
    return mix(code + (item.astype(np.uint64) << np.uint64(24)))


def build_index(ids: list[int], items: list[str]) -> ItemIndex:
    """Enter every item from each of its words on, into as many walks as it needs."""
    lowered = pc.utf8_lower(pa.array(items, pa.string()))
    (texts,) = text_groups(lowered, group_bytes=1 << 40)
    data, at, sizes = np.append(texts.data, _MARGIN), _starts(texts), np.diff(texts.bounds)
    owner = np.searchsorted(texts.bounds, at, side="right") - 1
    starts = np.bincount(owner, minlength=len(items))
    by_walks = (starts >= MIN_STARTS) & (sizes >= MIN_BYTES)
    needed = np.array([walks_needed(n) if w else 0 for n, w in zip(starts.tolist(), by_walks.tolist())])
    chars = np.array([len(t) for t in lowered.to_pylist()])
    edits = (MAX_EDIT_SHARE * chars).astype(np.int64)
    # An edited character touches its own bytes and the two before it.
    char_bytes = np.array([max((len(c.encode()) for c in set(t)), default=1) for t in lowered.to_pylist()])

    walks = []
    for walk in range(needed.max(initial=0)):
        entered = needed[owner] > walk
        key, start, end, filters = _sign(data, at[entered], walk, None)
        item = owner[entered]
        inside = np.flatnonzero(end <= texts.bounds[1:][item])
        order = inside[np.argsort(key[inside], kind="stable")]
        offset = (start - texts.bounds[:-1][item])[order]
        walks.append(Walk(key[order], item[order].astype(np.int32), offset.astype(np.int32), filters))

    trigrams = _filter_for(_trigrams(data, np.arange(len(texts.data)), np.repeat(np.arange(len(items)), sizes)))
    short = np.flatnonzero(~by_walks & (starts > 0))
    spans = Spans(texts.bounds[:-1][short], texts.bounds[1:][short], np.zeros(0))
    verbatim: dict[int, dict[int, int]] = {}
    for item, code in zip(short.tolist(), hash_spans(texts, spans).tolist()):
        verbatim.setdefault(int(sizes[item]), {})[code] = item
    return ItemIndex(
        ids, lowered.to_pylist(), sizes, edits, edits * char_bytes, sizes - 2 - edits * (char_bytes + 2), trigrams, walks, verbatim
    )


def edit_distance_within(item: str, window: str) -> int:
    """The fewest edits that turn ``item`` into a part of ``window``.

    Columns of the edit table are bit vectors, one bit per character of the
    item, which move on by whole-number arithmetic.
    """
    n = len(item)
    if not n:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << n) - 1, 1 << n - 1
    up, down, score = every, 0, n
    best = n
    for c in window:
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right = down | ~(diagonal | up) & every
        left = up & diagonal
        score += bool(right & last) - bool(left & last)
        best = min(best, score)
        right, left = right << 1 & every, left << 1 & every
        up, down = left | ~(diagonal | right) & every, right & diagonal
    return best


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _windows(data: np.ndarray, at: np.ndarray, texts: Texts, index: ItemIndex) -> np.ndarray:
    """Windows that may hold an item: text, item, first byte and end of each."""
    found = [np.zeros((3, 0), dtype=np.int64)]
    for walk, entries in enumerate(index.walks):
        key, start, *_ = _sign(data, at, walk, entries.filters)
        first = np.searchsorted(entries.keys, key, side="left")
        n = np.searchsorted(entries.keys, key, side="right") - first
        entry, start = _ranges(first, n), np.repeat(start, n)
        text = np.searchsorted(texts.bounds, start, side="right") - 1
        item = entries.items[entry].astype(np.int64)
        # Places that the same window covers count once.
        found.append(np.stack([text, item, (start - entries.starts[entry]) // (index.slack[item] + 1)]))
    text, item, place = np.unique(np.concatenate(found, axis=1), axis=1)
    slack = index.slack[item]
    begin = np.maximum(place * (slack + 1) - slack, texts.bounds[text])
    end = np.minimum((place + 1) * (slack + 1) + index.sizes[item] + slack, texts.bounds[text + 1])
    # A copy with few edits still has most of the item's trigrams.
    size = np.maximum(end - begin - 2, 0)
    begin, size, end, text, item, slack = (x[size > 0] for x in (begin, size, end, text, item, slack))
    if not len(item):
        return np.zeros((4, 0), dtype=np.int64)
    seen = index.trigrams[_filter_place(_trigrams(data, _ranges(begin, size), np.repeat(item, size)), index.trigrams)]
    seen = np.concatenate([[0], np.cumsum(seen)])
    last = np.cumsum(size)
    copy_end = np.minimum(np.arange(last[-1]) + np.repeat(index.sizes[item] + slack, size), np.repeat(last, size))
    most = np.maximum.reduceat(seen[copy_end] - seen[:-1], last - size)
    return np.stack([text, item, begin, end])[:, most >= index.shared_trigrams[item]]


def _short_items(data: np.ndarray, at: np.ndarray, texts: Texts, index: ItemIndex) -> Iterator[tuple[int, int]]:
    """Text and item of every short item that stands somewhere as whole words."""
    text = np.searchsorted(texts.bounds, at, side="right") - 1
    for size, items in index.verbatim.items():
        inside = at + size <= texts.bounds[text + 1]
        begin, of = at[inside], text[inside]
        following = np.where(begin + size < texts.bounds[of + 1], data[begin + size], 32)
        ends = ~((following >= 48) & (following <= 57) | (following >= 97) & (following <= 122))
        begin, of = begin[ends], of[ends]
        codes = hash_spans(texts, Spans(begin, begin + size, np.zeros(0)))
        hits = np.isin(codes, np.array(list(items), dtype=np.uint64))
        yield from {(t, items[c]) for t, c in zip(of[hits].tolist(), codes[hits].tolist())}


def _leaks(texts: Texts, index: ItemIndex) -> list[tuple[int, int, int]]:
    """Text, item and edits of every leak in a group of texts."""
    data, at = np.append(texts.data, _MARGIN), _starts(texts)
    leaks = {leak: 0 for leak in _short_items(data, at, texts, index)}
    for text, item, begin, end in _windows(data, at, texts, index).T.tolist():
        if (text, item) not in leaks:
            edits = edit_distance_within(index.texts[item], texts.data[begin:end].tobytes().decode(errors="ignore"))
            if edits <= index.edits[item]:
                leaks[text, item] = edits
    return [(text, index.ids[item], edits) for (text, item), edits in leaks.items()]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, items, chars = [], [], 0
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    for row in rows.toLocalIterator():
        ids.append(row["item_id"])
        items.append(row["text"])
        chars += len(row["text"])
        if chars >= BLOCK_CHARS:
            yield ids, items
            ids, items, chars = [], [], 0
    if ids:
        yield ids, items


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: documents that hold a benchmark item.

    A document holds an item when some part of it differs from the item by
    edits of at most a fifth of the item's characters, case aside; ``edits``
    counts those of the first such place found.  At least TARGET_RECALL of the
    copies with that many edits are found, nearly all with fewer, and all
    verbatim ones.  Short items (see MIN_STARTS and MIN_BYTES) are found
    verbatim, as whole words.

    Every item is searched in every whole text.  The benchmark goes to the tasks
    in blocks of bounded size, each with a pass of its own over the documents.
    NULL and empty texts hold nothing; repeated rows are reported once each.
    """
    spark = docs.sparkSession
    leaks = spark.createDataFrame([], "doc_id long, item_id long, edits int")
    for ids, items in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(build_index(ids, items))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in text_groups(pc.utf8_lower(batch.column(1)), GROUP_BYTES):
                    rows = _leaks(texts, shared.value)
                    if rows:
                        text, item, edits = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array([texts.first + t for t in text])),
                                pa.array(item, pa.int64()), pa.array(edits, pa.int32()),
                            ],
                            ["doc_id", "item_id", "edits"],
                        )

        found = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits int")
        leaks = leaks.union(keep(found, "leaks"))
        shared.unpersist()
    return leaks
