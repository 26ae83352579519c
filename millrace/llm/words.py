"""Words and lines of many texts at once, as arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken apart in groups of about this many bytes.
GROUP_BYTES = 4_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


@dataclass
class Texts:
    """Consecutive texts: ``first`` is the position of the first one in its
    batch, and text ``i`` has the bytes ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Spans:
    """Pieces of texts in order; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text(self) -> np.ndarray:
        """The text of each piece."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in groups of bounded size; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + group_bytes, side="right")) - 1)
        yield Texts(i, data[bounds[i]: bounds[j]], bounds[i: j + 1] - bounds[i])
        i = j


def words_of(texts: Texts) -> Spans:
    """Runs of bytes other than ASCII white space; none crosses two texts."""
    inner = ~SPACE[texts.data]
    edges = np.zeros(len(inner) + 1, dtype=bool)
    edges[1:-1] = inner[1:] != inner[:-1]
    edges[[0, -1]] = True
    edges[texts.bounds] = True
    edges = np.flatnonzero(edges)
    if not len(inner):
        edges = edges[:0]
    kept = inner[edges[:-1]] if len(edges) else np.zeros(0, dtype=bool)
    start, end = edges[:-1][kept], edges[1:][kept]
    return Spans(start, end, np.searchsorted(start, texts.bounds))


def lines_of(texts: Texts) -> Spans:
    """Lines between newlines, without them; every text has one at least."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([texts.bounds[1:], breaks]), kind="stable")
    # A text's first line starts at its bound; a newline before that bound
    # belongs to the text before, whose last line may be empty.
    counts = np.diff(np.searchsorted(breaks, texts.bounds)) + 1
    return Spans(start, end, np.concatenate([[0], np.cumsum(counts)]))


def hash_spans(texts: Texts, spans: Spans, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each piece's bytes; ``fold_case`` takes A-Z as a-z."""
    size = spans.end - spans.start
    total = int(size.sum())
    if not total:
        return np.zeros(len(spans), dtype=np.uint64)
    full = size > 0
    size, start = size[full], spans.start[full]
    first = np.cumsum(size) - size
    place = np.arange(total) - np.repeat(first, size)
    powers = np.full(int(size.max()), _MIX | np.uint64(1), dtype=np.uint64)
    np.multiply.accumulate(powers, out=powers)
    codes = (_FOLDED if fold_case else _CODES)[texts.data[place + np.repeat(start, size)]]
    out = np.zeros(len(spans), dtype=np.uint64)
    out[full] = mix(np.add.reduceat(codes * powers[place], first))
    return out


def sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingles(words: Spans, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row at every word, and which of these lie
    wholly in their text."""
    if len(hashes) < size:
        return np.zeros(len(hashes), dtype=np.uint64), np.zeros(len(hashes), dtype=bool)
    n = len(hashes) - size + 1
    out = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(size):
        out[:n] = mix(out[:n] * _MIX + hashes[i: i + n]) if i else hashes[:n]
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(hashes))
    return out, room >= size
