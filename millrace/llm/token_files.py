"""Token-id files in Simple-8b words.

A Simple-8b word has 64 bits: a 4-bit selector and 60 bits that hold as many
values as fit at one width.  Values are coded in blocks of 256, and a chunk of
blocks lists the word at which each block begins, so all blocks are coded and
decoded side by side.  Files are Parquet tables with one row per chunk, which
Spark commits whole, also when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tokens import encoder, groups

# Values per word; each has 60 // count bits.  The selector is the index.
# Selector 0 marks an escape: its payload is the place of a value of more than
# 60 bits at the end of the chunk.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = np.array([60, *(60 // COUNTS[1:])])

BLOCK = 256

CHUNK_TOKENS = 131_072

CHUNK_COLUMNS = (
    "part int, chunk int, first long, doc_ids array<long>, lengths array<long>, n_tokens long, data binary"
)


def encode_chunk(values: np.ndarray) -> bytes:
    """``values`` as a chunk: their number, the number of words, the first word
    of each block, the words, and then the escaped values."""
    n, most = len(values), int(COUNTS[-1])
    blocks = -(-n // BLOCK)
    # A row per block, with zeros after its values.
    table = np.zeros((blocks, BLOCK + most), dtype=np.uint64)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint64)
    padded[:n] = values
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    selector = (table[:, :BLOCK] >> np.uint64(60) == 0).astype(np.int8)
    # The more values a word holds, the narrower they are, so a position that
    # fails at one count fails at all higher ones.
    top, done, flat = table[:, :BLOCK].copy(), 1, table.ravel()
    dense = 5
    for s in range(2, dense):
        for j in range(done, int(COUNTS[s])):
            np.maximum(top, table[:, j: BLOCK + j], out=top)
        done = int(COUNTS[s])
        selector[top < np.uint64(1 << int(WIDTHS[s]))] = s
    # Few positions are left for the narrow widths; only they are looked at.
    at = np.flatnonzero(top < np.uint64(1 << int(WIDTHS[dense])))
    top, cells = top.ravel()[at], at + at // BLOCK * most
    for s in range(dense, len(COUNTS)):
        for j in range(done, int(COUNTS[s])):
            top = np.maximum(top, flat[cells + j])
        done = int(COUNTS[s])
        fits = top < np.uint64(1 << int(WIDTHS[s]))
        at, top, cells = at[fits], top[fits], cells[fits]
        selector.ravel()[at] = s

    step = np.maximum(COUNTS, 1)[selector].ravel()
    at = np.arange(blocks) * BLOCK
    stop = np.minimum(at + BLOCK, n)
    is_start = np.zeros(blocks * BLOCK, dtype=bool)
    while len(at):
        is_start[at] = True
        at = at + step[at]
        inside = at < stop
        at, stop = at[inside], stop[inside]
    starts = np.flatnonzero(is_start)
    chosen = selector.ravel()[starts]
    cells = starts + starts // BLOCK * most
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen > 0]):
        rows = np.flatnonzero(chosen == s)
        word, cell = words[rows], cells[rows]
        for j in range(int(COUNTS[s])):
            word |= flat[cell + j] << np.uint64(j * WIDTHS[s])
        words[rows] = word
    escaped = chosen == 0
    words[escaped] = np.arange(escaped.sum(), dtype=np.uint64)
    first_words = np.searchsorted(starts, np.arange(blocks) * BLOCK)
    parts = [np.array([n, len(words)]), first_words, words, flat[cells[escaped]]]
    return np.concatenate([p.astype("<u8") for p in parts]).tobytes()


def decode_chunk(data: bytes) -> np.ndarray:
    """The values of a chunk, all words of a selector at a time."""
    chunk, most = np.frombuffer(data, dtype="<u8"), int(COUNTS[-1])
    n, n_words = int(chunk[0]), int(chunk[1])
    blocks = -(-n // BLOCK)
    first_words = chunk[2: 2 + blocks].astype(np.int64)
    words, escaped = chunk[2 + blocks: 2 + blocks + n_words], chunk[2 + blocks + n_words:]
    selector = (words >> np.uint64(60)).astype(np.int8)
    counts = np.maximum(COUNTS, 1)[selector]
    before = np.cumsum(counts) - counts
    # The last word of a block may hold zeros after the block's values.
    per_block = np.diff(first_words, append=n_words)
    cells = before + np.repeat(np.arange(blocks) * (BLOCK + most) - before[first_words], per_block)
    out = np.zeros(blocks * (BLOCK + most), dtype=np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        word, cell = words[rows], cells[rows]
        if s == 0:
            out[cell] = escaped[word.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(int(COUNTS[s])):
            out[cell + j] = word >> np.uint64(j * WIDTHS[s]) & mask
    return out.reshape(blocks, BLOCK + most)[:, :BLOCK].ravel()[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int) -> None:
    """Write the ids of each text and ``end_id`` under ``path``, in ascending ``doc_id`` order.

    NULL texts count as empty and give the end id alone; a NULL ``doc_id``
    comes first; repeated ones stay next to each other.  ``part`` numbers the
    ranges of ``doc_id`` in order and ``first`` counts the ids before a chunk
    in its part.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            data = encode_chunk(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = (part, chunk, first, keys, lengths, sum(lengths), data)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, kinds)],
                ["part", "chunk", "first", "doc_ids", "lengths", "n_tokens", "data"],
            )

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for at, texts in groups(batch.column(1).to_pylist()):
                for key, x in zip(doc_ids[at:], encode(texts)):
                    keys.append(key)
                    ids.append(x + end)
                    held += len(x) // 4 + 1
                    if held >= CHUNK_TOKENS:
                        yield flush()
                        chunk, first, keys, ids, held = chunk + 1, first + held, [], [], 0
        if keys:
            yield flush()

    ordered.mapInArrow(write, CHUNK_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNK_COLUMNS).parquet(path)
    # One row per part, which is one per writing task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, lengths, data in zip(*(c.to_pylist() for c in batch.columns)):
                ids = decode_chunk(data).astype("<u4").tobytes()
                stops = np.cumsum(lengths)
                starts = stops - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(starts + first, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[4 * a: 4 * b] for a, b in zip(starts, stops)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        chunks.join(F.broadcast(parts), "part")
        .select((F.col("first") + F.col("_before")).alias("first"), "doc_ids", "lengths", "data")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    )
