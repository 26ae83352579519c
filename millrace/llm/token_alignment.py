"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes.  The places where both end a token divide a
text into groups, and within a group every token of one side is linked with
every token of the other.  A pair of ids counts as often as documents hold it
linked.

Equal texts are brought together by a shuffle on the whole text, so each
distinct text is tokenized and aligned once and its pairs count once for every
copy.  Its results go back to the documents by a digest of the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tokens import groups, load_tokenizer
from millrace.scratch import keep

# Texts are aligned in blocks of about this many characters, which bounds the
# words that a worker remembers.
BLOCK_CHARS = 16_000_000

# So many pieces are encoded as one text.
_TOGETHER = 1000

# A piece of text begins at a space or newline after another character.
_PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_SPACES_IN_ROW = re.compile(r"\s[ \n]")

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]

_ALIGNED = (
    "block long, digest binary, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "words array<int>, uses array<int>, pairs array<long>, docs array<long>, "
    "link_bounds array<int>, link_pairs array<int>"
)


def load_tokenizers(spark: SparkSession, byte_file: str, piece_file: str, folder: str | None = None) -> tuple[Broadcast, Broadcast]:
    """A byte-level tokenizer's definition and a SentencePiece model (about two
    megabytes together) for the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], piece_file), "rb") as f:
        return load_tokenizer(spark, byte_file, folder), spark.sparkContext.broadcast(f.read())


class TokenizerPair:
    """Encodes pieces of texts with both tokenizers.

    Neither may have tokens that reach from a character into a space or newline
    after it; then a text's tokens are those of its pieces, one after the other.
    """

    def __init__(self, byte_definition: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        # Byte-level entries show visible characters of Latin-1 as they are and
        # the other bytes, in order, from U+0100.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = [self._a.id_to_token(i) for i in range(self._a.get_vocab_size())]
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        if any(re.search(r"[^ ] |\n", p) for p in pieces):
            raise ValueError("the model has pieces that hold a space after another character, or a newline")
        #: The bytes of every token.
        self.token_bytes = (
            [bytes(byte_of[c] for c in e) if set(e) <= byte_of.keys() else e.encode() for e in entries],
            [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.encode() for i, p in enumerate(pieces)],
        )
        self.sizes = tuple(np.array([len(x) for x in side]) for side in self.token_bytes)
        # Ids as text, after the sign that goes before them.
        self.written = tuple(
            {sign: np.array([f"{sign}{i}" for i in range(len(side))], dtype=object) for sign in signs}
            for side, signs in zip(self.token_bytes, (",;", ",|"))
        )
        self._before = len(self._b.encode("\n"))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both id sequences of all pieces in a row, and which pieces are restored
        exactly; the others have no ids."""
        # Pieces that end in white space must not meet the next one.
        open_ended = np.array([p[-1].isspace() for p in pieces])
        cuts = np.flatnonzero(open_ended | (np.arange(len(pieces)) % _TOGETHER == _TOGETHER - 1)) + 1
        cuts = np.unique(np.concatenate([[0], cuts, np.flatnonzero(open_ended), [len(pieces)]]))
        runs = ["".join(pieces[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
        ids = [], []
        exact = np.ones(len(pieces), dtype=bool)
        in_a = self._a.encode_batch_fast(runs, add_special_tokens=False)
        # The model puts a space before a text; the newline keeps it apart.
        in_b = self._b.encode(["\n" + r for r in runs], num_threads=1)
        for first, end, run, *sides in zip(cuts[:-1], cuts[1:], runs, (e.ids for e in in_a), (b[self._before:] for b in in_b)):
            data = run.encode()
            if all(b"".join(map(of.__getitem__, side)) == data for of, side in zip(self.token_bytes, sides)):
                for kept, side in zip(ids, sides):
                    kept.append(np.array(side, dtype=np.int64))
            elif end - first == 1:
                exact[first] = False
            else:
                for i in range(first, end):
                    *sides, exact[i: i + 1] = self.encode(pieces[i: i + 1])
                    for kept, side in zip(ids, sides):
                        kept.append(side)
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *ids[0]]), np.concatenate([none, *ids[1]]), exact


@lru_cache(maxsize=1)
def _tokenizer_pair(byte_definition: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_definition, piece_model)


def pieces_of(text: str) -> list[str]:
    """``text``, which starts with a space, cut before spaces and newlines that
    follow another character."""
    if "\0" in text or _SPACES_IN_ROW.search(text):
        return _PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class _Block(dict):
    """Aligned pieces of text by number, and the id pairs that they link."""

    def __init__(self, tokenizers: TokenizerPair):
        super().__init__()
        self._tokenizers = tokenizers
        self.exact = np.zeros(0, dtype=bool)
        self.groups: list[str] = []
        self.counts = np.zeros((len(_COUNTS), 0), dtype=np.int64)
        self.pairs: dict[int, int] = {}
        self.docs = np.zeros(0, dtype=np.int64)
        self.link_bounds, self.link_pairs = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that are new to the block, all at once."""
        self.update(zip(pieces, range(len(self), len(self) + len(pieces))))
        *ids, exact = self._tokenizers.encode(pieces)
        a, b = ids
        end_a, end_b = (np.cumsum(size[x]) for size, x in zip(self._tokenizers.sizes, ids))
        # A group ends where both sides end a token.
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        piece_ends = np.cumsum(np.where(exact, [len(p.encode()) for p in pieces], 0))
        groups_upto = np.concatenate([[0], np.searchsorted(end_a[last_a], piece_ends, side="right")])

        # Ids as text in the order of groups, those of the first side ahead.
        written = np.concatenate([
            np.where(new, of[sign][x], of[","][x])
            for of, sign, x, new in zip(self._tokenizers.written, ";|", ids, (_firsts(last_a), _firsts(last_b)))
        ])
        written = written[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        tokens_upto = (_bounds(n_a) + _bounds(n_b))[groups_upto].tolist()
        self.groups += ["".join(written[i:j])[1:] for i, j in zip(tokens_upto, tokens_upto[1:])]

        # Every token of the first side with every one of its group on the other.
        partners = n_b[group_a]
        keys = np.repeat(a << 32, partners) | b[_ranges(_bounds(n_b)[group_a], partners)]
        distinct, place = np.unique(keys, return_inverse=True)
        numbers = np.array([self.pairs.setdefault(k, len(self.pairs)) for k in distinct.tolist()], dtype=np.int64)
        self.docs = np.concatenate([self.docs, np.zeros(len(self.pairs) - len(self.docs), dtype=np.int64)])
        links_upto = _bounds(n_a * n_b)[groups_upto]
        self.link_pairs = np.concatenate([self.link_pairs, numbers[place]])
        self.link_bounds = np.concatenate([self.link_bounds, self.link_bounds[-1] + links_upto[1:]])
        counts = [_bounds(n_a)[groups_upto], _bounds(n_b)[groups_upto], groups_upto, links_upto]
        self.counts = np.concatenate([self.counts, np.diff(counts)], axis=1)
        self.exact = np.concatenate([self.exact, exact])

    def add(self, digests: list[bytes], texts: list[str], copies: list[int]) -> list[dict]:
        """The rows of some texts; the pairs of a text count once for each copy."""
        cut = [pieces_of(" " + t) if t else [] for t in texts]
        new = dict.fromkeys(chain.from_iterable(cut)).keys() - self.keys()
        if new:
            self.learn(sorted(new))
        rows = []
        for digest, pieces, n in zip(digests, cut, copies):
            row = {"digest": digest, "groups": "", "words": [], "uses": [], **dict.fromkeys(_COUNTS, 0)}
            rows.append(row)
            numbers = list(map(self.__getitem__, pieces))
            words, uses = np.unique(np.array(numbers, dtype=np.int32), return_counts=True)
            if not pieces or not self.exact[words].all():
                continue
            joined = ";".join(map(self.groups.__getitem__, numbers))
            row |= zip(_COUNTS, (self.counts[:, words] @ uses).tolist())
            row |= {"groups": hashlib.sha256(joined.encode()).hexdigest(), "words": words, "uses": uses.astype(np.int32)}
            first = self.link_bounds[words]
            linked = self.link_pairs[_ranges(first, self.link_bounds[words + 1] - first)]
            # A pair that occurs repeatedly is set to the same number each time.
            self.docs[linked] = self.docs[linked] + n
        return rows

    def summary(self) -> dict:
        """The row of the block itself: its pairs and the links of its pieces."""
        return {
            "pairs": np.fromiter(self.pairs, dtype=np.int64), "docs": self.docs,
            "link_bounds": self.link_bounds.astype(np.int32), "link_pairs": self.link_pairs.astype(np.int32),
        }


def _firsts(last: np.ndarray) -> np.ndarray:
    """Which items begin a group, from those that end one."""
    return np.concatenate([[True], last[:-1]])[: len(last)]


def _align_texts(byte_definition: Broadcast, piece_model: Broadcast, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizer_pair(byte_definition.value, piece_model.value)
        number = TaskContext.get().partitionId() << 32
        block, chars = _Block(tokenizers), 0

        def rows_of(*rows: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": number, **r} for r in rows], schema=schema)

        for batch in batches:
            digests, copies = batch.column("digest").to_pylist(), batch.column("copies").to_pylist()
            for first, texts in groups(t.as_py() for t in batch.column("text")):
                if chars >= BLOCK_CHARS:
                    yield rows_of(block.summary())
                    number, block, chars = number + 1, _Block(tokenizers), 0
                yield rows_of(*block.add(digests[first:], texts, copies[first:]))
                chars += sum(map(len, texts))
        yield rows_of(block.summary())

    return run


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _sum_links(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of the texts of one block from its pairs' counts."""
    summary = texts.filter(pc.is_null(texts.column("digest")))
    texts = texts.filter(pc.is_valid(texts.column("digest")))
    place = counts.column("place").to_numpy()
    pairs = _numbers(summary, "link_pairs")
    words, word_uses = _numbers(texts, "words"), _numbers(texts, "uses")
    sizes = pc.list_value_length(texts.column("words")).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    sums = []
    for name in ("is_best", "total"):
        value = np.zeros(len(place), dtype=np.int64)
        value[place] = counts.column(name).to_numpy()
        upto = np.concatenate([[0], np.cumsum(value[pairs])])[_numbers(summary, "link_bounds")]
        upto = np.concatenate([[0], np.cumsum(np.diff(upto)[words] * word_uses)])
        sums.append(upto[ends] - upto[ends - sizes])
    return texts.select(["digest", *_COUNTS, "groups"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_tokenizers(docs: DataFrame, byte_definition: Broadcast, piece_model: Broadcast) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text of ``docs``; returns measures and pair counts.

    Measures, one row for each distinct text by its ``digest`` (SHA-256 bytes):
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``; ``groups``, the SHA-256
    of the groups as ``a1,a2|b1;a3|b2,b3``; ``n_best``, the links whose pair
    counts most among those of its first id, ties included; and ``count_sum``,
    the counts of all links.  An empty text, or one that a tokenizer doesn't
    restore exactly, has zeros and no groups.  NULL texts have no row.

    Pair counts: ``a, b, total, is_best``, the documents that hold each pair linked.

    Each block of texts asks for the counts of its own pairs only, so neither
    the texts' links nor the table of pairs is ever in one place.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    texts = docs.where("text IS NOT NULL").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    texts = texts.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("digest"))
    schema = to_arrow_schema(_parse_datatype_string(_ALIGNED))
    aligned = keep(texts.mapInArrow(_align_texts(byte_definition, piece_model, schema), _ALIGNED), "aligned-texts")
    pairs = aligned.where("digest IS NULL").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "_p"))
    pairs = keep(pairs.select("block", "place", F.col("_p.pairs").alias("pair"), F.col("_p.docs").alias("docs")), "block-pairs")
    a = F.shiftright("pair", 32)
    totals = pairs.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn("a", a)
    # An id is paired with the ids of one vocabulary at most.
    best = F.max("total").over(Window.partitionBy("a"))
    totals = keep(totals.withColumn("is_best", (F.col("total") == best).cast("long")), "pair-counts")
    counts = pairs.join(totals, "pair").select("block", "place", "total", "is_best")
    measures = aligned.drop("pairs", "docs").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _sum_links, "digest binary, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )
    return keep(measures, "text-measures"), totals.select(
        "a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "total", F.col("is_best").cast("boolean").alias("is_best")
    )


def measures_of(docs: DataFrame, measures: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (the named columns of ``docs``) with its text's measures; NULL texts have zeros."""
    rows = keep(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.unhex(F.sha2("text", 256)).alias("digest")
    ), "document-digests")
    zeros = {c: 0 for c in [*_COUNTS, "n_best", "count_sum"]} | {"groups": ""}
    return rows.join(measures, "digest", "left").drop("digest").fillna(zeros)
