"""Tokenizing whole texts inside Spark tasks."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from sys import getsizeof

from pyspark import Broadcast
from pyspark.sql import SparkSession

# White space as tokenizers see it: the four separator control characters
# count as white space in Python, but not in the tokenizers' patterns.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|[^\S\x1c-\x1f]+")
_LONG_SPACE = re.compile(r"[ \n](?:\s|$)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"([ \n]?)([{_LETTERS}]+)([!-&(-/:-@[-`{{-~]{{0,4}})")

# What each Python worker remembers at most, and the longest words worth it:
# in text without spaces a "word" is a whole line, which hardly occurs again.
MAX_REMEMBERED_BYTES = 160_000_000
MAX_WORD_CHARS = 40

# A place in the dictionary, at its emptiest.
_SLOT_BYTES = 60

# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 4_000_000

_encoders: dict[str, "WordEncoder"] = {}


def load_tokenizer(spark: SparkSession, file_name: str, folder: str | None = None) -> Broadcast:
    """The tokenizer definition (one or two megabytes of JSON) for the tasks.

    ``folder`` defaults to the TOKENIZER_DIR environment variable; only the
    driver needs to reach it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder(dict):
    """Encodes texts into ids, remembering the ids of words.

    It suits tokenizers whose pieces never cross from a word into the white
    space after it, nor from a letter into the punctuation that ends its word.
    Byte-level and word-end BPE tokenizers are of this kind, so a text is the
    chain of its words and a word seen before need not be encoded again.
    """

    def __init__(self, definition: str, max_bytes: int = MAX_REMEMBERED_BYTES):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._max_bytes = max_bytes
        self._bytes = 0
        self._marks = {"": b"", " ": b"", "\n": self._encode("\n")}
        # How the model sees plain letters and a space before them.
        letters = [chr(c) for c in range(256) if re.match(f"[{_LETTERS}]", chr(c))]
        self._seen_as = {ord(c): self._piece(c) for c in letters}
        self._signs = {"": "", "\n": "", " ": self._piece(" a").removesuffix(self._piece("a"))}

    def _piece(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(map(self.__getitem__, _chunks(t))) for t in texts]

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            # Plain letters are one piece, which the model alone splits.
            space, letters, marks = plain.groups()
            piece = self._signs[space] + letters.translate(self._seen_as)
            ids = _packed([t.id for t in self._model.tokenize(piece)])
            if marks not in self._marks:
                self._marks[marks] = self._encode(marks)
            ids = self._marks[space] + ids + self._marks[marks]
        else:
            ids = self._encode(word)
        if len(word) <= MAX_WORD_CHARS:
            self._bytes += getsizeof(word) + getsizeof(ids) + _SLOT_BYTES
            if self._bytes > self._max_bytes:
                self.clear()
                self._bytes = 0
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _chunks(text: str) -> list[str]:
    """Words, each with the white space before it; white space may come last."""
    if "\0" in text or _LONG_SPACE.search(text):
        return _CHUNK.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def groups(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (NULL as empty) in groups of bounded size, with the
    position of each group's first text."""
    first, group, chars = 0, [], 0
    for i, t in enumerate(texts):
        group.append(t or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield first, group
            first, group, chars = i + 1, [], 0
    if group:
        yield first, group
