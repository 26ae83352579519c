"""Quality rules: how much of a document is content, line by line.

A conditional random field labels the lines of a document as content or
boilerplate.  A document is kept when enough of it is content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.crf import Crf, fit_crf
from millrace.llm.words import SPACE, Texts, hash_spans, lines_of, shingles, sum_by, text_groups, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Labelled documents that the model is fitted on, and their longest text.
TRAINING_DOCUMENTS = 1_000
TRAINING_CHARS = 20_000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_SHOUTS = np.isin(np.arange(256), list(b"!"))
_ENDS = np.isin(np.arange(256), list(b".!?:;\"')"))

# Upper bounds of the classes of each measure of a line.
_CLASSES = {
    "symbols": (0.0, 0.02, 0.08),
    "capitals": (0.02, 0.15, 0.5),
    "digits": (0.02, 0.2),
    "shouts": (0.0, 0.02),
    "repeated": (0.05, 0.3, 0.7),
    "doubled": (0.02, 0.1, 0.3),
    "words": (0, 3, 10, 30),
    "word_bytes": (2.5, 4, 9, 14),
    "closed": (0,),
}
N_FEATURES = sum(len(c) + 1 for c in _CLASSES.values())

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


def _measure(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text, and the features, bounds and sizes of all lines."""
    data, words, lines = texts.data, words_of(texts), lines_of(texts)
    hashes = hash_spans(texts, words)
    n_words = np.diff(words.bounds)

    # Words in windows of three that occur twice or more in their text.
    keys, whole = shingles(words, hashes, 3)
    at = np.flatnonzero(whole)
    keys = keys[at] + words.text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = np.zeros(len(words) + 2, dtype=bool)
    for i in range(3):
        repeated[at[twice] + i] = True
    repeated = repeated[: len(words)]

    doubled = np.zeros(len(words), dtype=bool)
    doubled[1:] = hashes[1:] == hashes[:-1]
    word_bounds = np.append(np.searchsorted(words.start, lines.start), len(words))
    line_words = np.diff(word_bounds)
    filled = line_words > 0
    line_keys = hash_spans(texts, lines) + lines.text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, first = np.unique(line_keys[filled], return_index=True)
    new_line = np.zeros(len(lines), dtype=bool)
    new_line[np.flatnonzero(filled)[first]] = True

    lead = np.ones(len(data), dtype=bool)
    np.not_equal(data & 0xC0, 0x80, out=lead)
    counts = {
        "n_words": n_words,
        "word_chars": sum_by(lead & ~SPACE[data], texts.bounds),
        "n_symbols": sum_by(SYMBOLS[data], texts.bounds),
        "n_dup_lines": sum_by(filled & ~new_line, lines.bounds),
        "n_repeat_words": sum_by(repeated, words.bounds),
    }

    size = np.maximum(lines.end - lines.start, 1)
    byte_bounds = np.append(lines.start, len(data))
    per_word = np.maximum(line_words, 1)
    last = data[np.clip(lines.end - 1, 0, max(len(data) - 1, 0))] if len(data) else np.zeros(len(lines), np.uint8)
    measures = {
        "symbols": sum_by(SYMBOLS[data], byte_bounds) / size,
        "capitals": sum_by(_CAPITALS[data], byte_bounds) / size,
        "digits": sum_by(_DIGITS[data], byte_bounds) / size,
        "shouts": sum_by(_SHOUTS[data], byte_bounds) / size,
        "repeated": sum_by(repeated, word_bounds) / per_word,
        "doubled": sum_by(doubled, word_bounds) / per_word,
        "words": line_words,
        "word_bytes": size / per_word,
        "closed": _ENDS[last],
    }
    columns, base = [], 0
    for name, bounds in _CLASSES.items():
        columns.append(np.searchsorted(bounds, measures[name], side="left") + base)
        base += len(bounds) + 1
    return counts, np.stack(columns, axis=1), lines.bounds, lines.end - lines.start


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Crf:
    """Fit the line model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); lines take the
    label of their document.  At most ``documents`` documents of at most
    TRAINING_CHARS characters are used, picked by a hash of their id.  Without
    labels every line counts as content.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality").distinct()
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)
    sample = (
        docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(F.broadcast(picked), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(documents).toPandas()
    )
    features, bounds, good, n = [], [0], [], 0
    for texts in text_groups(pa.array(sample["text"], pa.string())):
        _, x, lines, _ = _measure(texts)
        features.append(x)
        bounds.extend(lines[1:] + n)
        good.extend(np.repeat(sample["quality"].to_numpy()[texts.first: texts.first + len(texts)], np.diff(lines)))
        n += len(x)
    if not n or not min(good) < max(good):
        content = np.zeros((N_FEATURES, 2))
        content[:, 1] = 1
        return Crf(content, np.zeros((2, 2)), np.zeros(2))
    return fit_crf(np.concatenate(features), np.array(good, dtype=np.int64), np.array(bounds), N_FEATURES)


def judge_quality(docs: DataFrame, model: Crf, keep: list[str]) -> DataFrame:
    """Judge each text: returns ``row``, a struct of the columns ``keep``, and
    ``quality``, a struct of counts and the verdict.

    A document fails the base rule with fewer than MIN_WORDS words, or when
    more than half of its words lie in three-word windows that it repeats.
    Others are kept when lines labelled as content hold at least half of their
    bytes.  NULL and empty texts have no words and fail.
    """
    rows = docs.select(F.struct(*keep).alias("row"), "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in text_groups(batch.column(1)):
                counts, features, lines, size = _measure(texts)
                content = model.decode(features, lines)
                share = sum_by(size * content, lines) / np.maximum(sum_by(size, lines), 1)
                n = counts["n_words"]
                failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                parts.append([*counts.values(), failed, ~failed & (share >= MIN_CONTENT_SHARE), share])
            if not parts:
                continue
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
            names = [c.split()[0] for c in VERDICT.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.StructArray.from_arrays(columns, names)], ["row", "quality"]
            )

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(judge, f"row {row_type}, quality struct<{VERDICT.replace(' ', ': ').replace(',: ', ', ')}>")
