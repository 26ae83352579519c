"""Source mixing, tokenizer alignment and hard negatives against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives, jobs, mixing, token_alignment
from millrace.sources.lines import read_table
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# NULLs, texts without words, repeated rows, NULL ids and columns named like the operators' own.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one two", None), (4, "one two", None), (None, "three", "b"),
    (5, "x " * 20_000, "b"), (6, "only empty", ""), (7, None, "none"), (8, "<|endoftext|> <s>\r\n\r\n　全角　😀 a\0b  ", "a"), (9, "a▁b", "a"),
]
ODD_COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_COLUMNS).withColumns({c: F.lit(1) for c in ("row", "size", "target", "digest", "copies", "place")})


def _mix(docs, weights=(5, 2, 1)):
    documents = mixing.measure_documents(docs, docs.columns)
    targets = mixing.share_out(mixing.cyclic_weights(mixing.source_sizes(documents), weights), 3)
    return mixing.draw_copies(documents, targets)


def _targets(sizes, weights, most):
    """Share out by weight, again and again, until no source is above its limit."""
    total, left, out = sum(sizes), set(range(len(sizes))), {}
    while left:
        rest, weight = total - sum(out.values()), sum(weights[i] for i in left)
        over = {i for i in left if rest * weights[i] / weight > most * sizes[i]}
        if not over:
            return [out.get(i, rest * weights[i] / weight) for i in range(len(sizes))]
        out |= {i: most * sizes[i] for i in over}
        left -= over
    return [out[i] for i in range(len(sizes))]


def test_mix_takes_what_the_targets_ask(spark):
    rng = random.Random(5)
    # One source holds most words, some are far too small for their weight.
    rows = [(i, "w " * rng.choice([1, 5, 30, 200]), rng.choice(["big"] * 6 + ["a", "b", "c"])) for i in range(1500)]
    rows += [(2000 + i, "w w w", f"tiny{i}") for i in range(5)] + [(3000, "w w", None), (3001, None, "zz")]
    docs = spark.createDataFrame(rows, ODD_COLUMNS)
    got = _mix(docs).select("row.*", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in got:
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = dict(zip(names, _targets([sizes[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))], 3)))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in names)
    again = {(r.row.doc_id, r.copies) for r in _mix(docs).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}


def test_mixed_documents_are_the_documents(spark, odd):
    drawn = _mix(odd)
    copies = {(r.row.doc_id, r.row.text): r.copies for r in drawn.collect()}
    assert drawn.count() == len(ODD) and not any(n for (_, text), n in copies.items() if not WORD.search(text or ""))
    mixed = mixing.mixed_documents(drawn)
    assert mixed.columns == odd.columns and mixed.count() == drawn.agg(F.sum("copies")).first()[0]
    assert _mix(odd.limit(0)).count() == 0


def _encoders():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _plain_alignment(texts):
    """Every text's measures, from encodings of the whole texts."""
    a_side, b_side = _encoders()
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {c: c for c in visible} | {256 + i: b for i, b in enumerate(b for b in range(256) if b not in visible)}
    texts_links, counts = [], Counter()
    for text in texts:
        links, groups, sizes = Counter(), [], (0, 0)
        a = [(i, bytes(byte_of[ord(c)] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([i - 3]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text)] if text else []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            sizes = len(a), len(b)
            ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
            both, at = sorted(ends[0] & ends[1]), [0, 0]
            for end in both:
                group = []
                for n, side in enumerate((a, b)):
                    ids = []
                    while side and at[n] < end:
                        i, data = side.pop(0)
                        ids.append(i)
                        at[n] += len(data)
                    group.append(ids)
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                links.update((x, y) for x in group[0] for y in group[1])
        counts.update(links.keys())
        texts_links.append((sizes, groups, links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (*sizes, len(groups), links.total(), sum(n for k, n in links.items() if counts[k] == best[k[0]]),
         sum(n * counts[k] for k, n in links.items()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for sizes, groups, links in texts_links
    ]


def _measures(spark, docs):
    tokenizers = token_alignment.load_tokenizers(spark, "byte_bpe_50k.json", "piece_bpe_32k.model")
    measures, pairs = token_alignment.align_tokenizers(docs, *tokenizers)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return token_alignment.measures_of(docs, measures, ["doc_id", "text"]).select("row.*", *columns), pairs


def test_alignment_of_odd_texts(spark, odd):
    texts = [t or "" for _, t, _ in ODD]
    want = sorted(zip([(i or 0, t or "") for i, t, _ in ODD], _plain_alignment(texts)))
    got, pairs = _measures(spark, odd)
    assert sorted(((r.doc_id or 0, r.text or ""), tuple(r)[2:]) for r in got.collect()) == want
    assert dict(want)[9, "a▁b"] == (0, 0, 0, 0, 0, 0, "") and dict(want)[8, ODD[9][1]][0] > 0
    assert pairs.where("total > 1").count() > 0
    empty, no_pairs = _measures(spark, odd.limit(0))
    assert empty.count() == no_pairs.count() == 0


def test_alignment_of_the_whole_table(spark):
    folder = tables_dir("sf0.01")
    docs = read_table(spark, f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in jobs.tokenizer_alignment(spark, folder).collect()}
    assert got == dict(zip([r.doc_id for r in docs], _plain_alignment([r.text or "" for r in docs])))


def test_residue_products_are_exact():
    rng = np.random.default_rng(0)
    for size, width in ((3, 1), (300, 64), (2**20, 200), (2**25, 7)):
        a, b = (rng.integers(-size, size + 1, (n, width)) for n in (5, 9))
        primes = hard_negatives.primes_for(a, b)
        got = hard_negatives.Residues(a, primes).products(hard_negatives.Residues(b, primes))
        assert got.tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def _plain_negatives(rows, is_anchor):
    rows = {i: (label, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, label, v in rows}
    out = []
    for i, (label, v) in rows.items():
        if not is_anchor(i):
            continue
        scores = sorted(((-int(v @ w), j) for j, (_, w) in rows.items() if j != i))
        for p, j in [(-s, j) for s, j in scores if rows[j][0] == label][:5]:
            near = [(j2, -s) for s, j2 in scores if rows[j2][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(i, j, n + 1, j2, p, s) for n, (j2, s) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_match_comparing_all(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(3, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 3] + rng.normal(size=6) * 0.3).round(2).tolist()) for i in range(400)]
    # A third of all vectors are equal, so scores tie.
    rows = [(i, label, rows[0][2] if i % 3 == 0 else v) for i, label, v in rows]
    unusable = [(500, None, [1.0] * 6), (510, 1, None), (520, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (530, 1, [float("nan")] * 6),
                (540, 1, [float("inf")] * 6), (None, 1, [9.0] * 6)]
    vectors = spark.createDataFrame(rows + unusable + rows[:1], "vec_id long, label int, vector array<double>").withColumn("block", F.lit(1))
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
