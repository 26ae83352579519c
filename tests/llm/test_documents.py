"""Operators on documents, held against plain Python over whole tables and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import decontamination, jobs, near_duplicates, page_text, personal_data, quality, secret_scan, site_lines
from millrace.llm.crf import Crf, fit_crf
from millrace.sources.lines import read_table
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, f"{folder}/documents.parquet").select("doc_id", "text").collect()}


# Made-up rows: NULLs, no words, repeated rows, characters outside the basic
# plane, one long text, and further columns whose names the operators use too.
ODD_COLUMNS = "doc_id long, text string, source string, row int, _key string, line string, site string, count long, component_id long"
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "one two three four five six"), (None, None),
    (5, "😀 password = abcdef123 😀 mail a.b@example.com"), (6, "word " * 30_000), (7, "x" * 100_000),
    (8, "\n".join(f"line {i} of a text" for i in range(3_000))),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, 1, "k", "l", "s", 2, 3) for i, t in ODD_TEXTS], ODD_COLUMNS)


def _digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_quality_counts_match_plain_counting(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.document_quality(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), failed,
        )
        assert not (r.base_failed and r.kept)


def test_quality_verdict_agrees_with_labels_it_was_not_fitted_on(spark, folder):
    docs, labels = (read_table(spark, f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(docs, model, ["doc_id"]).select("row.doc_id", "quality.base_failed", "quality.kept")
    held_out = judged.join(labels.where("doc_id % 2 = 1 AND quality IS NOT NULL"), "doc_id").where("NOT base_failed").collect()
    right = sum(r.kept == (r.quality == 1) for r in held_out)
    assert right >= 0.9 * len(held_out)


def test_chain_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(3)
    model = Crf(rng.normal(size=(5, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
    features, bounds = rng.integers(0, 5, (13, 1)), np.array([0, 0, 6, 7, 13])
    labels = model.decode(features, bounds)

    def score(a, path):
        steps = sum(model.steps[x, y] for x, y in zip(path, path[1:]))
        return model.starts[path[0]] + steps + sum(model.weights[features[a + i, 0], y] for i, y in enumerate(path))

    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            paths = [tuple(n >> i & 1 for i in range(b - a)) for n in range(1 << (b - a))]
            assert tuple(labels[a:b]) == max(paths, key=lambda p: score(a, p))


def test_chain_fit_learns_transitions():
    labels = np.tile([0, 0, 0, 1, 1, 1], 50)
    features = np.where(np.arange(300) % 6 == 1, 2, labels)[:, None]
    model = fit_crf(features, labels, np.arange(0, 301, 6), 3)
    assert (model.decode(features, np.arange(0, 301, 6)) == labels).all()


def test_secrets_match_plain_search(spark, folder, texts):
    rules = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        found = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern, group, least) in enumerate(rules)
            for m in re.finditer(pattern, text) if len(m[group]) >= least
        ]
        spans = [(kind, a, b) for a, _, b, kind in sorted(found)]
        r = rows[i]
        assert r.base_sha256 == _digest(spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k[0] for s in spans) for k in rules]
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(","))


def test_secret_ledger_scans_only_what_is_new(spark, odd, tmp_path):
    ledger = f"{tmp_path}/ledger.parquet"
    first = secret_scan.scan_versions(odd, ledger, ["doc_id"])
    assert first.count() == len(ODD_TEXTS)
    found = {r.doc_id: r.findings for r in first.collect()}
    assert [(f.kind, f.start_at, f.end_at) for f in found[5]] == [("assign", 2, 22)]
    blobs = spark.read.parquet(ledger).select("blob_id").distinct().count()
    assert blobs == len({t or "" for _, t in ODD_TEXTS})
    # A made-up secret in a new version; everything else is known by then.
    more = odd.select("doc_id", "text").union(spark.createDataFrame([(9, "token: zzzzzzzz")], "doc_id long, text string"))
    again = secret_scan.scan_versions(more, ledger, ["doc_id"])
    assert again.count() == len(ODD_TEXTS) + 1
    assert spark.read.parquet(ledger).select("blob_id").distinct().count() == blobs + 1
    newer = [*secret_scan.ALL_RULES[:-1], secret_scan.SecretRule("assign_pin", r"pin=([0-9]+)", group=1)]
    secret_scan.scan_versions(more, ledger, ["doc_id"], rules=newer)
    assert spark.read.parquet(ledger).where("array_contains(rules, 'assign_pin@1')").select("blob_id").distinct().count() == blobs + 1


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_secrets_of_a_text_with_many_matches(spark):
    # Made-up keys, one a line.
    key = "0123456789abcdef01234567"
    docs = spark.range(1).select("id", F.repeat(F.lit(f"é {key}\n"), 50_000).alias("text"))
    begin = time.monotonic()
    found = docs.select(F.posexplode(secret_scan.find_secrets(F.col("text"), secret_scan.HEX_KEY, 2))).select("pos", "col.*")
    right = F.expr("start_at = 27 * pos + 2 AND end_at = 27 * pos + 26")
    assert found.select(F.count("*"), F.count_if(right)).first() == (50_000, 50_000)
    assert time.monotonic() - begin < 30


def test_personal_data_matches_plain_search(spark, folder, texts):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(k, *m.span()) for k, pattern, test in rules for m in re.finditer(pattern, text) if test(m[0])]
        assert rows[i].base_sha256 == _digest(spans)
        assert [rows[i][f"n_{k[0]}"] for k in rules] == [sum(s[0] == k[0] for s in spans) for k in rules]


@pytest.mark.parametrize("text, kind, source", [
    # Made-up addresses and numbers.
    ("write to jane dot doe [at] example dot com today", "hidden_email", "jane dot doe [at] example dot com"),
    ("mail jаne@exаmple.com", "hidden_email", "jаne@exаmple.com"),
    ("call plus four four two zero seven nine four six zero nine five eight now", "hidden_phone",
     "plus four four two zero seven nine four six zero nine five eight"),
    ("call +1 555 one two 3 4567", "hidden_phone", "+1 555 one two 3 4567"),
    ("host 192.168.one.7 is up", "hidden_ip", "192.168.one.7"),
    # These go on where a plain identifier ends.
    ("call +44 20 7946 zero nine five eight", "hidden_phone", "+44 20 7946 zero nine five eight"),
    ("mail bob@mail.com dot au", "hidden_email", "bob@mail.com dot au"),
    ("host 10.0.0.ſix and 10.0.0.fıve", "hidden_ip", "10.0.0.ſix"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, source):
    spans = personal_data.hidden_identifiers(text, personal_data.plain_identifiers(text))
    assert (kind, text.index(source), text.index(source) + len(source)) in spans


@given(st.lists(st.one_of(st.text(), st.sampled_from(["ſix", "SEVEN", "fıve", "İ", " dot ", "[at]", "a@b.c", "+1 ", "9.9.9.", " ", "\u212a"]))))
def test_any_text_has_ordered_spans_within_it(parts):
    text = "".join(parts)
    plain = personal_data.plain_identifiers(text)
    for _, a, b in plain + personal_data.hidden_identifiers(text, plain):
        assert 0 <= a < b <= len(text)


def test_long_white_space_is_read_once():
    text = "a" + " " * 1_000_000 + "b" + "\t(" * 1000
    began = time.process_time()
    assert personal_data.hidden_identifiers(text, []) == []
    assert time.process_time() - began < 5


def _sets(texts, size):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(fold))
        out[i] = {tuple(words[j: j + size]) for j in range(max(len(words) - size + 1, min(len(words), 1)))}
    return out


def test_near_duplicate_groups_match_comparing_every_pair(spark, folder, texts):
    sets, holders = _sets(texts, 3), defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    common = Counter((a, b) for ids in holders.values() for n, a in enumerate(sorted(ids)) for b in sorted(ids)[n + 1:])
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, b), n in common.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    rows = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()
    }


def test_near_duplicates_among_many_pages_of_one_template(spark):
    # Made-up pages: 340 words of a template and 40 of their own.  Two have 20 of their own, so only these are similar enough.
    template = [f"t{i}" for i in range(340)]
    own = {i: [f"p{i}w{j}" for j in range(20 if i in (500, 900) else 40)] for i in range(1000)}
    docs = spark.createDataFrame([(i, " ".join(template + w)) for i, w in own.items()], "doc_id long, text string")
    rows = near_duplicates.group_near_duplicates(docs, near_duplicates.Similarity(words=3, percent=85)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 500 if i == 900 else i for i in own}


def test_sets_that_share_only_a_template_are_not_paired(spark, tmp_path):
    # 80 percent alike: each has a ninth of its own, the rest is one template.
    template = np.arange(160, dtype=np.int64)

    def of(i, own):
        return bytearray(np.concatenate([template, 1000 * i + np.arange(own)]).astype(np.int64).tobytes())

    rows = [(i, of(i, 20), i) for i in range(1, 301)] + [(i, of(i, 12), i) for i in (301, 302)]
    sets = spark.createDataFrame(rows, "node long, shingles binary, component long")
    pairs = near_duplicates._possible_pairs(sets, 85, str(tmp_path))
    assert {(r.a, r.b) for r in pairs.collect()} == {(301, 302)}
    assert {r.node for r in spark.read.parquet(f"{tmp_path}/near.parquet").collect()} == {301, 302}


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates.group_near_duplicates(odd).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(r.component_id == r.doc_id for r in rows)


def test_leaks_copied_and_edited(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(400)]
    item = [words[i] for i in rng.integers(0, 400, 40)]
    edited = [w for n, w in enumerate(item) if n != 17]
    edited[5] = "changed"
    rest = [words[i] for i in rng.integers(0, 400, 300)]
    rows = [
        (1, " ".join(rest + item + rest)), (2, " ".join(rest[:9] + edited + rest)), (3, " ".join(rest)), (4, None), (5, ""),
        (6, " ".join(item).upper()), (6, " ".join(item).upper()), (7, " ".join(item[:15] + rest)),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits > 0) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [(1, 1, False), (2, 1, True), (6, 1, False), (6, 1, False)]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_hold_every_verbatim_item(spark, folder, texts):
    items = {r.item_id: r.text for r in read_table(spark, f"{folder}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert {(i, j) for i, t in texts.items() for j, x in items.items() if x in t} <= found


def _edited(text, share, rng):
    """``text`` with that share of its characters changed, added or taken out, evenly spread."""
    out = list(text)
    for i in sorted(rng.sample(range(len(text)), int(share * len(text))), reverse=True):
        kind = rng.choice("cat")
        out[i: i + (kind != "a")] = [] if kind == "t" else rng.choice("abcdefghijklmnopqrstuvwxyz")
    return "".join(out)


@pytest.mark.parametrize("share, least", [(0.05, 1.0), (0.1, 0.99), (0.15, 0.95), (0.19, decontamination.TARGET_RECALL)])
def test_edited_copies_are_found_as_often_as_stated(spark, folder, share, least):
    rng = random.Random(1)
    items = [tuple(r) for r in read_table(spark, f"{folder}/benchmark.parquet").select("item_id", "text").collect() if r.text]
    copies = [(i, f"Before it. {_edited(t, share, rng)} And after.") for i, t in items]
    leaks = decontamination.find_leaks(spark.createDataFrame(copies, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len({r.doc_id for r in leaks if r.doc_id == r.item_id}) >= least * len(items)
    texts = dict(items)
    limit = decontamination.MAX_EDIT_SHARE
    near = {(d, i) for d, copy in copies for i, t in items if d == i or i % 7 == 0
            if decontamination.edit_distance_within(t.lower(), copy.lower()) <= limit * len(t)}
    found = {(r.doc_id, r.item_id) for r in leaks}
    assert all(decontamination.edit_distance_within(texts[i].lower(), dict(copies)[d].lower()) <= limit * len(texts[i]) for d, i in found)
    assert len(near & found) >= decontamination.TARGET_RECALL * len(near)


def test_short_and_unspaced_items(spark):
    # Made-up questions, one in a script without spaces.
    items = [(1, "What is H2O?"), (2, "art"), (3, "水的化学式是什么以及它在常温下是什么状态请说明理由并给出例子"), (4, " "), (5, "")]
    docs = [(1, "They asked: what is h2o? Water."), (2, "An article on parts"), (3, "The art of it"), (4, "问题水的化学式是什么以及它在常温下是哪种状态请说明理由并给出例子吧"),
            (5, "水的化学"), (6, "art")]
    leaks = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(1, 1), (3, 2), (4, 3), (6, 2)]


def test_edit_distance_to_a_part_of_the_window():
    assert decontamination.edit_distance_within("kitten", "a kitten b") == 0
    assert decontamination.edit_distance_within("kitten", "xx sitting") == 2
    assert decontamination.edit_distance_within("abc", "") == 3


def test_lines_of_many_sites_go(spark):
    own = "\n".join(f"own line number {i} with some words" for i in range(9))
    rows = [(i, f"{own} {i}\nall rights reserved\n\nlast", f"site{i % 12}") for i in range(60)]
    rows += [(60, None, "a"), (61, "", None), (62, "all rights reserved\nmine", None), (62, "all rights reserved\nmine", None)]
    rows += [(63, "all rights reserved\n \nlast\n", "b")]
    rows = [(i, t if t is None else t.replace("own", f"own{i}"), s, 1) for i, t, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _key int")
    cleaned = site_lines.remove_shared_lines(docs).select("row.*", "n_removed").collect()
    assert len(cleaned) == len(rows)
    texts = {r.doc_id: r.text for r in cleaned}
    assert "all rights reserved" not in texts[3] and "own3 line number 4" in texts[3] and "\n\n" not in texts[3].rstrip("\n")[:-6]
    assert texts[60] is None and texts[61] == ""
    assert texts[62] == "mine"  # however short the document's own part is
    assert texts[63] == "all rights reserved\n \nlast\n"  # no line of its own: a copy, left whole
    assert site_lines.remove_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_of_a_table_match_counting_sites(spark, folder, texts):
    sites = defaultdict(set)
    docs = read_table(spark, f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    for d in docs:
        for line in (d.text or "").split("\n"):
            sites[line].add(d.source)
    expected = {}
    for d in docs:
        lines = (d.text or "").split("\n")
        shared = [bool(re.search(r"[^\x20\x09-\x0D]", x)) and len(sites[x]) >= site_lines.MIN_SITES for x in lines]
        own = any(re.search(r"[^\x20\x09-\x0D]", x) and not gone for x, gone in zip(lines, shared))
        rest = "\n".join(x for x, gone in zip(lines, shared) if not gone) if own else d.text
        expected[d.doc_id, rest] = sum(shared) if own else 0
    cleaned = jobs.documents_without_shared_lines(spark, folder).collect()
    assert {(r.doc_id, r.text): r.n_removed for r in cleaned} == expected


def test_a_text_of_many_shared_lines_takes_little_time(spark):
    long = F.concat(F.repeat(F.lit("shared by all\nalso shared\n"), 50_000), F.lit("own "), F.col("id").cast("string"))
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"), long.alias("text"))
    begin = time.monotonic()
    cleaned = site_lines.remove_shared_lines(docs).select("row.text", "n_removed").collect()
    assert sorted(r.text for r in cleaned) == sorted(f"own {i}" for i in range(12))
    assert {r.n_removed for r in cleaned} == {100_000}
    assert time.monotonic() - begin < 60


def test_sites_are_counted_exactly_near_the_threshold(spark, tmp_path):
    pairs = [(line, site) for line in range(1, 40) for site in range(line)]
    lines = spark.createDataFrame(pairs * 2, "line long, site long")
    shared = site_lines.shared_lines(lines, str(tmp_path), min_sites=10)
    assert sorted(r.line for r in shared.collect()) == list(range(10, 40))


def test_page_model_on_pages_it_was_not_fitted_on():
    model = page_text.fit_page_model()
    right = total = 0
    for page in page_text.labelled_pages(100, seed=99):
        want = " ".join(b.text for markup, label in page if label for b in page_text.leaf_blocks(markup))
        blocks = page_text.leaf_blocks("".join(markup for markup, _ in page))
        kept = model.decode(np.array([b.features for b in blocks]), np.array([0, len(blocks)]))
        right += " ".join(b.text for b, k in zip(blocks, kept) if k) == want
        total += 1
    assert right >= 0.85 * total


def test_page_texts(spark):
    article = "<article><h1>A title</h1><p>First &amp; long   paragraph of the story, with words.</p><p>Second one.</p></article>"
    html = f"<html><nav><a href=x>Home</a></nav>{article}<div class='comments'><p>Nice!</p></div><script>x()</script></html>"
    pages = spark.createDataFrame([(1, "u", html, 0), (2, None, None, 0), (3, "v", "", 0), (None, "w", "<p", 0)],
                                  "page_id long, url string, html string, text int")
    texts = {r.page_id: r.text for r in page_text.extract_text(pages, page_text.fit_page_model()).collect()}
    assert texts == {1: "A title First & long paragraph of the story, with words. Second one.", 2: "", 3: "", None: ""}


STORY = [
    "A made-up heading", "The first paragraph of this made-up story has a good number of words, as paragraphs have.",
    "A second one follows it, with a link in the middle and some more words after that.", "It ends here.",
]


@pytest.mark.parametrize("html", [
    # Styles of common publishing systems, with invented texts.
    """<html><body class="single has-sidebar comments-open with-comments sidebar"><header id="masthead"><a href=/>Site name</a></header>
    <article><header class="entry-header"><h1>{0}</h1></header><div class="entry-content"><p>{1}</p><p>{2}</p><p>{3}</p></div>
    <footer class="entry-footer"><a href=/t>Tagged</a> <a href=/u>News</a></footer></article>
    <div id="comments"><h2>Two replies</h2><p>I liked this one very much, thank you for it.</p></div>
    <footer><p>Copyright of the site, all rights reserved.</p></footer></body></html>""",
    """<body class="comments"><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class="wrapper has-sidebar"><main>
    <h1>{0}</h1><p>{1}<p>{2}<p>{3}</main><aside class="sidebar"><h3>Popular</h3><ul><li><a href=/1>Another story</a></ul></aside></div></body>""",
    """<body><div class="menu"><a href=/>Home</a> <a href=/b>Blog</a></div><div id="content"><div class="post"><div><div><h1>{0}</h1><p>{1}</p>
    </div></div><p>{2}</p><p>{3}</p></div></div><div class="cookie-notice"><p>We use cookies to make this page work better for you.</p></div></body>""",
    """<body><article><h1>{0}</h1><p><b><i><span>{1}<p>{2}<p>{3}</article><div class="newsletter"><p>Subscribe to our letter, it is free.</p></div>""",
])
def test_pages_of_common_systems(html):
    model = page_text.fit_page_model()
    blocks = page_text.leaf_blocks(html.format(*STORY))
    kept = model.decode(np.array([b.features for b in blocks]), np.array([0, len(blocks)]))
    assert [b.text for b, k in zip(blocks, kept) if k] == STORY


def test_unclosed_tags_take_time_in_proportion():
    began = time.process_time()
    assert len(page_text.leaf_blocks("<b>word</i>" * 100_000 + "<p><i>word" * 20_000)) == 20_001
    assert time.process_time() - began < 20


def test_operators_keep_odd_rows(spark, odd, folder):
    model = quality.fit_line_model(odd, spark.createDataFrame([], "doc_id long, quality int"))
    judged = quality.judge_quality(odd, model, odd.columns)
    assert judged.select("row.*").columns == odd.columns and judged.count() == len(ODD_TEXTS)
    assert personal_data.find_personal_data(odd).count() == len(ODD_TEXTS)
    assert site_lines.remove_shared_lines(odd).count() == len(ODD_TEXTS)
    kept = jobs.near_duplicate_stage(spark, odd, folder)
    assert kept.columns == odd.columns and kept.count() == len(ODD_TEXTS) - 1  # one repeated id
    assert jobs.decontamination_stage(spark, odd, folder).count() == len(ODD_TEXTS)


def test_operators_on_empty_tables(spark, odd, folder):
    none = odd.limit(0)
    for stage in (jobs.quality_stage, jobs.line_stage, jobs.near_duplicate_stage, jobs.decontamination_stage, jobs.pack_stage):
        assert stage(spark, none, folder).count() == 0
