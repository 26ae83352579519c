"""Main text of web pages.

A page is a row of leaf blocks: stretches of text between block-level tags.  A
conditional random field labels each as content or boilerplate from its tag,
the tags and class names around it, and its text.  It is trained on labelled
pages that are put together from common page parts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.crf import Crf, fit_crf

TRAINING_PAGES = 600

_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr img".split()
)
_HIDDEN = set("script style noscript template head title textarea select svg iframe object canvas audio video".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A new element of these kinds ends an open one of the same row.
_ENDS_OPEN = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
              "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "article", "section", "body", "td", "main", "aside", "nav"}

# What an element around a block says about it: tag names, and words in the
# names of its class, id and role.
_SIGNS = {
    "content": ("article main blockquote", "article content post entry story main text body"),
    "menu": ("nav menu", "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs"),
    "top": ("header", "header masthead banner"),
    "bottom": ("footer", "footer copyright colophon"),
    "side": ("aside", "sidebar aside widget related recommended promo trending popular share social tags author"),
    "advert": ("ins", "ad ads advert advertisement adverts sponsor sponsored promotion"),
    "notice": ("dialog", "cookie cookies consent notice alert popup modal overlay gdpr newsletter subscribe paywall"),
    "comment": ("", "comment comments reply replies respond discussion disqus reviews"),
    "form": ("form fieldset button", "form login signup search contact"),
}
_TAG_SIGNS = {tag: sign for sign, (tags, _) in _SIGNS.items() for tag in tags.split()}
_NAME_SIGNS = {name: sign for sign, (_, names) in _SIGNS.items() for name in names.split()}
# "has-sidebar" says something of the page, not of the element's own text.
_NAME = re.compile(r"(?:has|with|without|no|show|hide)[-_][a-z]+|[a-z]+")
# Elements around the whole page, whose names describe its layout.
_WHOLE_PAGE = {"html", "body"}
_SIGN_NAMES = list(_SIGNS)

_OWN_TAGS = ("p", "h1", "h2", "h3", "li", "td", "dd", "pre", "blockquote", "figcaption")
_WORD_CLASSES = (1, 3, 8, 20, 50)
_LINK_CLASSES = (0.0, 0.3, 0.8)
# Three values per sign (absent, outside any content element, inside one), then the own tag, the number of words, the share of
# linked text, and whether the text ends like a sentence.
_SIZES = [*[3] * len(_SIGNS), len(_OWN_TAGS) + 1, len(_WORD_CLASSES) + 1, len(_LINK_CLASSES) + 1, 2]
_BASES = np.cumsum([0, *_SIZES[:-1]])
N_FEATURES = sum(_SIZES)


@dataclass
class Block:
    """A leaf block: its text with single spaces, and its active features."""

    text: str
    features: list[int]


class _Element(NamedTuple):
    """An open element, with what it and the elements around it say."""

    tag: str
    block_tag: str
    signs: tuple[int, ...]
    hidden: bool
    linked: bool


_ROOT = _Element("", "", (0,) * len(_SIGNS), False, False)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_ROOT]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._own_tag = ""

    def _close(self, first: int) -> None:
        self._count.subtract(e.tag for e in self._open[first:])
        del self._open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in _INLINE and tag != "br":
            self.finish()
            ended = _ENDS_OPEN.get(tag, ())
            if any(self._count[t] for t in ended):
                for i in range(len(self._open) - 1, 0, -1):
                    if self._open[i].tag in ended:
                        self._close(i)
                        break
                    if self._open[i].tag in _CONTAINERS:
                        break
            self._own_tag = tag
        if tag not in _EMPTY:
            around = self._open[-1]
            signs = {_TAG_SIGNS[tag]} if tag in _TAG_SIGNS else set()
            for name, value in attrs:
                if name in ("class", "id", "role") and value and tag not in _WHOLE_PAGE:
                    signs.update(_NAME_SIGNS[w] for w in _NAME.findall(value.lower()) if w in _NAME_SIGNS)
            values = around.signs
            if signs:
                place = 2 if values[0] else 1
                values = tuple(v or place * (s in signs) for v, s in zip(values, _SIGN_NAMES))
            self._count[tag] += 1
            self._open.append(_Element(
                tag, around.block_tag if tag in _INLINE else tag, values, around.hidden or tag in _HIDDEN, around.linked or tag == "a"
            ))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.finish()
        if self._count[tag]:
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag == tag:
                    self._close(i)
                    break
                if tag in _INLINE and self._open[i].tag not in _INLINE:
                    break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._linked += len(data) * self._open[-1].linked

    def finish(self) -> None:
        """End the current block."""
        if self._text:
            raw = "".join(self._text)
            words = raw.split()
            if words:
                tag = self._open[-1].block_tag or self._own_tag
                own = _OWN_TAGS.index(tag) + 1 if tag in _OWN_TAGS else 0
                values = [
                    *self._open[-1].signs, own,
                    int(np.searchsorted(_WORD_CLASSES, len(words))),
                    int(np.searchsorted(_LINK_CLASSES, self._linked / len(raw))),
                    int(words[-1][-1] in ".!?:\"'»”"),
                ]
                self.blocks.append(Block(" ".join(words), [b + v for b, v in zip(_BASES.tolist(), values)]))
        self._text, self._linked = [], 0


def leaf_blocks(html: str) -> list[Block]:
    """The visible leaf blocks of a page in order, references decoded."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish()
    return reader.blocks


# Parts of pages: where they stand, and their markup.  {s} is a short text,
# {p} a sentence or more, {a} a link with a short text.
_BEFORE = (
    "<header>{s}</header>", '<div class="header"><h1>{s}</h1><p>{s}</p></div>', '<div id="masthead">{s}</div>',
    "<nav><ul><li>{a}</li><li>{a}</li><li>{a}</li></ul></nav>", '<div class="menu">{a} {a} {a}</div>',
    '<ul class="nav"><li>{a}</li><li>{a}</li></ul>', '<div class="breadcrumb">{a} / {a} / {s}</div>',
    '<div class="cookie-notice"><p>{p}</p><button>{s}</button></div>', '<div class="alert">{p}</div>',
    '<div class="ad">{p}</div>', '<div class="ads"><p>{p}</p></div>', '<form class="search">{s}</form>',
)
_AFTER = (
    "<footer>{p}</footer>", "<footer><p>{s}</p><ul><li>{a}</li><li>{a}</li></ul></footer>",
    '<div class="footer">{p}</div>', '<div id="footer"><p>{p}</p></div>',
    "<aside><h3>{s}</h3><p>{p}</p></aside>", '<div class="sidebar"><h2>{s}</h2><ul><li>{a}</li><li>{a}</li></ul><p>{p}</p></div>',
    '<div class="related"><h3>{s}</h3><p>{a}</p><p>{a}</p></div>', '<div class="advertisement">{p}</div>',
    '<section class="comments"><h2>{s}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p></div></section>',
    '<div id="comments"><h3>{s}</h3><p>{p}</p><p>{p}</p></div>', '<form><p>{p}</p><label>{s}</label></form>',
    '<div class="newsletter"><p>{p}</p></div>',
)
_INSIDE = (
    '<div class="ad">{p}</div>', '<div class="share">{a} {a}</div>', '<aside><p>{p}</p></aside>',
    '<div class="comments"><p>{p}</p></div>', '<ins class="adsbygoogle">{p}</ins>', '<div class="newsletter">{p}</div>',
    "<footer><p>{p}</p></footer>", '<div class="footer">{p}</div>', '<div class="sidebar"><h2>{s}</h2><p>{p}</p></div>',
    "<nav>{a} {a}</nav>",
)
_FRAMES = (
    ("<article>", "</article>"), ("<main><article>", "</article></main>"), ("<main>", "</main>"),
    ('<div class="content">', "</div>"), ('<div id="main"><div class="post">', "</div></div>"),
    ('<section class="story">', "</section>"), ("<div>", "</div>"), ('<div class="sidebar-layout"><article>', "</article></div>"),
    ('<div class="comments-open"><div class="entry-content">', "</div></div>"), ("<table><tr><td>", "</td></tr></table>"),
)
_CONTENT = (
    "<h1>{s}</h1>", "<h2>{s}</h2>", "<header><h1>{s}</h1></header>", '<header class="entry-header"><h1>{s}</h1><p>{p}</p></header>', "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{p}", "<p>{s}</p>", "<p>{s}.</p>",
    "<p>{p} {a} {p}</p>", "<ul><li>{p}</li><li>{s}</li></ul>", "<blockquote><p>{p}</p></blockquote>", "<p><b>{p}<br></p>",
    "<div>{p}</div>", "<pre>{p}</pre>", "<table><tr><td>{s}</td><td>{s}</td></tr></table>",
)


def labelled_pages(pages: int = TRAINING_PAGES, seed: int = 7) -> Iterator[list[tuple[str, int]]]:
    """Pages as lists of markup and its label, 1 for content."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("w" * draw.randint(1, 9) for _ in range(draw.randint(low, high)))

    def fill(part: str) -> str:
        part = re.sub(r"\{a\}", lambda _: f'<a href="/">{words(1, 4)}</a>', part)
        part = re.sub(r"\{s\}", lambda _: words(1, 8), part)
        return re.sub(r"\{p\}", lambda _: words(*draw.choice([(1, 12), (8, 60), (30, 150)])) + draw.choice([".", ".", ".", "!", ""]), part)

    for _ in range(pages):
        opening, closing = draw.choice(_FRAMES)
        inner = [(fill(draw.choice(_CONTENT)), 1) for _ in range(draw.randint(1, 12))]
        if draw.random() < 0.3:
            inner.insert(draw.randint(0, len(inner)), (fill(draw.choice(_INSIDE)), 0))
        before = [(fill(p), 0) for p in draw.sample(_BEFORE, draw.randint(0, 4))]
        after = [(fill(p), 0) for p in draw.sample(_AFTER, draw.randint(0, 4))]
        yield [*before, (opening, 1), *inner, (closing, 1), *after]


def fit_page_model(pages: int = TRAINING_PAGES) -> Crf:
    """Fit the block model on ``pages`` labelled pages."""
    features, labels, bounds = [], [], [0]
    for page in labelled_pages(pages):
        reader = _Reader()
        for markup, label in page:
            reader.feed(markup)
            if label == 0 or markup.startswith("</"):
                reader.finish()
            labels.extend([label] * (len(reader.blocks) + bounds[-1] - len(labels)))
        reader.close()
        reader.finish()
        labels.extend([label] * (len(reader.blocks) + bounds[-1] - len(labels)))
        features.extend(b.features for b in reader.blocks)
        bounds.append(len(features))
    return fit_crf(np.array(features), np.array(labels), np.array(bounds), N_FEATURES, rounds=160, penalty=1e-4)


def extract_text(pages: DataFrame, model: Crf) -> DataFrame:
    """``page_id, url, text``: the blocks labelled as content, joined by spaces.

    NULL and empty pages, and pages without content, give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_blocks = [leaf_blocks(h.as_py() or "") for h in batch.column(2)]
            blocks = [b for page in page_blocks for b in page]
            bounds = np.cumsum([0, *map(len, page_blocks)])
            features = np.array([b.features for b in blocks], dtype=np.int64).reshape(-1, len(_SIZES))
            kept = model.decode(features, bounds)
            texts = [
                " ".join(b.text for b, k in zip(blocks[i:j], kept[i:j]) if k) for i, j in zip(bounds[:-1], bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
