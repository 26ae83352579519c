"""Personal data in texts, also where it is written to escape notice.

Plain identifiers are found in the text as it is.  A transducer then rewrites
look-alike letters, spelled digits and spelled signs ("name at host dot com")
and keeps, for every character it writes, the stretch it stands for.
Identifiers in the rewritten text are mapped back to the source through it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")

# Cyrillic, Greek and unusual Latin letters, and the letters that they look like.
_LOOKS = str.maketrans(
    "аеорсухіјѕһкмтԁԛԝАВЕКМНОРСТХІЈЅαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧſıİ\u212a",
    "aeopcyxijshkmtdqwABEKMHOPCTXIJSaikvoptuxABEZHIKMNOPTYXsiIK",
)
# Full-width forms stand 0xFEE0 above the ASCII signs.
_LOOKS |= {0xFEE0 + c: chr(c) for c in range(0x21, 0x7F)}

_SPELLED = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
# Other letters than those of ASCII must not match by their case alone.
_DIGIT = "(?a:" + "|".join(_SPELLED) + ")"
# White space is only entered at its start, so long stretches take one attempt.
_DOT = r"(?<!\s)(?:\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+)"
_DISGUISE = re.compile(
    rf"(?P<at>(?<!\s)\s*[\[({{]\s*(?:at|@)\s*[\])}}]\s*|(?<!\s)\s+at\s+(?=[a-z0-9-]+{_DOT}[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))"
    rf"|\b(?P<plus>plus)\s+(?={_DIGIT}\b)"
    rf"|\b(?P<digit>{_DIGIT})\b(?:[\s-]+(?={_DIGIT}\b))?",
    re.IGNORECASE,
)


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = max(free, text.rfind("@", 0, at) + 1) if free < at else at
        start = start + len(text[start:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield "email", start, free
        at = text.find("@", at + 1)


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d) % 10 + d // 5
    return total % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers as they stand: kind, start and exclusive end, by kind and start."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NO_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def undisguise(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The rewritten text, and for each of its characters the start and the
    end of what it stands for in ``text``."""
    pieces, starts, ends, at = [], [], [], 0

    def copy(end: int) -> None:
        pieces.append(text[at:end].translate(_LOOKS))
        starts.append(np.arange(at, end))
        ends.append(np.arange(at + 1, end + 1))

    for m in _DISGUISE.finditer(text.translate(_LOOKS)):
        copy(m.start())
        sign = {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or str(_SPELLED.index(m["digit"].lower()))
        pieces.append(sign)
        starts.append(np.array([m.start()]))
        ends.append(np.array([m.end(m.lastgroup)]))
        at = m.end()
    copy(len(text))
    return "".join(pieces), np.concatenate(starts), np.concatenate(ends)


def hidden_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows, with source spans.

    One that reaches beyond a plain identifier is returned beside it.
    """
    written, starts, ends = undisguise(text)
    if written == text:
        return []
    known = set(plain)
    spans = [(k, int(starts[a]), int(ends[b - 1])) for k, a, b in plain_identifiers(written)]
    return [(f"hidden_{k}", a, b) for k, a, b in spans if (k, a, b) not in known]


def _join(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the plain spans and all spans of each text, as
    ``kind:start:end`` in code points, joined by commas, and the number of
    plain spans of each kind.  NULL and empty texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                plain = plain_identifiers(text)
                kinds = [s[0] for s in plain]
                rows.append((_join(plain), _join(plain + hidden_identifiers(text, plain)), *map(kinds.count, KINDS)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns], ["doc_id", "plain", "spans", *[f"n_{k}" for k in KINDS]]
                )

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, plain string, spans string, {counts}")
