"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Bytes that a span must have (``@``, ``+``, rows of digits) are located with NumPy over many
texts at once; the patterns then run only there, which gives the same leftmost,
non-overlapping matches as a run over each whole text. Kinds:

* ``email``, ``ip`` (parts at most 255), ``card`` (16 to 19 digits, Luhn), ``phone``
  (international, 8 to 15 digits);
* ``iban`` (15 to 34 characters, mod-97); what follows the number does not hide it.

Every confirmed span has a score from 0 to 1: a base value by kind, raised when a word
such as "card" or "call" stands nearby. Scores never remove a span unless the caller asks
for a higher ``min_score``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskspark.llm.textbytes import blocks, buffers

KINDS = ("email", "ip", "card", "phone", "iban")
NEAR = 40

_PATTERNS = {
    "email": re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),  # from the sign on; the name stands before it
    "ip": re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(rb"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
    "iban": re.compile(rb"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"),
}
#: Score without context, and the nearby words that raise it.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8}
_CONTEXT = {
    "email": re.compile(rb"mail|contact|write|address", re.I),
    "ip": re.compile(rb"\bip\b|server|host|login|address", re.I),
    "card": re.compile(rb"card|visa|credit|debit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(rb"phone|call|tel|mobile|fax|whatsapp", re.I),
    "iban": re.compile(rb"iban|bank|account|transfer|konto|compte|cuenta", re.I),
}


_IBAN_LENGTHS = {c[:2].encode(): int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 "
    "FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 "
    "MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 "
    "SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: bytes) -> bool:
    """Whether ASCII digits pass the Luhn check."""
    values = [d - 48 for d in digits]
    return (sum(values[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in values[-2::-2])) % 10 == 0


def mod97(iban: bytes) -> bool:
    """Whether an account number without blanks passes the mod-97 check."""
    return int("".join(str(int(chr(c), 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _iban_end(text: bytes, start: int, end: int) -> int:
    """Where the account number from ``start`` on ends, at a word's end up to ``end``; 0 without a valid one.

    The length of its country goes first, then the longest.
    """
    sizes, usual = {}, _IBAN_LENGTHS.get(text[start:start + 2])
    while end > start:
        sizes[end] = end - start - text.count(b" ", start, end)
        end = text.rfind(b" ", start, end)
    for stop in sorted(sizes, key=lambda e: (sizes[e] != usual, -e)):
        if 15 <= sizes[stop] <= 34 and mod97(text[start:stop].replace(b" ", b"")):
            return stop
    return 0


def _valid(kind: str, found: bytes) -> bool:
    if kind in ("email", "iban"):  # account numbers are checked where their end is sought
        return True
    if kind == "ip":
        return all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in found.split(b"."))
    digits = bytes(c for c in found if 48 <= c <= 57)
    return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and luhn(digits)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_DIGIT = _table(b"0123456789")
_UPPER = _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_NAME = frozenset(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IN_IP = re.compile(rb"[0-9.]+")


def _hints(data: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
    """Per kind, ascending positions: a match starts there, or (email, ip) includes one of them."""
    none = np.zeros(0, np.int64)
    n = len(data)
    if n < 4:
        return dict.fromkeys(KINDS, none)
    digit = _DIGIT[data]
    places = np.flatnonzero(digit)
    at = {"email": np.flatnonzero(data == 64), "phone": np.flatnonzero(data[:-1] == 43)}
    at["phone"] = at["phone"][digit[at["phone"] + 1]]
    inner = places[(places > 1)]
    at["ip"] = inner[(data[inner - 1] == 46) & digit[inner - 2]] - 1
    # digits next to each other, or with one blank or hyphen between them, form a row; a card needs 16
    gap = np.diff(places)
    joined = gap == 1
    two = np.flatnonzero(gap == 2)
    between = data[places[two] + 1]
    joined[two] = (between == 32) | (between == 45)
    first = np.searchsorted(places, edges)  # no row goes on into the next text
    joined[first[(first > 0) & (first < len(places))] - 1] = False
    heads = np.flatnonzero(np.concatenate([[True], ~joined])) if len(places) else none
    at["card"] = places[heads[np.diff(np.append(heads, len(places))) >= 16]]
    inner = inner[inner < n - 1]
    at["iban"] = inner[digit[inner + 1] & _UPPER[data[inner - 1]] & _UPPER[data[inner - 2]]] - 2
    return at


def _matches(kind: str, text: bytes, hints: list[int]) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping (start, end) of one kind's pattern, before validation."""
    pattern, end = _PATTERNS[kind], 0
    for place in hints:
        if place < end:
            continue
        if kind == "ip":  # all matches of the stretch of digits and dots around the hint
            start = place
            while start > end and text[start - 1] in b"0123456789.":
                start -= 1
            end = _IN_IP.match(text, start).end()
            yield from (m.span() for m in pattern.finditer(text, start, end))
        elif kind == "iban":  # another number may begin in what a failed or shorter one leaves
            if (m := pattern.match(text, place)) and (stop := _iban_end(text, place, m.end())):
                end = stop
                yield place, end
        elif m := pattern.match(text, place):
            start = place
            while kind == "email" and start > end and text[start - 1] in _NAME:
                start -= 1
            if kind != "email" or start < place:
                end = m.end()
                yield start, end


def _find(text: bytes, hints: dict[str, list[int]]) -> list[Span]:
    out = []
    for kind in KINDS:
        for start, end in _matches(kind, text, hints.get(kind, [])):
            if _valid(kind, text[start:end]):
                near = text[max(0, start - NEAR):start] + b" " + text[end:end + NEAR]
                score = min(1.0, _SCORES[kind] + (0.3 if _CONTEXT[kind].search(near) else 0.0))
                out.append(Span(kind, start, end, score))
    return out


def _batch_spans(texts: pa.Array) -> Iterator[list[Span]]:
    """Spans of each text in code points, by kind in the order of KINDS, then start."""
    offsets, data = buffers(texts)
    for first, last in blocks(offsets):
        edges = offsets[first:last + 1]
        part = data[edges[0]:edges[-1]]
        edges = edges - edges[0]
        at = _hints(part, edges)
        cuts = {k: np.searchsorted(v, edges).tolist() for k, v in at.items()}
        for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            hints = {k: (at[k][c[i]:c[i + 1]] - a).tolist() for k, c in cuts.items() if c[i] < c[i + 1]}
            spans = _find(part[a:b].tobytes(), hints) if hints else []
            if spans:  # bytes to code points: continuation bytes do not count
                lead = np.concatenate([[0], np.cumsum((part[a:b] & 0xC0) != 0x80)])
                spans = [s._replace(start=int(lead[s.start]), end=int(lead[s.end])) for s in spans]
            yield spans


SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def detect(docs: DataFrame, key: str = "doc_id", text: str = "text", min_score: float = 0.0) -> DataFrame:
    """(key, spans) per row: confirmed spans in code points, end exclusive.

    Null and empty texts have no spans. Other columns are ignored; repeated rows give
    repeated results; an empty table gives an empty one.
    """
    def run(batches):
        for batch in batches:
            spans = [[s._asdict() for s in found if s.score >= min_score] for found in _batch_spans(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS)], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, spans {SPANS_TYPE}").withColumnRenamed("key", key)


def redact(docs: DataFrame, text: str = "text", min_score: float = 0.0) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in angle brackets, as in ``<email>``.

    All rows and columns stay; where spans of different kinds overlap, the one that starts
    first (then the longer) names the whole overlapping stretch. Null texts stay null.
    """
    place = docs.columns.index(text)

    def clean(texts: pa.Array) -> pa.Array:
        changed, values = np.zeros(len(texts), bool), []
        for i, found in enumerate(_batch_spans(texts)):
            spans = sorted((s for s in found if s.score >= min_score), key=lambda s: (s.start, -s.end))
            if spans:
                value, parts, end = texts[i].as_py(), [], 0
                for s in spans:
                    if s.start >= end:
                        parts += [value[end:s.start], f"<{s.kind}>"]
                    end = max(end, s.end)
                changed[i] = True
                values.append("".join([*parts, value[end:]]))
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(values, texts.type)) if values else texts

    def run(batches):
        for batch in batches:
            yield batch.set_column(place, batch.schema.field(place), clean(batch.column(place)))

    return docs.mapInArrow(run, docs.schema)
