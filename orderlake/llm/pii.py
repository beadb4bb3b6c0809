"""Personal data in texts: patterns propose spans, checksums confirm, context words adjust scores.

| kind | pattern | confirmed by |
| --- | --- | --- |
| email | local part, @, dotted domain | - |
| ip | four dotted numbers | each at most 255 |
| card | digits, single blanks or hyphens between | 16 to 19 digits, Luhn checksum |
| phone | + and digits with blanks, brackets, dots, hyphens | 8 to 15 digits |
| iban | country code, two check digits, account | mod-97 checksum |
| ssn | 3-2-4 digits | a context word nearby |

Within a kind, spans are the leftmost matches that don't overlap.  Offsets count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_arrays import text_bytes

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
#: Length of account numbers by country; in other countries it is open.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a confirmed span, and the words near it that raise the score.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
_CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "bank", "account"), "ssn": ("ssn", "social", "security"),
}
_CONTEXT_CHARS, _CONTEXT_BONUS, _LEAST_SCORE = 40, 0.3, 0.5

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without blanks passes its checksum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, the local part reaches left and the domain right: linear on any text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers without the words that follow: first the country's length is tried, then the longest."""
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 4
        ends = [part.end() for part in re.finditer("[A-Z0-9]+", m[0])]
        accounts = [(m[0][:end].replace(" ", ""), m.start() + end) for end in reversed(ends)]
        for account, end in sorted(accounts, key=lambda a: len(a[0]) != _IBAN_LENGTHS.get(m[0][:2])):
            if 15 <= len(account) <= 34 and mod97(account):
                yield m.start(), end
                at = end
                break


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Proposed spans that pass their kind's checks, by kind."""
    yield from (("email", a, b) for a, b in _emails(text))
    for kind, pattern, right in (
        ("ip", _IP, lambda s: all(map(_small, s.split(".")))),
        ("card", _CARD, lambda s: 16 <= len(d := _digits(s)) <= 19 and luhn(d)),
        ("phone", _PHONE, lambda s: 8 <= len(_digits(s)) <= 15),
    ):
        yield from ((kind, *m.span()) for m in pattern.finditer(text) if right(m[0]))
    yield from (("iban", a, b) for a, b in _ibans(text))
    yield from (("ssn", *m.span()) for m in _SSN.finditer(text))


def find_spans(text: str) -> list[dict]:
    """All spans of a text with their scores, by kind and start."""
    found = []
    for kind, a, b in _confirmed(text):
        near = re.findall(r"[a-z]+", text[max(0, a - _CONTEXT_CHARS):a].lower()
                          + " " + text[b:b + _CONTEXT_CHARS].lower())
        score = _SCORES[kind] + _CONTEXT_BONUS * any(w in near for w in _CONTEXT[kind])
        if kind in BASE_KINDS or score >= _LEAST_SCORE:
            found.append({"kind": kind, "start": a, "end": b, "score": min(score, 1.0)})
    return found


def mask(text: str, spans: list[dict]) -> str:
    """Replace each run of overlapping spans by the kind of its first, in angle brackets."""
    out, at, covered = [], 0, 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= covered:
            out += [text[at:s["start"]], f"<{s['kind'].upper()}>"]
        covered = max(covered, s["end"])
        at = covered
    return "".join([*out, text[at:]])


def _suspects(texts: pa.Array) -> np.ndarray:
    """Rows whose text has a digit or @; no other text can hold any of the kinds."""
    data, at = text_bytes(texts)
    signs = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
    return np.flatnonzero(signs[at[1:]] > signs[at[:-1]])


def with_spans(docs: DataFrame, redact: bool = False) -> DataFrame:
    """`docs` with `pii_spans`: kind, start, end and score of every span in `text`.

    With `redact`, `text` comes back with the spans masked.  A null text has no spans and stays
    null.  All other columns pass through; an older column `pii_spans` is replaced.
    """
    docs = docs.drop("pii_spans")
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes) + f", pii_spans {SPANS}"
    at = docs.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            texts, spans = batch.column(at), [[]] * batch.num_rows
            masked = texts.to_pylist() if redact else None
            for i in _suspects(texts):
                text = texts[int(i)].as_py()
                spans[i] = find_spans(text)
                if redact:
                    masked[i] = mask(text, spans[i])
            columns = list(batch.columns)
            if redact:
                columns[at] = pa.array(masked, texts.type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)],
                                             names=[*batch.schema.names, "pii_spans"])

    return docs.mapInArrow(search, schema)


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans of the kinds as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(F.filter(spans, lambda s: s["kind"].isin(*kinds)), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_digests(docs: DataFrame) -> DataFrame:
    """Per document: span counts of the first four kinds, their digest, and all spans as text."""
    found = with_spans(docs.select("doc_id", "text"))
    kinds = F.transform("pii_spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, lambda k: F.nullif(k == kind, F.lit(False)))))
              .cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("pii_spans"), BASE_KINDS), 256).alias("base_sha256"),
        span_list(F.col("pii_spans"), KINDS).alias("spans"))
