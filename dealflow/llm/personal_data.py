"""Find and mask personal data by growing spans from anchors.

An Aho-Corasick automaton runs once over each text and reports anchors: at-signs,
URL schemes, plus signs before digits, digit neighbours and identifier cues such as
"password" or "IBAN". A small parser per kind grows each anchor to its boundaries and
validates what it found: domain labels, address parts, check digits and lengths.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from dealflow.llm.texts import id_and_text, read_documents

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("email", "ip", "card", "phone", "url", "secret", "access_key", "account")
SPAN_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"'`{}|\\^]+")
_SECRET = re.compile(r"[\w-]{0,20}\s{0,3}[=:]\s{0,3}[\"']?([^\s\"',;]{8,})")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
_IBAN = re.compile(r"\W{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:\s{1,3}(?:number|no\.?|id))?\s{0,3}[:#=]?\s{0,3}([0-9][0-9-]{4,32}[0-9])(?![A-Za-z0-9])", re.I)

_CUES = {
    "secret": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "iban": ("iban",),
    "account": ("account", "acct", "ssn"),
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Anchor strings, each with its parser's name and its length."""
    found = {"@": "email", "://": "url", "AKIA": "access_key"}
    digits = "0123456789"
    found |= {f"+{d}": "phone" for d in digits}
    found |= {f"{a}.{b}": "ip" for a, b in product(digits, digits)}
    found |= {f"{a}{gap}{b}": "card" for a, gap, b in product(digits, ("", " ", "-"), digits)}
    for kind, words in _CUES.items():
        found |= {form: kind for w in words for form in (w, w.capitalize(), w.upper())}
    automaton = ahocorasick.Automaton()
    for text, kind in found.items():
        automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) << (i & 1)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def _iban_length(value: str) -> int:
    """The length of the longest prefix that passes the IBAN check, 0 if none does."""
    for end in range(len(value), 14, -1):
        plain = value[:end].replace(" ", "")
        if value[end - 1] != " " and 15 <= len(plain) <= 34 and (end == len(value) or not value[end].isalnum()):
            if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return end
    return 0


def _back(text: str, at: int, floor: int, allowed: frozenset) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data as (kind, start, end) in code points, end exclusive.

    Spans of one kind never overlap; they are ordered by start, then by kind. A
    candidate that fails its check is passed over whole.
    """
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys((*KINDS, "iban"), 0)  # where the next span of a kind may start
    for last, (kind, length) in _anchors().iter(text):
        at, floor = last + 1 - length, done[kind]
        if at < floor:
            continue
        if kind == "email":
            start = _back(text, at, floor, _LOCAL)
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                spans.append((kind, start, m.end()))
                done[kind] = m.end()
        elif kind == "ip":
            start = _back(text, at + 1, floor, frozenset("0123456789"))
            if m := _DOTTED.match(text, start):
                done[kind] = m.end()
                if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
                    spans.append((kind, start, m.end()))
            else:
                done[kind] = at + 1
        elif kind == "card":
            m = _DIGITS.match(text, at)
            done[kind] = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((kind, at, m.end()))
        elif kind == "phone":
            if m := _PHONE.match(text, at):
                done[kind] = m.end()
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((kind, at, m.end()))
        elif kind == "url":
            start = _back(text, at, floor, _SCHEME)
            if start < at and (m := _URL_REST.match(text, at + 3)):
                end = at + 3 + len(m[0].rstrip(".,;:!?)]"))
                if end > at + 3:
                    spans.append((kind, start, end))
                    done[kind] = end
        elif kind == "secret":
            if m := _SECRET.match(text, last + 1):
                spans.append((kind, m.start(1), m.end(1)))
                done[kind] = m.end()
        elif kind == "access_key":
            if (not at or not text[at - 1].isalnum()) and (m := _ACCESS_KEY.match(text, at)):
                spans.append((kind, at, m.end()))
                done[kind] = m.end()
        elif kind == "iban":
            if (m := _IBAN.match(text, last + 1)) and (n := _iban_length(m[1])):
                spans.append(("account", m.start(1), m.start(1) + n))
                done[kind] = m.start(1) + n
        elif m := _ACCOUNT.match(text, last + 1):
            spans.append((kind, m.start(1), m.end(1)))
            done[kind] = m.end()
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str | None) -> str | None:
    """The text with each run of overlapping spans replaced by the first one's kind in brackets."""
    if not text:
        return text
    parts, end = [], 0
    for kind, start, stop in find_spans(text):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]]) if parts else text


@F.pandas_udf(SPAN_TYPE)
def _spans_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] if t else [])


@F.pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask, na_action="ignore")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of each document.

    A null or empty text has no spans. Repeated rows each give their own row; other
    columns of ``docs``, whatever their names, are not read.
    """
    return id_and_text(docs).select("doc_id", _spans_of("text").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; all other columns stay.

    A null text stays null. ``n_chars``, where there is one, follows the new text.
    """
    masked = docs.withColumn("text", _masked("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, listing and digest of the personal data in every document."""
    found = find_personal_data(read_documents(spark, base_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    counts = [_count_of(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"))
