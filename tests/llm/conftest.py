"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Column names that the operators use for their own results, to see that documents may carry them.
EXTRA = "score double, shard string, hash long, place long, spans string, piece int, row long, copied boolean"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"


def prose(seed: int, words: int) -> str:
    """Invented words in sentences and lines, the same for the same seed."""
    draw = random.Random(seed)
    out = []
    for n in range(words):
        word = "".join(draw.choice("aeioulnrstéñ") for _ in range(draw.randint(2, 8)))
        out.append(word + draw.choice([" ", " ", " ", ", ", ".\n"]))
    return "".join(out).strip()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with extra columns under clashing names."""

    def make(rows, partitions: int = 3):
        full = [(i, t, "en", f"host{(i or 0) % 2}", len(t or ""), 0.5, "x", 1, 2, "s", 3, 4, True) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, copies, repeated rows, a null id and Unicode."""
    base = prose(1, 120)
    long = prose(2, 30_000)
    return [
        (4, base), (2, None), (9, ""), (7, " \t\n "), (1, base), (12, base + " and more"), (12, base + " and more"),
        (None, "no id here"), (30, long), (31, "la la la " * 60), (32, "É́ ß 日本語 \x1c\x85 😀 x"), (33, prose(3, 300)),
        (40, prose(4, 40) + " " + prose(3, 300)[50:600]), (-5, prose(5, 70)), (41, "a\r\nb\n\nb\na b"),
    ]
