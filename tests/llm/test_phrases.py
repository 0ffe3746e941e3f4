"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealflow.llm import phrases as module
from dealflow.llm.phrases import collocation_report, collocations, frequent_phrases
from dealflow.session import rows_at_a_time


def counted(rows: list[tuple[str | None, str | None]]) -> dict[str, Counter]:
    found = defaultdict(Counter)
    for lang, text in rows:
        counts = found["und" if lang is None else lang]
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return found


def ranked(counts: Counter, threshold: int, most: int) -> list[tuple]:
    n = sum(f for p, f in counts.items() if len(p) == 1)
    often = {p: f for p, f in counts.items() if len(p) > 1 and f >= threshold}
    within = {}
    for p, f in often.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                within[p[i : i + size]] = max(f, within.get(p[i : i + size], 0))
    rows = []
    for p, a in often.items():
        if within.get(p, 0) < a:
            cuts = [(1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((" ".join(p), a, counts[p[:k]], counts[p[k:]], n, score))
    rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
    return [(rank, *row) for rank, row in enumerate(rows[:most], 1)]


def found_by(table) -> dict[str, list[tuple]]:
    out = defaultdict(list)
    for lang, *row in sorted(tuple(r) for r in table.collect()):
        out[lang].append(tuple(row))
    return dict(out)


@pytest.mark.parametrize(("threshold", "most"), [(100, 2000), (12, 70)])
def test_table_matches_full_counts(spark, data_dir, threshold, most):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    counts = counted([(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()])
    expected = {lang: rows for lang, c in counts.items() if (rows := ranked(c, threshold, most))}
    found = collocation_report(spark, f"{data_dir}/sf0.01") if threshold == 100 else collocations(docs, threshold, most)
    assert found_by(found) == expected


def test_odd_documents(make_docs, odd_rows):
    rows = [*odd_rows, (50, "New  York\tnew york; NEW YORK new. york É é"), (51, "!!"), (52, "a b c d e f " * 9)]
    docs = make_docs(rows).withColumn("lang", F.when(F.col("doc_id") == 50, None).when(F.col("doc_id") == 31, "").otherwise("en"))
    langs = {50: None, 31: ""}
    counts = counted([(langs.get(i, "en"), text) for i, text in rows])
    expected = {lang: found for lang, c in counts.items() if (found := ranked(c, 3, 2000))}
    assert found_by(collocations(docs, 3)) == expected
    assert expected["und"][0][1] == "new york"
    assert collocations(make_docs([])).count() == 0


def test_phrases_that_turn_frequent_late_are_whole(make_docs):
    """Each shard alone holds too few; lengths then follow one cycle after another."""
    docs = make_docs([(i, "one two three four five" if i % 4 == 0 else "six") for i in range(48)], 1)
    found = {r["phrase"]: r["n"] for r in frequent_phrases(docs, 12).where("words > 0").collect()}
    assert found["one two three four five"] == 12 and found["two three"] == 12 and found["six"] == 36 and len(found) == 16


def test_texts_are_read_in_small_batches(spark, make_docs, monkeypatch):
    """Long texts would fill a worker's memory in batches of the default size; the setting is put back."""
    name, used, write = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, module.write_and_read

    def noted(df, path, *more):
        used[path.split("/")[-2]] = int(spark.conf.get(name))
        return write(df, path, *more)

    monkeypatch.setattr(module, "write_and_read", noted)
    before = spark.conf.get(name)
    frequent_phrases(make_docs([(i, "one two") for i in range(20)]), 10)
    assert used["phrase-counts"] <= 500 and used["named-phrases"] <= 500 and spark.conf.get(name) == before
    with rows_at_a_time(spark, 30):
        sizes = spark.range(0, 100, 1, 1).mapInPandas(lambda frames: (f.head(1).assign(id=len(f)) for f in frames), "id long").collect()
    assert [r["id"] for r in sizes] == [30, 30, 30, 10]
