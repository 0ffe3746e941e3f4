"""Near duplicates against exact comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealflow.llm import near_duplicates as module
from dealflow.llm.near_duplicates import connected, first_of_each_class, near_duplicates, packed, prefix_depth, shingles_of, signature_of, unpacked
from dealflow.llm.texts import perhaps_in
from tests.llm.conftest import prose


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def by_brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    texts = defaultdict(list)
    for i, s in sets.items():
        texts[s or i].append(i)
    links = {s: [o for o in texts if s and o and o != s and not isinstance(s, int) and not isinstance(o, int) and len(s & o) >= 0.8 * len(s | o)] for s in texts}
    found = {}
    for s in texts:
        seen, todo = {s}, [s]
        while todo:
            todo += (new := set(links[todo.pop()]) - seen)
            seen |= new
        for i in texts[s]:
            found[i] = (min(j for o in seen for j in texts[o]), len(links[s]))
    return found


def edited(text: str, edits: int, seed: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.random()}"
    return " ".join(words)


def families() -> list[tuple[int, str | None]]:
    texts = [prose(i, 60) for i in range(40)]
    for family in range(8):
        base = prose(900 + family, 120 + 40 * family)
        texts += [base, base, *(edited(base, 1 + n % 4, n) for n in range(12))]
    hot = prose(77, 150)
    texts += [edited(hot, n % 4, n) for n in range(450)]  # more than fits one block
    texts += ["one two", "one two", "one two three", "", None, " \n"]
    order = list(range(len(texts)))
    random.Random(3).shuffle(order)
    return list(zip(order, texts, strict=True))


def test_classes_and_links_match_all_pairs(make_docs):
    rows = families()
    expected = by_brute_force(rows)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(make_docs(rows, 5)).collect()}
    assert found == expected
    kept = first_of_each_class(make_docs(rows, 5))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c, _ in expected.values()})


def test_table_matches_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()} == by_brute_force(rows)


def test_odd_documents(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = near_duplicates(docs).collect()
    assert len(found) == len(odd_rows)
    kept = first_of_each_class(docs)
    assert kept.schema == docs.schema
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(12) == 0 and 1 in ids and 4 not in ids and {2, 9, 7, None} <= set(ids)
    assert near_duplicates(make_docs([])).count() == 0 and first_of_each_class(make_docs([])).count() == 0


@pytest.mark.parametrize("n", [2, 37])
def test_long_chains_connect(spark, n):
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(i + 100, i + 101) for i in range(n)], "a long, b long")
    roots = {r["key"]: r["root"] for r in connected(edges).collect()}
    assert roots == {i + c: c for c in (0, 100) for i in range(n + 1)}


def test_prefix_reaches_recall():
    depth = prefix_depth()
    assert 1 - (1 - 0.8**depth) ** 16 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 16


def test_prefixes_are_shortened_where_neighbours_are_not_enough(make_docs, monkeypatch):
    """With one neighbour each, pairs that others stand between are found under shorter prefixes."""
    monkeypatch.setattr(module, "NEIGHBOURS", 1)
    monkeypatch.setattr(module, "SIGNATURES", 40)
    rows = families()
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(make_docs(rows, 5)).collect()}
    assert found == by_brute_force(rows)


def test_only_texts_with_partners_are_moved_again(spark):
    """Before texts are joined, those that surely have no partner are left out; null ids count as ids."""
    texts = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), (F.col("id") % 7).alias("mark"))
    wanted = texts.where("doc_id IS NULL OR doc_id % 100 = 0")
    kept = perhaps_in(texts, wanted, "mark", "doc_id")
    assert kept.columns == texts.columns
    assert kept.join(wanted, ["mark", "doc_id"], "left_semi").count() == 199 and kept.where("doc_id IS NULL").count() == 1
    assert kept.count() < 210 and perhaps_in(texts, wanted.limit(0), "mark", "doc_id").isEmpty()


def test_signatures_take_half_a_byte_a_value():
    base = prose(8, 400)
    one, two, other = (packed(signature_of(shingles_of(t))) for t in (base, edited(base, 4, 1), prose(9, 400)))
    assert len(one) == module.TREES * module.DEPTH // 2
    values = unpacked([one, two, other])
    assert (values[0] == values[1]).mean() > 0.8 and (values[0] == values[2]).mean() < 0.25
