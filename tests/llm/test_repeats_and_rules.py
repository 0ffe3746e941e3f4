"""Repeated spans, line rules, fingerprints and shards against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from dealflow.llm.fingerprints import RADIUS, compare_versions, count_near, simhash
from dealflow.llm.line_rules import apply_rules, frequent_lines, line_rules_report, measure, without_frequent_lines
from dealflow.llm.repeated_spans import repeated_spans, repeated_spans_report, without_repeated_spans
from dealflow.llm.sharding import assign_shards
from tests.llm.conftest import prose

WORDS = re.compile("[^\x20\x09-\x0d]+")


def left_by_brute_force(rows: dict[int, str]) -> dict[int, list[str]]:
    seen, left = set(), {}
    for doc_id in sorted(rows):
        words = WORDS.findall(rows[doc_id] or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        left[doc_id] = [w for n, w in enumerate(words) if n not in gone]
    return left


def passages() -> dict[int, str]:
    shared, other = prose(100, 25), prose(101, 60)
    rows = {i: prose(i, 80) for i in range(30)}
    rows |= {i: f"{prose(i, 30)} {shared} {prose(i + 500, 10)} {other}" for i in range(40, 60)}
    rows |= {60: other + "\n" + other, 61: "ha " * 100, 62: "ha " * 90 + "so", 63: "a b c " * 40, 64: rows[3], 65: rows[3] + " x", 66: None, 67: " "}
    rows |= {68: " ".join(prose(3, 80).split()[:20]), 69: " ".join(prose(3, 80).split()[:19]), 70: "é " * 19, 71: prose(3, 80).replace(" ", "\x0b")}
    return rows


def test_repeated_spans_match_brute_force(make_docs):
    rows = passages()
    expected = left_by_brute_force(rows)
    for r in repeated_spans(make_docs(list(rows.items()), 5)).collect():
        words = WORDS.findall(rows[r["doc_id"]] or "")
        left = words if r["left"] is None else r["left"].split()
        assert left == expected[r["doc_id"]], r["doc_id"]


def test_repeated_spans_in_table(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    expected = {i: sha256(" ".join(w).encode()).hexdigest() for i, w in left_by_brute_force(rows).items()}
    assert {r["doc_id"]: r["kept_sha256"] for r in repeated_spans_report(spark, base).collect()} == expected


def test_repeated_spans_of_odd_documents(make_docs, odd_rows):
    found = repeated_spans(make_docs(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert {r["left"] for r in found if r["doc_id"] == 12} == {"and more"}
    docs = make_docs(odd_rows)
    changed = without_repeated_spans(docs)
    assert changed.schema.names == docs.schema.names and changed.dtypes == docs.dtypes
    texts = Counter((r["doc_id"], r["text"], r["n_chars"]) for r in changed.collect())
    assert texts[12, "and more", 8] == 2 and texts[4, "", 0] == 1 and texts[7, " \t\n ", 4] == 1
    assert repeated_spans(make_docs([])).count() == 0


def rules_by_brute_force(text: str | None) -> tuple:
    words = WORDS.findall(text or "")
    windows = defaultdict(list)
    for at in range(len(words) - 2):
        windows[tuple(words[at : at + 3])].append(at)
    repeated = {at + n for found in windows.values() if len(found) > 1 for at in found for n in range(3)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_rules_match_brute_force(make_docs, odd_rows):
    rows = [*odd_rows, (80, "a b a b a b a b c" * 9), (81, "#a *b* <c>\n#a *b* <c>\n \n"), (82, "a b c a b"), *((90 + i, prose(3, 60 + i)) for i in range(4))]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = apply_rules(make_docs(rows)).select(*names).collect()
    assert Counter(map(tuple, found)) == Counter((i, *rules_by_brute_force(t)) for i, t in rows)
    assert apply_rules(make_docs([])).count() == 0


def test_rules_in_table(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {r[0]: r[1:7] for r in line_rules_report(spark, base).collect()} == {i: rules_by_brute_force(t) for i, t in rows.items()}


def test_frequent_lines_deplete_documents(make_docs):
    banner = "\n".join(" ".join(["menu", "of", "the", "site", str(n)] + [prose(n, 5)]) for n in range(12))
    rows = [(2 * i, f"{banner}\n{prose(i, 4)}") for i in range(30)] + [(2 * i, prose(i, 90)) for i in range(30, 60)]
    rows += [(200 + 2 * i, prose(999, 90)) for i in range(40)]  # copies of one text are no boilerplate
    docs = make_docs(rows)
    kept = {r["doc_id"]: r["kept"] for r in apply_rules(docs).collect()}
    assert not any(kept[2 * i] for i in range(30)) and all(kept[i] for i, _ in rows[30:])
    counted = {r["doc_id"]: r["kept"] for r in apply_rules(docs, count_copies=True).collect()}
    assert not any(counted[200 + 2 * i] for i in range(40)) and all(counted[2 * i] for i in range(30, 60))
    left = {r["doc_id"]: r["text"] for r in without_frequent_lines(docs, frequent_lines(measure(docs))).collect()}
    assert left[0] == prose(0, 4) and left[200] == prose(999, 90)


def test_lines_are_frequent_on_hosts_of_any_size(make_docs):
    menu = "\n".join(prose(n, 12).replace("\n", " ") for n in range(900, 912))
    rows = [(2 * i, f"{menu}\n{prose(i, 4)}") for i in range(12)] + [(2 * i, prose(i, 60)) for i in range(12, 1200)]
    found = {r["doc_id"]: r for r in apply_rules(make_docs(rows)).collect()}
    assert not any(found[2 * i]["base_failed"] or found[2 * i]["kept"] for i in range(12))
    assert all(found[i]["kept"] for i, _ in rows[12:])


def fingerprint_by_votes(text: str) -> int:
    """The 128 bits that most pairs of neighbouring words have set, word by word."""
    words = re.split(r"[ \t\n\x0b\f\r]+", text.lower())
    votes = [0] * 128
    for a, b in zip(words, [*words[1:], None], strict=True):
        low = xxh64_intdigest(a.encode(), 42)
        if b is not None:
            low = xxh64_intdigest(b.encode(), low)
        term = low | xxh64_intdigest(low.to_bytes(8, "little"), 42) << 64
        votes = [v + (1 if term >> bit & 1 else -1) for bit, v in enumerate(votes)]
    return sum(1 << bit for bit, v in enumerate(votes) if v > 0)


def bits_of(low: int, high: int) -> int:
    return low % 2**64 | high % 2**64 << 64


def test_fingerprints_match_votes(spark):
    texts = ["", "one", "a b", " \t\n ", "la la la " * 60, "É ß 日本語 😀 x", *(prose(i, 50 * i) for i in range(1, 9))]
    rows = simhash(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"]).collect()
    assert {r["id"]: bits_of(r["low"], r["high"]) for r in rows} == {i: fingerprint_by_votes(t) for i, t in enumerate(texts)}


def test_versions_are_compared(spark):
    texts = [prose(i, 200) for i in range(5)]
    # Two pieces of three and two documents; the first of each also stands behind the other.
    places = [(0, 1, 0, False), (0, 2, 1, False), (0, 3, 2, False), (0, 4, 3, True), (1, 1, 3, False), (1, 2, 4, False), (1, 3, 0, True)]
    rows = [(p, n, c, i, texts[i], texts[i].replace("a", "e")) for p, n, i, c in places]
    schema = "piece int, nth int, copied boolean, doc_id long, text string, edited string"
    found = compare_versions(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(5))
    for r in found:
        text, edited, after = texts[r["doc_id"]], texts[r["doc_id"]].replace("a", "e"), texts[(r["doc_id"] + 1) % 5]
        own = fingerprint_by_votes(text)
        assert r["near_edited"] == 1 - (own ^ fingerprint_by_votes(edited)).bit_count() / 128
        assert r["near_next"] == 1 - (own ^ fingerprint_by_votes(after)).bit_count() / 128
        assert r["edited_sha256"] == sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
    assert compare_versions(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("radius", [3, RADIUS])
def test_near_fingerprints_match_brute_force(spark, radius):
    texts = [(i, " ".join(prose(i % 7, 400).split()[: 400 - i // 7])) for i in range(70)]
    prints = simhash(spark.createDataFrame(texts, "id long, text string"), ["id"])
    rows = prints.collect()
    whole = {r["id"]: bits_of(r["low"], r["high"]) for r in rows}
    found = {(r["low"], r["high"]): r["near"] for r in count_near(prints, prints, radius).collect()}
    for r in rows:
        assert found[r["low"], r["high"]] == sum((whole[r["id"]] ^ w).bit_count() <= radius for w in whole.values())
    assert max(found.values()) > 1


def test_edited_texts_are_near(spark):
    # Every 50th word is replaced, which leaves four fifths of the runs of five words in common.
    texts = [(i, prose(i, 300).split()) for i in range(200)]
    edited = [(i, [f"new{n}" if n % 50 == 25 else w for n, w in enumerate(words)]) for i, words in texts]
    first, second = (
        simhash(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "id long, text string"), ["id"]) for rows in (texts, edited)
    )
    assert count_near(second, first).agg({"near": "sum"}).first()[0] >= 190


@pytest.mark.parametrize("limit", [500, 20_000, 10**9])
def test_shards_fit_and_split_only_when_needed(make_docs, odd_rows, limit):
    # A third of the rows are one repeated row.
    docs = make_docs([*odd_rows, *((i, prose(i, 20)) for i in range(100, 300)), *[(77, prose(77, 20))] * 100])
    rows = assign_shards(docs, limit).collect()
    assert len(rows) == docs.count()
    sizes, numbers = Counter(), Counter()
    for r in rows:
        sizes[r["shard"]] += r["n_bytes"]
        numbers[r["shard"]] += 1
    assert all(n <= limit or numbers[s] == 1 for s, n in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in filter(None, names):  # the parent was over the limit
        assert sum(n for s, n in sizes.items() if s.startswith(name[:-1])) > limit
    assert assign_shards(make_docs([]), limit).count() == 0
