"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from dealflow.llm import hard_negatives as module
from dealflow.llm.hard_negatives import hard_negatives


def by_brute_force(rows: list[tuple], every: int) -> set[tuple]:
    """All results for anchors whose id ``every`` divides, in whole numbers."""
    seen = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            own = label, [math.floor(256 * x) for x in vector]
            seen[vec_id] = min(own, seen.get(vec_id, own))
    out = set()
    for anchor, (label, parts) in seen.items():
        if anchor % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(parts, v, strict=True)), i, other) for i, (other, v) in seen.items() if i != anchor and len(v) == len(parts))
            for positive, p, _ in [s for s in scored if s[2] == label][:5]:
                fit = [(i, -s) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
                out |= {(anchor, p, rank, i, -positive, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


def test_table_matches_all_pairs(spark, data_dir, monkeypatch):
    vectors = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    vectors = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, F.col("label") + 1).otherwise(F.col("label")))
    expected = by_brute_force([(r["vec_id"], r["label"], r["embedding"]) for r in vectors.collect()], 10)
    assert len(expected) > 500
    for size in (8192, 60):  # in one block and in many
        monkeypatch.setattr(module, "BLOCK", size)
        assert {tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()} == expected


def test_odd_vectors(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(i, draw.randrange(3), [draw.choice([-1.5, -0.2, 0.0, 0.3, 1.0, 2.0]) for _ in range(4)]) for i in range(120)]
    rows += rows[:30]  # repeated rows
    rows += [(3, 2, [9.0, 9.0, 9.0, 9.0]), (200, 7, [1.0] * 4), (201, 1, [1.0] * 5), (202, 2, [0.9] * 5), (205, 1, [1.1] * 5), (210, 1, []), (215, 0, [])]
    rows += [(300, None, [1.0] * 4), (None, 1, [1.0] * 4), (305, 1, None), (310, 1, [1.0, None, 1.0, 1.0]), (315, 1, [math.nan] * 4), (320, 1, [math.inf] * 4), (325, 1, [3e6, 0.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumns({"score": F.lit(1), "windows": F.lit("x"), "a": F.lit(2)})
    monkeypatch.setattr(module, "BLOCK", 16)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == by_brute_force(rows, 5)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_blocks_are_not_broadcast(spark, capsys):
    rows = [(i, i % 3, [float(i), 1.0]) for i in range(20)]
    vectors = module.whole_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    endless = F.array(F.array(F.lit(-1 << 62), F.lit(1 << 62)))
    found = module._search(vectors.where("vec_id % 5 = 0").withColumn("windows", endless), vectors, True, 2)
    found.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
    assert found.count() == 8


def test_thinning_drops_most_candidates_before_the_last_dimension():
    draw = np.random.default_rng(1)
    columns = np.floor(draw.normal(0, 32, (64, 4000)))
    anchor = np.floor(draw.normal(0, 32, (1, 64)))
    (_, _, at, scores), = module.search_block(anchor, columns, [np.ones(4000, bool)], [[(-(1 << 62), 1 << 62)]], 5)
    full = anchor[0] @ columns
    assert sorted(scores, reverse=True) == sorted(full, reverse=True)[: len(scores)] and (full[at] == scores).all()
