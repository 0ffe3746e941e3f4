"""The quality classifier on held-out labels, and its risk against texts with a known mixture."""

from __future__ import annotations

import numpy as np

from dealflow.llm.quality import THRESHOLD, features_of, fit, fit_on, quality_report, score_documents


def test_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    found = quality_report(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    rows = found.where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").collect()
    good, bad = (np.array([r["score"] for r in rows if r["quality"] == q]) for q in (1, 0))
    assert len(good) > 500 and len(bad) > 80
    assert (good[:, None] > bad[None, :]).mean() > 0.995
    assert (good >= THRESHOLD).mean() > 0.99 and (bad < THRESHOLD).mean() > 0.9
    assert all((r["score"] >= THRESHOLD) == r["predicted"] for r in rows)
    assert found.count() == found.select("doc_id").distinct().count() == spark.read.parquet(f"{base}/documents.parquet").count()


def test_bad_texts_are_learnt_without_examples():
    """Good texts lie around one point; the unlabelled are a mixture of those and others."""
    draw = np.random.default_rng(2)
    width = len(features_of(""))
    good = draw.normal(0, 1, (600, width))
    mixed = np.concatenate([draw.normal(0, 1, (900, width)), draw.normal(1, 1, (300, width))])
    found = fit(good, mixed, 0.75, steps=600)
    scores = mixed @ found.weights + found.bias
    assert (scores[:900] > 0).mean() > 0.95 and (scores[900:] < 0).mean() > 0.95


def test_odd_documents(spark, make_docs, odd_rows):
    docs = make_docs([*odd_rows, *((100 + n, "plain words in a plain line " * (n % 3 + 2)) for n in range(40))])
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(100, 140)] + [(4, 0, 0), (4, 1, 0), (None, 1, 1), (7, None, 0), (999, 0, 0)], "doc_id long, quality int, toxic int")
    model = fit_on(docs, labels)
    rows = score_documents(docs, model).collect()
    assert len(rows) == len(odd_rows) + 40 and all(0 <= r["score"] <= 1 for r in rows)
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert scores[2] == scores[9] == model.score("")
    assert score_documents(make_docs([]), fit_on(make_docs([]), labels.limit(0))).count() == 0
    assert fit_on(docs, labels.limit(0)).score("any text") == 0.5
