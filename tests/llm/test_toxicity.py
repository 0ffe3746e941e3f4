"""The toxicity classifier on held-out labels, its features one by one, and odd documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dealflow.llm import toxicity
from dealflow.llm.toxicity import FEATURES, THRESHOLD, features_of, fit, fit_on, score_documents, toxicity_report, without_toxic


def plain_features(text: str) -> set[int]:
    """The hashed n-grams, each worked out on its own in whole numbers."""
    letters = [32 if c in "\n\t\r" else ord(c) for c in f" {text.lower()} "]
    found, whole = set(), (1 << 64) - 1
    for n in toxicity.LENGTHS:
        for at in range(len(letters) - n + 1):
            value = 0
            for letter in letters[at : at + n]:
                value = (value * 0x9E3779B97F4A7C15 + letter) & whole
            found.add((((value ^ value >> 29) * 0xBF58476D1CE4E5B9) & whole) >> 46)
    return found


def test_features_match_plain_ones(odd_rows):
    for _, text in odd_rows:
        text = (text or "")[:3000]
        assert set(features_of(text).tolist()) == plain_features(text)
    assert max(plain_features("some words")) < FEATURES


def test_score_is_the_sum_of_weights():
    """Made-up texts: one word tells the labels apart."""
    texts = [f"plain text number {n}" + " rotten" * (n % 2) for n in range(60)]
    model = fit(texts, [n % 2 for n in range(60)])
    for text in ("a rotten thing", "a thing", ""):
        total = sum(float(model.weights[f]) for f in plain_features(text)) + model.bias
        assert abs(model.score(text) - 1 / (1 + np.exp(-total))) < 1e-5
    assert model.score("quite rotten") > THRESHOLD > 0.3 > model.score("quite plain")


def test_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_report(spark, base).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    toxic, clean = (np.array([r["score"] for r in rows if r["toxic"] == t]) for t in (1, 0))
    caught, wrong = (toxic >= THRESHOLD).sum(), (clean >= THRESHOLD).sum()
    assert len(toxic) > 100 and caught > 0.75 * len(toxic) and wrong < 0.06 * (caught + wrong)
    assert (toxic[:, None] > clean[None, :]).mean() > 0.975
    assert all((r["score"] >= THRESHOLD) == r["predicted"] for r in rows)


def test_odd_documents(spark, make_docs, odd_rows):
    docs = make_docs([*odd_rows, *((100 + n, f"made up words {n}" + " rotten stuff" * (n % 2)) for n in range(60))])
    labels = spark.createDataFrame([(n, n % 2) for n in range(100, 160)] + [(100, 0), (None, 1), (2, None), (999, 1)], "doc_id long, toxic int")
    model = fit_on(docs, labels)
    scores = score_documents(docs, model).collect()
    assert len(scores) == len(odd_rows) + 60 and all(0 <= r["score"] <= 1 for r in scores)
    assert {r["score"] for r in scores if r["doc_id"] in (2, 9)} == {model.score("")}
    kept = without_toxic(docs, model)
    assert kept.schema == docs.schema and kept.where(F.col("text").contains("rotten")).count() == 0
    assert kept.count() == sum(r["score"] < THRESHOLD for r in scores)
    assert fit_on(make_docs([]), labels.limit(0)).score("any text") == 0.5
    assert score_documents(make_docs([]), model).count() == without_toxic(make_docs([]), model).count() == 0
