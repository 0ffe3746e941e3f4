"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no examples of bad text. Unlabelled texts are a mixture in
which good ones have a known share, the class prior. So the risk on bad texts is the risk of
calling all unlabelled texts bad, less the good texts' part of it. That difference can't truly
be negative; where it turns so, the fit has begun to learn single texts by heart, and the step
is taken back (the non-negative risk estimator).

A text is described by how its kinds of characters follow each other and by how much it
repeats itself, in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.hashes import window_hashes, word_hashes
from dealflow.llm.texts import id_and_text, map_batches, read_documents

#: At most so many trusted texts, and twice as many unlabelled ones, are used to fit the classifier.
FIT_TEXTS = 4000
THRESHOLD = 0.3

#: Characters that count as one kind; all others are lower-case letters.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\x0b\x0c", ".,;:", "!?", "'\"()[]{}", "-_/\\", "#*$%&|<>=+~^@`")
_KIND = np.zeros(256, np.uint8)
for _n, _letters in enumerate(KINDS, 1):
    _KIND[list(_letters.encode())] = _n
_SIZE = len(KINDS) + 1


def features_of(text: str) -> np.ndarray:
    """Roots of the shares of neighbouring kinds of characters, then shares of repetitions and the length."""
    kinds = _KIND[np.frombuffer(f" {text} ".encode(), np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(_SIZE) + kinds[1:], minlength=_SIZE**2)
    words = word_hashes(text)
    n = max(len(words), 1)
    again = np.count_nonzero(words[1:] == words[:-1]) / n
    runs = window_hashes(words, 3)
    repeated = 1 - len(np.unique(runs)) / max(len(runs), 1) if len(runs) else 0.0
    return np.concatenate([np.sqrt(pairs / pairs.sum()), [again, repeated, len(text) / n / 100, np.log1p(n) / 10]])


@dataclass
class Classifier:
    """Weights of the features and what is added to their sum."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """How likely the text is good, from 0 to 1."""
        total = float(features_of(text) @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 4000, penalty: float = 1e-5) -> Classifier:
    """Minimise the non-negative risk with logistic loss; rows are texts, columns their features.

    Without texts on either side every score is the prior.
    """
    width = len(features_of(""))
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    if not len(good) or not len(unlabelled):
        return Classifier(np.zeros(width), float(np.log(prior / (1 - prior))))
    middle, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    rows = (np.concatenate([good, unlabelled]) - middle) / spread
    rows = np.clip(np.concatenate([rows, np.ones((len(rows), 1))], 1), -8, 8).astype(np.float32)
    p, u = rows[: len(good)], rows[len(good) :]
    weight = np.zeros(width + 1, np.float32)
    weight[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(width + 1, np.float32), np.zeros(width + 1, np.float32)
    for n in range(1, steps + 1):
        of_good, of_all = p @ weight, u @ weight
        taken_for_good = (_chance(of_all) @ u) / len(u) - prior * (_chance(of_good) @ p) / len(p)
        risk = np.logaddexp(0, of_all).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = taken_for_good - prior * (_chance(-of_good) @ p) / len(p) if risk >= 0 else -taken_for_good
        slope = slope + penalty * np.append(weight[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weight -= 0.02 * first / (1 - 0.9**n) / (np.sqrt(second / (1 - 0.999**n)) + 1e-8)
    weights = weight[:-1].astype(np.float64) / spread
    return Classifier(weights, float(weight[-1] - middle @ weights))


def _held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for testing: a fifth of all ids, by checksum; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, most: int = FIT_TEXTS, prior: float | None = None) -> Classifier:
    """Fit on at most ``most`` good documents and twice as many of all, picked by a hash of their id.

    The prior is the share of good ones among labelled documents unless it is given; that is all
    that labels of bad ones are used for. Of several labels of one document the lowest counts.
    Labels of held-out ids, null labels and labels without a document are not used. Only the
    features of the picked texts reach the driver, about a kilobyte each.
    """
    known = labels.where(~_held_out(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if prior is None:
        n, n_good = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
        prior = (n_good + 1) / (n + 2)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good = known.where("quality = 1").join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(*order).limit(most)
    some = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(*order).limit(2 * most)
    picked = good.select("doc_id", F.lit(True).alias("good")).unionByName(some.select("doc_id", F.lit(False).alias("good")))

    def convert(batch: dict) -> dict:
        return {"good": batch["good"], "doc_id": batch["doc_id"], "features": [features_of(t).tolist() for t in batch["text"]]}

    texts = id_and_text(docs).join(F.broadcast(picked), "doc_id").select("doc_id", "good", "text")
    rows = map_batches(texts, convert, "good boolean, doc_id long, features array<double>").orderBy("doc_id", "features").limit(4 * most).collect()
    sides = ([r["features"] for r in rows if r["good"] == side] for side in (True, False))
    return fit(*(np.array(side) for side in sides), prior)


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` of every document; a null text scores as an empty one.

    Each row is scored on its own, so repeated rows score alike; other columns are not read.
    """

    def convert(batch: dict) -> dict:
        return {"doc_id": batch["doc_id"], "score": [classifier.score(t) for t in batch["text"]]}

    return map_batches(id_and_text(docs), convert, "doc_id long, score double")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, whether its label was held out, and the verdict."""
    docs = read_documents(spark, base_dir)
    scores = score_documents(docs, fit_on(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    verdict = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", verdict)
