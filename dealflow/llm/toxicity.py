"""Toxicity scores from character n-grams: a linear classifier over naive Bayes ratios.

A text is the set of its hashed character n-grams. Each n-gram weighs its naive Bayes
log-count ratio, that is how much more often toxic labelled texts hold it than others do,
and a logistic regression is fitted on the features so scaled. Fitting uses a bounded sample
of the labelled texts; scoring runs over every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dealflow.llm.texts import id_and_text, map_batches, read_documents

FEATURES = 1 << 18
LENGTHS = (3, 4, 5, 6)
#: At most so many labelled texts of each label are used to fit the classifier.
FIT_TEXTS = 4000
#: Of the n-grams, so many that tell the labels apart best get a weight.
KEPT_FEATURES = 1_000
#: Whole texts are taken for the fit as long as they hold fewer characters than this together.
FIT_CHARS = 50_000_000
THRESHOLD = 0.7


def features_of(text: str) -> np.ndarray:
    """The sorted hashed n-grams of a text, each once."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    letters = np.where((letters == 10) | (letters == 9) | (letters == 13), np.uint64(32), letters)
    seen = np.zeros(FEATURES, bool)
    value = np.zeros(len(letters), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if n > len(letters):
            break
        value = value[: len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        if n in LENGTHS:
            mixed = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            seen[(mixed >> np.uint64(46)).astype(np.int64)] = True
    return np.flatnonzero(seen)


@dataclass
class Classifier:
    """Weights by hashed n-gram and what is added to their sum."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """How likely the text is toxic, from 0 to 1."""
        total = float(self.weights[features_of(text)].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(texts: list[str], toxic: list[int], rounds: int = 600, penalty: float = 1e-4) -> Classifier:
    """Fit the classifier; without texts of both labels every score is the share of toxic ones."""
    labels = np.array(toxic, np.float64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.zeros(FEATURES, np.float32)
    if not 0 < labels.sum() < len(labels):
        return Classifier(weights, float(np.log(share / (1 - share))))
    held = np.zeros((2, FEATURES))
    for text, label in zip(texts, toxic, strict=True):
        held[int(label), features_of(text)] += 1
    rate = (held + 1) / (np.array([[len(labels) - labels.sum()], [labels.sum()]]) + 2)
    ratio = np.log(rate[1] / rate[0])
    telling = np.abs(rate[1] - rate[0]) * np.sqrt(np.abs(ratio))
    kept = np.sort(np.argsort(-telling, kind="stable")[:KEPT_FEATURES])
    kept = kept[held[:, kept].sum(0) > 2]
    at = np.full(FEATURES, -1)
    at[kept] = np.arange(len(kept))
    rows, columns = [], []
    for n, text in enumerate(texts):
        own = at[features_of(text)]
        own = own[own >= 0].astype(np.int32)
        columns.append(own)
        rows.append(np.full(len(own), n, np.int32))
    row, column = np.concatenate(rows), np.concatenate(columns)
    scale = ratio[kept]
    value = scale[column]
    weight, bias = np.zeros(len(kept)), 0.0
    first, second, bias_first, bias_second = np.zeros(len(kept)), np.zeros(len(kept)), 0.0, 0.0
    for n in range(1, rounds + 1):
        off = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * weight[column], len(labels)) + bias, -50, 50))) - labels
        slope = np.bincount(column, value * off[row], len(kept)) / len(labels) + penalty * weight
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        bias_first, bias_second = 0.9 * bias_first + 0.1 * off.mean(), 0.999 * bias_second + 0.001 * off.mean() ** 2
        pace = 0.03 * np.sqrt(1 - 0.999**n) / (1 - 0.9**n)
        weight -= pace * first / (np.sqrt(second) + 1e-8)
        bias -= pace * bias_first / (np.sqrt(bias_second) + 1e-8)
    weights[kept] = weight * scale
    return Classifier(weights, bias)


def _held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for testing: a third of all ids, by checksum; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, most: int = FIT_TEXTS) -> Classifier:
    """Fit on at most ``most`` documents of each label, picked by a hash of their id, of ``FIT_CHARS`` together.

    Of several labels of one document the highest counts. Labels of held-out ids, null
    labels and labels without a document are not used.
    """
    known = labels.where(~_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    rows = id_and_text(docs).join(picked[0].unionByName(picked[1]), "doc_id")
    # Only ids and sizes are put in order, of no more rows than were picked.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sizes = rows.select("doc_id", F.length("text").alias("size")).orderBy(*order).limit(2 * most)
    taken = sizes.withColumn("upto", F.sum("size").over(Window.orderBy(*order))).where(F.col("upto") <= FIT_CHARS)
    held = rows.join(taken.select("doc_id").distinct(), "doc_id").orderBy("doc_id", "text").limit(2 * most).select("text", "toxic").collect()
    return fit([r["text"] for r in held], [r["toxic"] for r in held])


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` of every document; a null text scores as an empty one.

    Each row is scored on its own, so repeated rows score alike; other columns are not read.
    """

    def convert(batch: dict) -> dict:
        return {"doc_id": batch["doc_id"], "score": [classifier.score(t) for t in batch["text"]]}

    return map_batches(id_and_text(docs), convert, "doc_id long, score double")


def without_toxic(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    A null text scores as an empty one, so it goes or stays as that would; repeated rows share
    their fate.
    """

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: classifier.score(t or "")).astype("float64")

    return docs.where(score("text") < threshold)


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, whether its label was held out, and the verdict."""
    docs = read_documents(spark, base_dir)
    scores = score_documents(docs, fit_on(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    verdict = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", verdict)
