"""Remove long passages that repeat within and across documents.

Every run of 20 words is called an edge. An edge that starts earlier in the corpus is a
repetition, and the repeated edges of a document together cover the spans to remove. Most
edges occur once, so they are not shuffled at all. Each edge is led by its seed, the run of 10
words within it that hashes lowest; equal edges have equal seeds. One shuffle finds the seeds
that occur again, and only edges led by those are compared, by two independent hashes and
their coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dealflow.llm.hashes import FACTOR, mixed, run_hashes, window_hashes, word_hashes
from dealflow.llm.texts import SPACES, read_documents

WINDOW = 20
SEED = 10
_KEY = ["place", "tie"]
_FIRST = -(1 << 63)


def edge_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seed of each window of 20 words, and the hashes of all runs of 10 words."""
    runs = lowest = window_hashes(words, SEED)
    if len(words) < WINDOW:
        return runs[:0], runs[:0]
    width = 1
    while 2 * width <= WINDOW - SEED + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = WINDOW - SEED + 1 - width
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]), runs


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different seeds of each document, and whether one leads two windows of it."""
    for batch in batches:
        found, many = [], []
        for text in batch["text"]:
            seeds, runs = edge_seeds(word_hashes(text.as_py()))
            seeds = np.unique(seeds[np.flatnonzero(np.diff(seeds, prepend=~seeds[:1]))])
            runs = np.sort(runs)
            found.append(seeds)
            many.append(np.isin(seeds, runs[1:][runs[1:] == runs[:-1]]))
        of = np.repeat(np.arange(len(found)), [len(f) for f in found])
        columns = [np.concatenate(found).view(np.int64), batch["place"].take(pa.array(of)), batch["tie"].take(pa.array(of)), np.concatenate(many)]
        yield pa.record_batch([pa.array(c) for c in columns], ["hash", *_KEY, "many"])


def _repeated_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash another row shares or that repeat on their own."""
    held = None  # the last row so far, if nothing like it has come yet
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        value = batch["hash"].to_numpy()
        same = value[1:] == value[:-1]
        keep = batch["many"].to_numpy(zero_copy_only=False).copy()
        keep[1:] |= same
        keep[:-1] |= same
        # The last row stays at hand, marked if it is known to repeat, to be compared with the next one.
        last = batch.slice(batch.num_rows - 1).to_pydict()
        held = pa.record_batch({**last, "many": [bool(keep[-1])]}, schema=batch.schema)
        keep[-1] = False
        yield batch.filter(pa.array(keep)).select(["hash", *_KEY])
    if held is not None:
        yield held.filter(held["many"]).select(["hash", *_KEY])


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows led by repeated seeds; those that repeat within their document are ``known``."""
    for batch in batches:
        parts = []
        for n, (text, seeds) in enumerate(zip(batch["text"], batch["seeds"], strict=True)):
            words = word_hashes(text.as_py())
            led = np.flatnonzero(np.isin(edge_seeds(words)[0], seeds.values.to_numpy().view(np.uint64)))
            edges = run_hashes(words, led, led + WINDOW)
            checks = run_hashes(mixed(words + np.uint64(1)), led, led + WINDOW)
            first = np.zeros(len(led), bool)
            first[np.unique(edges, return_index=True)[1]] = True
            # What is known already needs no meeting place, so it is spread by its position.
            edges = np.where(first, edges, checks + led.astype(np.uint64) * np.uint64(FACTOR))
            parts.append((np.full(len(led), n), led, edges, checks >> np.uint64(33), ~first))
        of, at, edges, checks, known = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 5
        columns = [edges.astype(np.uint64).view(np.int64), checks.astype(np.int32), *(batch[k].take(pa.array(of)) for k in _KEY), at.astype(np.int32), known.astype(bool)]
        yield pa.record_batch([pa.array(c) for c in columns], ["hash", "check", *_KEY, "at", "known"])


def _repeated_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, then by coordinates, those that have an earlier equal one."""
    source = None  # hash, check and coordinates of the first window of the group at hand
    for batch in batches:
        if not batch.num_rows:
            continue
        value, check, place, tie, at = (batch[c].to_numpy() for c in ("hash", "check", *_KEY, "at"))
        known = batch["known"].to_numpy(zero_copy_only=False)
        starts = np.ones(len(value), bool)
        starts[1:] = (value[1:] != value[:-1]) | (check[1:] != check[:-1]) | known[1:] | known[:-1]
        starts[0] = source is None or known[0] or (value[0], check[0]) != source[:2]
        group = np.maximum.accumulate(np.where(starts, np.arange(len(value)), -1))
        later = np.zeros(len(value), bool)
        for mine, held in ((place, 2), (tie, 3), (at, 4)):
            first = np.where(group < 0, source[held] if source else 0, mine[group])
            later |= mine != first
        yield batch.filter(pa.array(later | known)).select([*_KEY, "at"])
        if (g := group[-1]) >= 0:
            source = None if known[g] else (value[g], check[g], place[g], tie[g], at[g])


def _left_of(text: str, copied: bool, edges: np.ndarray | None) -> str | None:
    """The words no span covers, one space between them; null if no word goes."""
    if not copied and edges is None:
        return None
    words = text.encode().split()
    covered = np.zeros(len(words) + 1, np.int32)
    if copied and len(words) >= WINDOW:
        covered[0] = 1
    elif edges is not None:
        np.add.at(covered, edges, 1)
        np.add.at(covered, edges + WINDOW, -1)
    left = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    return None if len(left) == len(words) else b" ".join([words[i] for i in left.tolist()]).decode()


@F.pandas_udf(StringType())
def _left(texts: pd.Series, copied: pd.Series, edges: pd.Series) -> pd.Series:
    return pd.Series([_left_of(*row) for row in zip(texts, copied, edges, strict=True)], dtype=object)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place`` and ``tie``, which order them, and texts that are never null."""
    ids_repeat = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    text = F.coalesce("text", F.lit(""))
    # Without repeated ids the tie is 0, as an expression that planning does not fold away from the shuffle key.
    tie = F.hash(text) if ids_repeat else (F.octet_length(text) < 0).cast("int")
    return docs.withColumns({"place": F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST)), "tie": tie, "text": text})


def _repetitions(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """``place``, ``tie``, whether the text is a copy, and else where its repeated windows start.

    ``texts`` holds the same rows as ``keyed``, dealt by key, for all the joins to share.
    """
    same = keyed.select(*_KEY, F.xxhash64("text").alias("hash"), F.hash("text").alias("check"))
    groups = same.groupBy("hash", "check").agg(F.min(F.struct(*_KEY)).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = same.join(groups, ["hash", "check"]).where(F.struct(*_KEY) != F.col("first")).select(*_KEY).distinct()

    # An anti join would be planned before the dealing of the texts, which then could not be shared.
    own = texts.join(copies.withColumn("copied", F.lit(True)), _KEY, "left").where("copied IS NULL")
    seeds = own.select(*_KEY, "text").mapInArrow(_seed_rows, "hash long, place long, tie int, many boolean")
    again = seeds.repartition("hash").sortWithinPartitions("hash").mapInArrow(_repeated_seeds, "hash long, place long, tie int")
    led = own.join(again.groupBy(*_KEY).agg(F.collect_list("hash").alias("seeds")), _KEY)
    edges = led.select(*_KEY, "text", "seeds").mapInArrow(_edge_rows, "hash long, check int, place long, tie int, at int, known boolean")
    ordered = edges.repartition("hash").sortWithinPartitions("hash", "check", "known", *_KEY, "at")
    spans = ordered.mapInArrow(_repeated_edges, "place long, tie int, at int").groupBy(*_KEY).agg(F.collect_list("at").alias("edges"))
    whole = copies.select(*_KEY, F.lit(True).alias("copied"), F.lit(None).cast("array<int>").alias("edges"))
    return spans.select(*_KEY, F.lit(False).alias("copied"), "edges").union(whole)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``left`` of each document.

    A word goes if a run of 20 words that covers it also starts earlier: in a document with
    a smaller id, or earlier in its own. ``left`` is what stays, one space between words; it
    is null where nothing goes. A null text has no words and a null id comes first. Rows
    alike in id and text are one document and get equal results; texts that share an id are
    ordered by a hash. Other columns of ``docs`` are not read.
    """
    keyed = _keyed(docs.select("doc_id", "text")).select(*_KEY, "text")
    texts = keyed.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_KEY)
    marked = texts.join(_repetitions(keyed, texts), _KEY, "left")
    doc_id = F.when(F.col("place") != _FIRST, F.col("place")).alias("doc_id")
    return marked.select(doc_id, "text", _left("text", F.coalesce("copied", F.lit(False)), "edges").alias("left"))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated spans taken out of ``text``; all other columns stay.

    Texts without repetitions stay as they are, a null text becomes an empty one, and
    ``n_chars``, where there is one, follows the new text.
    """
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    keyed = _keyed(packed)
    texts = keyed.select(*_KEY, "text").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_KEY)
    marked = keyed.join(_repetitions(keyed.select(*_KEY, "text"), texts), _KEY, "left")
    text = F.coalesce(_left("text", F.coalesce("copied", F.lit(False)), "edges"), "text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return marked.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def repeated_spans_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of the words that stay."""
    found = repeated_spans(read_documents(spark, base_dir))
    words = F.array_remove(F.split("text", f"[{SPACES}]+"), "")
    left = F.array_remove(F.split("left", " "), "")
    both = found.select("doc_id", words.alias("words"), F.coalesce(left, words).alias("kept"))
    n_words, n_kept = F.size("words").cast("long"), F.size("kept").cast("long")
    return both.select("doc_id", n_words.alias("n_words"), (n_words - n_kept).alias("n_removed"), F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))
