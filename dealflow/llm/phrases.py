"""Collocations: phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting. The texts lie in a few shards that are
scanned in turn, over and over, while phrases of all lengths are counted side by side. A
phrase joins in as soon as the two phrases it holds without its last or first word have
reached the threshold, and leaves after one full cycle, when every shard has been seen once.

Which phrases have reached the threshold, and in which scan, is kept in an array of fixed
size by a hash of the phrase. Two phrases may share a place in it; then a phrase is counted
that need not be, and none is left out. So the array may go to every worker whatever the
size of the corpus, and no table of phrases has to.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.hashes import mixed, run_hashes
from dealflow.llm.texts import perhaps_in, read_documents
from dealflow.session import fresh_dir, rows_at_a_time, write_and_read

THRESHOLD = 100
LONGEST = 5
SHARDS = 2
MOST = 2000
#: What a missing language is called.
NO_LANGUAGE = "und"
#: The array of reached phrases has 2 ** PLACES bytes.
PLACES = 24
_NEVER = 255
#: Texts are worked on in stretches of about so many bytes, cut where a piece ends.
_STRETCH = 1 << 20
#: Documents that a task takes up at a time.
_DOCUMENTS = 500
#: Counted phrases that a task holds before it passes them on.
_HELD = 1 << 21
#: A task remembers the phrases it has named in 2 ** _SLOTS places, and so many more that found theirs taken.
_SLOTS, _NAMED = 21, 1 << 18

_END_OF_PIECE = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_SPACE, _END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _END


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages and texts in lower case, joined or cut to stretches of like size; no piece is cut."""
    waiting, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            lang, data, start = lang.as_py(), text.as_py().lower(), 0
            while len(data) - start > _STRETCH and (cut := _END_OF_PIECE.search(data, start + _STRETCH)):
                yield lang, data[start : cut.end()]
                start = cut.end()
            waiting[lang].append(data[start:])
            sizes[lang] += len(data) - start
            if sizes[lang] >= _STRETCH:
                yield lang, b"\n".join(waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


class Phrases:
    """The phrases of a stretch of text, length by length, as far as they are in demand."""

    def __init__(self, data: bytes, lang: str, reached: np.ndarray):
        letters = np.frombuffer(data, np.uint8)
        kind = _KIND[letters]
        inside = np.zeros(len(letters) + 2, np.int8)
        inside[1:-1] = kind == 0
        turns = np.diff(inside)
        self.data, self.reached = data, reached
        self.starts, self.ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        self.piece = np.cumsum(kind == _END, dtype=np.int32)[self.starts]
        name = np.frombuffer(lang.encode(), np.uint8).astype(np.uint64) + np.uint64(1)
        language = mixed(run_hashes(name, np.array([0]), np.array([len(name)])))
        self.words = mixed(run_hashes(letters.astype(np.uint64) + np.uint64(1), self.starts, self.ends) ^ language)

    def lengths(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: where its phrases start, their keys, when both parts had reached the threshold, and when they did.

        A phrase whose parts have not reached it is left out. The last three bits of a key are the length.
        """
        at, full, since = np.arange(len(self.words)), self.words, np.zeros(len(self.words), np.uint8)
        for length in range(1, LONGEST + 1):
            if length > 1:
                known = np.full(len(self.words) + 1, _NEVER, np.uint8)
                known[at] = own
                since = np.maximum(own, known[at + 1])
                last = np.minimum(at + length - 1, len(self.words) - 1)
                fit = np.flatnonzero((since != _NEVER) & (at + length <= len(self.words)) & (self.piece[at] == self.piece[last]))
                at, since = at[fit], since[fit]
                full = mixed(full[fit] * np.uint64(0x9E3779B97F4A7C15) + self.words[at + length - 1])
            # Another phrase may have marked the place before this one was counted at all.
            own = np.maximum(self.reached[full >> np.uint64(64 - PLACES)], since)
            yield at, full & np.uint64(0xFFFFFFFFFFFFFFF8) | np.uint64(length), since, own

    def text(self, at: int, length: int) -> str:
        """The words of a phrase with one space between them."""
        return b" ".join([self.data[s:e] for s, e in zip(self.starts[at : at + length].tolist(), self.ends[at : at + length].tolist(), strict=True)]).decode()


def _scan(shard: DataFrame, reached: np.ndarray, scan: int) -> DataFrame:
    """``key`` and ``n`` of the phrases that are being counted in the ``scan``-th scan."""
    packed = zlib.compress(reached, 1)

    def summed(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        for at in range(0, len(found), 1 << 17):
            some = slice(at, at + (1 << 17))
            yield pa.record_batch([pa.array(found[some].view(np.int64)), pa.array(n[some].astype(np.int64))], ["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since_when = np.frombuffer(zlib.decompress(packed), np.uint8)
        keys, size = [], 0
        for lang, data in _stretches(batches):
            for _, found, since, _ in Phrases(data, lang, since_when).lengths():
                found = found[since.astype(np.int16) + SHARDS >= scan]
                keys.append(found)
                size += len(found)
            if size >= _HELD:
                yield from summed(keys)
                keys, size = [], 0
        if keys:
            yield from summed(keys)

    return shard.select("lang", "text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _mark(reached: np.ndarray, keys: DataFrame, scan: int) -> bool:
    """Note in the array that ``keys`` have reached the threshold; tells whether longer phrases may follow.

    The places come to the driver as bits, 64 to a row, so there is a fixed number of them at most.
    """
    place = F.shiftrightunsigned("key", 64 - PLACES)
    longest = F.col("key").bitwiseAND(F.lit(7)) == LONGEST
    bits = keys.groupBy(F.shiftright(place, 6).alias("row"), longest.alias("longest")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    )
    more = False
    for row, last, held in bits.collect():
        at = row * 64 + np.flatnonzero(np.unpackbits(np.array([held], "<i8").view(np.uint8), bitorder="little"))
        at = at[reached[at] == _NEVER]
        reached[at] = scan
        more |= bool(len(at)) and not last
    return more


def _reached_phrases(spark: SparkSession, texts: DataFrame, threshold: int) -> tuple[np.ndarray, DataFrame]:
    """The scan in which each place's first phrase reached the threshold, and ``key`` and ``n`` of all that did.

    The sum over one cycle's scans is a phrase's whole number just when its own cycle ends, and less before and after.
    """
    reached = np.full(1 << PLACES, _NEVER, np.uint8)
    counts, totals, scan, last = [], None, 0, 0
    while scan < last + SHARDS:
        shard = texts.where(F.col("shard") == scan % SHARDS)
        scan += 1
        found = _scan(shard, reached, scan)
        with rows_at_a_time(spark, _DOCUMENTS):
            counts = [*counts[1 - SHARDS :], write_and_read(found, fresh_dir(spark, "phrase-counts"))]
        held = counts[0]
        for other in counts[1:]:
            held = held.unionByName(other)
        # What reaches the threshold within a cycle has its share of it in some shard. Few phrases do.
        likely = held.where(F.col("n") * SHARDS >= threshold).select("key").distinct()
        likely = write_and_read(likely, fresh_dir(spark, "likely-phrases"))
        total = perhaps_in(held, likely, "key").join(likely, "key", "left_semi").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)
        total = write_and_read(total, fresh_dir(spark, "reached-phrases"))
        totals = totals.unionByName(total) if totals else total
        if _mark(reached, total, scan):
            last = scan
    return reached, totals.groupBy("key").agg(F.max("n").alias("n"))


def _named(texts: DataFrame, reached: np.ndarray) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``words`` (how many) of phrases at the places that were reached.

    Rows without words give the number of all words of a language in ``key``.
    """
    packed = zlib.compress(reached, 1)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int32())
        return pa.record_batch([pa.array([r[c] for r in rows], k) for c, k in enumerate(kinds)], ["key", "lang", "phrase", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since_when = np.frombuffer(zlib.decompress(packed), np.uint8)
        held, others = np.zeros(1 << _SLOTS, np.uint64), np.zeros(0, np.uint64)
        sizes = defaultdict(int)
        for lang, data in _stretches(batches):
            stretch, rows = Phrases(data, lang, since_when), []
            sizes[lang] += len(stretch.words)
            for length, (at, keys, _, own) in enumerate(stretch.lengths(), 1):
                fresh = np.flatnonzero((own != _NEVER) & (held[keys >> np.uint64(64 - _SLOTS)] != keys))
                found, first = np.unique(keys[fresh], return_index=True)
                new = ~np.isin(found, others)
                found, places = found[new], at[fresh[first[new]]]
                slots = found >> np.uint64(64 - _SLOTS)
                free = held[slots] == 0
                held[slots[free]] = found[free]
                others = np.union1d(others, found[held[slots] != found])
                rows += [(key, lang, stretch.text(place, length), length) for key, place in zip(found.view(np.int64).tolist(), places.tolist(), strict=True)]
            if len(others) > _NAMED:
                others = others[:0]  # these may be named again
            yield batch_of(rows)
        yield batch_of([(n, lang, None, 0) for lang, n in sizes.items()])

    # Each task names its phrases once, so a few long tasks per core name the fewest.
    few = texts.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    return few.select("lang", "text").mapInArrow(run, "key long, lang string, phrase string, words int")


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of each phrase of up to five words found ``threshold`` times or more.

    Texts are split at punctuation and line ends into pieces and those at spaces and tabs into
    words; A to Z count as lower case. Every occurrence within a piece counts, overlaps
    included. One row per language has no phrase, 0 ``words`` and the number of all words of
    the language. A missing language is ``und``, a null text an empty one; repeated rows count
    each time, and other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    lang, text = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    dealt = docs.select(lang, text, (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"))
    texts = write_and_read(dealt, fresh_dir(spark, "phrase-shards"), ["shard"])
    reached, totals = _reached_phrases(spark, texts, threshold)
    with rows_at_a_time(spark, _DOCUMENTS):
        named = write_and_read(_named(texts, reached), fresh_dir(spark, "named-phrases"))
    phrases = named.where("words > 0").groupBy("key").agg(*(F.first(c).alias(c) for c in ("lang", "phrase", "words"))).join(totals, "key")
    sizes = named.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("key").alias("n"))
    return phrases.select("lang", "phrase", "words", "n").unionByName(sizes.select("lang", "phrase", "words", "n"))


def _first_by_language(rows: DataFrame, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each language with their ``rank``; a language is first thinned in 64 parts."""
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    whole = Window.partitionBy("lang").orderBy(*order)
    thinned = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return thinned.withColumn("rank", F.row_number().over(whole).cast("long")).where(F.col("rank") <= most)


def collocations(docs: DataFrame, threshold: int = THRESHOLD, most: int = MOST) -> DataFrame:
    """The ``most`` phrases of each language that tie their words most: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and ``r`` times, explain
    it best; ``score`` says how many thousandths of the expected number were found. Phrases that
    always stand within the same longer one are left out. Ties go to the more frequent phrase,
    then to the first by bytes. Input is read as by :func:`frequent_phrases`.
    """
    found = write_and_read(frequent_phrases(docs, threshold), fresh_dir(docs.sparkSession, "phrases"))
    phrases = found.where("words > 0").select("lang", "phrase", "words", "n")
    several = phrases.where("words > 1").withColumn("word", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("word", start, length), " ")

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size)),
        )
    )
    longer = several.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    covered = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = several.join(covered, ["lang", "phrase"], "left").where("within IS NULL OR within < n")

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "word", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": part(1, F.col("cut")), "rest": part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    firsts, rests = (phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    sizes = found.where("words = 0").select("lang", F.col("n").alias("total"))
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(sizes, "lang")
    score = F.expr("(1000 * cast(a AS decimal(15, 0)) * cast(total AS decimal(19, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("at"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return _first_by_language(lowest.select("lang", "phrase", "at.*"), order, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of the documents."""
    return collocations(read_documents(spark, base_dir))
