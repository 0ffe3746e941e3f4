"""SimHash fingerprints of whole texts and the search for near ones.

Each pair of neighbouring words is a term. Its 128-bit hash votes on 128 signed bits, once
per occurrence, so a term weighs as much as it is used. Texts that share most terms get
fingerprints that differ in few bits. Everything is column expressions: the votes of two
bits share one 64-bit sum, and an aggregate keyed by document adds them up.
"""

from __future__ import annotations

from itertools import combinations
from math import acos, ceil, pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.texts import let
from dealflow.session import fresh_dir, write_and_read

BITS = 128
#: Texts that share this much of their runs of five words (Jaccard) are to be found as near.
LIKENESS = 0.8


def radius_for(likeness: float) -> int:
    """How many bits two texts as alike as ``likeness`` differ in at most, but for about one pair in fifty.

    A changed word changes five runs of five words and two pairs of words. The share of
    changed pairs gives the angle between the texts, and that the chance of each bit to differ.
    """
    pairs = (1 - likeness) / (1 + likeness) * 2 / 5
    chance = acos(1 - pairs) / pi
    return ceil(BITS * chance + 2.1 * sqrt(BITS * chance * (1 - chance)))


RADIUS = radius_for(LIKENESS)
BLOCKS = 7
_LANES = 0x100000001  # bits i and i + 32 of a hash, as two counters in one long


def term_hashes(text: Column) -> Column:
    """A 64-bit hash of every pair of neighbouring words; the last word stands alone."""
    words = F.split(F.lower(text), r"\s+")
    return let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def _votes() -> list[Column]:
    """Sums that hold, for every bit, how many term hashes have it set."""
    return [
        F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_LANES))).alias(f"{h}_{i}")
        for h in ("low", "high")
        for i in range(32)
    ]


def _bits(half: str) -> Column:
    """The 64 bits whose votes are a majority of ``terms``."""
    bits = F.lit(0).cast("long")
    for i in range(32):
        lanes = F.col(f"{half}_{i}")
        for at, count in ((i, lanes.bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(lanes, 32))):
            bit = (1 << at) - (1 << 64 if at == 63 else 0)
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("terms"), F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with the halves ``low`` and ``high`` of the fingerprint of ``text``.

    ``keys`` must tell the rows apart. Equal texts get equal fingerprints; an empty text
    counts as one empty term.
    """
    terms = texts.select(*keys, F.explode(term_hashes(F.col(text))).alias("low"))
    voted = terms.withColumn("high", F.xxhash64("low")).groupBy(*keys).agg(F.count("*").alias("terms"), *_votes())
    return voted.select(*keys, _bits("low").alias("low"), _bits("high").alias("high"))


def _distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)), F.lit(0))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """The share of equal bits of two fingerprints given as (low, high)."""
    return 1 - _distance(a, b) / F.lit(float(BITS))


def _bounds(blocks: int) -> list[tuple[int, int]]:
    """The first bit of each block of a fingerprint and the bit after its last."""
    return [(BITS * n // blocks, BITS * (n + 1) // blocks) for n in range(blocks)]


def _block(halves: tuple[Column, Column], start: int, end: int) -> Column:
    """The bits from ``start`` to ``end`` as a number; ``low`` holds the first 64."""
    low, high = halves
    if end <= 64:
        bits = F.shiftrightunsigned(low, start)
    elif start >= 64:
        bits = F.shiftrightunsigned(high, start - 64)
    else:
        bits = F.shiftrightunsigned(low, start).bitwiseOR(F.shiftleft(high, 64 - start))
    return bits.bitwiseAND(F.lit((1 << end - start) - 1).cast("long"))


def _tables(prints: DataFrame, flips: int, blocks: int) -> DataFrame:
    """One row per fingerprint, block and way to flip up to ``flips`` bits of that block."""
    halves = F.col("low"), F.col("high")

    def keys(start: int, end: int) -> Column:
        masks = [sum(1 << bit for bit in chosen) for n in range(flips + 1) for chosen in combinations(range(end - start), n)]
        return let(_block(halves, start, end), lambda block: F.transform(F.lit(masks), lambda mask: block.bitwiseXOR(mask.cast("long"))))

    found = F.array(*(keys(*bounds) for bounds in _bounds(blocks)))
    each = prints.select(*prints.columns, F.posexplode(found).alias("table", "keys"))
    return each.select("table", F.explode("keys").alias("key"), *prints.columns)


def count_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """For each distinct fingerprint of ``queries``: ``near``, the rows of ``prints`` within ``radius`` bits.

    Two fingerprints that differ in at most ``radius`` bits differ in at most
    ``radius // blocks`` bits of some block. Each block of a query is looked up with every
    choice of so many bits flipped, so no match is missed. A pair counts in the first block
    that is close enough, hence once. Equal fingerprints are counted first and searched
    once, so copies make no pairs.
    """
    flips = radius // blocks
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = _tables(prints.groupBy("low", "high").agg(F.count("*").alias("copies")), 0, blocks)
    # Each query becomes a thousand rows or more, so few queries are dealt to all tasks before that.
    each = queries.select("low", "high").repartition(tasks, "low", "high").distinct()
    asked = _tables(each, flips, blocks).withColumnsRenamed({"low": "q_low", "high": "q_high"})
    differ = F.col("low").bitwiseXOR(F.col("q_low")), F.col("high").bitwiseXOR(F.col("q_high"))
    first = F.coalesce(*(F.when(F.bit_count(_block(differ, *bounds)) <= flips, F.lit(n)) for n, bounds in enumerate(_bounds(blocks))))
    close = (F.bit_count(differ[0]) + F.bit_count(differ[1]) <= radius) & (first == F.col("table"))
    # Planned from their few queries, the many rows of ``asked`` would look small enough to broadcast.
    found = asked.hint("merge").join(held, ["table", "key"]).where(close)
    return found.groupBy(F.col("q_low").alias("low"), F.col("q_high").alias("high")).agg(F.sum("copies").alias("near"))


def _pair(name: str = "") -> tuple[Column, Column]:
    return F.col(f"{name}low"), F.col(f"{name}high")


def _as_text(halves: tuple[Column, Column]) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in halves)))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, its edited text's, and how alike it is to that and to the next document.

    ``docs`` has ``doc_id``, ``text``, its ``edited`` version, and the document's place: its
    ``nth`` row within a ``piece`` of the table. A row marked ``copied`` only stands for the
    next document behind the last of a piece. ``near`` counts the documents within ``RADIUS``
    bits, for every id that 20 divides. No text may be null; an empty table gives no rows.
    """
    keys = ["piece", "nth", "copied", "doc_id", "n_chars", "edited_sha256"]
    original, edited = (F.struct(F.lit(n).alias("version"), F.col(c).alias("body")) for n, c in enumerate(("text", "edited")))
    bodies = (
        docs.withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
        .select(*keys, F.explode(F.when(F.col("copied"), F.array(original)).otherwise(F.array(original, edited))).alias("v"))
        .select(*keys, "v.version", "v.body")
    )
    prints = simhash(bodies, [*keys, "version"], "body")
    order = Window.partitionBy("piece").orderBy("nth", "version")
    later = {f"{name}_{half}": F.lead(half, n).over(order) for n, name in ((1, "edited"), (2, "next")) for half in ("low", "high")}
    beside = prints.withColumns(later).where((F.col("version") == 0) & ~F.col("copied")).drop("version", "copied", "piece", "nth")
    beside = write_and_read(beside, fresh_dir(docs.sparkSession, "fingerprints"))
    near = count_near(beside, beside.where(F.col("doc_id") % 20 == 0))
    return beside.join(near, ["low", "high"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        _as_text(_pair()).alias("fingerprint"),
        _as_text(_pair("edited_")).alias("edited_fingerprint"),
        likeness(_pair(), _pair("edited_")).alias("near_edited"),
        likeness(_pair(), _pair("next_")).alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("near")).alias("near"),
    )
