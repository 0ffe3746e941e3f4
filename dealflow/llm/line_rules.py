"""Quality rules: word counts, repetition within a text and lines that a whole host repeats.

Lines are normalised and hashed. A line that many different texts of one host hold is
boilerplate there; without such lines a document may have little left, and is then
rejected. Copies of one text count once unless asked otherwise, so being copied does not
turn a text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.texts import SPACES, let, read_documents
from dealflow.session import fresh_dir, write_and_read

#: A line is frequent on a host if at least so many of its texts hold it, however many texts the host has.
LEAST_TEXTS = 10
#: A document is depleted if frequent lines leave less than this share of its characters.
LEAST_LEFT = 0.3
SYMBOLS = "#*$%&|<>"


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice in the text.

    The windows' hashes are sorted with the position in their low bits, so equal windows
    become neighbours; the whole hashes are then compared.
    """

    def repeated(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda h: let(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(h)))), lambda room: of(h, room)))

    def of(hashes: Column, room: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long"))))

        def place(key: Column) -> Column:
            return key.bitwiseAND(room - 1).cast("int")

        def same(a: Column, b: Column) -> Column:
            near = a.bitwiseAND(-room) == b.bitwiseAND(-room)
            return F.coalesce(near & (F.get(hashes, place(a)) == F.get(hashes, place(b))), F.lit(False))

        twice = let(marked, lambda m: F.filter(m, lambda k, i: same(k, F.get(m, i + 1)) | same(k, F.get(m, i - 1))))
        starts = F.sort_array(F.transform(twice, place))
        added = let(starts, lambda s: F.transform(s, lambda p, i: F.coalesce(F.least(F.lit(3), F.get(s, i + 1) - p), F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b)

    return let(words, repeated)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def line_hash(host: Column, line: Column) -> Column:
    """A hash of the host and the line in lower case, digits as 0 and white space as one space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACES))), r"\s+", " "), "[0-9]", "0")
    return F.xxhash64(host, plain)


def measure(docs: DataFrame) -> DataFrame:
    """The counts of each document, its ``lines`` (hash and characters) and a hash of its text.

    A null text has no words. ``source`` is the host; documents without one share one host.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = docs.select("doc_id", "source", text.alias("text"))
    split = spaced.select(
        "*",
        F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("full"),
    )
    return split.select(
        "doc_id",
        "source",
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        _without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        let(F.col("full"), lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        F.transform("full", lambda f: F.struct(line_hash(F.col("source"), f).alias("hash"), F.length(f).alias("chars"))).alias("lines"),
    )


def frequent_lines(measured: DataFrame, least_texts: int = LEAST_TEXTS, count_copies: bool = False) -> DataFrame:
    """The hashes of lines that at least ``least_texts`` documents of their host hold.

    Documents with the same text count as one, or each by itself with ``count_copies``.
    """
    if count_copies:
        texts = measured.select(F.col("lines.hash").alias("hashes"))
    else:
        texts = measured.select("source", "text_hash", "lines.hash").groupBy("source", "text_hash").agg(F.first("hash").alias("hashes"))
    held = texts.select(F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("hash").agg(F.count("*").alias("n"))
    return held.where(F.col("n") >= least_texts).select("hash")


def without_frequent_lines(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each document, less the lines whose hashes are in ``frequent``."""
    rows = docs.select("doc_id", "source", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    lines = rows.select("doc_id", "row", "source", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    known = lines.withColumn("hash", line_hash(F.col("source"), F.col("line"))).join(frequent.withColumn("often", F.lit(True)), "hash", "left")
    left = F.collect_list(F.when(F.col("often").isNull(), F.struct("at", "line")))
    return known.groupBy("row", "doc_id").agg(F.sort_array(left).alias("left")).select("doc_id", F.array_join("left.line", "\n").alias("text"))


def apply_rules(docs: DataFrame, count_copies: bool = False) -> DataFrame:
    """The counts of each document, whether it fails the base rules and whether it is kept.

    Repeated rows give a row each. A text without words fails. Extra columns are not read.
    With ``count_copies``, copies of a text each add to how often its lines occur on a host.
    """
    measured = write_and_read(measure(docs), fresh_dir(docs.sparkSession, "measured-lines"))
    lines = measured.select("row", F.explode("lines").alias("line")).select("row", "line.hash", "line.chars")
    removed = lines.join(frequent_lines(measured, count_copies=count_copies), "hash", "left_semi").groupBy("row").agg(F.sum("chars").alias("removed"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda a, b: a + b["chars"])
    depleted = total - F.coalesce("removed", F.lit(0)) < LEAST_LEFT * total
    return measured.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), F.coalesce("removed", F.lit(0)).alias("removed_chars"),
    )


def line_rules_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality counts and the verdict for every document."""
    return apply_rules(read_documents(spark, base_dir))
