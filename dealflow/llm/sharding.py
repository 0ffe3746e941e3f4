"""Deal documents to shards of bounded size by extendible hashing.

A shard is named by the leading bits of a hash, as in a directory that starts with one
shard for everything. Only shards over the byte limit are split on a further bit, so small
ones keep short names. The hash of the id decides first; where rows share it, the hash of
the text and then the row's position go on, so no key is too frequent to be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.texts import id_and_text, read_documents
from dealflow.session import fresh_dir, write_and_read

SHARD_BYTES = 128 * 1024 * 1024
_STEP = 12  # bits looked at together; 5 steps use up one hash
_HASHES = ("by_id", "by_text", "by_row")


def _split(rows: DataFrame, limit: int) -> DataFrame:
    """The shard of each ``slice`` of the shards at hand: the fewest further bits that fit, null if none do."""
    sizes = rows.groupBy("shard", "slice").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    bits = F.lpad(F.bin("slice"), _STEP, "0")
    depths = sizes.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(_STEP)))).withColumn(
        "prefix", F.substring(bits, F.lit(1), F.col("depth"))
    )
    whole = depths.groupBy("shard", "depth", "prefix").agg(F.sum("n_bytes").alias("all_bytes"), F.sum("n").alias("all_rows"))
    fitting = whole.where((F.col("all_bytes") <= limit) | (F.col("all_rows") == 1)).select("shard", "depth", "prefix")
    leaves = depths.join(fitting, ["shard", "depth", "prefix"]).groupBy("shard", "slice")
    return leaves.agg(F.min(F.struct("depth", "prefix")).alias("leaf")).select("shard", "slice", F.col("leaf.prefix").alias("prefix"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``shard`` of every document.

    ``shard`` is the leading bits of the hash, empty if all fits one shard. No shard holds
    more than ``limit`` bytes, unless it is a single document that does. A null text has no
    bytes; repeated rows are each dealt; other columns are not read.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit("").alias("shard"),
        F.xxhash64("doc_id").alias("by_id"),
        F.xxhash64("text").alias("by_text"),
        F.xxhash64(F.monotonically_increasing_id()).alias("by_row"),
    )
    pending, done = write_and_read(rows, fresh_dir(spark, "shard-keys")), []
    for step in range(5 * len(_HASHES)):
        at = F.shiftrightunsigned(_HASHES[step // 5], 64 - _STEP * (step % 5 + 1)).bitwiseAND(F.lit((1 << _STEP) - 1))
        sliced = pending.withColumn("slice", at)
        dealt = sliced.join(_split(sliced, limit), ["shard", "slice"], "left")
        name = F.concat("shard", F.coalesce("prefix", F.lpad(F.bin("slice"), _STEP, "0")))
        dealt = dealt.select("doc_id", "n_bytes", name.alias("shard"), *_HASHES, F.col("prefix").isNotNull().alias("fits"))
        dealt = write_and_read(dealt, fresh_dir(spark, "shards"))
        done.append(dealt.where("fits"))
        pending = dealt.where("NOT fits").drop("fits")
        if pending.isEmpty():
            break
    else:
        done.append(pending)
    return reduce(DataFrame.unionByName, (d.select("doc_id", "n_bytes", "shard") for d in done))


def sharding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, at most 128 MB of text in each."""
    return assign_shards(read_documents(spark, base_dir))
