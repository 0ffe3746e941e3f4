"""What the text operators share: reading documents, words, Arrow batches and thinning rows before a join."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
#: The bitmap of wanted rows has 2 ** WANTED_BITS bits.
WANTED_BITS = 25


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def perhaps_in(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` are those of some row of ``wanted``, and a few more.

    Put before a join it keeps rows without a partner from being moved. A bitmap of fixed size
    tells them, whatever the size of ``wanted``; the more it holds, the more other rows stay.
    """
    place = F.xxhash64(*columns).bitwiseAND(F.lit((1 << WANTED_BITS) - 1))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (bucket == F.col("_bucket")) & held, "left_semi")


def map_batches(docs: DataFrame, convert: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply ``convert`` (dict of column lists to dict of column lists) to each Arrow batch."""
    spark = docs.sparkSession
    fields = spark.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        for batch in batches:
            out = convert(batch.to_pydict())
            yield pa.record_batch([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return docs.mapInArrow(run, fields)


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
