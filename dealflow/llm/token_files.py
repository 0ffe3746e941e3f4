"""Compressed token files: interleaved range coding with one shared frequency table.

A file set holds the ids of all documents in ascending ``doc_id`` order. It is cut into
blocks of whole documents. Each block is coded on its own by a range asymmetric numeral
system whose lanes take turns, so numpy codes a whole row of lanes at a time. A block's
record is a checkpoint: where it starts, the lanes' states, its documents and a checksum;
any block can be decoded without the others. All blocks share one table of how often each
id occurs, which is part of the file set.

Layout under the folder: ``table`` (id, share) and ``blocks``, both Parquet, so that every
file system Spark can reach will do and a lost task is only run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.texts import default_vocabulary, id_and_text, read_documents
from dealflow.llm.tokens import ended_encoder, library_encoder
from dealflow.session import fresh_dir

SHARE_BITS = 20  # the shares in the table add up to 2 ** SHARE_BITS
LANES = 4096
BLOCK_TOKENS = 1 << 18
#: Readers hold up to thousands of rows of one file at a time, and a block is a row of about a megabyte.
BLOCKS_PER_FILE = 16
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

_BLOCK = "shard int, block int, start long, doc_ids array<long>, lengths array<long>, checksum long"


def shares_of(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids that occur and their shares: at least 1 each, 2 ** SHARE_BITS together."""
    ids = np.array(sorted(counts), np.uint32)
    seen = np.array([counts[i] for i in ids.tolist()], np.float64)
    total = 1 << SHARE_BITS
    if len(ids) > total:
        raise ValueError(f"the table has room for {total} different ids")
    shares = 1 + np.floor(seen / max(seen.sum(), 1) * (total - len(ids))).astype(np.int64)
    if len(ids):
        shares[np.argmax(shares)] += total - shares.sum()
    return ids, shares


class RangeCoder:
    """Codes ids by a table of shares."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids = ids
        self.share = shares.astype(np.uint64)
        self.first = (np.cumsum(shares) - shares).astype(np.uint64)
        self.at = np.repeat(np.arange(len(ids), dtype=np.uint32), shares)
        self.symbol = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)  # by id; vocabularies number from 0
        self.symbol[ids] = np.arange(len(ids))

    def encode(self, tokens: np.ndarray) -> tuple[bytes, bytes]:
        """The lanes' last states and the words they gave off, in the order a decoder reads them."""
        symbols = self.symbol[tokens]
        states = np.full(LANES, _LOW)
        words = []
        bits, top = np.uint64(SHARE_BITS), np.uint64(63 - SHARE_BITS)
        for at in reversed(range(0, len(symbols), LANES)):
            row = symbols[at : at + LANES]
            x, share = states[: len(row)], self.share[row]
            full = x >= share << top
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            times = x // share
            states[: len(row)] = (times << bits) + (x - times * share) + self.first[row]
        return states.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))

    def decode(self, n: int, states: bytes, words: bytes) -> np.ndarray:
        """The ``n`` ids of a block."""
        states, words = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(words, "<u4").astype(np.uint64)
        out, read = np.empty(n, np.uint32), 0
        bits, mask = np.uint64(SHARE_BITS), np.uint64((1 << SHARE_BITS) - 1)
        for at in range(0, n, LANES):
            x = states[: min(LANES, n - at)]
            slot = x & mask
            row = self.at[slot]
            out[at : at + len(x)] = row
            x = self.share[row] * (x >> bits) + slot - self.first[row]
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << _WORD | words[read : read + len(low)]
            read += len(low)
            states[: len(x)] = x
        return self.ids[out]


@lru_cache(maxsize=2)
def _coder(ids: bytes, shares: bytes) -> RangeCoder:
    return RangeCoder(np.frombuffer(ids, np.uint32), np.frombuffer(shares, np.int64))


def _write_blocks(blocks: DataFrame, path: str) -> DataFrame:
    """Write blocks, few to a file, and return them read back."""
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def _map_blocks(blocks: DataFrame, convert: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply ``convert`` (a block's columns to lists of columns) to one block at a time."""
    fields = blocks.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        library_encoder.cache_clear()  # what the worker remembers from encoding is of no more use
        arrow = to_arrow_schema(fields)
        for batch in batches:
            for n in range(batch.num_rows):
                out = convert({name: batch[name][n].as_py() for name in batch.schema.names})
                yield pa.record_batch([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return blocks.mapInArrow(run, fields)


def _blocks(docs: DataFrame, encode: Callable[[str], bytes]) -> DataFrame:
    """The ids of documents in order of ``doc_id``, gathered into blocks within each range of ids."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = id_and_text(docs).repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"{_BLOCK}, used array<long>, times array<long>, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, found, size = [], [], 0

        def gathered() -> pa.RecordBatch:
            joined = b"".join(found)
            ids = np.frombuffer(joined, "<u4")
            times = np.bincount(ids)
            used = np.flatnonzero(times)
            short = ids.astype("<u2") if len(times) <= 1 << 16 else ids  # half the bytes for most vocabularies
            values = (shard, block, start, doc_ids, [len(f) // 4 for f in found], zlib.crc32(joined), used, times[used], short.tobytes())
            many = pa.list_(pa.int64())
            kinds = (pa.int32(), pa.int32(), pa.int64(), many, many, pa.int64(), many, many, pa.binary())
            names = ("shard", "block", "start", "doc_ids", "lengths", "checksum", "used", "times", "ids")
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            texts = batch["text"]
            encoded = encode.encode_all(texts) if hasattr(encode, "encode_all") else (encode(t.as_py()) for t in texts)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                found.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_TOKENS or len(found) >= BLOCK_TOKENS:
                    yield gathered()
                    block, start, size, doc_ids, found = block + 1, start + size, 0, [], []
        if found:
            yield gathered()

    return ordered.mapInArrow(run, schema)


def _count_ids(blocks: DataFrame) -> dict[int, int]:
    """How often each id occurs; one row per id of the vocabulary reaches the driver."""
    each = blocks.select(F.explode(F.arrays_zip("used", "times")).alias("seen"))
    counted = each.groupBy(F.col("seen.used").alias("id")).agg(F.sum("seen.times").alias("n"))
    return {r["id"]: r["n"] for r in counted.collect()}


def write_token_files(docs: DataFrame, path: str, encode: Callable[[str], bytes]) -> None:
    """Write the ids that ``encode`` gives for each text as a new file set at ``path``.

    ``encode`` returns little-endian unsigned 32-bit ids. If it has a method ``encode_all``, that
    gets whole Arrow arrays of texts instead. A null text is encoded as an empty one; repeated
    rows and repeated ids are all kept, ordered by text, null ids first. Other columns of
    ``docs`` are not read. An empty table gives a file set without blocks.
    """
    spark = docs.sparkSession
    blocks = _write_blocks(_blocks(docs, encode), fresh_dir(spark, "token-blocks"))
    ids, shares = shares_of(_count_ids(blocks))
    table = spark.createDataFrame(list(zip(ids.tolist(), shares.tolist(), strict=True)), "id long, share long")
    table.coalesce(1).write.parquet(f"{path}/table")
    key = ids.tobytes(), shares.tobytes()

    def code(block: dict) -> dict:
        ids = block.pop("ids")
        states, words = _coder(*key).encode(np.frombuffer(ids, "<u2" if len(ids) == 2 * sum(block["lengths"]) else "<u4"))
        return {name: [value] for name, value in (block | {"states": states, "words": words}).items()}

    _write_blocks(_map_blocks(blocks.drop("used", "times"), code, f"{_BLOCK}, states binary, words binary"), f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document of a file set."""
    table = sorted((r["id"], r["share"]) for r in spark.read.parquet(f"{path}/table").collect())
    key = np.array([i for i, _ in table], np.uint32).tobytes(), np.array([s for _, s in table], np.int64).tobytes()
    blocks = spark.read.parquet(f"{path}/blocks")
    before, total = {}, 0  # one number per shard, of which there are as many as tasks
    for r in blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("shard").collect():
        before[r["shard"]], total = total, total + r["n"]

    def decode(block: dict) -> dict:
        shard, start, lengths = block["shard"], block["start"], np.array(block["lengths"], np.int64)
        ids = _coder(*key).decode(int(lengths.sum()), block["states"], block["words"]).astype("<u4").tobytes()
        if zlib.crc32(ids) != block["checksum"]:
            raise ValueError(f"block at {start} of shard {shard} does not match its checksum")
        ends = np.cumsum(lengths)
        places = zip((ends - lengths).tolist(), ends.tolist(), strict=True)
        return {"doc_id": block["doc_ids"], "start": before[shard] + start + ends - lengths, "ids": [ids[4 * a : 4 * b] for a, b in places]}

    columns = blocks.select("shard", "start", "doc_ids", "lengths", "checksum", "states", "words")
    return _map_blocks(columns, decode, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, base_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, each ended by ``end_id``, and tell what reading them back gives."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_documents(spark, base_dir), path, ended_encoder(vocabulary or default_vocabulary(), end_id))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
