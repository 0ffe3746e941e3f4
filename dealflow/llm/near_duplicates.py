"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. Each tree holds every text under a path of six
MinHash values. Texts are sorted by their paths, so those with the longest common prefix stand
side by side, and each is first compared, by its signature, with its neighbours. Where a prefix
holds texts that this has not connected yet, the match is shortened: all of them are compared,
down to the prefix at which a pair at the threshold meets in some tree with the target recall.
What these comparisons connect is then compared exactly, all with all, in blocks of bounded
size that return a count and a link per text, never the pairs. Copies of one text are joined
first and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.hashes import mixed, window_hashes, word_hashes
from dealflow.llm.texts import perhaps_in, read_documents
from dealflow.session import fresh_dir, write_and_read

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
TREES = 16
DEPTH = 6
#: How many texts before it in the sorted tree a text is compared with at first.
NEIGHBOURS = 8
#: Texts whose signatures agree this much are brought together for the exact comparison.
ROUGHLY = 0.55
#: Texts that are compared exactly in one group.
BLOCK = 200
#: Signatures under one prefix that are compared in one group.
SIGNATURES = 1000

_ODD = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix at which a pair at the threshold meets in some tree with the wanted chance."""
    return next((d for d in range(DEPTH, 0, -1) if 1 - (1 - threshold**d) ** TREES >= recall), 1)


def shingles_of(text: str) -> np.ndarray:
    """The sorted hashes of the different runs of five words; a shorter text is one run."""
    words = word_hashes(text.lower())
    return np.unique(window_hashes(words, min(SHINGLE, max(len(words), 1))))


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """One MinHash value per tree and level."""
    return mixed(np.array([(shingles * a).min() for a in _ODD], np.uint64)).reshape(TREES, DEPTH)


def packed(signature: np.ndarray) -> bytes:
    """Four bits of each MinHash value, two values to a byte."""
    low, high = (signature.ravel() & np.uint64(15)).astype(np.uint8).reshape(2, -1)
    return (low | high << 4).tobytes()


def unpacked(signatures: list[bytes]) -> np.ndarray:
    """A row of values for each packed signature."""
    held = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    return np.concatenate([held & 15, held >> 4], axis=1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    depth = prefix_depth()
    for batch in batches:
        keys, prefixes, rests, signatures = [], [], [], []
        for text in batch["text"]:
            found = shingles_of(text.as_py())
            if not len(found):
                for column in (keys, prefixes, rests, signatures):
                    column.append(None)
                continue
            values = signature_of(found)
            keys.append(int(mixed(np.array([mixed(found).sum(dtype=np.uint64)]))[0].view(np.int64)))
            prefixes.append(window_hashes(values[:, :depth].ravel(), depth)[::depth].view(np.int64))
            rest = values[:, depth:] >> np.uint64(1)
            rests.append((rest[:, 0] if rest.shape[1] else np.zeros(TREES, np.uint64)).view(np.int64))
            signatures.append(packed(values))
        long = pa.list_(pa.int64())
        columns = [pa.array(keys, pa.int64()), pa.array(prefixes, long), pa.array(rests, long), pa.array(signatures, pa.binary())]
        yield pa.record_batch([batch["doc_id"], batch["mark"], *columns], ["doc_id", "mark", "key", "prefixes", "rests", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by place in the forest, pairs of near rows under one prefix that look alike."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        new = held.num_rows if held is not None else 0
        if not batch.num_rows:
            continue
        prefix, key = batch["prefix"].to_numpy(), batch["key"].to_numpy()
        signature = unpacked(batch["signature"].to_pylist())
        pairs = []
        for back in range(1, NEIGHBOURS + 1):
            at = np.arange(max(new, back), len(key))
            at = at[prefix[at] == prefix[at - back]]
            at = at[(signature[at] == signature[at - back]).mean(1) >= ROUGHLY] if len(at) else at
            pairs.append((key[at], key[at - back]))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        held = batch.slice(max(0, batch.num_rows - NEIGHBOURS))


def _compare_signatures(table: pa.Table) -> pa.Table:
    """Of texts under one prefix, link each to the smallest that chains of rough likeness connect it to."""
    key, own = np.unique(table["key"].to_numpy(), return_index=True)
    signature = unpacked(table["signature"].to_pylist())[own]
    root = table["root"].to_numpy()[own]
    least = ROUGHLY * signature.shape[1]
    alike = np.array([np.count_nonzero(signature == one, axis=1) >= least for one in signature])
    alike |= root[:, None] == root[None, :]
    low, before = key, None
    while before is None or (low != before).any():
        before, low = low, np.where(alike, low[None, :], low[:, None]).min(1)
    return pa.table({"a": key, "b": low})


def _shortened(forest: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between texts under one prefix that neighbours alone did not connect.

    A prefix with few texts is done, as all of them were neighbours, and so is one whose texts
    are all in one group. The texts of the others are dealt to blocks, and every two blocks meet.
    """
    counts = forest.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS + 1)
    many = forest.select("prefix", "key").join(counts, "prefix").join(groups, "key", "left").withColumn("root", F.coalesce("root", "key"))
    several = many.groupBy("prefix").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rows = many.join(several.select("prefix"), "prefix").withColumn("blocks", F.ceil(F.col("n") / SIGNATURES).cast("int"))
    rows = rows.join(texts.select("key", "signature").dropDuplicates(["key"]), "key").withColumn("own", F.pmod(F.hash("key"), F.col("blocks")))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("prefix", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "key", "root", "signature")
    return met.groupBy("prefix", "one", "two").applyInArrow(_compare_signatures, "a long, b long").where("a != b")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest key each ``key`` is connected to, as ``root``, from undirected edges ``a``, ``b``.

    Every round points each key's larger neighbours, then its smaller ones, at the smallest
    key it knows, and writes the edges, of which there are never more than before.
    """
    spark = edges.sparkSession
    edges = write_and_read(edges.where("a != b").distinct(), fresh_dir(spark, "edges"))
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        edges = write_and_read(small.where("a != b").distinct(), fresh_dir(spark, "edges"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        before = now


def _compare(table: pa.Table) -> pa.Table:
    """Count each text's links within a pair of blocks and name the smallest text they connect it to."""
    key, side = table["key"].to_numpy(), table["side"].to_numpy()
    sets = [np.frombuffer(s, "<u4") for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    width = 1 << 14  # shingles at a time
    for start in range(0, len(values), width):
        a, b = np.searchsorted(column, (start, start + width))
        holds = np.zeros((len(sets), min(width, len(values) - start)), np.float32)
        holds[of[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    linked = shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if table["across"][0].as_py():
        linked &= side[:, None] != side[None, :]
    root, before = key, None
    while before is None or (root != before).any():
        before, root = root, np.minimum(root, np.where(linked, root[None, :], root[:, None]).min(1))
    return pa.table({"key": key, "links": linked.sum(1).astype(np.int64), "a": key, "b": root})


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(shingles_of(t.as_py()) >> np.uint64(32)).astype("<u4").tobytes() for t in batch["text"]]
        yield pa.record_batch([batch["key"], pa.array(sets, pa.binary())], ["key", "shingles"])


def _exact_links(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """For each text in a rough group: ``links`` to other texts, and an edge ``a``, ``b``, by pairs of blocks."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "root").withColumn("own", F.pmod(F.hash("key"), F.col("blocks")))
    texts = sketches.join(placed, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = texts.select(
        "root",
        F.least("own", "other").alias("one"),
        F.greatest("own", "other").alias("two"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        (F.col("own") != F.col("other")).alias("across"),
        "key",
        "shingles",
    )
    return blocks.groupBy("root", "one", "two").applyInArrow(_compare, "key long, links long, a long, b long")


def _joined(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark``, ``key``, ``root`` and ``links`` of every document."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("mark"), text.alias("text"))
    schema = "doc_id long, mark long, key long, prefixes array<long>, rests array<long>, signature binary"
    rows = write_and_read(whole.mapInArrow(_sketch, schema), fresh_dir(spark, "sketches"))
    # One row stands for all copies of a text: the first by id, then by text.
    first = rows.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct("doc_id", "mark")).alias("at")).select("key", "at.*").distinct()
    texts = rows.join(first.withColumnRenamed("doc_id", "id"), ["key", "mark"]).where(F.col("id").eqNullSafe(F.col("doc_id")))
    paths = texts.select("key", "signature", F.posexplode(F.arrays_zip("prefixes", "rests")).alias("tree", "at"))
    forest = paths.select(F.xxhash64("tree", "at.prefixes").alias("prefix"), F.col("at.rests").alias("rest"), "key", "signature")
    near = forest.repartition("prefix").sortWithinPartitions("prefix", "rest", "key").mapInArrow(_neighbours, "a long, b long")
    groups = connected(near)
    more = write_and_read(_shortened(forest.select("prefix", "key"), texts, groups), fresh_dir(spark, "shortened"))
    if not more.isEmpty():
        groups = connected(more.union(groups.select("key", "root")))
    # Only texts with rough partners are read again for their shingles.
    wanted = write_and_read(texts.join(groups, "key").select("key", "mark", "id").distinct(), fresh_dir(spark, "candidates"))
    again = perhaps_in(whole, wanted.select("mark", F.col("id").alias("doc_id")), "mark", "doc_id")
    found = again.join(wanted, "mark").where(F.col("id").eqNullSafe(F.col("doc_id"))).select("key", "text")
    sets = found.mapInArrow(_shingle_rows, "key long, shingles binary").dropDuplicates(["key"])
    links = write_and_read(_exact_links(sets, groups), fresh_dir(spark, "links"))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected(links.select("a", "b")).join(counted, "key")
    return rows.select("doc_id", "mark", "key").join(classes, "key", "left").withColumn("root", F.coalesce("root", "key"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` of every document.

    ``class_id`` is the smallest id among the documents that links connect; ``n_links`` counts
    the different texts linked to this one, ``n_copies`` the other documents with the same
    shingles. A text without words, null included, is in a class of its own. Repeated rows
    are copies; other columns of ``docs`` are not read.
    """
    joined = write_and_read(_joined(docs), fresh_dir(docs.sparkSession, "near-duplicates"))
    classes = joined.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    copies = joined.where("key IS NOT NULL").groupBy("key").agg((F.count("*") - 1).alias("n_copies"))
    return joined.join(classes, "root", "left").join(copies, "key", "left").select(
        "doc_id",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but the first document of each class.

    The first has the smallest id; of rows alike in id and text one stays. Texts without
    words all stay.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    first = _joined(docs).where("root IS NOT NULL").select("root", place.alias("place"), "mark").groupBy("root")
    first = first.agg(F.min(F.struct("place", "mark")).alias("at")).select(F.col("at.place").alias("_place"), F.col("at.mark").alias("_mark"))
    wordless = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")) == ""
    stays = docs.where(~wordless).withColumns({"_place": place, "_mark": F.xxhash64("text")}).join(first, ["_place", "_mark"], "left_semi")
    return stays.dropDuplicates(["_place", "_mark"]).select(*docs.columns).unionByName(docs.where(wordless))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(read_documents(spark, base_dir))
