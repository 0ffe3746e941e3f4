"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Anchors meet all vectors in blocks that hold one column per dimension. An anchor reads the
dimensions in descending order of its own components' size. After each stretch the least and
the most that the unread dimensions can add bound every candidate's inner product, and a
candidate stays only while these bounds let it be among the results of some window of scores.
What is left after the last dimension has exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import fresh_dir, write_and_read

POSITIVES = 5
NEGATIVES = 3
#: A hard negative scores at least and at most so many hundredths of the positive's score.
SHARES = (50, 95)
#: Components are rounded down to whole numbers of this part of one.
PARTS = 256
#: Vectors or anchors in a block.
BLOCK = 8192
#: After these shares of the dimensions the candidates are thinned.
_STOPS = (0.8, 0.9, 1.0)
#: Anchors whose first stretch is read together.
_TOGETHER = 64
_ENDLESS = 1 << 62


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and ``parts``, the components as whole numbers of 256ths.

    Rows with a null id, label, vector or component, or one that is not finite, are left out. Of
    rows that share an id the first by label, then by components, stays.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * PARTS).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), parts.alias("parts"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("at")).select("vec_id", "at.*")


def _blocks(rows: DataFrame, name: str, blocks: int, *more: str) -> DataFrame:
    """The rows in about equal blocks, numbered by column ``name``, of vectors of one ``width``."""
    schema = f"width int, {name} int, ids array<long>, labels array<long>, columns binary" + "".join(f", {m} array<array<array<long>>>" for m in more)

    def gather(table: pa.Table) -> pa.Table:
        width, size = table["width"][0].as_py(), len(table)
        flat = table["parts"].combine_chunks().flatten().to_numpy()
        columns = flat.reshape(size, width).T
        if not len(flat) or abs(flat).max() < 1 << 31:
            columns = columns.astype("<i4")
        row = {"width": [width], name: [table[name][0].as_py()], "ids": [table["vec_id"].to_pylist()], "labels": [table["label"].to_pylist()]}
        row |= {"columns": [columns.tobytes()]} | {m: [table[m].to_pylist()] for m in more}
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()] + [pa.list_(pa.list_(pa.list_(pa.int64())))] * len(more)
        return pa.table([pa.array(c, k) for c, k in zip(row.values(), kinds, strict=True)], list(row))

    placed = rows.withColumns({"width": F.size("parts"), name: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
    return placed.groupBy("width", name).applyInArrow(gather, schema)


def _columns(data: bytes, width: int, size: int) -> np.ndarray:
    kind = "<i4" if len(data) == 4 * width * size else "<i8"
    return np.frombuffer(data, kind).reshape(width, size).astype(np.float64)


def _last_of(values: np.ndarray, most: int, otherwise: float) -> float:
    """The ``most``-th largest value, or ``otherwise`` if there are fewer."""
    return float(np.partition(values, -most)[-most]) if len(values) >= most else otherwise


def search_block(
    anchors: np.ndarray, columns: np.ndarray, fits: list[np.ndarray], windows: list[list[tuple[int, int]]], most: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and window of scores: its number, the window's, and who may be among the ``most`` best in it, with scores.

    ``anchors`` has a row per anchor, ``columns`` one per dimension; ``fits`` says which
    vectors an anchor may take.
    """
    width = len(columns)
    low, high = (columns.min(1), columns.max(1)) if columns.size else (np.zeros(width), np.zeros(width))
    order = np.argsort(-abs(anchors), axis=1, kind="stable")
    ends = np.minimum(anchors * low, anchors * high), np.maximum(anchors * low, anchors * high)
    # What the dimensions from the n-th on, in the anchor's order, add at least and at most.
    least, top = (np.cumsum(np.take_along_axis(e, order, 1)[:, ::-1], 1)[:, ::-1] for e in ends)
    stops = [ceil(width * s) for s in _STOPS]
    for start in range(0, len(anchors), _TOGETHER):
        some = slice(start, start + _TOGETHER)
        # The first stretch of many anchors is one product, in which dimensions not yet read weigh nothing.
        read = np.zeros_like(anchors[some])
        first = order[some, : stops[0]]
        np.put_along_axis(read, first, np.take_along_axis(anchors[some], first, 1), 1)
        sums = read @ columns
        for n in range(len(read)):
            at = np.flatnonzero(fits[start + n])
            anchor, dims, total, done = anchors[start + n], order[start + n], sums[n][at], stops[0]
            for stop in stops:
                total = total + anchor[dims[done:stop]] @ columns[dims[done:stop, None], at]
                done = stop
                below = total + (least[start + n, stop] if stop < width else 0)
                above = total + (top[start + n, stop] if stop < width else 0)
                stays = np.zeros(len(at), bool)
                for lower, upper in windows[start + n]:
                    sure = below[(below >= lower) & (above <= upper)]
                    stays |= (above >= _last_of(sure, most, lower)) & (below <= upper)
                at, total = at[stays], total[stays]
            for w, (lower, upper) in enumerate(windows[start + n]):
                inside = np.flatnonzero((total >= lower) & (total <= upper))
                inside = inside[total[inside] >= _last_of(total[inside], most, lower)]
                yield start + n, w, at[inside], total[inside].astype(np.int64)


def _search(anchors: DataFrame, vectors: DataFrame, same: bool, most: int) -> DataFrame:
    """``anchor_id``, ``window``, ``vec_id`` and ``score`` of the ``most`` best vectors in each window of each anchor.

    Takes vectors of the anchor's label, or only of others. Ties go to the smaller id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch[name][n] for name in batch.schema.names}
                width = row["width"].as_py()
                anchor_ids, anchor_labels, ids, labels = (row[c].values.to_numpy() for c in ("anchor_ids", "anchor_labels", "ids", "labels"))
                asked = _columns(row["anchor_columns"].as_py(), width, len(anchor_ids)).T.copy()
                columns = _columns(row["columns"].as_py(), width, len(ids))
                fits = [((labels == label) == same) & (ids != i) for i, label in zip(anchor_ids, anchor_labels, strict=True)]
                found = list(search_block(asked, columns, fits, row["windows"].as_py(), most))
                of = np.repeat(np.arange(len(found)), [len(f[2]) for f in found])
                if not len(of):
                    continue
                which, window = np.array([f[0] for f in found])[of], np.array([f[1] for f in found], np.int32)[of]
                near, scores = (np.concatenate([f[c] for f in found]) for c in (2, 3))
                yield pa.record_batch([pa.array(c) for c in (anchor_ids[which], window, ids[near], scores)], ["anchor_id", "window", "vec_id", "score"])

    n_anchors, n_vectors = (max(1, ceil(rows.count() / BLOCK)) for rows in (anchors, vectors))
    asked = _blocks(anchors, "a", n_anchors, "windows").withColumnsRenamed({c: f"anchor_{c}" for c in ("ids", "labels", "columns")})
    asked = write_and_read(asked, fresh_dir(anchors.sparkSession, "anchor-blocks"))
    # Each block of vectors meets all blocks of anchors, the fewer ones, by a shuffle. Copies of a block are far
    # larger than the file they are read from, so they must not be broadcast by its size.
    asked = asked.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))))
    held = _blocks(vectors, "b", n_vectors).hint("merge")
    found = asked.join(held, ["width", "b"]).mapInArrow(run, "anchor_id long, window int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down without error."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, shares: tuple[int, int] = SHARES
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks anchors by their
    ``vec_id`` or ``label``. An anchor's positives are the ``positives`` other vectors of its
    label with the highest inner products. For each, the ``negatives`` best vectors of other
    labels are returned whose score lies within ``shares`` hundredths of the positive's; a
    negative score has no such window. Rows are read as by :func:`whole_vectors`, vectors of
    different lengths never meet, and scores are exact below 2 ** 53. Other columns are not read.
    """
    spark = vectors.sparkSession
    vectors = write_and_read(whole_vectors(vectors), fresh_dir(spark, "vectors"))
    anchors = vectors.where(is_anchor)
    endless = F.array(F.array(F.lit(-_ENDLESS), F.lit(_ENDLESS)))
    near = _search(anchors.withColumn("windows", endless), vectors, True, positives)
    near = write_and_read(near.select("anchor_id", "vec_id", "score", "rank"), fresh_dir(spark, "positives"))
    low, high = shares
    # Whole scores between low and high hundredths of the positive's: rounded up below, down above.
    window = F.array(-_hundredth(-low * F.col("score")), _hundredth(high * F.col("score")))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))).alias("at"))
    asked = anchors.join(windows, "vec_id").select(*vectors.columns, F.col("at.window").alias("windows"))
    found = _search(asked, vectors, False, negatives).select("anchor_id", (F.col("window") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    placed = near.select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return placed.join(found, ["anchor_id", "nth"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
