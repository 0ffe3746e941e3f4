"""Pack documents into as few sequences as possible.

The plan depends only on how many pieces there are of each length, and lengths are bounded
by the sequence, so it is made at once whatever the size of the corpus. Long pieces are
grouped by linear grouping: equal numbers per group, all rounded up to the group's longest.
Column generation finds the combinations of these few sizes that need the fewest sequences.
The actual pieces then take the places of the rounded ones, and the short pieces, with what
the rounding left over, fill the gaps by best fit, longest first. Spark numbers the pieces of
each length and looks up where each number belongs.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.texts import default_vocabulary, id_and_text, map_batches, read_documents
from dealflow.llm.tokens import ended_encoder
from dealflow.session import fresh_dir, write_and_read

CAPACITY = 4096
#: Long pieces are grouped into so many sizes; of the plans, the one with the fewest sequences is used.
GROUPS = (20, 60)
#: Pieces of more than this share of a sequence are long.
LONG_SHARE = 1 / 8


def _best_combination(sizes: list[int], worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable combination of sizes that fits, and its value."""
    best, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        after, choice = best.copy(), np.full(capacity + 1, -1, np.int16)
        for i, size in enumerate(sizes):
            value = best[: capacity + 1 - size] + worth[i]
            better = value > after[size:] + 1e-12
            after[size:][better] = value[better]
            choice[size:][better] = i
        best = after
        chosen.append(choice)
    counts, room = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        if choice[room] >= 0:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(worth @ counts), counts


def combine_sizes(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of few sizes and how often to use each, rounded down, for the fewest sequences."""
    basis = np.diag([float(capacity // s) for s in sizes])
    used = np.array(wanted) / np.diag(basis)
    for _ in range(50 * len(sizes)):
        value, column = _best_combination(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if value <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, column)
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(np.argmin(ratios))
        used = np.maximum(used - ratios[leaves] * step, 0)
        used[leaves] = ratios[leaves]
        basis[:, leaves] = column
    return [(basis[:, i].astype(int), int(used[i] + 1e-6)) for i in range(len(sizes))]


class PackingPlan:
    """Places for pieces known by length and number: runs of equal pieces over neighbouring sequences."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS[0]):
        self.capacity, self.sequences = capacity, 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences
        self.open = np.zeros(capacity + 1, bool)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
        long = capacity * LONG_SHARE
        rest = [(n, 0, c) for n, c in counts.items() if 0 < n <= long]
        rest += self._place_long([(n, 0, c) for n, c in sorted(counts.items(), reverse=True) if n > long], groups)
        for length, first, count in sorted(rest, reverse=True):
            self._best_fit(length, first, count)
        self.runs.sort()

    def _leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.gaps[room].append((sequence, count))
            self.open[room] = True

    def _place_long(self, pieces: list[tuple[int, int, int]], groups: int) -> list[tuple[int, int, int]]:
        """Place the long pieces by combinations of rounded lengths; returns those left over."""
        total = sum(c for _, _, c in pieces)
        if not total:
            return []
        groups = min(groups, total)
        queues: list[deque] = [deque() for _ in range(groups)]
        wanted, at = [(g + 1) * total // groups - g * total // groups for g in range(groups)], 0
        room = wanted.copy()
        for length, first, count in pieces:
            while count:
                take = min(count, room[at])
                queues[at].append((length, first, take))
                first, count, room[at] = first + take, count - take, room[at] - take
                at += not room[at]
        sizes = [q[0][0] for q in queues]
        distinct = sorted(set(sizes), reverse=True)
        held = {s: deque(x for q in queues if q[0][0] == s for x in q) for s in distinct}
        left = {s: sum(x[2] for x in held[s]) for s in distinct}
        for combination, times in combine_sizes(distinct, [left[s] for s in distinct], self.capacity):
            slots = [s for s, n in zip(distinct, combination, strict=True) for _ in range(n)]
            times = min([times, *(left[s] // slots.count(s) for s in set(slots))])
            spans = [(self.sequences, times, 0)]  # first sequence, how many, tokens used
            self.sequences += times
            for size in slots if times else ():
                left[size] -= times
                filled = []
                for start, count, used in spans:
                    while count:
                        length, first, there = held[size].popleft()
                        take = min(count, there)
                        self.runs.append((length, first, start, used))
                        filled.append((start, take, used + length))
                        start, count = start + take, count - take
                        if there > take:
                            held[size].appendleft((length, first + take, there - take))
                spans = filled
            for start, count, used in spans:
                self._leave(self.capacity - used, start, count)
        return [x for q in held.values() for x in q]

    def _best_fit(self, length: int, first: int, count: int) -> None:
        while count and self.open[length:].any():
            room = length + int(np.argmax(self.open[length:]))
            start, there = self.gaps[room].pop()
            take = min(count, there)
            self.runs.append((length, first, start, self.capacity - room))
            if there > take:
                self.gaps[room].append((start + take, there - take))
            self.open[room] = bool(self.gaps[room])
            self._leave(room - length, start, take)
            first, count = first + take, count - take
        each = self.capacity // length
        for places, times in ((each, count // each), (count % each, 1)):
            for slot in range(places if times else 0):
                self.runs.append((length, first, self.sequences, slot * length))
                first += times
            if places and times:
                self._leave(self.capacity - places * length, self.sequences, times)
                self.sequences += times

    def arrays(self) -> tuple[np.ndarray, ...]:
        """Runs as sorted keys (length and first number), first sequences, offsets."""
        runs = np.array(self.runs, np.int64).reshape(-1, 4)
        return (runs[:, 0] << 48) + runs[:, 1], runs[:, 1], runs[:, 2], runs[:, 3]


def cut_pieces(docs: DataFrame, encode: Callable[[str], bytes], capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents longer than ``capacity`` are cut. ``shard`` and ``nth`` number the pieces of
    one length within a task.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, nth long"
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py())
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), shard, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return id_and_text(docs).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, encode: Callable[[str], bytes], capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: its ``sequence_id`` and its ``offset`` there.

    ``encode`` returns the ids of a text as little-endian unsigned 32-bit integers. A null
    text is encoded as an empty one; a document without any ids has no piece. Repeated rows
    are packed each on their own, other columns are not read, and an empty table gives no rows.
    """
    pieces = write_and_read(cut_pieces(docs, encode, capacity), fresh_dir(docs.sparkSession, "pieces"))
    shards = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in shards.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plans = [PackingPlan(counts, capacity, groups) for groups in GROUPS]
    keys, firsts, sequences, offsets = min(plans, key=lambda p: p.sequences).arrays()
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "shard"]).withColumn("nth", F.col("nth") + F.col("before"))

    def place(batch: dict) -> dict:
        nth = np.array(batch.pop("nth"), np.int64)
        run = np.searchsorted(keys, (np.array(batch["length"], np.int64) << 48) + nth, "right") - 1
        return batch | {"sequence_id": sequences[run] + nth - firsts[run], "offset": offsets[run]}

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_batches(
        numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "nth"), place, f"{columns}, sequence_id long, offset long"
    )


def packing_report(spark: SparkSession, base_dir: str, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Pack all documents, each ended by ``end_id``, into sequences of at most 4096 tokens."""
    return pack_documents(read_documents(spark, base_dir), ended_encoder(vocabulary or default_vocabulary(), end_id))
