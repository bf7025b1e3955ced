"""Best-fit packing of token sequences by linear grouping.

Documents become pieces of at most ``capacity`` tokens. How many pieces have
each length is all that planning needs, and that table has ``capacity`` rows
however large the corpus is:

1. large lengths are sorted and cut into groups of equal numbers of pieces, and
   each is rounded up to the largest of its group;
2. the few sizes left are combined into configurations that fill a sequence as
   far as possible, each used as often as its sizes last;
3. actual lengths take the places of the rounded ones;
4. small pieces go, the longest first, where they leave the least room.

The plan states for runs of equally long pieces which sequences they go to; each
piece finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.bpe import slices, vocabulary
from tickscope.session import fresh_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def piece_table(docs: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of ``capacity`` if longer; the first may be shorter.

    ``task`` and ``nth`` number the pieces of each length: nth counts within the task.
    """
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        v = vocabulary(spec.value)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for part in slices(whole, "text"):
                ids, offsets = v.encode(part.column("text"))
                sizes = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                begins = np.cumsum(sizes) - sizes
                counts = -(-sizes // capacity)
                first = sizes - (counts - 1) * capacity
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at = begins[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": start, "length": length,
                    "ids_crc32": pa.array(crc, pa.int64()), "task": pa.array(np.full(len(row), task), pa.int32()), "nth": nth,
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class Plan:
    """Places for ``counts[length]`` pieces in sequences of ``capacity``."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 256, small: int = 256):
        self.capacity = capacity
        self.sequences = 0
        self.placed: dict[int, int] = defaultdict(int)
        #: Runs: pieces first, first + 1, ... of a length go to sequences number, number + 1, ... at an offset.
        self.runs: list[tuple[int, int, int, int]] = []
        #: Room left -> runs of sequences (number, how many) with that room.
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        left = {n: c for n, c in counts.items() if c > 0}
        self._fill_configurations(self._group({n: c for n, c in left.items() if n > small}, groups))
        for n in sorted((n for n in left if n <= small), reverse=True):
            self._best_fit(n, left[n])

    def _group(self, counts: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
        """Rounded size -> [length, count] of its pieces, the longest first; about equal numbers of pieces."""
        each = max(1, -(-sum(counts.values()) // groups))
        out: dict[int, list[list[int]]] = {}
        size = filled = 0
        for n in sorted(counts, reverse=True):
            if not out or filled >= each:
                size, filled = n, 0
                out[size] = []
            out[size].append([n, counts[n]])
            filled += counts[n]
        return out

    def _fill_configurations(self, groups: dict[int, list[list[int]]]) -> None:
        left = {size: sum(c for _, c in lengths) for size, lengths in groups.items()}
        while left:
            config = self._configuration(left)
            times = min(left[size] // n for size, n in config.items())
            for size, n in config.items():
                left[size] -= times * n
                if not left[size]:
                    del left[size]
            runs = [(self.sequences, times, 0)]
            self.sequences += times
            for size in [size for size, n in config.items() for _ in range(n)]:
                runs = [r for run in runs for r in self._substitute(groups[size], *run)]
            for number, n, used in runs:
                self._leave(self.capacity - used, number, n)

    def _configuration(self, left: dict[int, int]) -> dict[int, int]:
        """Sizes that fill a sequence as far as possible, the largest one left among them."""
        sizes = sorted(left, reverse=True)
        limit = (1 << (self.capacity + 1)) - 1
        reach = 1 << sizes[0]
        steps = []
        for i, size in enumerate(sizes):
            for _ in range(min(left[size] - (i == 0), (self.capacity - sizes[0]) // size)):
                new = (reach | reach << size) & limit
                if new == reach:
                    break
                steps.append((size, reach))
                reach = new
            if reach >> self.capacity:
                break
        total = reach.bit_length() - 1
        config = {sizes[0]: 1}
        for size, before in reversed(steps):
            if not before >> total & 1:
                config[size] = config.get(size, 0) + 1
                total -= size
        return config

    def _substitute(self, lengths: list[list[int]], number: int, times: int, used: int):
        while times:
            n, c = lengths[0]
            take = min(c, times)
            self._place(n, take, number, used)
            yield number, take, used + n
            number, times = number + take, times - take
            lengths[0][1] -= take
            if not lengths[0][1]:
                lengths.pop(0)

    def _place(self, n: int, times: int, number: int, offset: int) -> None:
        self.runs.append((n, self.placed[n], number, offset))
        self.placed[n] += times

    def _leave(self, room: int, number: int, times: int) -> None:
        if room and times:
            if not self.room[room]:
                insort(self.rooms, room)
            self.room[room].append((number, times))

    def _best_fit(self, n: int, count: int) -> None:
        while count:
            at = bisect_left(self.rooms, n)
            if at == len(self.rooms):
                new = -(-count // (self.capacity // n))
                self._leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = self.rooms[at]
            number, times = self.room[room].pop()
            if not self.room[room]:
                self.rooms.pop(at)
            take = min(times, count)
            self._place(n, take, number, self.capacity - room)
            count -= take
            self._leave(room, number + take, times - take)
            self._leave(room - n, number, take)


def pack(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """Places every document in sequences of at most ``capacity`` tokens, as few as possible.

    ``docs`` has ``doc_id`` and ``text`` (other columns are ignored); ``path`` is
    a vocabulary file. Returns a row per piece: where it starts in its document,
    its length and checksum, its sequence and the offset there. Null and empty
    texts give a piece of the end id alone; repeated rows are packed each; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    out = fresh_dir(spark, "pieces")
    piece_table(docs, path, capacity).write.parquet(out)
    pieces = spark.read.schema(PIECES).parquet(out)
    by_task = pieces.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # one row per length
    plan = Plan(counts, capacity)
    table = np.array(sorted(plan.runs) or [(0, 0, 0, 0)], np.int64)
    runs = spark.sparkContext.broadcast(table)

    def place(batches):
        length, first, number, offset = runs.value.T
        keys = (length << 50) | first
        for b in batches:
            n, nth = b.column("length").to_numpy(), b.column("rank").to_numpy()
            at = np.searchsorted(keys, (n << 50) | nth, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(number[at] + nth - first[at]), pa.array(offset[at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(offsets, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
