"""Periodic runs: stretches of words that repeat with one period, such as a list pasted over and over.

An enhanced suffix array over words (sorted suffixes, their ranks and common
prefix lengths) gives every repeated sequence as an interval of suffixes, with
no tree built. A square (a sequence twice in a row) that can't be moved right by a
word starts at a suffix i of the interval of its own depth d, and i + d is in that
interval too; so for all but the largest child of each interval, the ranks of
i + d and i - d tell. Such squares are rotated left as far as the words allow,
and those that cover the same stretch are one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.llm import words as W
from tickscope.llm.bpe import slices

RUN = T.StructType([T.StructField(c, T.LongType(), False) for c in ("start", "length", "period")])
ARROW_RUN = pa.struct([pa.field(f.name, pa.int64(), False) for f in RUN])


def suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes``, and ranks by the first 1, 2, 4... codes (equal ones share a rank).

    Each round sorts only those suffixes that share their rank with another. The
    last ranks are all different; every rank list ends with one for the end.
    """
    n = len(codes)
    order = W.sorted_order(codes)
    new = np.append(True, codes[order][1:] != codes[order][:-1])[:n]
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels = [rank]
    shared = np.flatnonzero(~new | ~np.append(new[1:], True)[:n])
    step = 1
    while len(shared):
        at = order[shared]
        keys = (rank[at] << 32 | rank[np.minimum(at + step, n)] + 1).astype(np.uint64)
        sort = W.sorted_order(keys)
        at, keys = at[sort], keys[sort]
        new = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        order[shared] = at
        rank[at] = shared[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank)
        shared = shared[~new | ~np.append(new[1:], True)]
        step *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many codes each suffix shares with the one before it in the array; zero at both ends."""
    n = len(order)
    out = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[at - 1], order[at]
    shared = np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(a + shared, n)] == levels[k][np.minimum(b + shared, n)]
        shared[same] += 1 << k
    out[at] = shared
    return out


class Least:
    """Finds the next smaller value on either side, for many positions at once."""

    def __init__(self, values: np.ndarray, longest: int):
        self.tables = [values]
        while 1 << len(self.tables) <= longest:
            last, half = self.tables[-1], 1 << len(self.tables) - 1
            table = np.zeros_like(last)
            np.minimum(last[:-half], last[half:], out=table[:-half])
            self.tables.append(table)

    def after(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The first position after ``at`` that is below ``values``."""
        at = at + 1
        for k in range(len(self.tables) - 1, -1, -1):
            at = at + np.where(self.tables[k][at] >= values, 1 << k, 0)
        return at

    def before(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The last position before ``at`` that is below ``values``."""
        for k in range(len(self.tables) - 1, -1, -1):
            there = at - (1 << k)
            at = np.where((there >= 0) & (self.tables[k][np.maximum(there, 0)] >= values), there, at)
        return at - 1


def runs(codes: np.ndarray, times: int, least: int) -> np.ndarray:
    """Start, length and smallest period of every run of ``times`` periods and ``least`` codes or more, by start and period."""
    n = len(codes)
    order, levels = suffixes(codes)
    rank = levels[-1]
    prefix = common_prefixes(order, levels)
    borders = np.flatnonzero(prefix)
    depth = prefix[borders]
    if not len(borders):
        return np.zeros((0, 3), np.int64)
    gaps = np.diff(np.flatnonzero(prefix == 0))
    find = Least(prefix, int(gaps.max()))
    left, right = find.before(borders, depth), find.after(borders, depth)
    # The sequence of a run of so many periods begins at as many suffixes.
    large = right - left >= times
    borders, depth, left, right = borders[large], depth[large], left[large], right[large]
    # Every border begins one child of its interval; the first border ends another.
    first = find.before(borders, depth + 1) == left
    begin = np.concatenate([borders, left[first]])
    end = np.concatenate([find.after(borders, depth + 1), borders[first]])
    depth, left, right = (np.concatenate([x, x[first]]) for x in (depth, left, right))
    by_size = np.lexsort((end - begin, depth, left))
    same = (left[by_size][1:] == left[by_size][:-1]) & (depth[by_size][1:] == depth[by_size][:-1])
    small = by_size[np.append(same, False)[: len(by_size)]]
    sizes = (end - begin)[small]
    i = W.ragged(order, begin[small], sizes)
    depth, left, right = (np.repeat(x[small], sizes) for x in (depth, left, right))

    code = np.append(codes, np.uint64(0))
    found = []
    for start, other in ((i, i + depth), (i - depth, i - depth)):
        place = rank[np.clip(other, 0, n)]
        square = (start >= 0) & (place >= left) & (place < right)
        start, d = start[square], depth[square]
        after = start + 2 * d
        stays = (after >= n) | (code[np.minimum(after, n)] != code[start + d])
        found.append(np.stack([start[stays], d[stays]]))
    start, period = np.unique(np.concatenate(found, 1), axis=1)
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        there = start - (1 << k)
        start = np.where((there >= 0) & (levels[k][np.maximum(there, 0)] == levels[k][np.maximum(there, 0) + period]), there, start)
    long = end - start >= np.maximum(least, times * period)
    start, end, period = start[long], end[long], period[long]
    merged = np.lexsort((period, end, start))
    start, end, period = start[merged], end[merged], period[merged]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by_start = np.lexsort((period, start))
    return np.stack([start, end - start, period], 1)[by_start]


def collapse_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """Finds the periodic runs of every whole text and keeps their first period only.

    A run has ``times`` periods and ``least`` words or more, and no neighbouring
    word continues it. Returns the columns of ``docs``, the words after each run's
    first period taken out of ``text`` with the white space behind them, and
    ``n_words`` and ``runs`` (start, length and smallest period in words, by start
    and period; columns of these names are replaced). Null texts stay null; these
    and empty ones have no runs; repeated rows are treated each.
    """
    docs = docs.drop("n_words", "runs")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN, False))])

    def run(batches):
        for whole in batches:
            for part in slices(whole, "text"):
                text = W.Words(part.column("text"))
                # Words of different rows count as different, so no run reaches over two texts.
                found = runs(W.mix(text.hashes ^ W.mix(text.row.astype(np.uint64) + np.uint64(1))), times, least)
                start, length, period = found.T
                row = text.row[start] if len(start) else start
                edge = np.zeros(len(text.hashes) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                column = text.without(np.cumsum(edge[:-1]) > 0)
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(x) for x in (start - text.first[row], length, period)], fields=list(ARROW_RUN))
                columns = [column if c == "text" else part.column(c) for c in part.schema.names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(text.first)), pa.ListArray.from_arrays(pa.array(offsets), items)], names=[*part.schema.names, "n_words", "runs"])

    return docs.mapInArrow(run, schema)


def run_digests(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """The number of runs of each document, its longest one, and digests of all runs and of the words that stay."""
    found = collapse_runs(docs.select("doc_id", "text"), times, least)
    runs = F.col("runs")
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    period = -best["period"]
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-best["start"]).alias("start"), best["length"].alias("length"), period.alias("period"),
        F.floor(F.try_divide(best["length"] * 1000, period)).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256"))
