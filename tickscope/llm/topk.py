"""Exact nearest vectors by inner product, over a bit-sliced index.

Components are whole numbers. A block of rows keeps, for each dimension, one
bitmap for each of the higher bits. A query adds these slices up with bitmap
arithmetic, so it has the slices of all rows' coarse scores; going down from the
most significant one finds the k-th best. Rows that can still reach it, given
what the bits left out may add, are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.session import fresh_dir

BLOCK_ROWS = 32_768
QUERY_ROWS = 4096
#: Lower bits that the index leaves out.
CUT = 2


class BitSlices:
    """Bitmaps of the higher bits of each dimension of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = int(vectors.min())
        self.bits = max(CUT + 1, int(vectors.max() - self.low).bit_length())
        self.full = (1 << self.bits) - 1
        n = len(vectors)
        self.words = -(-n // 64)
        shifted = (vectors - self.low).T
        self.rows = self._bitmap(np.ones(n, bool))
        self.slices = [[self._bitmap(v >> b & 1) for b in range(CUT, self.bits)] for v in shifted]
        self.inverse = [[~s for s in dimension] for dimension in self.slices]

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        out = np.zeros(self.words * 8, np.uint8)
        packed = np.packbits(flags.astype(bool), bitorder="little")
        out[: len(packed)] = packed
        return out.view(np.uint64)

    def coarse_scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of |query| times component, with components counted from the far end where the query is negative."""
        weights = np.abs(query).tolist()
        top = (sum(weights) * (self.full >> CUT)).bit_length()
        total = [np.zeros(self.words, np.uint64) for _ in range(top + 1)]
        for value, weight, plain, inverse in zip(query.tolist(), weights, self.slices, self.inverse):
            addend = plain if value > 0 else inverse
            shift = 0
            while weight >> shift:
                if weight >> shift & 1:
                    self._add(total, addend, shift)
                shift += 1
        return total

    @staticmethod
    def _add(total: list[np.ndarray], addend: list[np.ndarray], at: int) -> None:
        carry = None
        for s in addend:
            old = total[at]
            differ = old ^ s
            if carry is None:
                total[at], carry = differ, old & s
            else:
                total[at] = differ ^ carry
                carry = (old & s) | (differ & carry)
            at += 1
        while at < len(total) and carry.any():
            total[at], carry = total[at] ^ carry, total[at] & carry
            at += 1

    def best(self, query: np.ndarray, k: int, taken: np.ndarray) -> np.ndarray:
        """Rows that may be among the k best, ``taken`` ones aside."""
        total = self.coarse_scores(query)
        open_rows = self.rows & ~self._bitmap(taken) if taken.any() else self.rows
        if int(np.bitwise_count(open_rows).sum()) <= k:
            return self._places(open_rows)
        sure, tied, kth = np.zeros_like(open_rows), open_rows, 0
        for i in range(len(total) - 1, -1, -1):
            higher = sure | (tied & total[i])
            if int(np.bitwise_count(higher).sum()) >= k:
                tied = tied & total[i]
                kth |= 1 << i
            else:
                sure, tied = higher, tied & ~total[i]
        missing = int(np.abs(query).sum()) * ((1 << CUT) - 1)
        least = max(0, kth - (missing >> CUT))
        above, equal = np.zeros_like(open_rows), open_rows
        for i in range(len(total) - 1, -1, -1):
            if least >> i & 1:
                equal = equal & total[i]
            else:
                above, equal = above | (equal & total[i]), equal & ~total[i]
        return self._places(above | equal)

    @staticmethod
    def _places(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def whole_vectors(rows: DataFrame, scale: int, *more: Column) -> DataFrame:
    """vec_id, ``more`` and the components as floor(scale * x); rows with nulls or other than finite numbers are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where("vec_id is not null and embedding is not null and size(embedding) > 0").where(finite)
    return rows.select(F.col("vec_id").cast("long"), *more, F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows with the highest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query isn't compared with rows of
    its own vec_id or of another length; ties go to the smaller vec_id. Rows with
    the same vec_id count once in either table, with the least of their vectors.
    Queries go out in blocks of at most 4096, each against all rows.
    """
    spark = rows.sparkSession
    rows = whole_vectors(rows, scale)
    queries = whole_vectors(queries, scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, q = rows.count(), queries.count()
    blocks, turns = max(1, -(-n // BLOCK_ROWS)), max(1, -(-q // QUERY_ROWS * 5 // 4))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).repartition("block")
    rows = rows.groupBy("block", "vec_id").agg(F.min("vector").alias("vector"))
    schema = "query_id long, vec_id long, score long"
    out = fresh_dir(spark, "nearest")
    for turn in range(turns):
        table = queries.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(turns)) == turn).toPandas()
        asked = spark.sparkContext.broadcast([(i, np.array(v, np.int64)) for i, v in zip(table["vec_id"], table["vector"])])

        def search(block: pa.Table) -> pa.Table:
            found = [[np.zeros(0, np.int64)] * 3]
            sizes = pa.compute.list_value_length(block["vector"]).to_numpy()
            for size in np.unique(sizes).tolist():
                own = block.filter(pa.array(sizes == size))
                ids = own["vec_id"].to_numpy()
                index = BitSlices(own["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size))
                for query_id, query in asked.value:
                    if len(query) == size:
                        at = index.best(query, k, ids == query_id)
                        scores = index.vectors[at] @ query
                        best = np.lexsort((ids[at], -scores))[:k]
                        found.append([np.full(len(best), query_id), ids[at][best], scores[best]])
            return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)], names=["query_id", "vec_id", "score"])

        rows.groupBy("block").applyInArrow(search, schema).write.mode("append").parquet(out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(schema).parquet(out).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
