"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors are grouped by direction. A group sorts the candidates of a block once, by
the highest score that their angle to the group's centre and their length allow
for any member; every member walks down that one list until the bound proves
that nothing better can follow. Scores are whole numbers and exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.store import stored
from tickscope.llm.topk import whole_vectors
from tickscope.session import fresh_dir

#: Candidates that are sorted together, and anchors that go out at once.
BLOCK_ROWS = 1 << 15
ASKED_ROWS = 1 << 14
GROUP_ROWS = 512
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
NOTHING = -(2.0**62)


class Group(NamedTuple):
    """Anchors of similar direction, with what each of them asks for."""

    ids: np.ndarray  # anchor, positive and the positive's score, or zeros
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    centre: np.ndarray
    radius: float


def unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; a zero vector has no direction."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0), norms[..., 0]


def matrices(lists: pa.Array):
    """(rows, matrix) for each length among the vectors."""
    sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)


def grouped(asked: pa.Table, low: int, high: int) -> list[Group]:
    """Groups the anchors by a few rounds of k-means over their directions."""
    groups = []
    asked = asked.combine_chunks()
    columns = [asked[c].to_numpy() for c in ("anchor_id", "positive_id", "positive_score", "label")]
    bounded = len(asked) and asked["positive_id"].null_count == 0
    for rows, vectors in matrices(pa.concat_arrays(asked["vector"].chunks)) if len(asked) else []:
        ids = np.nan_to_num(np.stack([c[rows] for c in columns[:3]], 1)).astype(np.int64)
        directions, _ = unit(vectors)
        centres = directions[np.linspace(0, len(rows) - 1, max(1, int(len(rows) ** 0.5) // 2)).astype(int)]
        for _ in range(5):
            nearest = np.argmax(directions @ centres.T, 1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, directions)
            centres = unit(sums)[0]
        order = np.argsort(nearest, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
            for i in range(0, len(own), GROUP_ROWS):
                at = own[i : i + GROUP_ROWS]
                centre = unit(directions[at].sum(0))[0]
                radius = float(np.arccos(np.clip(directions[at] @ centre, -1, 1)).max())
                score = ids[at, 2]
                least = -(-low * score // 100) if bounded else np.full(len(at), NOTHING)
                most = high * score // 100 if bounded else np.full(len(at), -NOTHING)
                groups.append(Group(ids[at], columns[3][rows][at], vectors[at], least, most, centre, radius))
    return groups


def walk(group: Group, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same_label: bool) -> np.ndarray:
    """The ``k`` best candidates of a block for each member: ids as in the group, vec_id and score. ``ids`` ascend."""
    directions, norms = unit(vectors)
    angle = np.arccos(np.clip(directions @ group.centre, -1, 1)) - group.radius
    bound = norms * np.cos(np.maximum(angle, 0))
    order = np.argsort(-bound)
    lengths = unit(group.vectors)[1]
    # A key holds the score and, for ties, the place from the end. Doubles hold it exactly unless scores are huge.
    exact = np.float64 if lengths.max() * norms.max() < 2.0**36 else np.int64
    members, rows = group.vectors.astype(exact), vectors.astype(exact)
    best = np.full((len(members), k), NOTHING, exact)
    walking = np.flatnonzero(group.least <= group.most)
    i, size = 0, 512
    while i < len(order) and len(walking):
        at = order[i : i + size]
        scores = members[walking] @ rows[at].T
        fits = (labels[at] == group.labels[walking, None]) == same_label
        fits &= ids[at] != group.ids[walking, :1]
        fits &= (scores >= group.least[walking, None]) & (scores <= group.most[walking, None])
        keys = np.where(fits, scores * BLOCK_ROWS + (BLOCK_ROWS - 1 - at), exact(NOTHING))
        best[walking] = np.partition(np.concatenate([best[walking], keys], 1), len(at), axis=1)[:, -k:]
        i, size = i + size, min(2 * size, 4096)
        if i < len(order):
            limit = np.floor(lengths[walking] * (bound[order[i]] + norms.max() * 1e-7)) + 1
            walking = walking[(best[walking].min(1) < limit * BLOCK_ROWS) & (limit >= group.least[walking])]
    member, place = np.nonzero(best > NOTHING)
    keys = best[member, place].astype(np.int64)
    return np.column_stack([group.ids[member], ids[BLOCK_ROWS - 1 - keys % BLOCK_ROWS], keys // BLOCK_ROWS])


def best_rows(rows: DataFrame, asked: DataFrame, k: int, same_label: bool, low: int = 0, high: int = 0) -> DataFrame:
    """The ``k`` best rows for each row of ``asked``, with their rank. Anchors go out in blocks, each against all rows."""
    spark = rows.sparkSession
    turns = max(1, -(-asked.count() // ASKED_ROWS))
    out = fresh_dir(spark, "scored")
    for turn in range(turns):
        groups = spark.sparkContext.broadcast(grouped(asked.where(F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(turns)) == turn).toArrow(), low, high))

        def search(batches):
            waiting: list[pa.RecordBatch] = []
            for batch in batches:
                for i in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(i, BLOCK_ROWS)
                    if sum(b.num_rows for b in waiting) + part.num_rows > BLOCK_ROWS:
                        yield from scored(waiting)
                        waiting = []
                    waiting.append(part)
            if waiting:
                yield from scored(waiting)

        def scored(parts):
            block = pa.Table.from_batches(parts).sort_by("vec_id").combine_chunks()
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            for own, vectors in matrices(pa.concat_arrays(block["vector"].chunks)) if len(block) else []:
                for group in groups.value:
                    if group.vectors.shape[1] == vectors.shape[1]:
                        found = walk(group, ids[own], labels[own], vectors, k, same_label)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

        rows.mapInArrow(search, FOUND).write.mode("append").parquet(out)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return spark.read.schema(FOUND).parquet(out).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of another label whose score is ``low`` to ``high`` percent of the positive's.

    ``rows`` have vec_id, label and embedding; ``anchors`` is a condition on anchor_id, the vec_id of a row that may be one.
    Components count as floor(scale * x), scores are inner products, and ties go
    to the smaller vec_id. An anchor's positives are its best ``positives`` rows of
    the same label. Rows with a null id, label, vector or component, or one that
    isn't finite, take no part; of rows that share a vec_id, the one with the
    greatest label and vector does; vectors of different lengths aren't compared.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score;
    no rows for an anchor without positives or without negatives in the range.
    """
    whole = whole_vectors(rows.where("label is not null"), scale, F.col("label").cast("long").alias("label"))
    one = whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = stored(one, "whole-vectors")
    asked = rows.withColumnRenamed("vec_id", "anchor_id").where(anchors)
    none = F.lit(None).cast("long")
    best = best_rows(rows, asked.select("*", none.alias("positive_id"), none.alias("positive_score")), positives, True)
    best = stored(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    found = best_rows(rows, asked.join(best, "anchor_id"), negatives, False, low, high)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
