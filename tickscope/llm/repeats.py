"""Removing word sequences that an earlier document has already.

Each document is cut into non-overlapping reference blocks of words, and these
are the index. All rolling windows of block length probe it; a block is short
enough that every repeated sequence holds a whole one, wherever it begins. Hits
are then extended: the long windows around them are compared by hash, and the
union of those that an earlier document also has is the maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.llm import shared as S
from tickscope.llm import words as W

WINDOWS = "bucket int, chunk int, hashes binary, least binary, spread binary"
EARLIER = "chunk int, hashes binary, least binary"
LAST = np.iinfo(np.int64).max


def drop_repeats(docs: DataFrame, size: int = 13, counts: bool = True) -> DataFrame:
    """Removes each word in a run of ``size`` words that also starts in a document with a smaller ``doc_id``.

    Runs are judged on the input. A removed word takes the white space after it
    along; everything else stays as it was. Returns the columns of ``docs``, with
    the text that is left, and with ``counts`` also ``n_words`` and ``n_removed``
    (columns of these names are then replaced). A null text stays null and has no words; a null doc_id
    counts as larger than any other; rows with the same doc_id don't affect each
    other.
    """
    block = (size + 1) // 2
    if counts:
        docs = docs.drop("n_words", "n_removed")
    others = [c for c in docs.columns if c != "text"]
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("_id"), "text", F.struct(*others).alias("others"))
    texts, n = S.chunked(own, "_id")

    def anchors(table: pa.Table):
        words = W.Words(table["text"])
        at, hashes = words.windows(block)
        row = words.row[at]
        return hashes, row, (at - words.first[row]) % block == 0

    hits = S.shared_hashes(texts, anchors, n)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return WINDOWS_TABLE
        words = W.Words(table["text"])
        at, hashes = words.windows(block)
        hit = np.zeros(len(words.hashes) + size + 1, np.int64)
        hit[at + 1] = S.look_up(answers, hashes, n) > 0
        hit = np.cumsum(hit)
        at, hashes = words.windows(size)
        near = hit[at + size - block + 1] > hit[at]
        hashes, ids = hashes[near], table["_id"].to_numpy()[words.row[at[near]]]
        if not len(hashes):
            return WINDOWS_TABLE
        bucket = (hashes >> np.uint64(32)) % np.uint64(n)
        order = np.lexsort((hashes, bucket))
        hashes, ids, bucket = hashes[order], ids[order], bucket[order].astype(np.int64)
        starts = S.runs(hashes)
        least = np.minimum.reduceat(ids, starts)
        spread = np.maximum.reduceat(ids, starts) - least
        hashes, bucket = hashes[starts], bucket[starts]
        edges = np.searchsorted(bucket, np.arange(n + 1))
        chunk = table["chunk"][0].as_py()
        rows = [(b, chunk, *(S.planes(x[edges[b] : edges[b + 1]]) for x in (hashes, least, spread))) for b in np.flatnonzero(np.diff(edges)).tolist()]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), WINDOWS_TABLE.schema)], schema=WINDOWS_TABLE.schema)

    def earliest(table: pa.Table) -> pa.Table:
        hashes, least, spread = ([S.from_planes(x, k) for x in table[c].to_pylist()] for c, k in (("hashes", np.uint64), ("least", np.int64), ("spread", np.int64)))
        distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
        first = np.full(len(distinct), LAST)
        np.minimum.at(first, place, np.concatenate(least))
        out, at = [], 0
        for chunk, h, a, b in zip(table["chunk"].to_pylist(), hashes, least, spread):
            own = first[place[at : at + len(h)]]
            at += len(h)
            later = own < a + b
            if later.any():
                out.append((chunk, S.planes(h[later]), S.planes(own[later])))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 3, (pa.int32(), pa.binary(), pa.binary()))], names=["chunk", "hashes", "least"])

    windows = texts.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, WINDOWS)
    repeated = windows.groupBy("bucket").applyInArrow(earliest, EARLIER)
    schema = T.StructType([texts.schema["text"], texts.schema["others"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        words = W.Words(table["text"])
        removed = np.zeros(len(words.hashes) + 1, np.int64)
        if earlier.num_rows:
            known, least = (np.concatenate([S.from_planes(x, k) for x in earlier[c].to_pylist()]) for c, k in (("hashes", np.uint64), ("least", np.int64)))
            order = np.argsort(known)
            known, least = known[order], least[order]
            at, hashes = words.windows(size)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            at = at[(known[place] == hashes) & (least[place] < table["_id"].to_numpy()[words.row[at]])]
            np.add.at(removed, at, 1)
            np.add.at(removed, at + size, -1)
        removed = np.cumsum(removed[:-1]) > 0
        n_removed = np.bincount(words.row[removed], minlength=table.num_rows)
        return pa.table([words.without(removed), table["others"], pa.array(np.diff(words.first)), pa.array(n_removed.astype(np.int64))], names=schema.names)

    left = texts.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(remove, schema)
    columns = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]
    return left.select(*columns, *(("n_words", "n_removed") if counts else ()))


WINDOWS_TABLE = pa.table([pa.array([], k) for k in (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())], names=["bucket", "chunk", "hashes", "least", "spread"])


def removal_digests(docs: DataFrame, size: int = 13) -> DataFrame:
    """How many words each document has and loses, and a digest of the words that stay, joined by one space."""
    left = drop_repeats(docs.select("doc_id", "text"), size)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
