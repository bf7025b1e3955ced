"""Which hashes occur in more than one document, asked without a row for each.

Documents are dealt into chunks of a bounded number of bytes. A chunk sends each
of its distinct hashes once, packed by bucket, with the number of its documents
that hold it; so however often a text is repeated, it arrives once for each
chunk. A bucket adds up the counts and answers every chunk with those of its
hashes that are shared. Hashes travel as 32 bits besides their bucket: two may
rarely fall together, which makes a hash look shared that isn't, and never the
reverse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
ASKED = "bucket int, chunk int, prints binary, docs binary, marks binary"
ANSWERED = "chunk int, bucket int, prints binary, docs binary"


def chunked(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``chunk``, and the number of chunks of about ``size`` bytes of text."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    n = max(1, -(-total // size))
    return docs.withColumn("chunk", F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(n)).cast("int")), n


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first ones, all second ones...: sorted or small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(raw: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def keys_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 further bits of each hash."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def runs(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def by_bucket(keys: np.ndarray, buckets: int):
    """(bucket, slice) of sorted keys, for buckets that have some."""
    edges = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, slice(edges[b], edges[b + 1])


def ask(chunk: int, hashes: np.ndarray, rows: np.ndarray, marked: np.ndarray | None, buckets: int) -> pa.Table:
    """What a chunk sends: ``rows`` are its documents' numbers, ascending; ``marked`` hashes can make others shared."""
    keys = keys_of(hashes, buckets)
    from tickscope.llm.words import sorted_order

    order = sorted_order(keys)
    keys, rows = keys[order], rows[order]
    starts = runs(keys)
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[: len(keys)]
    docs = np.add.reduceat(fresh.astype(np.uint32), starts) if len(starts) else np.zeros(0, np.uint32)
    marks = np.ones(len(starts), bool) if marked is None else np.logical_or.reduceat(marked[order], starts) if len(starts) else np.zeros(0, bool)
    keys = keys[starts]
    out = [(b, chunk, planes(keys[s].astype(np.uint32)), planes(docs[s].astype(np.uint32)), np.packbits(marks[s]).tobytes()) for b, s in by_bucket(keys, buckets)]
    return _table(out, ["bucket", "chunk", "prints", "docs", "marks"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.binary() if n not in ("bucket", "chunk") else pa.int32() for n in names]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)


def answer(asked: pa.Table) -> pa.Table:
    """For one bucket: to each chunk, its hashes that two documents or more hold and one marks."""
    prints = [from_planes(x, np.uint32) for x in asked["prints"].to_pylist()]
    docs = [from_planes(x, np.uint32) for x in asked["docs"].to_pylist()]
    marks = [np.unpackbits(np.frombuffer(x, np.uint8))[: len(p)] for x, p in zip(asked["marks"].to_pylist(), prints)]
    distinct, place = np.unique(np.concatenate(prints), return_inverse=True)
    total = np.bincount(place, np.concatenate(docs), len(distinct))
    shared = (total >= 2) & (np.bincount(place, np.concatenate(marks), len(distinct)) > 0)
    total = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
    out, at = [], 0
    for chunk, bucket, p in zip(asked["chunk"].to_pylist(), asked["bucket"].to_pylist(), prints):
        own = place[at : at + len(p)]
        at += len(p)
        own = own[shared[own]]
        if len(own):
            out.append((chunk, bucket, planes(distinct[own]), planes(total[own])))
    return _table(out, ["chunk", "bucket", "prints", "docs"])


def look_up(answers: pa.Table, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """How many documents hold each hash, by the answers to this chunk; 0 if not shared."""
    if not answers.num_rows:
        return np.zeros(len(hashes), np.uint32)
    known = np.concatenate([np.uint64(b << 32) | from_planes(p, np.uint32).astype(np.uint64) for b, p in zip(answers["bucket"].to_pylist(), answers["prints"].to_pylist())])
    docs = np.concatenate([from_planes(x, np.uint32) for x in answers["docs"].to_pylist()])
    order = np.argsort(known)
    known, docs = known[order], docs[order]
    keys = keys_of(hashes, buckets)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, docs[at], 0)


def shared_hashes(parts: DataFrame, hashes_of, buckets: int) -> DataFrame:
    """The answers to all chunks. ``hashes_of(table)`` gives a chunk's hashes, rows and marks (or None)."""

    def send(table: pa.Table) -> pa.Table:
        return ask(table["chunk"][0].as_py(), *hashes_of(table), buckets)

    return parts.groupBy("chunk").applyInArrow(send, ASKED).groupBy("bucket").applyInArrow(answer, ANSWERED)
