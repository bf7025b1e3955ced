"""Token sequences as length-delimited binary records, with an index for shuffled reads.

A file is a row of frames: the payload's length (8 bytes), a masked CRC-32C of
these, the payload, and a masked CRC-32C of it; all numbers are little-endian.
This is the TFRecord framing, so common data loaders read the files too. A
payload is the document's id (8 bytes, the smallest number for null), the number
of its token ids (4 bytes) and the ids: 2 bytes each if the vocabulary has at most
65,536 tokens, or else 4, with zeros up to a multiple of 4. The index says for
each document in which file its frame lies and where, so readers may take
documents in any order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.bpe import slices, vocabulary
from tickscope.llm.store import stored
from tickscope.sources.files import file_system

INDEX = "doc_id long, file int, position long, bytes long, start long, n_tokens long"
NULL_ID = np.iinfo(np.int64).min
#: Words of four bytes around the token ids: length, its checksum, document and number of ids before them, a checksum after.
BEFORE, AROUND = 6, 7
READ_BYTES = 8 << 20


@lru_cache(maxsize=64)
def _zeros(level: int) -> np.ndarray:
    """What 4 * 2^level zero bytes make of a CRC-32C register, by register byte and value."""
    if level:
        half = _zeros(level - 1)
        return _feed(half, half)
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> np.uint32(1) ^ np.where(table & np.uint32(1), np.uint32(0x82F63B78), np.uint32(0))
    rows = [table]
    for _ in range(3):
        rows.append(rows[-1] >> np.uint32(8) ^ table[rows[-1] & np.uint32(255)])
    return np.stack(rows[::-1])


def _feed(zeros: np.ndarray, register: np.ndarray) -> np.ndarray:
    b = np.uint32(255)
    return zeros[0][register & b] ^ zeros[1][register >> np.uint32(8) & b] ^ zeros[2][register >> np.uint32(16) & b] ^ zeros[3][register >> np.uint32(24)]


def masked_checksums(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each run ``words[begin:end]`` of four-byte words.

    Registers of aligned blocks are combined pair by pair, which gives the
    register before every border in a few steps, whatever the runs' lengths.
    """
    levels = [_feed(_zeros(0), words)]
    while len(levels[-1]) > 1:
        pairs = levels[-1][: len(levels[-1]) // 2 * 2].reshape(-1, 2)
        levels.append(_feed(_zeros(len(levels) - 1), pairs[:, 0]) ^ pairs[:, 1])

    def upto(border: np.ndarray) -> np.ndarray:
        register = np.zeros(len(border), np.uint32)
        for k in range(len(levels) - 1, -1, -1):
            at = np.flatnonzero(border >> k & 1)
            register[at] = _feed(_zeros(k), register[at]) ^ levels[k][(border[at] >> k) - 1]
        return register

    register = ~upto(begins)
    for k in range(len(levels)):
        at = np.flatnonzero(ends - begins >> k & 1)
        register[at] = _feed(_zeros(k), register[at])
    crc = ~(register ^ upto(ends))
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(0xA282EAD8)


def frames(doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The frames of all documents as four-byte words, with ``width`` bytes for an id, and the n + 1 words at which they begin."""
    counts = np.diff(offsets)
    sizes = -(-counts * width // 4)
    begins = np.concatenate([[0], np.cumsum(sizes + AROUND)])
    first, last = begins[:-1], begins[1:] - 1
    out = np.zeros(begins[-1], "<u4")
    length = (last - first - 3) * 4
    out[first], out[first + 1] = length & 0xFFFFFFFF, length >> 32
    out[first + 3], out[first + 4] = doc_ids.astype("<i8").view("<u4").reshape(-1, 2).T
    out[first + 5] = counts
    places = np.repeat((first + BEFORE) * 4 // width - offsets[:-1], counts) + np.arange(len(ids))
    out.view(f"<u{width}")[places] = ids
    out[first + 2] = masked_checksums(out, first, first + 2)
    out[last] = masked_checksums(out, first + 3, last)
    return out, begins


def payloads(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Document ids and token ids (four bytes each) of the frames that begin at these words; a damaged frame is an error."""
    first, last = begins[:-1], begins[1:] - 1
    lengths = words[first].astype(np.int64) | words[first + 1].astype(np.int64) << 32
    whole = (lengths == (last - first - 3) * 4) & (words[first + 2] == masked_checksums(words, first, first + 2))
    if not (whole & (words[last] == masked_checksums(words, first + 3, last))).all():
        raise ValueError("damaged record: its length or a checksum doesn't match")
    doc_ids = np.stack([words[first + 3], words[first + 4]], 1).view("<i8").reshape(-1)
    counts, begin = words[first + 5].astype(np.int64), first + BEFORE
    if (last - begin == counts).all():
        return doc_ids, [words[a:b].tobytes() for a, b in zip(begin.tolist(), last.tolist())]
    ids = words.view("<u2").astype("<u4")
    return doc_ids, [ids[a:b].tobytes() for a, b in zip((begin * 2).tolist(), (begin * 2 + counts).tolist())]


def write_records(docs: DataFrame, path: str, folder: str, end_id: int = 1, file_bytes: int = 32 << 20) -> DataFrame:
    """Encodes every whole text and writes the ids, with ``end_id`` after each document, in ascending ``doc_id`` order.

    ``path`` is a vocabulary file. ``folder``, new or empty, gets
    ``part-<number>.tfrecord`` files of about ``file_bytes`` of text each (a
    longer document stays whole) and the table ``index``, which is returned:
    file, position and bytes of each frame, its number of ids, and ``start``, the
    number of ids of all documents before it. Null and empty texts have the end
    id alone; a null doc_id comes first; repeated rows are written each, equal
    ids in the order of their texts; other columns are ignored; an empty table
    gives an empty index.

    Every task writes under a name of its own and renames the complete file, so a
    repeated task replaces a file by the same one.
    """
    spark = docs.sparkSession
    with open(path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text").cast("long") + 8)).first()[0] or 0
    ordered = docs.repartitionByRange(max(1, -(-total // file_bytes)), "doc_id").sortWithinPartitions("doc_id", "text")
    folder = folder.rstrip("/")

    def write(batches):
        v = vocabulary(spec.value)
        width = 2 if max(len(v.tokens), end_id + 1) <= 1 << 16 else 4
        task = TaskContext.get()
        number = task.partitionId()
        disk, root = file_system(folder)
        own = f"{root}/_part-{number:05d}.{task.taskAttemptId()}"
        position = start = 0
        out = None
        for whole in batches:
            for part in slices(whole, "text"):
                ids, offsets = v.encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                words, begins = frames(part.column("doc_id").fill_null(NULL_ID).to_numpy(), ids, offsets, width)
                if out is None:
                    disk.create_dir(root, recursive=True)
                    out = disk.open_output_stream(own)
                out.write(words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(part.num_rows, number, np.int32)), pa.array(position + begins[:-1] * 4),
                     pa.array(np.diff(begins) * 4), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets))],
                    names=["doc_id", "file", "position", "bytes", "start", "n_tokens"])
                position += int(begins[-1]) * 4
                start += int(offsets[-1])
        if out is not None:
            out.close()
            disk.move(own, f"{root}/{file_name(number)}")

    within = stored(ordered.mapInArrow(write, INDEX), "record-index")
    sizes = within.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # One row for each file.
    before = F.coalesce(F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = within.join(sizes.select("file", before.alias("before")), "file").withColumn("start", F.col("start") + F.col("before"))
    index.select("doc_id", "file", "position", "bytes", "start", "n_tokens").write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def file_name(number: int) -> str:
    return f"part-{number:05d}.tfrecord"


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder.rstrip('/')}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that the rows of ``index`` point to: doc_id, start, and ``ids``, four bytes for each token id.

    Any choice and order of rows will do, such as a random one for training;
    neighbours in a file are read together. A damaged record stops the job.
    """

    def read(batches):
        disk, root = file_system(folder.rstrip("/"))
        name = source = None
        for batch in batches:
            file, position, size = (batch.column(c).to_numpy() for c in ("file", "position", "bytes"))
            i = 0
            while i < batch.num_rows:
                total = np.cumsum(size[i:])
                together = (file[i:] == file[i]) & (position[i:] == position[i] + total - size[i:]) & (total <= max(READ_BYTES, size[i]))
                n = len(together) if together.all() else int(np.argmin(together))
                if name != file[i]:
                    if source:
                        source.close()
                    name, source = file[i], disk.open_input_file(f"{root}/{file_name(file[i])}")
                words = np.frombuffer(source.read_at(int(total[n - 1]), int(position[i])), "<u4")
                doc_ids, ids = payloads(words, np.concatenate([[0], total[:n] // 4]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NULL_ID), batch.column("start").slice(i, n), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])
                i += n
        if source:
            source.close()

    return index.select("file", "position", "bytes", "start").mapInArrow(read, "doc_id long, start long, ids binary")


def read_back(index: DataFrame, folder: str, files_bytes: int = 32 << 20) -> DataFrame:
    """Length and CRC-32 of every document's ids, as the files have them."""
    total = index.agg(F.sum("bytes")).first()[0] or 0
    spread = index.repartitionByRange(max(1, -(-total // files_bytes)), "file", "position").sortWithinPartitions("file", "position")
    ids = F.col("ids")
    return read_records(spread, folder).select("doc_id", "start", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
