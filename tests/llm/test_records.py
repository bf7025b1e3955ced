"""Binary records: framing, checksums, order, and reading in any order."""

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickscope.llm import records
from tickscope.session import fresh_dir

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["some words here", None, "", "word " * 5000, "a b c", "a b c", "日本語 ü <|endoftext|>"] * 3


def masked(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17 & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def frames(data):
    """A plain reader of length-delimited records."""
    while data:
        size = struct.unpack("<Q", data[:8])[0]
        payload = data[12 : 12 + size]
        assert struct.unpack("<I", data[8:12])[0] == masked(data[:8])
        assert struct.unpack("<I", data[12 + size : 16 + size])[0] == masked(payload)
        yield payload
        data = data[16 + size :]


def test_files_are_readable_by_a_plain_reader_and_in_order(docs, spark):
    folder = fresh_dir(spark, "records")
    index = records.write_records(docs(TEXTS), WORD, folder, file_bytes=30_000)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".tfrecord"))
    assert len(names) > 1
    library = Tokenizer.from_file(WORD)
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]
    found = [p for n in names for p in frames(open(os.path.join(folder, n), "rb").read())]
    assert [struct.unpack("<q", p[:8])[0] for p in found] == list(range(len(TEXTS)))
    counts = [struct.unpack("<I", p[8:12])[0] for p in found]
    assert [list(struct.unpack(f"<{n}H", p[12 : 12 + 2 * n])) for n, p in zip(counts, found)] == expected

    start = 0
    rows = sorted(records.read_back(index, folder).collect())
    for i, (row, ids) in enumerate(zip(rows, expected, strict=True)):
        assert row == (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    some = index.where("doc_id % 3 = 1").orderBy(F.rand(1))
    assert {r.doc_id: list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) for r in records.read_records(some, folder).collect()} == {
        i: ids for i, ids in enumerate(expected) if i % 3 == 1}


def test_damage_is_noticed(docs, spark):
    folder = fresh_dir(spark, "records")
    index = records.write_records(docs(["some words here"]), WORD, folder)
    with open(os.path.join(folder, records.file_name(0)), "r+b") as f:
        f.seek(24)
        f.write(b"\xff")
    with pytest.raises(PythonException, match="damaged record"):
        records.read_records(index, folder).collect()


def test_empty_table_null_and_repeated_ids(docs, spark):
    folder = fresh_dir(spark, "records")
    assert records.read_back(records.write_records(docs([]), WORD, folder), folder).count() == 0
    rows = spark.createDataFrame([(7, "b c"), (None, "x"), (7, None), (7, "b c")], "doc_id long, text string")
    folder = fresh_dir(spark, "records")
    back = records.read_back(records.write_records(rows, WORD, folder), folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in back] == [(None, 0, 2), (7, 2, 1), (7, 3, 3), (7, 6, 3)]


@pytest.mark.parametrize("width", [2, 4])
def test_frames_round_trip(width):
    ids, offsets = np.arange(10) * 6000, np.array([0, 1, 1, 4, 10])
    words, begins = records.frames(np.array([5, -7, 1 << 40, 0]), ids, offsets, width)
    assert len(list(frames(words.tobytes()))) == 4
    doc_ids, back = records.payloads(words, begins)
    assert doc_ids.tolist() == [5, -7, 1 << 40, 0]
    assert [np.frombuffer(b, "<u4").tolist() for b in back] == [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
