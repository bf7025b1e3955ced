"""Byte-pair encoding of text columns, and decoding.

The vocabulary is a file of the tokenizers library. Texts are cut into units (a
word with the white space before it); each distinct unit of a batch is encoded
once. For that, an index maps every pair of neighbouring symbols to all its
positions in the batch; ranks are applied in ascending order, each to all
positions of its pair at once, and the lists of the pairs that a merge touches
are updated.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.llm import words as W

BATCH_BYTES = 4 << 20
#: Unicode white space, as the vocabularies' split patterns know it.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: Bytes of characters that need the library's tables: from U+0240 on, rare controls, and "<", which may begin an added token.
ODD_BYTE = np.zeros(256, bool)
ODD_BYTE[[0, 28, 29, 30, 31, ord("<"), *range(0xC9, 256)]] = True


class Vocabulary:
    """Tables of one vocabulary file; ``text`` is the file's content."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        spec = json.loads(text)
        model = spec["model"]
        self.library = Tokenizer.from_str(text)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.folds_case = "Lowercase" in json.dumps(spec["normalizer"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        ids = model["vocab"]
        self.tokens = [""] * (max([*ids.values(), *self.added.values()]) + 1)
        for token, i in [*ids.items(), *self.added.items()]:
            self.tokens[i] = token
        #: Printable bytes stand for themselves in the file, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.characters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.bytes = {c: b for b, c in self.characters.items()}
        self.inner = np.array([ids[self.characters[b]] for b in range(256)], np.int64)
        self.last = np.array([ids[self.characters[b] + self.suffix] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left << 32 | self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.pair_keys = np.append(keys[self.rank_order], np.iinfo(np.int64).max)
        self.rank_order = np.append(self.rank_order, -1)
        if self.folds_case:
            self.split = regex.compile(r"\0|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\0" + SPACE + r"\p{L}\p{N}]+")
        else:
            self.split = regex.compile(r"\0|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\0" + SPACE + r"\p{L}\p{N}]+|[" + SPACE + r"]+(?![^\0" + SPACE + r"])|[" + SPACE + "]+")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 if they never merge."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.rank_order[at], -1)

    def odd_pieces(self, text: str) -> list[str]:
        """What the split pattern makes of a text with unusual characters, by the library's own tables."""
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return [bytes(self.bytes[c] for c in p).decode() for p, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and n + 1 offsets."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        if not len(raw):
            return np.zeros(0, np.int64), np.zeros(len(pieces) + 1, np.int64)
        symbols = self.inner[raw]
        lasts = ends[lengths > 0] - 1
        symbols[lasts] = self.last[raw[lasts]]
        after = np.arange(1, len(raw) + 2)  # position of the next symbol; the last cell is a wall
        after[lasts] = wall = len(raw)
        before = np.arange(-1, len(raw))
        before[0] = wall
        before[(lasts + 1)[:-1]] = wall
        symbols = np.append(symbols, np.int64(-1))

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """Puts the pairs that begin at these positions into the index."""
            ranks = self.ranks(symbols[at], symbols[after[at]])
            known = np.flatnonzero(ranks >= 0)
            if not len(known):
                return
            keyed = np.sort(ranks[known] << 32 | at[known])
            keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
            ranks, at = keyed >> 32, keyed & 0xFFFFFFFF
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            edges = [0, *cuts.tolist(), len(at)]
            for rank, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(at[a:b])

        add(np.flatnonzero(after[:-1] != wall))
        left, right, merged = self.left.tolist(), self.right.tolist(), self.merged.tolist()
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(symbols[at] == left[rank]) & (symbols[after[at]] == right[rank])]
            if left[rank] == right[rank] and len(at) > 1:  # of overlapping pairs, every other one from the left
                chained = np.append(False, after[at[:-1]] == at[1:])
                first = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = merged[rank]
            symbols[gone] = -1
            then = after[gone]
            after[at] = then
            before[then] = at
            earlier = before[at]
            add(np.concatenate([earlier[earlier != wall], at[then != wall]]))
        kept = symbols[:-1] >= 0
        counts = np.concatenate([[0], np.cumsum(kept)])
        return symbols[:-1][kept], counts[np.concatenate([[0], ends])]

    def encode_units(self, plain: bytes, odd: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and n + 1 offsets.

        ``plain``: units of plain characters, each followed by a zero byte; ``odd``: those with others.
        """
        text = plain.decode()
        if self.folds_case:
            text = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()
        known = {"\0": 0}
        places = [known.setdefault(p, len(known)) for p in self.split.findall(text)]
        for unit in odd:
            for part in self.added_pattern.split(unit):
                if part in self.added:
                    places.append(-1 - self.added[part])
                else:
                    places += [known.setdefault(p, len(known)) for p in self.odd_pieces(part)]
            places.append(0)
        ids, offsets = self.merge([b"", *(p.encode() for p in list(known)[1:])])
        place = np.array(places, np.int64)
        added = place < 0
        values = np.concatenate([ids, -1 - place[added]])
        starts = np.where(added, len(ids) + np.cumsum(added) - 1, offsets[np.maximum(place, 0)])
        lengths = np.where(added, 1, np.diff(offsets)[np.maximum(place, 0)])
        ends = np.cumsum(lengths)[place == 0]
        return W.ragged(values, starts, lengths), np.concatenate([[0], ends])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a row, and n + 1 offsets."""
        data, rows = W.text_buffer(column)
        starts, ends, first = W.word_spans(data, rows)
        # A unit reaches from the end of the word before (or the row's start) to its own end;
        # white space at a row's end is a unit of its own.
        begins = np.concatenate([[0], ends[:-1]])[: len(ends)]
        filled = first[1:] > first[:-1]
        begins[first[:-1][filled]] = rows[:-1][filled]
        row_ends = np.where(filled, ends[np.maximum(first[1:], 1) - 1] if len(ends) else 0, rows[:-1])
        tails = np.flatnonzero(row_ends < rows[1:])
        begins = np.concatenate([begins, row_ends[tails]])
        order = np.argsort(begins, kind="stable")
        begins, ends = begins[order], np.concatenate([ends, rows[1:][tails]])[order]
        first = np.searchsorted(begins, rows)
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(len(rows), np.int64)

        hashes = W.span_hashes(data, begins, ends)
        order = W.sorted_order(hashes)
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        unit = np.empty(len(order), np.int64)
        unit[order] = np.cumsum(new) - 1
        sample = order[new]
        odd = ODD_BYTE[data]
        after_c2 = np.flatnonzero(data[:-1] == 0xC2)
        odd[after_c2] = np.isin(data[after_c2 + 1], (0x85, 0xA0))
        odd = np.flatnonzero(odd)
        is_odd = np.searchsorted(odd, ends[sample]) > np.searchsorted(odd, begins[sample])
        renumber = np.empty(len(sample), np.int64)
        renumber[np.concatenate([np.flatnonzero(~is_odd), np.flatnonzero(is_odd)])] = np.arange(len(sample))
        unit = renumber[unit]
        raw = data.tobytes()
        plain, others = sample[~is_odd], sample[is_odd]
        joined = b"".join([raw[a:b] + b"\0" for a, b in zip(begins[plain].tolist(), ends[plain].tolist())])
        ids, offsets = self.encode_units(joined, [raw[a:b].decode() for a, b in zip(begins[others].tolist(), ends[others].tolist())])
        lengths = (offsets[1:] - offsets[:-1])[unit]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return W.ragged(ids, offsets[:-1][unit], lengths), total[first]


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def slices(batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES):
    """The batch in parts whose texts have about ``size`` bytes at most, or one row."""
    _, rows = W.text_buffer(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(rows, rows[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of every whole text as an array.

    ``path`` is a vocabulary file on the driver; its content goes to the
    executors. Null and empty texts have no ids. An existing column named
    ``ids`` is replaced; all other columns and repeated rows stay.
    """
    df = df.drop(ids)
    with open(path, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches):
        v = vocabulary(spec.value)
        for whole in batches:
            for part in slices(whole, text):
                values, offsets = v.encode(part.column(text))
                column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that the ids stand for, special tokens included.

    For vocabularies without a decoder: the tokens, joined by one space. A null
    array gives null, an empty one the empty text.
    """
    df = df.drop(text)
    with open(path, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([*df.schema.fields, T.StructField(text, T.StringType())])

    def run(batches):
        tokens = pa.array(vocabulary(spec.value).tokens)
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                part = whole.slice(i, 2000)
                lists = part.column(ids)
                names = pa.ListArray.from_arrays(_offsets(lists), tokens.take(lists.flatten()))
                column = pc.binary_join(names, " ")
                if lists.null_count:
                    column = pc.if_else(lists.is_valid(), column, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, text])

    return df.mapInArrow(run, schema)


def _offsets(lists: pa.ListArray) -> pa.Array:
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encodes and decodes every document; returns the number of ids and digests of both results."""
    coded = decode(encode(docs.select("doc_id", "text"), path).drop("text"), path)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
