"""Personal data and secrets in texts: fixed formats, and whatever stands in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by format, and so
are secrets: opaque strings that are assigned to a name, as in ``token = "9b0b3c..."``.
These seeds induce lexical patterns, the two words before them. Spark counts what else
each pattern introduces anywhere, and scores patterns and instances by turns: a
pattern is as good as the instances it introduces, an instance as good as its
patterns. Words with several digits in all after a trusted pattern are identifiers
too, so are addresses in an unusual form after one that introduces e-mail
addresses, and passwords and keys of any form after one that introduces secrets.

Patterns are a table at every size of the corpus. Workers only get a filter of fixed
size, which lets all patterns pass and few other words; joins decide about the rest.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.llm import words as W
from tickscope.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
SECRET = len(KINDS)
NAMES = (*KINDS, "secret")
#: What "=" or ":" assigns; a secret if letters and digits take turns SWITCHES times or more.
ASSIGNED = re.compile(r"[=:][ \t]{0,2}[\"'`]?([A-Za-z0-9][A-Za-z0-9+/_-]{19,}+)")
SWITCH = re.compile("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
SWITCHES = 4
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number can only begin where no digit stands before, so each run of digits is tried once.
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]")
LEAST_DIGITS = 4
#: A pattern has to introduce so many finds by format, however large the corpus is.
LEAST_SEEDS = 5
#: A filter has 2 ** FILTER_BITS bits.
FILTER_BITS = 27
#: Words of one line that hold digits, with capitals or signs between them: "(202) 555-0134", "GB29 NWBK 6016". Punctuation ends them.
GROUP = rb"(?:(?:[A-Z]{1,4}|[-/+#*]|\xe2\x80[\x90-\x95])[ \t]++){0,2}[^\s0-9]*+[0-9]\S*+"
RUN = re.compile(GROUP + rb"(?:(?<![,;:.!?])[ \t]++" + GROUP + rb")*+")
#: "jane(at)example.org", "jane [at] example [dot] org", "jane at example dot org", "jane@intranet".
NAME = rb"[^\s@()\[\]{}<>,;:!?\"]++"
DOT = rb"[ \t]?[(\[{<][ \t]?(?:dot|\.)[ \t]?[)\]}>][ \t]?|[ \t]dot[ \t]"
AT = rb"@|[ \t]?[(\[{<][ \t]?(?:at|@)[ \t]?[)\]}>][ \t]?|[ \t](?:at|@)[ \t](?=" + NAME + rb"(?:" + DOT + rb")|[^\s.]+\.\w)"
ADDRESS = re.compile(rb"[\"'(\[{<]*+" + NAME + rb"(?:(?:" + DOT + rb")" + NAME + rb")*+(?:" + AT + rb")" + NAME + rb"(?:(?:" + DOT + rb")" + NAME + rb")*+", re.IGNORECASE)
#: A word that may be a password or key after a pattern that introduces secrets: quoted, or with a digit.
VALUE = re.compile(rb"([\"'`]?)([^\s\"'`]{6,}+)")
#: What an unseen instance looks like.
NUMBER, ADDRESS_LIKE, VALUE_LIKE = range(3)
PAIRS = {")": "(", "]": "[", "}": "{", ">": "<"}
DIGIT = np.array([48 <= b <= 57 for b in range(256)])
SPANS = "array<struct<kind:string,start:long,end:long>>"


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each find, leftmost and non-overlapping within a kind; sorted."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGITS.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def seed_spans(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The base spans of a text, and these with the secrets between them."""
    base = base_spans(text) if text else []
    if not text or ("=" not in text and ":" not in text):
        return base, base
    secrets = [(m.start(1), SECRET, m.end(1)) for m in ASSIGNED.finditer(text) if len(SWITCH.findall(m[1])) >= SWITCHES]
    secrets = [s for s in secrets if all(b <= s[0] or s[2] <= a for a, _, b in base)]
    return base, sorted(base + secrets) if secrets else base


def trimmed(text: str) -> tuple[int, int]:
    """Start and end of ``text`` without the punctuation around it; a bracket stays if its partner is further inside."""
    start, end = len(text) - len(text.lstrip("\"'([{<")), len(text.rstrip("\"')]}>.,;:!? \t"))
    for right, left in PAIRS.items():
        more = text.count(right, start, end) - text.count(left, start, end)
        if more > 0 and text[start - 1 : start] == left:
            start -= 1
        if more < 0 and text[end : end + 1] == right:
            end += 1
    return start, max(start, end)


def contexts(column: pa.Array) -> tuple[np.ndarray, ...]:
    """For each word with two before it: row, hash of those two, start and end in the column's bytes, and its own hash."""
    data, rows = W.text_buffer(column)
    starts, ends, first = W.word_spans(data, rows)
    hashes = W.span_hashes(data, starts, ends, lower=True)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(row[2:] == row[:-2]) + 2
    return row[at], W.window_hashes(hashes, 2)[at - 2].view(np.int64), starts[at], ends[at], hashes[at].view(np.int64)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bits of which those are set that the first bits of the only column's hashes name; 16 MB, however many hashes there are."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for r in rows:
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that the filter's table doesn't have; true for all that it has, and for a few others."""
    at = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Batch:
    """A batch's texts with their base spans and secrets, and the words after patterns that pass a filter."""

    def __init__(self, column: pa.Array, patterns: np.ndarray | None = None):
        self.texts = column.to_pylist()
        self.base, self.spans = zip(*map(seed_spans, self.texts)) if self.texts else ((), ())
        self.data, self.rows = W.text_buffer(column)
        self.raw = self.data.tobytes()
        self.row, self.pattern, self.start, self.end, self.word = contexts(column)
        if patterns is not None:
            keep = passes(patterns, self.pattern)
            self.row, self.pattern, self.start, self.end, self.word = (x[keep] for x in (self.row, self.pattern, self.start, self.end, self.word))

    def place(self, i: int) -> tuple[int, int]:
        """Start and end of the i-th word in its text, in characters, without the punctuation around it."""
        a = self.rows[self.row[i]]
        before = len(self.data[a : self.start[i]].tobytes().decode())
        word = self.data[self.start[i] : self.end[i]].tobytes().decode()
        return before + len(word) - len(word.lstrip("\"'([{<")), before + len(word.rstrip("\"')]}>.,;:!?"))

    def begins_span(self, i: int) -> bool:
        start, end = self.place(i)
        return any(start <= a < end for a, _, _ in self.spans[self.row[i]])

    def unseen(self, i: int) -> tuple[tuple[int, int] | None, ...]:
        """The number, the address and the value, as places in the text, that begin with the i-th word outside of all seeds."""
        row, at = self.row[i], int(self.start[i])
        number, address, value = (p.match(self.raw, at, int(self.rows[row + 1])) for p in (RUN, ADDRESS, VALUE))
        if value and not value[1] and not DIGITS.search(value[2].decode()):
            value = None
        if not number and not address and not value:
            return None, None, None
        before = len(self.raw[self.rows[row] : at].decode())
        if any(a <= before < e for a, _, e in self.spans[row]):
            return None, None, None
        free = min((a - before for a, _, _ in self.spans[row] if a > before), default=len(self.texts[row]))
        places = []
        for found, least in ((number, LEAST_DIGITS), (address, 0), (value, 0)):
            text = found[0].decode() if found else ""
            if found is not number and len(text) > free:
                text = ""  # a seed has it, or a part of it
            start, end = trimmed(text[:free])
            places.append((before + start, before + end) if start < end and len(DIGITS.findall(text, start, end)) >= least else None)
        return tuple(places)


def parts(batches, size: int = 1000):
    for whole in batches:
        for i in range(0, whole.num_rows, size):
            yield whole.slice(i, size)


def seed_patterns(docs: DataFrame) -> DataFrame:
    """The patterns that introduce ``LEAST_SEEDS`` seeds or more."""

    def run(batches):
        for part in parts(batches):
            b = Batch(part.column("text"))
            held = np.flatnonzero([bool(s) for s in b.spans])
            marks = np.flatnonzero(DIGIT[b.data] | (b.data == ord("@")))
            likely = np.searchsorted(marks, b.end) > np.searchsorted(marks, b.start)
            own = np.flatnonzero(np.isin(b.row, held) & likely)
            found = Counter(int(b.pattern[i]) for i in own if b.begins_span(i))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], names=["pattern", "n"])

    counts = docs.select("text").mapInArrow(run, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_SEEDS).select("pattern")


def instance_graph(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern introduces each instance: seeds with their kind, other numbers, addresses and values, and (as instance null) plain words."""
    bits = docs.sparkSession.sparkContext.broadcast(hash_filter(patterns))

    def run(batches):
        for part in parts(batches):
            b = Batch(part.column("text"), bits.value)
            found: Counter = Counter()
            for i, (row, pattern, word) in enumerate(zip(b.row.tolist(), b.pattern.tolist(), b.word.tolist())):
                spans = b.spans[row]
                start = b.place(i)[0] if spans else 0
                kind = next((k for a, k, e in spans if a <= start < e), None)
                places = () if kind is not None else b.unseen(i)
                form = next((f for f, p in enumerate(places) if p), None)
                if place := None if form is None else places[form]:
                    word = int.from_bytes(hashlib.blake2b(b.texts[row][slice(*place)].lower().encode(), digest_size=8).digest(), "big", signed=True)
                found[pattern, word if place or kind is not None else None, kind, form] += 1
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32()), pa.array(list(found.values()), pa.int64())], names=["pattern", "instance", "kind", "form", "n"])

    graph = docs.select("text").mapInArrow(run, "pattern long, instance long, kind int, form int, n long").groupBy("pattern", "instance", "kind", "form").agg(F.sum("n").alias("n"))
    return graph.join(patterns, "pattern", "left_semi")


def trusted_patterns(docs: DataFrame, trust: float = 0.8, rounds: int = 3) -> DataFrame:
    """Each ``pattern``, with the ``kind`` they introduce, of which a share of ``trust`` or more of all instances is personal data."""
    ensure_checkpoint_dir(docs.sparkSession)
    graph = instance_graph(docs, seed_patterns(docs).checkpoint()).checkpoint()
    totals = graph.groupBy("pattern").agg(F.sum("n").alias("total"))
    seeds = graph.where("kind is not null").groupBy("pattern", "kind").agg(F.sum("n").cast("double").alias("good"))
    unseen = graph.where("kind is null and instance is not null").select("pattern", "instance", "form", "n")
    # Addresses without a number can be e-mail addresses or secrets, other values only secrets.
    fits = (F.col("form") == NUMBER) | (F.col("kind") == SECRET) | ((F.col("form") == ADDRESS_LIKE) & (F.col("kind") == KINDS.index("email")))
    good = seeds
    for _ in range(rounds):
        scores = good.join(totals, "pattern").select("pattern", "kind", (F.col("good") / F.col("total")).alias("score"))
        doubt = F.sum(F.log1p(-F.least("score", F.lit(0.999))))
        instances = unseen.join(scores, "pattern").where(fits).groupBy("instance", "kind").agg((1 - F.exp(doubt)).alias("belief"))
        learned = unseen.join(instances, "instance").where(fits).groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("belief")).alias("good"))
        good = seeds.union(learned).groupBy("pattern", "kind").agg(F.sum("good").alias("good")).checkpoint()
    return good.join(totals, "pattern").where(F.col("good") >= trust * F.col("total")).groupBy("pattern").agg(F.max_by("kind", "good").alias("kind")).checkpoint()


def every_span(b: Batch, trusted: list[dict[int, int]]) -> list[list[tuple[int, int, int]]]:
    """Each text's base spans and secrets, and what its trusted patterns introduce besides, sorted."""
    every = [list(s) for s in b.spans]
    for i, (row, pattern) in enumerate(zip(b.row.tolist(), b.pattern.tolist())):
        kind, own = trusted[row].get(pattern), every[row]
        if kind is None:
            continue
        places = b.unseen(i)
        own_form = {KINDS.index("email"): ADDRESS_LIKE, SECRET: VALUE_LIKE}.get(kind, NUMBER)
        start, end = places[own_form] or places[NUMBER] or (0, 0)
        if start < end and all(e <= start or end <= a for a, _, e in own):
            own.append((start, kind, end))
    return [sorted(s) for s in every]


def answered(docs: DataFrame, schema: T.StructType, answer) -> DataFrame:
    """``answer(rows, base spans, all spans)`` for every batch of documents.

    Only documents in which a trusted pattern introduces something unseen are
    joined with their patterns; all others are answered where they are.
    """
    trusted = trusted_patterns(docs)
    key = F.xxhash64("doc_id", "text").alias("key")  # documents with the same key share their patterns, which does no harm
    rows = docs.select(key, F.struct("*").alias("doc"))
    patterns = docs.sparkSession.sparkContext.broadcast(hash_filter(trusted.select("pattern")))

    def introduced(batches):
        for part in parts(batches):
            b = Batch(part.column("text"), patterns.value)
            at = [i for i in range(len(b.row)) if any(b.unseen(i))]
            yield pa.RecordBatch.from_arrays([pa.array(part.column("key").to_numpy()[b.row[at]]), pa.array(b.pattern[at])], names=["key", "pattern"])

    found = docs.select(key, "text").mapInArrow(introduced, "key long, pattern long").join(trusted, "pattern")
    found = found.groupBy("key").agg(F.collect_set(F.struct("pattern", "kind")).alias("trusted")).checkpoint()
    keys = docs.sparkSession.sparkContext.broadcast(hash_filter(found.select("key")))

    def joined(batches):
        for part in batches:
            yield part.filter(pa.array(passes(keys.value, part.column("key").to_numpy())))

    def alone(batches):
        for part in parts(batches):
            part = pa.RecordBatch.from_struct_array(part.filter(pa.array(~passes(keys.value, part.column("key").to_numpy()))).column("doc"))
            spans = [seed_spans(t) for t in part.column("text").to_pylist()]
            yield answer(part, [base for base, _ in spans], [every for _, every in spans])

    def together(batches):
        for part in parts(batches):
            b = Batch(part.column("doc").field("text"), patterns.value)
            known = [{p["pattern"]: p["kind"] for p in found or ()} for found in part.column("trusted").to_pylist()]
            yield answer(pa.RecordBatch.from_struct_array(part.column("doc")), b.base, every_span(b, known))

    more = rows.mapInArrow(joined, rows.schema).join(found, "key", "left").select("doc", "trusted")
    return rows.mapInArrow(alone, schema).union(more.mapInArrow(together, schema))


def find(docs: DataFrame, base: str = "base_spans", spans: str = "pii_spans") -> DataFrame:
    """Adds the personal data of every whole text: by format alone, and with secrets and what trusted patterns introduce.

    Both are arrays of kind, start and end (characters, end exclusive), ordered by
    start and kind, and empty for null and empty texts. Columns of these names are
    replaced.
    """
    docs = docs.drop(base, spans)
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(f"{base} {SPANS}, {spans} {SPANS}").fields])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def answer(part, *both):
        columns = [pa.array([[(NAMES[k], a, e) for a, k, e in s] for s in rows], kind) for rows in both]
        return pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, base, spans])

    return answered(docs, schema, answer)


def redact(docs: DataFrame) -> DataFrame:
    """Puts the kind in angle brackets in the place of all personal data and secrets; overlapping finds become one. Other text stays."""

    def answer(part, _, every):
        texts = part.column("text").to_pylist()
        for i, spans in enumerate(every):
            done, out = 0, []
            for start, kind, end in spans:
                if start >= done:
                    out += [texts[i][done:start], f"<{NAMES[kind]}>"]
                done = max(done, end)
            if out:
                texts[i] = "".join([*out, texts[i][done:]])
        names = part.schema.names
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in names], names=names)

    return answered(docs, docs.schema, answer)


def report(docs: DataFrame) -> DataFrame:
    """Counts by kind, all spans as text (kind:start:end, joined by commas), and a digest of those found by format.

    ``n_email`` to ``n_phone`` count finds by format; ``n_secret`` and ``n_found``
    count all secrets and all finds of any kind.
    """
    found = find(docs.select("doc_id", "text"))

    def written(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str, column: str = "base_spans"):
        return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written("base_spans"), 256).alias("base_sha256"), written("pii_spans").alias("spans"),
        count("secret", "pii_spans"), F.size("pii_spans").cast("long").alias("n_found"))
