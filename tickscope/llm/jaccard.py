"""Documents whose sets of word n-grams are alike, as connected groups.

An exact similarity join over an inverted index, with the relations between sets
used to skip most of it:

- n-grams are ordered by how many documents hold them, so a set's first ones are
  the rarest, and only as many are indexed as a partner must share one of.
- Index lists are divided into blocks of entries with one set size and position.
  Size and position bound the overlap of two entries, so whole pairs of blocks
  are skipped without a look at their entries.
- In each list, the set with the fewest rare n-grams is compared with all others
  first. Sets found alike to it have their answer from its answer: they are in
  its group, and pairs within a group are not compared again. What is left are
  pairs across groups, and all of them are compared that the blocks allow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm import shared as S
from tickscope.llm import words as W
from tickscope.session import ensure_checkpoint_dir, fresh_dir

SETS = "doc_id long, n_shingles long, sum_a long, sum_b long, tokens array<long>"


def shingle_sets(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text and their rows, ascending by row.

    A text with fewer words has its whole sequence as the only one; A-Z count as a-z.
    """
    data, rows = W.text_buffer(table["text"])
    starts, ends, first = W.word_spans(data, rows)
    hashes = W.span_hashes(data, starts, ends, lower=True)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    full = W.window_hashes(hashes, size)
    at = np.flatnonzero(row[: len(full)] == row[size - 1 :]) if len(full) else np.zeros(0, np.int64)
    found, owners = [full[at]], [row[at]]
    for n in range(1, size):
        short = np.flatnonzero(np.diff(first) == n)
        if len(short):
            found.append(W.window_hashes(hashes, n)[first[short]] ^ np.uint64(n))
            owners.append(short)
    h, owner = np.concatenate(found), np.concatenate(owners)
    order = W.sorted_order(h)
    h, owner = h[order], owner[order]
    order = W.sorted_order(owner)  # now by row, then by hash
    h, owner = h[order], owner[order]
    new = np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1]))[: len(h)]
    return h[new], owner[new]


def indexed_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row per document with its set's size and digest; with the shared n-grams if the set can have a partner.

    The n-grams come in index order, once for each distinct set of a chunk.
    """
    parts, n = S.chunked(docs.select(F.col("doc_id").cast("long"), "text"))

    def send(table: pa.Table):
        return *shingle_sets(table, size), None

    answers = S.shared_hashes(parts, send, n)

    def sets(table: pa.Table, answers: pa.Table) -> pa.Table:
        h, row = shingle_sets(table, size)
        held = S.look_up(answers, h, n).astype(np.int64)
        counts = np.bincount(row, minlength=table.num_rows)
        mixed = W.mix(h)
        edges = np.concatenate([[0], np.cumsum(counts)])
        sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x)])[edges]).view(np.int64) for x in (mixed, W.mix(mixed + np.uint64(W.BASE)))]
        kept = np.flatnonzero(held > 0)
        able = (np.bincount(row[kept], minlength=table.num_rows) * 100 >= percent * counts) & (counts > 0)
        ids = table["doc_id"].to_numpy(zero_copy_only=False)
        order = np.lexsort((ids, sums[1], sums[0]))
        again = np.append(False, (sums[0][order][1:] == sums[0][order][:-1]) & (sums[1][order][1:] == sums[1][order][:-1]))
        able[order[again]] = False
        kept = kept[able[row[kept]]]
        kept = kept[np.lexsort((h[kept], held[kept], row[kept]))]
        lengths = np.bincount(row[kept], minlength=table.num_rows)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), mask=np.append(~able, False))
        tokens = pa.ListArray.from_arrays(offsets, pa.array(h[kept].view(np.int64)))
        return pa.table([table["doc_id"], pa.array(counts.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), tokens], names=["doc_id", "n_shingles", "sum_a", "sum_b", "tokens"])

    return parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(sets, SETS)


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id it is connected with, for each id of ``links`` (a, b)."""
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).withColumnRenamed("a", "id").checkpoint()
    while True:
        near = both.join(least.withColumnsRenamed({"id": "b"}), "b").groupBy(F.col("a").alias("id")).agg(F.min("low").alias("near"))
        jump = least.select(F.col("id").alias("low"), F.col("low").alias("beyond"))
        step = least.join(near, "id").join(jump, "low").select("id", F.least("low", "near", "beyond").alias("new"), "low")
        step = step.checkpoint()
        changed = step.where("new < low").limit(1).count()
        least = step.select("id", F.col("new").alias("low"))
        if not changed:
            return least.select("id", F.col("low").alias("component"))


def can_be_alike(n, m, i, j, percent: int):
    """Whether sets of n and m elements can be alike whose first common element has i and j elements before it."""
    n, m, i, j = map(F.col, (n, m, i, j))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (F.least(n - i, m - j) * (100 + percent) >= (n + m) * percent)


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose Jaccard similarity is ``percent`` or more."""
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("tokens_a"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("tokens_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(one, "a").join(two, "b").where(both * 100 >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (its set's size) and ``component_id``, the
    smallest doc_id that links lead to, for every row of ``docs``. Null and
    empty texts have no shingles and are linked with nothing. Rows with a null
    doc_id link nothing and keep a null component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    out = fresh_dir(spark, "shingles")
    indexed_sets(docs, size, percent).write.parquet(out)
    rows = spark.read.schema(SETS).parquet(out)
    sums = ["sum_a", "sum_b"]
    first = rows.where("n_shingles > 0").groupBy(*sums).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    sets = (
        rows.where("tokens is not null and doc_id is not null")
        .groupBy(*sums).agg(F.min_by(F.struct("n_shingles", "tokens"), "doc_id").alias("set"), F.min("doc_id").alias("id"))
        .select("id", F.col("set.n_shingles").alias("n"), "set.tokens")
    )
    # A partner shares one of the first n - ceil(n * percent / 100) + 1 n-grams; those of one document alone come first.
    rare = F.col("n") - F.size("tokens")
    depth = F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1 - rare
    index = sets.select("id", "n", rare.alias("rare"), F.posexplode(F.slice("tokens", 1, depth.cast("int"))).alias("at", "token"))
    index = index.select("token", "id", "n", "rare", (F.col("rare") + F.col("at")).alias("at"))
    heads = index.groupBy("token").agg(F.min(F.struct("rare", "id", "n", "at")).alias("head"), F.count("*").alias("entries")).where("entries > 1")
    index = index.join(heads, "token").select(index["*"], "head").checkpoint()

    pairs = index.select("n", "at", F.col("id").alias("a"), F.col("head.id").alias("b"), F.col("head.n").alias("m"), F.col("head.at").alias("j"))
    pairs = pairs.where(can_be_alike("n", "m", "at", "j", percent) & (F.col("a") != F.col("b"))).select("a", "b").distinct()
    links = alike(pairs, sets, percent).checkpoint()
    groups = components(links)

    index = index.drop("head").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    mixed = index.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    index = index.join(mixed, "token")
    blocks = index.groupBy("token", "n", "at").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    across = ~((F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high")) & (F.col("x.low") == F.col("y.low")))
    open_blocks = blocks.alias("x").join(blocks.alias("y"), (F.col("x.token") == F.col("y.token")) & can_be_alike("x.n", "y.n", "x.at", "y.at", percent) & across)
    open_blocks = open_blocks.select("x.token", "x.n", "x.at", F.col("y.n").alias("m"), F.col("y.at").alias("j"))
    entry = index.select("token", "n", "at", F.col("id").alias("a"), F.col("component").alias("group_a"))
    other = index.select("token", F.col("n").alias("m"), F.col("at").alias("j"), F.col("id").alias("b"), F.col("component").alias("group_b"))
    rest = open_blocks.join(entry, ["token", "n", "at"]).join(other, ["token", "m", "j"]).where("a < b and group_a != group_b").select("a", "b").distinct()
    more = alike(rest, sets, percent).checkpoint()
    if more.limit(1).count():
        groups = components(links.union(more))

    named = first.join(groups, "id", "left").where("copies > 1 or component is not null")
    named = named.select(*sums, F.coalesce("component", "id").alias("component"))
    return rows.join(named, sums, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
