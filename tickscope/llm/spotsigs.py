"""Document fingerprints from spot signatures, with DataFrame functions only.

Running text is full of common words, lists and menus are not. Wherever common
words stand, the chain of the two content words that follow is a signature; the
set of a text's signatures is its fingerprint. Sets are compared by their Jaccard
similarity, and only with sets whose length allows the one that is asked for.
"""

from __future__ import annotations

import json
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.jaccard import alike, can_be_alike, components
from tickscope.llm.store import stored

#: Common words of English, German, French and Spanish: the anchors. They are never part of a chain.
COMMON = (
    "the of and to in is a an that it for was on are as with be by at this from or have not "
    "der die das und ist ein eine in den von zu mit im für auf nicht sich des dem "
    "le la les de des du et un une est en que qui dans pour pas sur au avec "
    "el los las del y en un una es que por con para se no lo su"
).split()
LARGEST = (1 << 63) - 1
#: Signatures are counted in so many slots.
SLOTS = 1 << 16


def signatures(text):
    """The sorted distinct signatures of a text; one that stands for the whole text if it has no chain."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # A star stands for each common word, without a space before it: " a fox*** house* red ".
    marked = F.regexp_replace(words, " (?:" + "|".join(sorted(set(COMMON))) + ")(?= )", "*")
    chains = F.regexp_extract_all(marked, F.lit(r"(?<!\*)\*++(?= ([^ *]+\** [^ *]+))"), F.lit(1))
    found = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.replace(c, F.lit("*"), F.lit(""))))))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(text)))


def likeness(a, b):
    """Jaccard similarity of two signature arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def as_text(found):
    return F.array_join(F.col(found).cast("array<string>"), " ")


def digest(found):
    """128 bits that stand for a fingerprint where it would be long to send."""
    return F.struct(F.xxhash64(found).alias("a"), F.xxhash64(F.lit(1), found).alias("b"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Adds ``signatures`` to every row; null texts count as empty. An existing column of that name is replaced."""
    return docs.withColumn("signatures", signatures(F.coalesce("text", F.lit(""))))


def near_pairs(prints: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (a, b, likeness) of doc_ids whose different fingerprints have a likeness of ``percent`` or more.

    Rows with equal fingerprints are one class, and the smallest doc_id stands
    for it. Sets are partitioned by length: each class of lengths meets only
    itself and the next, and only sets that share one of their first signatures.
    """
    sets = prints.where("doc_id is not null").groupBy("signatures").agg(F.min("doc_id").alias("id")).withColumn("n", F.size("signatures"))
    depth = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    # Lengths of two alike sets differ by a factor of 100 / percent at most, so by one class.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)
    index = sets.select("id", "n", "signatures", band.alias("band"), F.explode(F.slice("signatures", F.lit(1), depth.cast("int"))).alias("key"))
    one = index.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("signatures").alias("of_a"), "key", F.explode(F.array("band", F.col("band") + 1)).alias("band"), F.col("band").alias("own"))
    two = index.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("signatures").alias("of_b"), "key", "band")
    fits = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & ((F.col("own") < F.col("band")) | (F.col("a") < F.col("b")))
    pairs = one.join(two, ["key", "band"]).where(fits & (F.col("a") != F.col("b")))
    pairs = pairs.withColumn("likeness", likeness("of_a", "of_b")).where(F.col("likeness") * 100 >= percent)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness").distinct()


def commonness(sets: DataFrame):
    """An expression of ``token``: roughly how many sets hold it, as a byte that grows with their number.

    Signatures are counted by slot, so the counts have a fixed size however many
    signatures there are. One may look commoner than it is, never rarer.
    """
    slot = lambda token: F.pmod(token, F.lit(SLOTS))
    counts = sets.select(F.explode("tokens").alias("token")).groupBy(slot(F.col("token")).alias("slot")).count().collect()
    levels = bytearray(SLOTS)
    for r in counts:
        levels[r["slot"]] = r["count"].bit_length()
    return lambda token: F.substring(F.lit(bytes(levels)), slot(token) + 1, F.lit(1))


def may_be_alike(pairs: DataFrame, rarest: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose ``rarest`` signatures alone show that they aren't alike.

    Both lists follow one order. What two sets have in common is in both lists or
    comes after the one that ends first, so it can't be more than these together.
    """
    one, two = (rarest.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("rarest").alias(f"of_{x}")) for x in "ab")
    most = F.size(F.array_intersect("of_a", "of_b")) + F.greatest(F.col("n_a") - F.size("of_a"), F.col("n_b") - F.size("of_b"))
    return pairs.join(one, "a").join(two, "b").where(most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def linked(pairs: DataFrame, sets: DataFrame, rarest: DataFrame, percent: int) -> DataFrame:
    """The pairs that are alike. A set goes along with each of its pairs, so whole ones are only sent for pairs that may be."""
    pairs = stored(may_be_alike(pairs, rarest, percent), "candidates")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    return stored(alike(pairs, stored(sets.join(ids, "id", "left_semi"), "compared"), percent), "links")


def near_groups(prints: DataFrame, percent: int = 80) -> DataFrame:
    """Links different fingerprints with a likeness of ``percent`` or more; returns ``digest`` and ``near_group``.

    There is a row for each distinct fingerprint, named by its :func:`digest`. ``near_group`` is the smallest
    doc_id that links lead to. Rows without a doc_id take no part. Two sets are
    compared if their lengths allow it and they share one of their rarest
    signatures, first with one set of each list, then only across groups.
    """
    named = prints.where("doc_id is not null").groupBy(F.col("signatures").alias("tokens")).agg(F.min("doc_id").alias("id"))
    named = stored(named.select("id", F.size("tokens").alias("n"), "tokens"), "fingerprints")
    level = commonness(named)
    ordered = F.array_sort(F.transform("tokens", lambda t: F.struct(level(t).alias("level"), t.alias("token"))))
    depth = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rarest = stored(named.select("id", "n", F.slice(ordered["token"], F.lit(1), depth.cast("int")).alias("rarest")), "rarest")
    index = rarest.select("id", "n", F.posexplode("rarest").alias("at", "token"))
    heads = index.groupBy("token").agg(F.min(F.struct("at", "id", "n")).alias("head"), F.count("*").alias("entries")).where("entries > 1")
    index = stored(index.join(heads.drop("entries"), "token"), "signatures")
    pairs = index.select("n", "at", F.col("id").alias("a"), F.col("head.id").alias("b"), F.col("head.n").alias("m"), F.col("head.at").alias("j"))
    pairs = pairs.where(can_be_alike("n", "m", "at", "j", percent) & (F.col("a") != F.col("b"))).select("a", "b").distinct()
    links = linked(pairs, named, rarest, percent)
    groups = components(links)

    index = index.drop("head").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # One entry stands for all of a group with the same length and place.
    blocks = index.groupBy("token", "n", "at", "component").agg(F.collect_set("id").alias("ids"))
    one = blocks.select("token", "n", "at", F.col("component").alias("group_a"), F.col("ids").alias("of_a"))
    two = blocks.select("token", F.col("n").alias("m"), F.col("at").alias("j"), F.col("component").alias("group_b"), F.col("ids").alias("of_b"))
    rest = one.join(two, "token").where(can_be_alike("n", "m", "at", "j", percent) & (F.col("group_a") < F.col("group_b")))
    rest = rest.select(F.explode("of_a").alias("a"), "of_b").select("a", F.explode("of_b").alias("b")).distinct()
    groups = components(links.union(linked(rest, named, rarest, percent)))
    named = named.select("id", digest("tokens").alias("digest")).join(groups, "id", "left")
    return stored(named.select("digest", F.coalesce("component", "id").alias("near_group")), "groups")


def range_number(number, bounds: list[int]):
    """How many of the ascending ``bounds`` are not above a number."""
    if not bounds:
        return F.lit(0)
    step = isqrt(len(bounds)) + 1
    parts = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    upto = lambda of: F.size(F.filter(of, lambda b: b <= number))
    part = upto(F.from_json(F.lit(json.dumps([p[0] for p in parts])), "array<long>"))
    inside = F.get(F.from_json(F.lit(json.dumps(parts)), "array<array<long>>"), part - 1)
    return F.when(part > 0, (part - 1) * step + upto(inside)).otherwise(0)


def with_next(rows: DataFrame, columns: list[str], each: int = 1000, most: int = 100_000) -> DataFrame:
    """Adds ``next_...`` of the row that follows by doc_id; after the last comes the first.

    Rows are dealt into ranges of ids with about ``each`` rows, and ``most`` ranges at
    most. The first row of a range is also sent to the range before it, as that
    one's last successor. Null ids come last.
    """
    n = rows.count()
    ranges = max(1, min(most, n // each))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 10 * ranges)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    at = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(range_number(F.col("doc_id").cast("long"), bounds)).cast("long")
    rows = rows.withColumn("_range", at).withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(LARGEST)))
    firsts = rows.groupBy("_range").agg(F.min("_key").alias("_key"))
    by_range = Window.orderBy("_range")  # over one row for each range
    last = firsts.agg(F.max("_range").alias("_last"))
    before = firsts.select("_range", "_key", F.lag("_range").over(by_range).alias("_before")).join(F.broadcast(last))
    before = before.select("_range", "_key", F.coalesce("_before", "_last").alias("_before"))
    copies = rows.join(F.broadcast(before), ["_range", "_key"], "left")
    own = F.struct(F.col("_range").alias("to"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("to"), F.lit(True).alias("guest"))
    copies = copies.withColumn("_as", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("_as.to").orderBy("_as.guest", "_key")
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return copies.withColumns(following).where(~F.col("_as.guest")).drop("_range", "_key", "_before", "_as")


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints react when half of a text is replaced by the next document's, and how alike the next one is.

    The last half of each text's characters gives way to as many of the next
    document, or all that it has. ``near_group`` is the smallest doc_id that links
    between near fingerprints lead to (see :func:`near_groups`).
    """
    groups = near_groups(fingerprints(docs.select(F.col("doc_id").cast("long"), "text")))
    rows = fingerprints(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    rows = with_next(rows, ["text", "signatures"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half)))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "signatures", "next_signatures", signatures(F.col("edited")).alias("edited_signatures"))
    rows = rows.select(
        "doc_id", "n_chars", "edited_sha256", "signatures", "edited_signatures", digest("signatures").alias("digest"),
        likeness("signatures", "edited_signatures").alias("near_edited"), likeness("signatures", "next_signatures").alias("near_next"),
    )
    return rows.join(groups, "digest", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text("signatures").alias("fingerprint"), as_text("edited_signatures").alias("edited_fingerprint"),
        "near_edited", "near_next", F.when(F.col("doc_id").isNotNull(), F.col("near_group")).alias("near_group"),
    )
