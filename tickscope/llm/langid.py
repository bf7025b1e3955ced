"""The language of web pages, from several kinds of evidence.

Bayes' rule joins what the text looks like, which language the markup declares,
the address suffix and what else the host publishes. How far declarations and
suffixes can be trusted, and the hosts' priors, are counted over all pages; a
host with few pages leans on its domain, and that on the whole collection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.llm import words as W
from tickscope.llm.store import stored

CELLS = 1 << 14
#: Successive trigrams depend on one another; each counts for so much of an independent one.
WEIGHT = 0.2


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed code of all byte trigrams, in lower case."""
    data, rows = W.text_buffer(column)
    low = W.LOWER[data].astype(np.int64)
    code = (low[:-2] * 961 + low[1:-1] * 31 + low[2:]) % CELLS if len(low) > 2 else low[:0]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = np.flatnonzero(row[: len(code)] == row[2:]) if len(code) else code
    return row[inside], code[inside]


def trigram_model(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram, counted over all of ``samples`` (lang, text)."""

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                part = whole.slice(i, 500)
                langs, own = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                row, code = trigrams(part.column("text"))
                counts = np.bincount(own[row] * CELLS + code, minlength=len(langs) * CELLS).reshape(-1, CELLS)
                for lang, c in zip(langs.tolist(), counts):
                    total[lang] = total.get(lang, 0) + c
        for lang, c in total.items():
            at = np.flatnonzero(c)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(c[at])], names=["lang", "cell", "n"])

    counts = samples.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, cell int, n long")
    table = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()  # CELLS rows a language at most
    langs = sorted(table["lang"].unique())
    full = np.full((len(langs), CELLS), 0.5)
    np.add.at(full, (np.searchsorted(langs, table["lang"]) if langs else [], table["cell"].to_numpy(int)), table["n"].to_numpy(float))
    return langs, np.log(full / full.sum(axis=1, keepdims=True))


def visible_text(html):
    """The text between tags, without scripts, styles and comments."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")


def identify(pages: DataFrame, samples: DataFrame, strength: float = 5.0) -> DataFrame:
    """Adds ``lang`` and ``confidence`` to pages with page_id, url and html (one row per page row).

    ``samples`` (lang, text) are texts of known languages. ``strength`` is how
    many pages a prior counts for. Null urls and pages give no evidence of their
    kind; a page without any gets the commonest language. Without samples both
    columns are null.
    """
    langs, table = trigram_model(samples)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(visible_text(F.col("html")), F.lit("")).alias("text"),
        F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z]+)", 1)), F.lit("")).alias("declared"),
    )
    rows = rows.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.substring_index("host", ".", -1))
    if not langs:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"), "declared", "host")
    shipped = pages.sparkSession.sparkContext.broadcast(table)
    schema = T.StructType([*rows.drop("text").schema.fields, T.StructField("text_fit", T.ArrayType(T.DoubleType()))])

    def fit(batches):
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                part = whole.slice(i, 500)
                row, code = trigrams(part.column("text"))
                z = np.stack([np.bincount(row, t[code], part.num_rows) for t in shipped.value], axis=1) * WEIGHT
                z -= z.max(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in schema.names[:-1]), pa.array(z.tolist(), pa.list_(pa.float64()))], names=schema.names)

    rows = rows.mapInArrow(fit, schema).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "pages")
    likely = F.transform("text_fit", F.exp)
    share = F.transform(likely, lambda x: x / F.aggregate(likely, F.lit(0.0), lambda a, b: a + b))
    long = rows.select("*", share.alias("share")).select("row", "page_id", "host", "domain", "suffix", "declared", "text_fit", "share", F.posexplode("share").alias("i", "p"))
    n = float(len(langs))

    def counted(*by: str) -> DataFrame:
        return long.groupBy(*by, "i").agg(F.sum("p").alias("n_" + "_".join(by or ("all",))))

    # What a page itself has added to a count is taken off again.
    for by in ((), ("domain",), ("host",), ("suffix",), ("declared",)):
        long = long.join(counted(*by), [*by, "i"])
    pages_of = Window.partitionBy("row")
    prior = F.lit(1 / n)
    for column in ("n_all", "n_domain", "n_host"):
        others = F.greatest(F.col(column) - F.col("p"), F.lit(0.0))
        prior = (others + strength * prior) / (F.sum(others).over(pages_of) + strength)
        long = long.withColumn("prior", prior)
        prior = F.col("prior")
    fits = F.element_at("text_fit", F.col("i") + 1)
    for column in ("n_suffix", "n_declared"):  # how likely this language's pages have the suffix, the declaration
        fits = fits + F.log((F.greatest(F.col(column) - F.col("p"), F.lit(0.0)) + 0.5) / (F.col("n_all") + n))
    long = long.withColumn("score", fits + F.log("prior"))
    best = long.groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("declared").alias("declared"), F.first("host").alias("host"), F.max(F.struct("score", (-F.col("i")).alias("i"))).alias("best"), F.collect_list("score").alias("scores"))
    confidence = 1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("best.score")))
    names = F.array(*map(F.lit, langs))
    return best.select("page_id", F.element_at(names, 1 - F.col("best.i")).alias("lang"), confidence.alias("confidence"), "declared", "host")
