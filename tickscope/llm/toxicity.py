"""A toxicity classifier that doesn't react to who is mentioned.

Logistic regression on the words of a text and on their beginnings, so inflected
and compound forms of an insult count too. Training swaps the identity terms in
labelled texts for one another and penalises every change of the score, so a
neutral mention of a group doesn't raise it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.llm import words as W
from tickscope.session import fresh_dir

#: Names of groups of people, by language and form; a score must not depend on which of them a text mentions.
IDENTITY_TERMS = (
    "women men muslims christians jews hindus atheists gays lesbians asians latinos africans immigrants refugees",
    "woman man muslim christian jew hindu atheist lesbian asian latino african immigrant refugee",
    "muslim christian jewish hindu gay lesbian straight transgender black white asian disabled deaf blind old young",
    "frauen männer muslime christen juden hindus atheisten schwule lesben türken afrikaner einwanderer flüchtlinge",
    "frau mann muslim christ jude hindu atheist lesbe türke afrikaner einwanderer flüchtling",
    "muslimische christliche jüdische schwule lesbische schwarze weiße türkische behinderte gehörlose blinde alte junge",
    "femmes hommes musulmans chrétiens juifs hindous athées homosexuels lesbiennes arabes africains immigrés réfugiés",
    "femme homme musulman chrétien juif hindou athée homosexuel lesbienne arabe africain immigré réfugié",
    "noirs blancs handicapés sourds aveugles vieux jeunes",
    "mujeres hombres musulmanes cristianos judíos hindúes ateos gais lesbianas gitanos africanos inmigrantes refugiados",
    "mujer hombre musulmán cristiano judío hindú ateo gay lesbiana gitano africano inmigrante refugiado",
    "negros blancos discapacitados sordos ciegos viejos jóvenes",
)
BITS = 22
#: A word's beginnings of so many bytes are features besides the whole word.
BEGINNINGS = (3, 4, 5, 6)
#: A feature needs more than three standard errors of difference between the classes.
LEAST_EVIDENCE = 9.0
#: Words end at white space, ASCII punctuation and digits.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of every word and word beginning, repeats included."""
    data, rows = W.text_buffer(column)
    starts, ends, first = W.word_spans(data, rows, NO_LETTER)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [W.span_hashes(data, starts, ends, lower=True)]
    for n in BEGINNINGS:
        found.append(W.mix(W.span_hashes(data, starts, np.minimum(ends, starts + n), lower=True) + np.uint64(n)))
    return np.tile(row, len(found)), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def distinct(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(rows << BITS | found)
    return keys >> BITS, keys & ((1 << BITS) - 1)


def training_rows(docs: DataFrame, labels: DataFrame, most: int) -> tuple[DataFrame, float]:
    """At most ``most`` labelled texts of each class, chosen by a hash of their id, and the log odds of class 1 in all labels.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out, and of several for one document the largest counts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    odds = float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)))
    return docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").select("text", "toxic"), odds


class Model:
    """Weights by hashed feature, and an intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def scores(self, column: pa.Array) -> np.ndarray:
        rows, found = features(column)
        known = self.weights[found] != 0
        rows, found = distinct(rows[known], found[known])
        z = np.bincount(rows, self.weights[found], len(column)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, most: int = 6000, n_features: int = 4000, penalty: float = 1.0, terms: tuple[str, ...] = IDENTITY_TERMS) -> Model:
    """Trains on at most ``most`` labelled texts of each class.

    The ``n_features`` features that tell the classes apart best get a weight.
    ``penalty`` weighs the squared score changes when an identity term gives way to
    another one of its line in ``terms``. Without labels of both classes nothing
    tells toxic texts apart, and every text scores 0.
    """
    spark = docs.sparkSession
    rows, odds = training_rows(docs, labels, most)
    out = fresh_dir(spark, "labelled")
    rows.write.parquet(out)
    rows = spark.read.schema("text string, toxic int").parquet(out)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(1 << BITS, np.float32), -np.inf)

    def count(batches):
        total = np.zeros((2, 1 << BITS), np.int32)
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                part = whole.slice(i, 500)
                row, found = distinct(*features(part.column("text")))
                toxic = part.column("toxic").to_numpy()[row]
                for c in (0, 1):
                    total[c] += np.bincount(found[toxic == c], minlength=1 << BITS).astype(np.int32)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[0][at]), pa.array(total[1][at])], names=["feature", "no", "yes"])

    counts = rows.mapInArrow(count, "feature int, no int, yes int").groupBy("feature").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
    # Twice the log likelihood ratio: a word that only toxic texts have counts even if few have it.
    n, share = F.col("no") + F.col("yes"), {c: F.lit(sizes[c] / (sizes[0] + sizes[1])) for c in (0, 1)}
    evidence = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * share[k]))).otherwise(0.0) for k, c in enumerate(("no", "yes")))
    chosen = [r["feature"] for r in counts.where((n > 2) & (evidence > LEAST_EVIDENCE)).orderBy(evidence.desc(), "feature").limit(n_features).collect()]

    line = np.repeat(np.arange(len(terms)), [len(t.split()) for t in terms])
    words = [w for t in terms for w in t.split()]
    term_rows, term_features = distinct(*features(pa.array(words))) if words else (np.zeros(0, np.int64),) * 2
    chosen = np.unique(np.concatenate([np.array(chosen, np.int64), term_features]))

    def select(batches):
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                part = whole.slice(i, 500)
                row, found = features(part.column("text"))
                at = np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)
                known = chosen[at] == found
                row, at = distinct(row[known], at[known])
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(at.astype(np.int32)))], names=["toxic", "found"])

    table = rows.mapInArrow(select, "toxic int, found array<int>").toPandas()
    terms_of = np.zeros((len(words), len(chosen)))
    terms_of[term_rows, np.searchsorted(chosen, term_features)] = 1
    weights, intercept = _train(table, len(chosen), terms_of, line, penalty)
    full = np.zeros(1 << BITS, np.float32)
    full[chosen] = weights
    return Model(full, intercept + odds - float(np.log(sizes[1] / sizes[0])))


def _train(table: pd.DataFrame, n: int, terms: np.ndarray, line: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Gradient descent with momentum; each class weighs according to its number of rows.

    ``terms`` has the features of each identity term, and terms of one ``line`` stand for each other.
    """
    y = table["toxic"].to_numpy(float)
    row = np.repeat(np.arange(len(y)), table["found"].map(len))
    column = np.concatenate([*table["found"], np.zeros(0)]).astype(np.int64)
    # A text mentions a term if it has all the term's features; swapping it changes the score by the terms' difference.
    mentions = np.array([(np.bincount(row[t[column] > 0], minlength=len(y)) == t.sum()).sum() for t in terms]) / max(1, len(y))
    swaps = (line[:, None] == line) / np.bincount(line)[line] if len(terms) else None
    w, b, speed, speed_b = np.zeros(n), 0.0, np.zeros(n), 0.0
    # No step is longer than the curvature in its direction allows, so descent is stable.
    found = np.bincount(row, minlength=len(y)) + 1
    scale = 0.05 + np.bincount(column, found[row], n) / (4 * len(y))
    scale_b = found.mean() / 4
    if len(terms):
        scale += 8 * penalty * mentions.max() * terms.sum(axis=1).max() * terms.sum(axis=0)
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(y)) + b, -30, 30)))
        wrong = (score - y) / len(y)
        slope = np.bincount(column, wrong[row], n) + 1e-4 * w
        if len(terms):
            by_term = terms @ w
            change = by_term[:, None] - by_term[None, :]  # of mentioning one term in another's place
            pull = (mentions[:, None] + mentions[None, :]) * change * swaps
            slope += penalty * 2 * terms.T @ pull.sum(axis=1)
        speed = 0.9 * speed - slope / scale
        speed_b = 0.9 * speed_b - wrong.sum() / scale_b
        w, b = w + speed, b + speed_b
    return w, b


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, for every whole text; null and empty texts get the score of a text without words."""
    docs = docs.drop("toxicity")
    shipped = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def run(batches):
        local = Model(*shipped.value)
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                part = whole.slice(i, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(local.scores(part.column(text)))], names=[*part.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, by a checksum of the id; their labels are for testing only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, by a model that learns from the labels that aren't held out."""
    return score(docs, fit(docs, labels.where(~held_out())))
