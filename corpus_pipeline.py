"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then all but one of each group of near copies, word
runs that an earlier document has, and personal data; what is left is packed.
Every stage works on all that the one before it kept. Its result is written below
the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm import jaccard, packing, pii, repeats, toxicity
from tickscope.llm.queries import tokenizer_file
from tickscope.llm.store import stored
from tickscope.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the text has them now; null for a null text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are likelier toxic than not. Texts without words stay, and so do all if no labels tell toxic ones apart."""
    rows = toxicity.scored(docs.select("doc_id", "text", F.struct("*").alias("doc")), read_table(spark, sf_dir, "labels"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    return rows.where((F.col("toxicity") < 0.5) | wordless).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows with the same doc_id are one document and stay or go together.
    Documents without words or without an id stay.
    """
    groups = jaccard.similar_groups(docs, 5, 80)
    copies = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes runs of 13 words that an earlier document has; documents stay, even if nothing is left of them."""
    return measured(repeats.drop_repeats(docs, 13, counts=False))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in the place of e-mail and IP addresses, card and phone numbers, passwords and keys."""
    return measured(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the places of all pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
