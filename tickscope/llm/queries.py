"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm import bpe, jaccard, langid, packing, pii, records, repeats, spotsigs, topk, toxicity
from tickscope.session import fresh_dir
from tickscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents into as few sequences of 2048 tokens as possible."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2048)


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents as binary records and reads the files back."""
    folder = fresh_dir(spark, "records")
    index = records.write_records(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return records.read_back(index, folder)


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes runs of 13 words that an earlier document has; counts and a digest of what stays."""
    return repeats.removal_digests(read_table(spark, sf_dir, "documents"), 13)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups documents whose 5-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.similar_groups(read_table(spark, sf_dir, "documents"), 5, 80)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document for toxicity; ``held_out`` marks those whose labels weren't used."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rows = toxicity.scored(docs, read_table(spark, sf_dir, "labels"))
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return rows.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds personal data in every document: counts, and where it is."""
    return pii.report(read_table(spark, sf_dir, "documents"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints every document and its half-edited text, and compares them."""
    return spotsigs.edit_report(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return topk.nearest(rows, rows.where("vec_id % 50 = 0"), 5)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page; texts of known language are the documents."""
    return langid.identify(read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "documents").select("lang", "text"))
