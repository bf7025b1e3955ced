"""Preparing text corpora for language-model training, as Spark jobs.

Tokenising, privacy, repeats, near copies, language, toxicity, chat formatting,
search and packing. Each module holds one operator over DataFrames;
``queries`` applies them to the tables of a folder.
"""
