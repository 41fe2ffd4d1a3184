"""Operators for preparing a training corpus of documents with Spark.

Each module holds one operator with its own general interface and a thin job that runs
it over the ``documents`` table of a folder: language identification, toxicity scoring,
near-duplicate detection, quality scoring, benchmark decontamination, language-model
scoring, pseudonyms for personal data, sharding, tokenizing and line de-duplication.
"""
