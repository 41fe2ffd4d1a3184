"""A pipeline that turns raw documents into clean training data.

Each stage takes the documents that the stage before it kept and is written as Parquet, so
a lost executor never costs more than one stage. ``run`` starts from the ``documents``
table of a folder, which also holds the labels and the benchmark that stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.llm import decontaminate, line_dedup, pieces, simhash, toxicity
from stockyard.llm.text import table
from stockyard.session import new_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled_documents(spark, folder)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that match a line of an earlier document."""
    return line_dedup.remove_repeated(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs, width=3, distance=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain passages of the benchmark."""
    return decontaminate.drop_leaks(docs, table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document that is left."""
    return pieces.tokenize(docs, pieces.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the results lie under the shared folder."""
    workspace, docs = new_workspace(spark, "corpus"), table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{workspace}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
