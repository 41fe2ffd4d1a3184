"""Toxicity scoring with logistic regression trained by FTRL-proximal.

Features are hashed single words, pairs of neighbouring words and pairs with one word
between them. Each feature has its own learning rate, and the L1 penalty leaves most
weights at exactly zero, so the fitted model is a short list of (feature, weight) that
every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import fold, labelled, mix, table, text_slices, word_hashes

#: A document counts as toxic from this score on.
THRESHOLD = 0.3

_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature numbers with their weights; all other weights are zero."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def _features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of every word, neighbour pair and skip pair, with its text's row."""
    words, at = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    found, rows = [words], [row]
    for gap, factor in ((1, _NEXT), (2, _SKIP)):
        same = row[gap:] == row[:-gap]
        found.append(mix(words[:-gap][same] * factor + words[gap:][same]))
        rows.append(row[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(rows)


def ftrl(
    examples: list[np.ndarray], labels: np.ndarray, bits: int, *, alpha: float = 0.3, beta: float = 1.0,
    l1: float = 6.0, l2: float = 0.0, passes: int = 4,
) -> tuple[np.ndarray, float]:
    """Weights and bias after ``passes`` over the examples, one update per example.

    An example is the set of its features. ``alpha`` and ``beta`` set the rate of each
    coordinate, ``l1`` the gradient sum below which a weight stays zero.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(passes):
        for features, label in zip(examples, labels, strict=True):
            i = np.append(features, size)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(slice(None))
    return w[:size], float(w[size])


def fit(examples: DataFrame, *, max_examples: int = 20_000, bits: int = 20, **options: float) -> ToxicityModel:
    """Fit on ``examples`` (``doc_id``, ``text``, ``label`` 0 or 1).

    At most ``max_examples`` rows are used, chosen by a hash of their id, and one task
    trains on their feature numbers. Rows without a label are ignored; without any
    labelled row every text scores 0.5.
    """
    rows = examples.where("label IS NOT NULL")
    order = F.xxhash64("doc_id")
    last = rows.select(order.alias("at")).orderBy("at").limit(max_examples).agg(F.max("at")).first()[0]
    sample = rows.where(order <= F.lit(last)).select(order.alias("at"), "label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                found, row = _features(texts, bits)
                keys = np.unique(row << bits | found)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << bits)
                lists = pa.ListArray.from_arrays(cuts.astype(np.int32), (keys & ((1 << bits) - 1)).astype(np.int32))
                about = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([about["at"], about["label"], lists], ["at", "label", "features"])
                at += len(texts)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([pd.DataFrame({"at": [], "label": [], "features": []}), *batches]).sort_values("at", kind="stable")
        w, bias = ftrl(list(data["features"]), data["label"].to_numpy(float), bits, **options)
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"feature": [*kept, -1], "weight": [*w[kept], bias]})

    features = sample.mapInArrow(extract, "at long, label int, features array<int>")
    model = features.repartition(1).mapInPandas(train, "feature long, weight double").toPandas().sort_values("feature")
    return ToxicityModel(model["feature"].to_numpy()[1:], model["weight"].to_numpy()[1:], float(model["weight"].iloc[0]), bits)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that a text is toxic; a null or empty text gets the bias alone."""

    def score(texts: pa.Array, known: np.ndarray) -> np.ndarray:
        found, row = _features(texts, model.bits)
        hit = known[found]
        keys = np.unique(row[hit] << model.bits | found[hit])
        weight = model.weights[np.searchsorted(model.features, keys & ((1 << model.bits) - 1))]
        total = np.bincount(keys >> model.bits, weight, len(texts)) + model.bias
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        known = np.zeros(1 << model.bits, bool)
        known[model.features] = True
        return pa.array(np.concatenate([np.zeros(0), *(score(part, known) for part in text_slices(texts))]))

    return scored(text)


def labelled_documents(spark: SparkSession, folder: str, max_examples: int = 20_000) -> DataFrame:
    """Up to ``max_examples`` labelled documents that are not held out."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(fold(F.col("doc_id"), 4) != 2)
    return labelled(table(spark, folder, "documents"), labels, max_examples)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from labels that are not held out."""
    model = fit(labelled_documents(spark, folder))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose text scores below ``threshold``, with all their columns."""
    return docs.where(toxicity_of(F.col("text"), model) < threshold)
