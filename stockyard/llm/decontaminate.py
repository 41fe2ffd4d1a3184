"""Benchmark decontamination by spaced seeds.

A spaced seed is a mask over neighbouring words that ignores some positions. Its hash
is equal in two passages even if they differ at the ignored words, so replaced words do
not hide a copy. The hashes of all test passages are looked up at every word of every
document; around each hit the two texts are laid over each other and the equal words
counted. A document is contaminated by a passage if a long enough stretch agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import mix, table, word_hashes

#: Each mask reads the words marked 1 and ignores those marked 0. Wherever words are replaced,
#: one of these fits between them in every stretch of 13 or more words with four fifths equal.
SEEDS = ("11010111", "11100010011", "111001000101", "10111100001")

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "doc_id long, item_id long, first_word long, last_word long, equal_words long, similarity double"


@dataclass(frozen=True)
class Passages:
    """One block of test passages: words, where each passage starts, the masks in use and sorted seed hashes."""

    ids: np.ndarray
    words: np.ndarray
    at: np.ndarray
    masks: list[str]
    hashes: np.ndarray
    places: np.ndarray


def masks_for(length: int, similarity: float, least_words: int) -> tuple[str, ...]:
    """Masks of which one hits every match with a passage of ``length`` words.

    Where ``SEEDS`` promise nothing, this is the longest run of equal words that must be
    left between the replaced ones. Longer stretches than those tried here hold a shorter match.
    """
    needed, share = min(length, least_words), Fraction(similarity).limit_denominator(10_000)
    if needed >= 13 and similarity >= 0.8:
        return SEEDS
    replaced = {n: int(n * (1 - share)) for n in range(needed, min(length, 2 * needed - 1) + 1)}
    run = min((-((k - n) // (k + 1)) for n, k in replaced.items()), default=0)
    return ("1" * run,) if run else ()


def _seeds(words: np.ndarray, at: np.ndarray, masks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, its hash at every word where it fits into the text, and those words."""
    end = np.repeat(at[1:], np.diff(at))
    for seed in masks:
        fits = np.flatnonzero(np.arange(len(words)) + len(seed) <= end)
        h = np.full(len(fits), int(seed, 2), np.uint64)
        for j, read in enumerate(seed):
            if read == "1":
                h = h * _STEP + words[fits + j]
        yield mix(h), fits


def _index(rows: list[tuple[int, str]], similarity: float, least_words: int) -> Passages:
    words, at = word_hashes(pa.array([t for _, t in rows], pa.string()))
    lengths = np.diff(at)
    wanted = {int(n): masks_for(int(n), similarity, least_words) for n in np.unique(lengths)}
    masks = sorted({mask for some in wanted.values() for mask in some})
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask, (h, place) in zip(masks, _seeds(words, at, masks)):
        used = np.repeat(np.isin(lengths, [n for n, some in wanted.items() if mask in some]), lengths)[place]
        hashes.append(h[used])
        places.append(place[used])
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(hashes, kind="stable")
    return Passages(np.array([i for i, _ in rows], np.int64), words, at, masks, hashes[order], places[order])


def blocks(benchmark: DataFrame, similarity: float, least_words: int, block_bytes: int = 16_000_000) -> Iterator[Passages]:
    """The test passages (``item_id``, ``text``) in indexed blocks of bounded size."""
    rows, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        if rows and size + len(text) > block_bytes:
            yield _index(rows, similarity, least_words)
            rows, size = [], 0
        rows.append((item_id, text))
        size += len(text)
    if rows:
        yield _index(rows, similarity, least_words)


def _stretch(same: np.ndarray, share: Fraction) -> tuple[int, int]:
    """The longest run of positions of which at least ``share`` is equal."""
    sums = share.denominator * np.concatenate([[0], np.cumsum(same)]) - share.numerator * np.arange(len(same) + 1)
    first = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    end = int(np.argmax(np.arange(len(sums)) - first))
    return int(first[end]), end


def _matches(texts: pa.Array, test: Passages, similarity: float, least_words: int) -> Iterator[tuple]:
    words, at = word_hashes(texts)
    share, hits = Fraction(similarity).limit_denominator(10_000), []
    for h, place in _seeds(words, at, test.masks):
        lo, hi = np.searchsorted(test.hashes, h), np.searchsorted(test.hashes, h, "right")
        many = hi - lo
        if many.any():
            here = np.repeat(place, many)
            there = test.places[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(lo, many)]
            hits.append(np.stack([here, there], 1))
    if not hits:
        return
    hits = np.concatenate(hits)
    row = np.searchsorted(at, hits[:, 0], "right") - 1
    item = np.searchsorted(test.at, hits[:, 1], "right") - 1
    overlays = np.unique(np.stack([row, item, hits[:, 0] - hits[:, 1]], 1), axis=0)
    best: dict[tuple[int, int], tuple] = {}
    for r, i, shift in overlays.tolist():
        a, b = max(int(test.at[i]), int(at[r]) - shift), min(int(test.at[i + 1]), int(at[r + 1]) - shift)
        same = test.words[a:b] == words[a + shift : b + shift]
        first, last = _stretch(same, share)
        equal, length = int(same[first:last].sum()), last - first
        needed = min(least_words, int(test.at[i + 1] - test.at[i]))
        if length >= needed and equal > best.get((r, i), (0,))[0]:
            start = a + first + shift - int(at[r])
            best[r, i] = equal, start, start + length - 1, equal / length
    for (r, i), (equal, start, end, share) in best.items():
        yield r, int(test.ids[i]), start, end, equal, share


def find(docs: DataFrame, benchmark: DataFrame, *, similarity: float = 0.8, least_words: int = 13) -> DataFrame:
    """The test passages found in documents: one row per document and passage.

    A match is a stretch of at least ``least_words`` words (or the whole passage, if that
    is shorter) of which at least the share ``similarity`` is equal, word by word.
    ``first_word`` and ``last_word`` say where the longest one lies in the document,
    counted in words from 0. Nulls and empty texts match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = docs.sparkSession.createDataFrame([], _SCHEMA)
    for block in blocks(benchmark, similarity, least_words):
        test = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], test: object = test) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [*_matches(batch["text"], test.value, similarity, least_words)]
                if rows:
                    row, *others = (pa.array(x) for x in zip(*rows))
                    names = [part.split()[0] for part in _SCHEMA.split(", ")]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), *others], names)

        result = result.union(docs.mapInArrow(search, _SCHEMA))
    return result


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that documents contain."""
    return find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """The documents that contain no test passage, with all their columns."""
    return docs.join(find(docs, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
