"""Helpers shared by the text operators: table access, folds and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Upper-case ASCII letters to lower case; all other bytes stay.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_BLOCK = 1 << 21
_BYTES = np.arange(1, 257, dtype=np.uint16)
#: What each byte counts as inside a word; 0 where it separates words.
_LETTERS = np.where(np.isin(_BYTES - 1, [*range(48, 58), *range(97, 123), *range(128, 256)]), _BYTES, 0)
_MARKED = np.where(np.isin(_BYTES - 1, [9, 10, 11, 12, 13, 32]), 0, _BYTES)
_MARKED[65:91] = _BYTES[97:123]
_WEIGHTS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, parts: int) -> Column:
    """A stable part number for a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts (with the end last)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """A column of texts in slices of up to ``size`` bytes; a longer text is a slice of its own.

    Work on a slice takes many times its bytes, while a batch from Spark holds thousands of
    texts of any length.
    """
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts[at:to]
        at = to


def labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The texts of up to ``most`` labelled documents, chosen by a hash of their id, with ``label``.

    The documents are chosen from the short table of labels and sent to all tasks as a list
    of at most that many ids, so no text is shuffled to meet its label.
    """
    chosen = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def word_hashes(texts: pa.Array, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a column of texts.

    Words are runs of letters and digits, compared without their case; with ``marks``
    they are runs of anything but ASCII white space, without the case of A-Z. Returns the
    64-bit hashes in text order and, for each text, where its hashes start (with the
    end last). Nulls have no words.
    """
    kinds = _MARKED if marks else _LETTERS
    data, at = _raw(texts if marks else pc.utf8_lower(texts))
    hashes, starts, unfinished = [], [], 0
    for lo in range(0, len(data), _BLOCK):
        block = kinds[data[lo : lo + _BLOCK]]
        inside = block != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = at[np.searchsorted(at, lo) : np.searchsorted(at, lo + len(block))] - lo
        first[cuts] = inside[cuts]
        if not inside[0] or (len(cuts) and cuts[0] == 0):
            unfinished = 0
        values, begins = block[inside].astype(np.uint64), first[inside]
        heads = np.flatnonzero(begins)
        if not len(heads):
            continue
        place = np.arange(len(values)) - np.repeat(heads, np.diff(heads, append=len(values)))
        if unfinished:  # the first word began in an earlier block
            place[: heads[1] if len(heads) > 1 else None] += unfinished
        sums, begin = np.add.reduceat(values * _WEIGHTS[place & 255], heads), np.flatnonzero(first) + lo
        if unfinished:
            hashes[-1][-1:] += sums[:1]
            sums, begin = sums[1:], begin[1:]
        if len(sums):
            hashes.append(sums)
            starts.append(begin)
        unfinished = int(place[-1]) + 1 if inside[-1] else 0
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), at)
