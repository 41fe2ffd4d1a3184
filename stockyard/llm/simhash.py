"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, or 8 bytes by position. Two fingerprints that differ in at
most ``d`` bits agree in at least ``8 - d`` of their positional bytes. An inverted index
finds the pairs: its postings are sets of positional bytes that any such pair must have
in common, the equal bytes of each pair are counted, pairs below the guaranteed minimum
are dropped and the bits of the rest are compared. Equal fingerprints are joined before
the search, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import LOWER, table
from stockyard.operators import connect
from stockyard.session import shared_dir


def _fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, width: int = 3) -> Column:
    """The 64-bit SimHash of a text over its shingles of ``width`` words, as a long.

    Words are runs without ASCII white space, compared without the case of A-Z; a
    shingle counts as often as it occurs. A bit is set if it is set in more than half of
    the shingles' XXH64 values (seed 42). Shorter texts are one shingle; a text without
    words, or a null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), width) for t in texts], pa.int64())

    return computed(text)


def _mask(positions: Iterable[int]) -> int:
    """The bits of some byte positions, as a signed long."""
    bits = sum(0xFF << 8 * int(i) for i in positions)
    return bits - (1 << 64) if bits >> 63 else bits


def near_pairs(prints: DataFrame, distance: int = 2, long_list: int = 256) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in column ``print`` that differ in at most ``distance`` bits.

    The 8 positions are dealt into ``distance + 2`` groups of bytes. At most
    ``distance`` groups can hold a difference, so every such pair shares all bytes of at
    least two groups and meets in the posting of those. Where more than ``long_list``
    fingerprints share a posting, it is divided: its pairs also share all but
    ``distance`` of the other bytes, so each choice of those becomes a posting. No pair
    is lost, and such a posting differs in ``distance`` bytes only, which bounds its length.
    """
    coarse, fine = [], []
    for pair in combinations(np.array_split(np.arange(8), distance + 2), 2):
        shared = {int(i) for part in pair for i in part}
        others = sorted(set(range(8)) - shared)
        coarse.append(_mask(shared))
        fine.append([_mask(shared | set(more)) for more in combinations(others, max(len(others) - distance, 0))])
    posting = lambda mask: F.col("print").bitwiseAND(mask).alias("bytes")
    index = prints.select("print", F.posexplode(F.lit(coarse))).select("print", F.col("pos").alias("place"), F.col("col").alias("mask"))
    index = index.select("*", posting(F.col("mask")))
    crowded = index.groupBy("place", "bytes").count().where(F.col("count") > long_list).select("place", "bytes", F.lit(True).alias("crowded"))
    divided = F.array(*[F.lit(masks) for masks in fine])[F.col("place")]
    masks = F.explode(F.when(F.col("crowded"), divided).otherwise(F.array("mask"))).alias("mask")
    index = index.join(crowded, ["place", "bytes"], "left").select("print", masks)
    index = index.select("print", "mask", posting(F.col("mask")))
    a, b = index.withColumnRenamed("print", "a"), index.withColumnRenamed("print", "b")
    other = F.col("a").bitwiseXOR(F.col("b"))
    equal = reduce(add, [(other.bitwiseAND(F.lit(_mask([i]))) == 0).cast("int") for i in range(8)])
    meets = (F.col("a") < F.col("b")) & (equal >= 8 - distance) & (F.bit_count(other) <= distance)
    return a.join(b, ["mask", "bytes"]).where(meets).select("a", "b").distinct()


def group(docs: DataFrame, *, width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the
    component is the smallest id that links lead to, the document's own included. The
    fingerprint is given as 16 hexadecimal digits.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_of(F.col("text"), width).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    pairs = near_pairs(distinct.select("print"), distance)
    named = distinct.select(F.col("print").alias("a"), F.col("first_id").alias("u"))
    links = pairs.join(named, "a").join(named.toDF("b", "v"), "b").select("u", "v")
    roots = connect(links)
    classes = distinct.join(roots, distinct.first_id == roots.node, "left").select("print", F.coalesce("root", "first_id").alias("component_id"))
    return prints.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group(table(spark, folder, "documents").select("doc_id", "text"))


def keep_first(docs: DataFrame, *, width: int = 3, distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    later = group(docs.select("doc_id", "text"), width=width, distance=distance).where("doc_id <> component_id")
    return docs.join(later.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
