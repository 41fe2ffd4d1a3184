"""Sharding into contiguous runs of groups with the smallest possible largest shard.

Equal texts must stay together, so rows are ordered by a hash of their text and cut only
between hash buckets. A binary search finds the smallest capacity for which filling
shards one after the other needs no more of them than asked for; the cuts lie where that
filling moves to the next shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.text import table

#: Neighbouring buckets whose rows are numbered together.
_RUN = 64


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard ends in a list of group sizes, so that the largest shard is smallest.

    Groups keep their order and are not divided. The result has ``shards`` ascending
    ends; the last is the number of groups. Shards at the end may be empty.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def fill(capacity: int) -> list[int]:
        found, at = [], 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
            found.append(at)
        return found

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return np.array(fill(low), np.int64)


def assign(docs: DataFrame, shards: int = 8, *, bucket_bits: int = 16, rows_per_part: int = 100_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    The size is the text's UTF-8 bytes plus 1; a null text counts as empty. Equal texts
    go to the same shard. ``slot`` numbers the rows of a shard from 0 without gaps. Sizes
    reach the driver only as sums of the 2 ** ``bucket_bits`` buckets. Rows are numbered
    in parts of about ``rows_per_part``, so a text with very many copies is spread out.
    """
    text = F.coalesce("text", F.lit(""))
    bucket = F.shiftrightunsigned(F.xxhash64(text), 64 - bucket_bits).cast("int")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), bucket.alias("bucket"))
    found = rows.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    sizes, counts = (np.zeros(1 << bucket_bits, np.int64) for _ in range(2))
    sizes[found["bucket"]], counts[found["bucket"]] = found["size"], found["n"]
    ends = cuts(sizes, shards)
    shard = F.lit(0)
    for end in ends[:-1]:
        shard = shard + (F.col("bucket") >= F.lit(int(end))).cast("int")
    runs = np.add.reduceat(counts, np.arange(0, len(counts), _RUN))
    parts = int(runs.max() // rows_per_part + 1)
    part = F.floor(F.col("bucket") / _RUN) * parts + F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    rows = rows.withColumn("shard", shard).withColumn("part", part)
    order = Window.partitionBy("shard").orderBy("part")
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", (F.sum("n").over(order) - F.col("n")).alias("start"))
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return rows.withColumn("slot", slot).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("slot")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = assign(table(spark, folder, "documents").select("doc_id", "text"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
