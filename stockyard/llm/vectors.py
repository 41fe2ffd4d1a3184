"""Helpers for operators on embeddings: which vectors count, and exact whole-number arithmetic on them.

Operators that must give the same result on every cluster work on whole numbers: each
component is scaled and rounded down, so sums and squared distances are exact and do not
depend on the order in which Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this size are no embeddings; sums of squares below it fit 64 bits.
LARGEST = float(1 << 20)

#: Vectors worked on at once, which bounds a task's memory whatever the batch size.
_SLICE = 2048


def usable(vector: Column, width: int, largest: float = LARGEST) -> Column:
    """Whether a vector has exactly ``width`` components, none null, NaN, infinite or beyond ``largest``."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= largest))
    return F.coalesce((F.size(vector) == width) & sound, F.lit(False))


def kept_rows(rows: DataFrame, width: int) -> DataFrame:
    """The rows that have an id and a usable vector."""
    return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), width))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Usable vectors of a column as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def slices(vectors: pa.Array, width: int, scale: int) -> Iterator[np.ndarray]:
    """The vectors as whole numbers ``floor(scale * x)``, a bounded number of rows at a time."""
    for at in range(0, len(vectors), _SLICE):
        yield np.floor(matrix(vectors[at : at + _SLICE], width) * scale).astype(np.int64)


def summed(rows: DataFrame, vector: str, width: int, scale: int, tally: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Add up ``tally`` of all vectors: a table of whole numbers with a fixed ``shape``.

    Each task adds up its own rows and hands on one table, so what reaches the driver
    depends on the shape alone.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for points in slices(batch[vector], width, scale):
                total += tally(points)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(total.ravel()[cells], pa.int64())], ["cell", "total"])

    parts = rows.select(vector).mapInArrow(partial, "cell long, total long")
    found = parts.groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    table = np.zeros(int(np.prod(shape)), np.int64)
    table[found["cell"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    return table.reshape(shape)


def vectors_of(rows: DataFrame, ids: list[int], width: int, scale: int) -> np.ndarray:
    """The whole-number vectors of some ids, in their order; of rows that share an id, the smallest vector."""
    found = rows.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).collect()
    by_id = {r["vec_id"]: r["embedding"] for r in found}
    return np.floor(np.array([by_id[i] for i in ids], np.float64).reshape(-1, width) * scale).astype(np.int64)
