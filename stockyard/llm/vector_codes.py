"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

A codebook belongs to one part position and is fitted in a few rounds of assigning all
parts and averaging. The nearest entry is found by Orchard's search. Every entry keeps a
list of all others, nearest first. The search stands at the best entry so far and walks
its list; at an entry nearer to the vector it jumps to that one's list. Entries met
before are skipped. An entry more than twice as far from the current one as the vector is
cannot be nearer to the vector, nor can those after it, so the search stops there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import table
from stockyard.llm.vectors import kept_rows, slices, summed, vectors_of
from stockyard.session import shared_dir


class Codebook:
    """The entries for one part position, with every entry's list of the others by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)  # comes last and ends every walk
        self.others = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.others, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point and its squared distance; of equally near ones the lowest number."""
        best, place = (np.zeros(len(points), np.int64) for _ in range(2))
        distance = ((points - self.entries[:1]) ** 2).sum(1)
        met = np.zeros((len(points), len(self.entries)), bool)
        met[:, :1] = True
        walking = np.arange(len(points))
        while len(walking):
            here, step = best[walking], place[walking]
            within = self.apart[here, step] <= 4 * distance[walking]
            walking, other = walking[within], self.others[here, step][within]
            place[walking] += 1
            new = ~met[walking, other]
            point, other = walking[new], other[new]
            met[point, other] = True
            found = ((points[point] - self.entries[other]) ** 2).sum(1)
            better = (found < distance[point]) | ((found == distance[point]) & (other < best[point]))
            point = point[better]
            best[point], distance[point], place[point] = other[better], found[better], 0
        return best, distance


def fit(rows: DataFrame, *, width: int = 64, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> list[Codebook]:
    """One codebook for each of ``parts`` equal parts of the vectors in ``rows`` (``vec_id``, ``embedding``).

    Components count as ``floor(scale * x)``. Codebooks start as the parts of the
    ``entries`` vectors with the smallest ids (fewer if there are fewer). Each round
    replaces an entry by the mean, rounded down, of all parts assigned to it; an entry
    without parts stays.
    """
    kept = kept_rows(rows, width)
    first = kept.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()
    start = vectors_of(kept, [r[0] for r in first], width, scale)
    size = width // parts
    books = [Codebook(start[:, at : at + size]) for at in range(0, width, size)]
    for _ in range(rounds if len(start) else 0):

        def tally(points: np.ndarray, books: list[Codebook] = books) -> np.ndarray:
            total = np.zeros((parts, len(start), size + 1), np.int64)
            for part, book in enumerate(books):
                own = points[:, part * size : (part + 1) * size]
                np.add.at(total[part], book.nearest(own)[0], np.column_stack([own, np.ones(len(own), np.int64)]))
            return total

        total = summed(kept, "embedding", width, scale, tally, (parts, len(start), size + 1))
        sums, count = total[:, :, :-1], total[:, :, -1:]
        books = [Codebook(np.where(n > 0, s // np.maximum(n, 1), b.entries)) for s, n, b in zip(sums, count, books, strict=True)]
    return books


def code_of(vector: Column, books: list[Codebook], *, width: int = 64, scale: int = 256) -> Column:
    """A struct of a usable vector's ``code``, two hexadecimal digits a part, and ``error``.

    The error is the squared distance between the vector and the entries it is replaced by.
    """
    size = width // len(books)

    @F.arrow_udf("code string, error long")
    def coded(vectors: pa.Array) -> pa.Array:
        codes, errors = [], [np.zeros(0, np.int64)]
        for points in slices(vectors, width, scale):
            found = [book.nearest(points[:, part * size : (part + 1) * size]) for part, book in enumerate(books)]
            codes += [row.tobytes().hex() for row in np.column_stack([at for at, _ in found]).astype(np.uint8)]
            errors.append(sum(distance for _, distance in found))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors), pa.int64())], ["code", "error"])

    return coded(vector)


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def compress(rows: DataFrame, *, width: int = 64, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every usable vector, and the digest of the codebooks.

    Vectors that are null, of another width, or hold a null, NaN, infinite or enormous
    component are left out, as are rows without an id. Repeated rows are coded like any
    other. At most 256 entries fit a code.
    """
    books = fit(rows, width=width, parts=parts, entries=entries, rounds=rounds, scale=scale)
    code = code_of(F.col("embedding"), books, width=width, scale=scale)
    coded = kept_rows(rows, width).select("vec_id", "label", code.alias("found"))
    return coded.select("vec_id", "label", "found.code", "found.error", F.lit(digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error summed over each label."""
    shared_dir(spark)
    coded = compress(table(spark, folder, "embeddings").select("vec_id", "embedding", "label")).checkpoint()
    per_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(per_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
