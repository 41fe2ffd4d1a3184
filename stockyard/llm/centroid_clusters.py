"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

For every dimension the centroids are sorted by their component there. A search starts at
the vector's own value in each list and walks outward, taking the next nearest component
of every dimension in turn. A centroid met for the first time is compared exactly. One
not met yet is at least as far away as the frontiers of all lists together, so the search
ends once that sum exceeds the best exact distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import table
from stockyard.llm.vectors import kept_rows, slices, summed, vectors_of

#: A component difference beyond all that occur: the end of a list.
_FAR = np.int64(1 << 28)


class Centroids:
    """Centroids with a sorted list of their components for every dimension."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.order = np.argsort(points, axis=0, kind="stable")
        self.sorted = np.take_along_axis(points, self.order, 0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector and its squared distance; of equally near ones the lowest number."""
        count, width = self.points.shape
        best = np.zeros(len(vectors), np.int64)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        if not len(vectors):
            return best, distance
        met = np.zeros((len(vectors), count), bool)
        above = np.column_stack([np.searchsorted(self.sorted[:, d], vectors[:, d]) for d in range(width)])
        below, dims = above - 1, np.arange(width)
        walking = np.arange(len(vectors))
        while len(walking):
            own, up, down = vectors[walking], above[walking], below[walking]
            rise = np.where(up < count, self.sorted[np.minimum(up, count - 1), dims] - own, _FAR)
            fall = np.where(down >= 0, own - self.sorted[np.maximum(down, 0), dims], _FAR)
            open_ = (np.minimum(rise, fall) ** 2).sum(1) <= distance[walking]
            walking, own, up, down, lower = walking[open_], own[open_], up[open_], down[open_], (fall <= rise)[open_]
            new = np.zeros((len(walking), count), bool)
            new[np.arange(len(walking))[:, None], self.order[np.where(lower, np.maximum(down, 0), np.minimum(up, count - 1)), dims]] = True
            new &= ~met[walking]
            met[walking] |= new
            row, other = np.nonzero(new)
            exact = np.full(new.shape, np.iinfo(np.int64).max)
            exact[row, other] = ((own[row] - self.points[other]) ** 2).sum(1)
            nearest = exact.argmin(1)
            found = exact[np.arange(len(walking)), nearest]
            better = (found < distance[walking]) | ((found == distance[walking]) & (nearest < best[walking]))
            best[walking[better]], distance[walking[better]] = nearest[better], found[better]
            below[walking], above[walking] = down - lower, up + ~lower
            walking = walking[~met[walking].all(1)]
        return best, distance


def fit(rows: DataFrame, *, width: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> Centroids:
    """Centroids of the usable vectors in ``rows`` (``vec_id``, ``embedding``).

    Components count as ``floor(scale * x)``. The first centroids are the vectors whose
    ids, hashed with ``seed``, come first (fewer if there are fewer vectors). Each round
    moves every centroid to the mean, rounded down, of its vectors; one without vectors
    stays.
    """
    kept = kept_rows(rows, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    ids = kept.select("vec_id").distinct().orderBy(order).limit(clusters).collect()
    centroids = Centroids(vectors_of(kept, [r[0] for r in ids], width, scale))
    for _ in range(rounds if ids else 0):

        def tally(vectors: np.ndarray, centroids: Centroids = centroids) -> np.ndarray:
            total = np.zeros((len(centroids.points), width + 1), np.int64)
            np.add.at(total, centroids.nearest(vectors)[0], np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
            return total

        total = summed(kept, "embedding", width, scale, tally, (len(ids), width + 1))
        sums, count = total[:, :-1], total[:, -1:]
        centroids = Centroids(np.where(count > 0, sums // np.maximum(count, 1), centroids.points))
    return centroids


def cluster_of(vector: Column, centroids: Centroids, *, width: int = 64, scale: int = 64) -> Column:
    """A struct of a usable vector's ``cluster`` and its squared ``distance`` from the centroid."""

    @F.arrow_udf("cluster int, distance long")
    def assigned(vectors: pa.Array) -> pa.Array:
        found = [centroids.nearest(points) for points in slices(vectors, width, scale)]
        cluster, distance = (np.concatenate([np.zeros(0, np.int64), *column]) for column in ([a for a, _ in found], [b for _, b in found]))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    return assigned(vector)


def cluster(rows: DataFrame, *, width: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector, with its distance and the sums of distances.

    Vectors that are null, of another width, or hold a null, NaN, infinite or enormous
    component are left out, as are rows without an id. Repeated rows count as often as
    they occur. ``cluster_inertia`` is the distance summed over the cluster, ``inertia``
    over all vectors; ``centroid_sha256`` is the digest of the centroid's components as
    decimal numbers.
    """
    centroids = fit(rows, width=width, clusters=clusters, rounds=rounds, scale=scale, seed=seed)
    kept = kept_rows(rows, width)

    def tally(vectors: np.ndarray) -> np.ndarray:
        total = np.zeros(clusters, np.int64)
        np.add.at(total, *centroids.nearest(vectors))
        return total

    sums = summed(kept, "embedding", width, scale, tally, (clusters,)).tolist()
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.points.tolist()]
    about = [(i, sums[i], sum(sums), text) for i, text in enumerate(digests)]
    facts = rows.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    placed = kept.select("vec_id", cluster_of(F.col("embedding"), centroids, width=width, scale=scale).alias("found"))
    placed = placed.select("vec_id", "found.cluster", "found.distance")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster(table(spark, folder, "embeddings").select("vec_id", "embedding"))
