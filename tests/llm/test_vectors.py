"""The operators on embeddings against brute force, on vectors made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from stockyard.llm import centroid_clusters, similar_vectors, vector_codes
from stockyard.llm.vectors import usable

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, error string"


def make_vectors(n: int = 700, seed: int = 3) -> list[tuple]:
    """Random directions, groups of near copies and exact copies, all of them made up."""
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 64))
    x[100:160] = x[7] + draw.normal(size=(60, 64)) * 0.1
    x[200:220] = x[8]
    x[220:300] = np.round(x[220:300])  # few values, so many distances tie
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return [(int(i) * 3 + 5, [float(v) for v in np.float32(row)], None if i % 11 == 5 else int(i % 3), "own", None) for i, row in enumerate(x)]


def odd_vectors() -> list[tuple]:
    some = [0.5] * 64
    return [
        (1, None, 0, None, None), (2, [], 0, None, None), (3, [0.1] * 63, 0, None, None), (4, [None, *some[1:]], 0, None, None),
        (6, [float("nan"), *some[1:]], 0, None, None), (7, [float("-inf"), *some[1:]], 1, None, None), (9, [1e30, *some[1:]], 1, None, None),
        (10, [0.0] * 64, 1, None, None), (None, some, 2, None, None), (11, some, None, None, None), (11, some, None, None, None),
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(make_vectors() + odd_vectors(), SCHEMA).repartition(5).cache()


def kept_rows(scale: int) -> tuple[list, np.ndarray]:
    kept = [r for r in make_vectors() + odd_vectors() if r[0] is not None and r[1] and len(r[1]) == 64 and all(v is not None and abs(v) < 1e6 for v in r[1])]
    return kept, np.floor(np.array([np.float32(r[1]) for r in kept]).astype(float) * scale).astype(np.int64)


def brute_assign(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((points[:, None] - centres[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def brute_fit(points: np.ndarray, centres: np.ndarray, rounds: int) -> np.ndarray:
    for _ in range(rounds):
        at, _ = brute_assign(points, centres)
        centres = np.array([points[at == i].sum(0) // (at == i).sum() if (at == i).any() else c for i, c in enumerate(centres)])
    return centres


def start_rows(kept: list, order) -> list[int]:
    first = {}
    for i, r in enumerate(kept):
        first.setdefault(r[0], i)
    return [first[i] for i in sorted(first, key=order)]


def test_only_whole_vectors_are_usable(spark):
    odd = spark.createDataFrame(odd_vectors(), SCHEMA)
    assert sorted(r[0] or 0 for r in odd.where(usable(odd.embedding, 64)).select("vec_id").collect()) == [0, 10, 11, 11]


def test_codes_equal_brute_force(rows):
    kept, points = kept_rows(256)
    start = points[start_rows(kept, lambda i: i)[:64]]
    codes, errors, books = [], 0, []
    for at in range(0, 64, 4):
        book = brute_fit(points[:, at : at + 4], start[:, at : at + 4], 2)
        code, error = brute_assign(points[:, at : at + 4], book)
        codes.append(code)
        errors = errors + error
        books += book.ravel().tolist()
    expected = sorted((r[0], r[2] if r[2] is not None else -1, "".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, r in enumerate(kept))
    found = vector_codes.compress(rows).collect()
    assert sorted((r["vec_id"], r["label"] if r["label"] is not None else -1, r["code"], r["error"]) for r in found) == expected
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}


def test_clusters_equal_brute_force(rows):
    kept, points = kept_rows(64)
    start = start_rows(kept, lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centres = brute_fit(points, points[start], 3)
    at, distance = brute_assign(points, centres)
    found = centroid_clusters.cluster(rows).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted((r[0], int(at[i]), int(distance[i])) for i, r in enumerate(kept))
    for r in found:
        assert r["inertia"] == distance.sum() and r["cluster_inertia"] == distance[at == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]].tolist())).encode()).hexdigest()


def test_searches_handle_ties_and_many_centres():
    draw = np.random.default_rng(2)
    points, centres = draw.integers(-3, 4, (400, 4)), draw.integers(-3, 4, (90, 4))
    for search in (vector_codes.Codebook(centres), centroid_clusters.Centroids(centres)):
        for found, expected in zip(search.nearest(points), brute_assign(points, centres), strict=True):
            assert (found == expected).all()


def test_small_and_empty_tables(rows):
    for few in (rows.limit(0), rows.where("vec_id IN (11, 20)"), rows.where("vec_id = 10")):
        assert vector_codes.compress(few).count() == centroid_clusters.cluster(few).count() == few.count()
        assert similar_vectors.link(few).count() == few.select("vec_id").distinct().count()


def brute_links(rows: list[tuple], limit: float = 0.93) -> dict[int, tuple[int, int]]:
    """Number of links and smallest id of the group, from all pairs."""
    sound = {r[0]: r for r in rows if r[0] is not None and r[1] and len(r[1]) == 64 and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1]) and r[2] is not None}
    ids = sorted(sound)
    x = np.array([np.float32(sound[i][1]) for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([sound[i][2] for i in ids])
    linked = (x @ x.T >= limit) & (labels[:, None] == labels)
    root = np.arange(len(ids))
    while True:
        lower = np.where(linked, root, len(ids)).min(1)
        if (lower == root).all():
            break
        root = lower
    found = {i: (int(linked[at].sum()) - 1, ids[root[at]]) for at, i in enumerate(ids)}
    return {r[0]: found.get(r[0], (0, r[0])) for r in rows if r[0] is not None}


def spread_vectors() -> list[tuple]:
    """Made-up groups from tight to so wide that only some of their members are linked."""
    draw, rows = np.random.default_rng(9), []
    for group, (size, noise) in enumerate([(150, 0.1), (150, 0.2), (120, 0.25), (120, 0.3), (80, 0.4), (400, 9.0)]):
        centre = draw.normal(size=64)
        for row in centre + draw.normal(size=(size, 64)) * noise * draw.uniform(0.3, 1.2, (size, 1)):
            rows.append((len(rows) + 100, [float(v) for v in np.float32(row)], group % 2, None, None))
    return rows + [(len(rows) + 100 + i, rows[i // 3][1], 0, None, None) for i in range(90)]


@pytest.mark.parametrize("made", [make_vectors, spread_vectors])
def test_links_equal_brute_force(spark, made):
    rows = made() + odd_vectors()
    found = similar_vectors.link(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = brute_links(rows)
    assert len(found) == len(expected)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_copies_of_one_vector_form_no_pairs(spark):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=64)
    made = [(i, [float(v) for v in centre + draw.normal(size=64) * 0.08], 1) for i in range(2000)]
    rows = spark.createDataFrame(made, "id long, embedding array<double>, label int")
    balls = similar_vectors.gather(rows, float(np.arccos(0.93)), 64).groupBy("ball").count().collect()
    assert len(balls) < 200 and max(r["count"] for r in balls) > 300
