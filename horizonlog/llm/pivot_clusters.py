"""Centroid clustering of integer vectors with a table of distances to pivots.

A few vectors that lie far apart serve as pivots. Every vector's distance to each
of them is stored once. By the triangle inequality, a centroid is at least as far
from a vector as their distances to any pivot differ. So in each round the stored
distances rule out most centroids, and only the others are compared, in exact
integers. The result is that of comparing all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.session import materialize

PIVOTS = 8
# Vectors that the pivots are chosen from, those of least hashed id.
PIVOT_CANDIDATES = 1024
# Components are held within this distance of 0, so that distances fit in a long.
LARGEST = 1 << 27

_ROWS = 8192


def integer_vectors(table: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``: every component x as floor(scale * x).

    ``table`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    that are NULL, of another length or with NULL or non-finite components are
    left out. Components beyond ``LARGEST`` count as that.
    """
    return table.select("vec_id", F.col("embedding").cast("array<double>").alias("x")) \
        .where((F.size("x") == length)
               & F.forall("x", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))) \
        .select("vec_id", F.transform("x", lambda c: F.floor(F.greatest(
            F.least(c * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
            .alias("point"))


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1
                    ) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids, moved ``rounds`` times.

    ``vectors`` has ``vec_id`` and ``point`` (integers, all of one length), as from
    ``integer_vectors``. Centroids start as the vectors with the smallest SHA-256
    of ``seed:vec_id``. In a round, each moves to the floor of its vectors' mean; one
    without vectors stays. Ties go to the centroid of smaller number. Returns
    ``vec_id``, ``cluster`` and the squared ``distance`` after the last round, one
    row per vector (repeated ids included), and the centroids. With fewer vectors
    there are fewer centroids; without any, both results are empty.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = vectors.orderBy(key, "point").limit(max(PIVOT_CANDIDATES, clusters)) \
        .select("point").collect()
    if not sample:
        return vectors.select("vec_id", F.lit(0).alias("cluster"),
                              F.lit(0).cast("bigint").alias("distance")), np.zeros((0, 0), np.int64)
    sample = np.array([r["point"] for r in sample], dtype=np.int64)
    pivots, centroids = distant_points(sample, PIVOTS), sample[:clusters]
    stored = materialize(_with_pivot_distances(vectors, pivots), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(stored, pivots, centroids)
    return _assigned(stored, pivots, centroids), centroids


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between all points and a few others."""
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


def distant_points(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different points, each the farthest from those before it."""
    chosen = [sample[0]]
    gap = squared_distances(sample, sample[:1])[:, 0]
    while len(chosen) < n and gap.max() > 0:
        chosen.append(sample[gap.argmax()])
        gap = np.minimum(gap, squared_distances(sample, chosen[-1:])[:, 0])
    return np.array(chosen)


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      centroids_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid and its exact squared distance."""
    least = np.zeros((len(points), len(centroids)))
    for i in range(to_pivots.shape[1]):
        np.maximum(least, np.abs(to_pivots[:, i, None] - centroids_to_pivots[:, i]), out=least)
    # distances to pivots are rounded, so a bound gives way a little
    least = least ** 2 * (1 - 1e-9) - 1
    which = least.argmin(axis=1)
    best = ((points - centroids[which]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, number] <= best) & (which != number))
        gap = ((points[rows] - centroid) ** 2).sum(axis=1)
        nearer = (gap < best[rows]) | ((gap == best[rows]) & (number < which[rows]))
        which[rows[nearer]], best[rows[nearer]] = number, gap[nearer]
    return which, best


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches):
        for batch in batches:
            points = _matrix(batch.column("point"), np.int64)
            gaps = np.sqrt(squared_distances(points, pivots))
            ends = np.arange(len(points) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(gaps.ravel()))],
                names=["vec_id", "point", "to_pivots"])

    return vectors.select("vec_id", "point") \
        .mapInArrow(measure, "vec_id bigint, point array<int>, to_pivots array<double>")


def _nearest_in(batches, pivots: np.ndarray, centroids: np.ndarray):
    """Slices of the stored table with their points' nearest centroids."""
    centroids_to_pivots = np.sqrt(squared_distances(centroids, pivots))
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(first, _ROWS)
            points = _matrix(rows.column("point"), np.int64)
            yield rows, points, *nearest_centroids(
                points, _matrix(rows.column("to_pivots"), float), centroids, centroids_to_pivots)


def _moved(stored: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round; tasks send one row per centroid and component."""
    k, d = centroids.shape

    def add_up(batches):
        total, n = np.zeros((k, d), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, points, which, _ in _nearest_in(batches, pivots, centroids):
            n += np.bincount(which, minlength=k)
            for number in np.unique(which):
                total[number] += points[which == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), d), pa.int32()),
             pa.array(np.tile(np.arange(d), k), pa.int32()),
             pa.array(total.ravel()), pa.array(np.repeat(n, d))],
            names=["cluster", "place", "total", "n"])

    sums = stored.mapInArrow(add_up, "cluster int, place int, total bigint, n bigint") \
        .groupBy("cluster", "place") \
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in sums.where("n > 0").collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def _assigned(stored: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> DataFrame:
    def assign(batches):
        for rows, _, which, distance in _nearest_in(batches, pivots, centroids):
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(which, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
