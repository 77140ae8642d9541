"""Nearest neighbours by largest inner product, from balanced posting lists.

Vectors are spread over posting lists of similar size, each around a centroid.
A vector near a boundary is copied to the lists on both sides. A query finds
the nearest centroids by walking a graph of centroids held in memory, and reads
the lists that lie within a fixed ratio of the nearest one's distance.

Inner products become distances by one more coordinate that gives all stored
vectors the same length. Spark holds the lists and brings queries to them; only
centroids, fitted on a bounded sample, are in memory everywhere.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.session import materialize

# Vectors that the centroids are fitted on, those of least hashed id.
SAMPLE = 60_000
# Sampled or stored vectors per list, and lists at most.
LIST_SIZE, MOST_LISTS = 256, 4096
# A vector joins lists up to this many times as far as its nearest, 4 at most.
COPY_RATIO, COPIES = 1.1, 4
# A query reads lists up to this many times as far as its nearest, and the
# nearest 12 in any case.
READ_RATIO, LEAST_READ = 1.25, 12
# Rows of a list that one task compares with its queries.
BLOCK_ROWS = 8192


class CentroidGraph:
    """Centroids linked to their nearest; searched from a few fixed entries."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        self.square = (centroids ** 2).sum(axis=1)
        k = min(links, len(centroids))
        self.near = np.empty((len(centroids), k), dtype=np.int64)
        for first in range(0, len(centroids), 512):
            part = centroids[first:first + 512]
            gap = self.square - 2 * part @ centroids.T
            self.near[first:first + 512] = np.argpartition(gap, k - 1, axis=1)[:, :k]
        self.entries = np.linspace(0, len(centroids) - 1, min(32, len(centroids))).astype(int)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of every vector, and their distances."""
        n = len(vectors)
        width = min(width, len(self.centroids))
        length = (vectors ** 2).sum(axis=1)
        beam = np.broadcast_to(self.entries, (n, len(self.entries)))
        gap = np.sqrt(np.maximum(
            self.square[self.entries] - 2 * vectors @ self.centroids[self.entries].T
            + length[:, None], 0))
        beam, gap = _best(beam, gap, width)
        active = np.arange(n)
        while len(active):
            # neighbours of the beam, each once
            ids = np.sort(self.near[np.maximum(beam[active], 0)].reshape(len(active), -1), axis=1)
            ids = np.where(np.diff(ids, axis=1, prepend=-1) > 0, ids, -1)
            new = np.sqrt(np.maximum(
                np.einsum("nd,nkd->nk", -2 * vectors[active], self.centroids[ids])
                + self.square[ids] + length[active, None], 0))
            known = (ids[:, :, None] == beam[active][:, None, :]).any(axis=2)
            new[(ids < 0) | known] = np.inf
            both = np.hstack([beam[active], ids]), np.hstack([gap[active], new])
            ids, new = _best(*both, width)
            moved = (ids != beam[active]).any(axis=1)
            beam[active], gap[active] = ids, new
            active = active[moved]
        return beam, gap


def _best(ids: np.ndarray, gap: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest of each row, nearest first; -1 where there are fewer."""
    order = np.lexsort((ids, gap), axis=1)[:, :width]
    ids, gap = np.take_along_axis(ids, order, 1), np.take_along_axis(gap, order, 1)
    short = width - ids.shape[1]
    if short > 0:
        ids = np.pad(ids, ((0, 0), (0, short)), constant_values=-1)
        gap = np.pad(gap, ((0, 0), (0, short)), constant_values=np.inf)
    return np.where(np.isfinite(gap), ids, -1), gap


def balanced_centroids(vectors: np.ndarray, leaves: int) -> np.ndarray:
    """Halve the vectors along their main direction until there are ``leaves`` parts."""
    parts = [vectors]
    while len(parts) < leaves and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            centred = part - part.mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = np.argsort(centred @ axis, kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.unique(np.array([p.mean(axis=0) for p in parts]), axis=0)


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has finite components that aren't all zero."""
    return table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where("vec_id is not null and embedding is not null "
               "and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) "
               "and exists(embedding, x -> x <> 0)")


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product per query.

    Both have ``vec_id`` (unique) and ``embedding``; a query never finds its
    own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id. Unusable
    vectors take no part, see ``usable_vectors``. Only vectors of equal length have an
    inner product, so each length in use is searched on its own.
    """
    vectors, asked = usable_vectors(table), usable_vectors(queries)
    length = F.size("embedding")
    found = [_search(vectors.where(length == r["n"]), asked.where(length == r["n"]), k)
             for r in asked.select(length.alias("n")).distinct().orderBy("n").collect()]
    none = table.sparkSession.createDataFrame(
        [], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionByName, found) if found else none


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    if not n:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding")
    fitted = np.unique(_lift(np.array([r[0] for r in sample.collect()]), longest), axis=0)
    leaves = min(max(n // LIST_SIZE, 1), MOST_LISTS, max(len(fitted) // 8, 1))
    graph = CentroidGraph(balanced_centroids(fitted, leaves))
    stored = materialize(_assign(vectors, graph, longest, COPIES, COPY_RATIO, 1), "posting-lists")
    sizes = stored.groupBy("list").count().collect()
    blocks = np.ones(len(graph.centroids), dtype=np.int64)
    for row in sizes:
        blocks[row["list"]] = -(-row["count"] // BLOCK_ROWS)
    of_list = F.element_at(F.lit(blocks.tolist()).cast("array<bigint>"), F.col("list") + 1)
    stored = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_list))
    asked = _assign(queries, graph, 0.0, 64, READ_RATIO, LEAST_READ) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), of_list - 1)))

    def compare(asking, held):
        if not asking.num_rows or not held.num_rows:
            return _found([], [], [])
        ids = held.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, matrix = ids[order], _matrix(held)[order]
        found = [], [], []
        for query, vector in zip(asking.column("vec_id").to_pylist(), _matrix(asking)):
            score = np.einsum("d,nd->n", vector, matrix)
            score[ids == query] = -np.inf
            # a stable sort leaves equal scores in order of id
            best = np.argsort(-score, kind="stable")[:k]
            best = best[score[best] > -np.inf]
            for column, new in zip(found, (np.full(len(best), query), ids[best], score[best])):
                column.append(new)
        return _found(*found)

    found = asked.groupBy("list", "block").cogroup(stored.groupBy("list", "block")) \
        .applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _found(queries: list, ids: list, scores: list) -> pa.Table:
    none = [np.zeros(0)]
    return pa.table({"query_id": np.concatenate(none + queries).astype(np.int64),
                     "vec_id": np.concatenate(none + ids).astype(np.int64),
                     "score": np.concatenate(none + scores)})


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("embedding")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that makes squared lengths ``longest``; 0 adds a zero."""
    rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


def _assign(vectors: DataFrame, graph: CentroidGraph, longest: float, most: int, ratio: float,
            least: int) -> DataFrame:
    """One row per vector and list within ``ratio`` of its nearest list's distance."""
    def assign(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                rows = batch.slice(first, 1024)
                lists, gap = graph.search(_lift(_matrix(rows), longest), most)
                near = (gap <= ratio * gap[:, :1]) | (np.arange(gap.shape[1]) < least)
                row, column = np.nonzero(near & (lists >= 0))
                chosen = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[row, column], pa.int32()), *chosen.columns],
                    names=["list", "vec_id", "embedding"])

    return vectors.mapInArrow(assign, "list int, vec_id bigint, embedding array<double>")
