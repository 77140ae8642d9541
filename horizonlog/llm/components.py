"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.session import materialize

# Edges that one task reduces to stars.
CHUNK_EDGES = 4_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node it is connected to.

    Chunks of edges are first reduced to stars on their own, which leaves one
    edge per node and chunk. If there are several chunks, large-star and
    small-star steps join them until all edges form stars. These steps only
    keep edges to smaller neighbours, so a node with very many neighbours is
    aggregated before it is shuffled and never gathered into one task. Every
    step is written out, so lineage stays short. Loops and repeated edges are
    allowed. Returns ``node`` and ``root``; an empty table gives an empty one.
    """
    edges = materialize(edges.where("a <> b").select("a", "b"), "edges")
    chunks = max(-(-edges.count() // chunk_edges), 1)
    stars = materialize(edges.repartition(chunks)
                        .mapInArrow(_reduce_chunk, "node bigint, root bigint"), "stars")
    seen = None
    while chunks > 1:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))) \
            .first()
        if state == seen:
            break
        seen = state
        stars = materialize(_large_star(_small_star(stars)), "stars")
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _reduce_chunk(batches):
    parts = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches]
    if parts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in edge_stars(*np.concatenate(parts, axis=1))],
            names=["node", "root"])


def edge_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges but the smallest of its component, and that smallest."""
    nodes, index = np.unique(np.stack([a, b]), return_inverse=True)
    a, b = index.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, before[side], least)
            np.minimum.at(root, side, least)
        root = root[root]
        if (root == before).all():
            break
    leaf = root != np.arange(len(nodes))
    return nodes[leaf], nodes[root[leaf]]


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    # each edge is looked at from its smaller end, whose larger neighbour it leads to
    return stars.join(least.withColumnRenamed("node", "root"), "root") \
        .select("node", F.least("root", "least").alias("root")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    return stars.join(least, "node").where("root <> least") \
        .select(F.col("root").alias("node"), F.col("least").alias("root")) \
        .unionByName(least.select("node", F.col("least").alias("root"))).distinct()
