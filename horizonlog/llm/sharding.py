"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many points of a ring. A document hashes to a place on
the ring and belongs to the next point clockwise; if that point's shard is
full, it goes on to the next point of a shard with room. A shard's room is
fixed beforehand, so balance is guaranteed, and a changed corpus or shard
count moves few documents.

The ring has a fixed number of places. Spark counts the documents of each
place, the walk around the ring runs over those counts alone, and documents
then find their shard by their rank within their place. Work outside Spark
does not depend on the number of documents.
"""

from __future__ import annotations

import bisect
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACES = 1 << 14
POINTS_PER_SHARD = 64


def _points(spark: SparkSession, shards: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, in ring order."""
    nodes = spark.range(shards * POINTS_PER_SHARD).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(PLACES)).alias("place"),
        F.expr(f"int(id div {POINTS_PER_SHARD})").alias("shard"), "id")
    return [(r["place"], r["shard"]) for r in nodes.orderBy("place", "id").collect()]


def _walk(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> list[dict]:
    """Runs of documents of a place that stay together: their shard and first slot."""
    room, taken, runs = list(room), [0] * len(room), []
    for place in sorted(counts):
        left, rank = counts[place], 0
        at = bisect.bisect_left(points, (place, -1))
        while left:
            if at >= len(points):
                at = 0
            shard = points[at][1]
            if room[shard]:
                n = min(left, room[shard])
                runs.append({"place": place, "from_rank": rank, "to_rank": rank + n,
                             "shard": shard, "first_slot": taken[shard]})
                room[shard] -= n
                taken[shard] += n
                rank += n
                left -= n
                if not room[shard]:
                    points = [p for p in points if p[1] != shard]
                    at = bisect.bisect_left(points, (place, -1))
                    continue
            at += 1
    return runs


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Put every document into one of ``shards`` shards.

    With ``slack`` 0, shard sizes in documents differ by one at most; with
    more, a shard may hold ``1 + slack`` times the mean and fewer documents
    leave their first point. Returns ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 16), ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... within the
    shard). NULL texts count as empty. Repeated ids and NULL ids share a place
    and get slots of their own. Texts never leave the scan: only the columns
    above are shuffled.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be positive and slack not negative")
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    place_hash = F.xxhash64(F.lit("document"), "doc_id")
    facts = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), place_hash.alias("hash"),
        F.pmod(place_hash, F.lit(PLACES)).cast("int").alias("place"))
    counts = {r["place"]: r["n"] for r in docs.select(
        F.pmod(place_hash, F.lit(PLACES)).cast("int").alias("place"))
        .groupBy("place").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    room = [total // shards + (i < total % shards) for i in range(shards)]
    if slack:
        room = [-int(-(1 + slack) * total // shards)] * shards
    runs = json.dumps(_walk(counts, _points(spark, shards), room))
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(runs), "array<struct<place: int, from_rank: bigint, to_rank: bigint, "
                     "shard: int, first_slot: bigint>>")))
    in_place = Window.partitionBy("place").orderBy("hash", "doc_id", "text_crc32", "size")
    ranked = facts.withColumn("rank", F.row_number().over(in_place) - 1)
    # at most one run per place and one more per shard that fills up or takes overflow
    return ranked.join(F.broadcast(plan), "place") \
        .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))) \
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))
