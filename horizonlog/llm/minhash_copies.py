"""Near-duplicate documents by one-permutation MinHash, confirmed on full sets.

A document's set holds its distinct runs of ``size`` words. Documents link when
the Jaccard similarity of their sets reaches the threshold, and a document's
component is everything it reaches over links.

1. One hash per word run deals the runs into bins, and each bin keeps its least
   value. An empty bin takes the value of a filled one, found by a walk that
   depends on the bin alone, so bins of two sets agree as often as the sets do.
2. Bins are joined in bands, and sets that agree in a whole band share a bucket.
   Each bucket is a star: its members link to its smallest set only. A bucket
   thus gives as many candidate edges as it has members, and within a batch of
   texts it is reduced to one row before anything is shuffled.
3. Sets that candidate edges connect are brought together in full. A set is
   compared with all others of its group, and only sets outside the group's
   largest component still have to be. So a large group of near copies is settled
   by a few comparisons, and no link that matters is lost.

A pair at the threshold of 0.8 misses all 48 bands with a probability of 5e-7.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.llm.components import connected_components, edge_stars
from horizonlog.llm.words import hash_words, mix, text_slices, window_hashes
from horizonlog.session import fresh_work_dir, materialize

BANDS, BAND_BINS = 48, 6
BINS = BANDS * BAND_BINS

# Word runs that one task compares; larger groups are spread over blocks of this size.
BLOCK_RUNS = 4_000_000
# Sets of a spread group's first block that are compared with all its blocks at once.
SEEDS = 64
# Group members up to this many (five longs each) are broadcast.
MOST_BROADCAST = 1_000_000

_SLICE_BYTES = 4 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def near_copies(docs: DataFrame, size: int = 2, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Every document's word run count and component.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored. Words are lower-cased in A-Z and split at ASCII white space. A text
    with fewer than ``size`` words has all its words as one run; a NULL text or
    one without words has an empty set, which links with nothing. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest
    doc_id) and ``kept``, true for that smallest one. An empty table gives an
    empty one.
    """
    docs = docs.select("doc_id", "text")
    stored = _store_signatures(docs, size)
    facts = stored.where("kind = 'document'").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("a").alias("fingerprint"))
    prints = facts.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"))
    groups = connected_components(_candidate_edges(stored))
    members = materialize(prints.join(
        groups.select(F.col("node").alias("fingerprint"), "root"), "fingerprint"), "members")
    linked = connected_components(_confirmed_links(docs, members, size, Fraction(threshold)))
    # stored, so that the join can split a fingerprint with very many copies
    component = materialize(prints.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("least")), "components")
    return facts.join(component, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))


def word_run_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word runs of every text in ascending order, and their bounds."""
    runs = window_hashes(hash_words(texts), size)
    text = np.repeat(np.arange(len(texts)), np.diff(runs.bounds))
    order = np.lexsort((runs.hashes, text))
    hashes, text = runs.hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]]
               + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``BINS`` values for each of some sets, none of them empty."""
    n_sets = len(bounds) - 1
    place = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    place += np.repeat(np.arange(n_sets), np.diff(bounds)) * BINS
    # hashes ascend within a set, so the first one in a bin is its least
    first = np.flatnonzero(np.diff(place, prepend=-1))
    values = np.zeros(n_sets * BINS, dtype=np.uint64)
    filled = np.zeros(n_sets * BINS, dtype=bool)
    values[place[first]], filled[place[first]] = hashes[first], True
    empty, step = np.flatnonzero(~filled), 0
    while len(empty):
        step += 1
        turn = np.full(len(empty), step, dtype=np.uint64) * _GOLDEN
        target = mix((empty % BINS).astype(np.uint64) + turn) % np.uint64(BINS)
        source = empty - empty % BINS + target.astype(np.int64)
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    return values.reshape(n_sets, BINS)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One number per set and band, from the band's place and its values."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for i in range(BAND_BINS):
        keys = mix(keys * _GOLDEN + values[:, i::BAND_BINS])
    return keys.view(np.int64)


def _store_signatures(docs: DataFrame, size: int) -> DataFrame:
    """Rows of three kinds, each in a folder of its own.

    ``document``: doc_id, n (set size) and a (fingerprint); ``bucket``: a (key)
    and b (the smallest set that a batch has there); ``edge``: sets a and b that
    share a bucket within a batch.
    """
    def sign(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text"), _SLICE_BYTES):
                yield from _sign_slice(batch.slice(first, last - first), size)

    path = fresh_work_dir(docs.sparkSession, "signatures")
    docs.mapInArrow(sign, "kind string, doc_id bigint, n bigint, a bigint, b bigint") \
        .write.partitionBy("kind").parquet(path)
    return docs.sparkSession.read \
        .schema("doc_id bigint, n bigint, a bigint, b bigint, kind string").parquet(path)


def _sign_slice(rows: pa.RecordBatch, size: int):
    hashes, bounds = word_run_sets(rows.column("text"), size)
    n = np.diff(bounds)
    prints = fingerprints(hashes, bounds)
    yield _typed_rows("document", len(n), doc_id=rows.column("doc_id"), n=n, a=prints)
    # copies within the slice are signed once
    once = np.unique(prints, return_index=True)[1]
    once = once[n[once] > 0]
    if not len(once):
        return
    chosen = np.zeros(len(n), dtype=bool)
    chosen[once] = True
    held = np.concatenate([[0], np.cumsum(n[chosen])])
    keys = band_keys(signatures(hashes[np.repeat(chosen, n)], held)).ravel()
    members = np.repeat(prints[chosen], BANDS)
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    hubs = members[np.flatnonzero(new)][np.cumsum(new) - 1]
    yield _typed_rows("bucket", int(new.sum()), a=keys[new], b=members[new])
    a, b = edge_stars(hubs[~new], members[~new])
    yield _typed_rows("edge", len(a), a=a, b=b)


def _typed_rows(kind: str, rows: int, /, **columns) -> pa.RecordBatch:
    names = ["doc_id", "n", "a", "b"]
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * rows, pa.string()),
         *(pa.array(columns[c], pa.int64()) if isinstance(columns.get(c), np.ndarray)
           else columns.get(c, pa.nulls(rows, pa.int64())) for c in names)],
        names=["kind", *names])


def _candidate_edges(stored: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between sets, a star for each bucket."""
    buckets = stored.where("kind = 'bucket'").select(F.col("a").alias("bucket"), "b")
    hubs = buckets.groupBy("bucket").agg(F.min("b").alias("a"), F.max("b").alias("other")) \
        .where("a <> other").select("bucket", "a")
    across = buckets.join(hubs, "bucket").where("a <> b").select("a", "b").distinct()
    return stored.where("kind = 'edge'").select("a", "b").unionByName(across)


def _confirmed_links(docs: DataFrame, members: DataFrame, size: int,
                     threshold: Fraction) -> DataFrame:
    """Links ``(a, b)`` between doc_ids that connect all linked members of each group."""
    spark = docs.sparkSession
    n_members, n_runs = members.agg(F.count("*"), F.sum("n")).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                -(-(n_runs or 0) // BLOCK_RUNS))
    spread = members.groupBy("root").agg(
        F.ceil(F.sum("n") / F.lit(BLOCK_RUNS)).cast("int").alias("blocks")).where("blocks > 1")
    spread = materialize(spread, "spread-groups")
    placed = members.join(spread, "root", "left").select(
        "node", "fingerprint", "root", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    if n_members <= MOST_BROADCAST:
        placed = F.broadcast(placed)

    def gather(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text"), _SLICE_BYTES):
                rows = batch.slice(first, last - first)
                hashes, bounds = word_run_sets(rows.column("text"), size)
                same = fingerprints(hashes, bounds) == rows.column("fingerprint").to_numpy()
                held = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("root", "blocks", "node")),
                     pa.array(held, pa.binary())],
                    names=["root", "blocks", "node", "runs"]).filter(pa.array(same))

    def link(table):
        roots = table.column("root").to_numpy()
        order = np.argsort(roots, kind="stable")
        sets = _Sets(table.take(pa.array(order)))
        ends = np.flatnonzero(np.diff(roots[order], append=roots[order][-1] + 1)) + 1
        links = [sets.connect(a, b, threshold) for a, b in zip([0, *ends[:-1]], ends)]
        return _links(links)

    sets = docs.join(placed, docs["doc_id"] == placed["node"]) \
        .select("text", "fingerprint", "root", "blocks", "node") \
        .mapInArrow(gather, "root bigint, blocks int, node bigint, runs binary")
    if spread.isEmpty():
        return sets.groupBy(F.pmod(F.xxhash64("root"), F.lit(tasks))) \
            .applyInArrow(link, "a bigint, b bigint")
    sets = materialize(sets.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")),
                       "group-sets")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))) \
        .otherwise(F.lit(tasks) + F.abs(F.xxhash64("root", "block") / 4).cast("bigint"))
    links = materialize(sets.groupBy(task).applyInArrow(link, "a bigint, b bigint"), "links")
    return links.unionByName(_links_across(sets.where("blocks > 1"), links, threshold))


def _links_across(sets: DataFrame, links: DataFrame, threshold: Fraction) -> DataFrame:
    """Links between the blocks of spread groups.

    Some sets of the first block are compared with all blocks, which joins most of
    a group of near copies. What is still outside the group's largest component
    is then compared with all of the group.
    """
    first = Window.partitionBy("root").orderBy(F.xxhash64("node"), "node")
    seeds = sets.where("block = 0").withColumn("turn", F.row_number().over(first)) \
        .where(F.col("turn") <= SEEDS).drop("turn")
    found = materialize(_compare_with_group(sets, seeds, threshold), "seed-links")
    reached = connected_components(links.unionByName(found)).withColumnRenamed("root", "component")
    known = sets.select("root", "node").join(reached, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    known = materialize(known, "spread-components")
    largest = known.groupBy("root", "component").count().groupBy("root") \
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = known.join(largest, "root").where("component <> largest").select("node")
    return found.unionByName(
        _compare_with_group(sets, sets.join(outside, "node", "left_semi"), threshold))


def _compare_with_group(sets: DataFrame, probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Links between probes and all sets of their groups, in tasks of bounded size."""
    parts = probes.groupBy("root").agg(
        F.ceil(F.sum(F.octet_length("runs")) / F.lit(8 * BLOCK_RUNS)).cast("int").alias("parts"))
    asking = probes.join(parts, "root") \
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int")) \
        .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select("root", "block", "part", "node", "runs")
    held = sets.join(parts, "root") \
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))) \
        .select(*(F.col(c).alias(c) for c in ("root", "block", "part", "node", "runs")))

    def compare(asked, block):
        if not asked.num_rows or not block.num_rows:
            return _links([])
        both = _Sets(pa.concat_tables([asked.select(["node", "runs"]),
                                       block.select(["node", "runs"])]))
        return _links([both.near(i, asked.num_rows, len(both.nodes), threshold)
                       for i in range(asked.num_rows)])

    key = ["root", "block", "part"]
    return asking.groupBy(*key).cogroup(held.groupBy(*key)) \
        .applyInArrow(compare, "a bigint, b bigint")


def _links(pairs: list) -> pa.Table:
    none = np.zeros(0, dtype=np.int64)
    a, b = (np.concatenate([none, *(p[i] for p in pairs)]) for i in range(2))
    if len(a):
        a, b = edge_stars(a, b)
    return pa.table({"a": a, "b": b})


class _Sets:
    """Word run sets of a task, with runs as small numbers."""

    def __init__(self, table: pa.Table):
        self.nodes = table.column("node").to_numpy()
        held = [np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()]
        self.sizes = np.array([len(x) for x in held], dtype=np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        distinct, runs = np.unique(np.concatenate(held), return_inverse=True)
        self.runs = runs.astype(np.int32)
        self.mark = np.zeros(len(distinct), dtype=np.int32)

    def _similar(self, i: int, first: int, last: int, threshold: Fraction) -> np.ndarray:
        """Sets from ``first`` to ``last`` that reach the threshold with set ``i``."""
        own = self.runs[self.bounds[i]:self.bounds[i + 1]]
        self.mark[own] = 1
        start = self.bounds[first]
        common = np.add.reduceat(self.mark[self.runs[start:self.bounds[last]]],
                                 self.bounds[first:last] - start)
        self.mark[own] = 0
        p, q = threshold.numerator, threshold.denominator
        # common / (all - common) >= p / q
        return first + np.flatnonzero(common * (p + q) >= p * (self.sizes[first:last] + len(own)))

    def near(self, i: int, first: int, last: int, threshold: Fraction):
        found = self._similar(i, first, last, threshold)
        return np.full(len(found), self.nodes[i]), self.nodes[found]

    def connect(self, first: int, last: int, threshold: Fraction):
        """Links that connect all linked sets from ``first`` to ``last``.

        Every link between components has an end outside the largest one, so it is
        enough to compare the sets there.
        """
        component = np.arange(last - first)
        waiting = np.ones(last - first, dtype=bool)
        links = []
        while True:
            largest = np.bincount(component).argmax()
            outside = np.flatnonzero(waiting & (component != largest))
            if not len(outside):
                break
            i = outside[0]
            waiting[i] = False
            found = self._similar(first + i, first, last, threshold) - first
            joined = np.unique(component[found])
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
                links.append((np.full(len(found), self.nodes[first + i]),
                              self.nodes[first + found]))
        if not links:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*links))
