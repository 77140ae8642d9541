"""Near-duplicate documents by a prefix-tree join of their word n-gram sets.

A document's set holds its distinct runs of ``size`` words. Two documents link
when the Jaccard similarity of their sets reaches the threshold; a document's
component is everything it reaches over links.

How links are found without comparing all pairs, and without losing one:

1. Equal sets are collapsed to one fingerprint.
2. N-grams are counted over the whole corpus. Two linked sets miss at most
   ``n - ceil(t * n)`` n-grams of each other. So a set with more n-grams that
   nobody shares has no partner, and for any other, a shared one must be among
   its rarest: the prefix of the set in global order of frequency. Long sets
   only use the lower half of the hash range for this; an n-gram is in that
   half for all sets or for none.
3. Sets that share a prefix n-gram form a group. Each group's sets become a
   prefix tree, rarest n-gram first, which its sets are matched against level
   by level. Sets with the same beginning share the overlap counted so far,
   and a subtree is cut once the n-grams left cannot lift any set in it to the
   threshold.

N-grams are 64-bit hashes. Counting and grouping travel as packed arrays, one
row per hash range and batch of texts.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.llm.components import connected_components, edge_stars
from horizonlog.llm.prefix_tree import link_sets
from horizonlog.llm.words import hash_words, mix, text_slices, window_hashes
from horizonlog.session import materialize

# Sets from LONG n-grams are matched on those in the lower half of the hash range,
# sets up to LONG / threshold on all, sets between on both. So any two sets that
# can reach the threshold are matched in one way at least.
LONG = 400
_HALF = np.uint64(1 << 63)

# Stands for a NULL doc_id in packed arrays.
_NO_ID = -(1 << 63)

# A group of more n-grams than this is matched block against block.
BLOCK_NGRAMS = 4_000_000


def ngram_components(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)
                     ) -> DataFrame:
    """Every document's n-gram count and component.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are lower-cased in A-Z and split at ASCII white space. A text with
    fewer than ``size`` words has all its words as one n-gram; a NULL text or
    one without words has an empty set, which links with nothing. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id of the
    component.
    """
    threshold = Fraction(threshold)
    if not Fraction(2, 3) <= threshold < 1:
        raise ValueError("the threshold must be at least 2/3 and below 1")
    docs = docs.select("doc_id", "text")
    facts = materialize(_count_ngrams(docs, size, math.ceil(LONG / threshold)), "ngram-counts")
    sets = facts.where("ngram is null").select("doc_id", "fingerprint", "n_ngrams", "n_low")
    groups = _candidate_groups(facts, threshold)
    links = _match_groups(docs, sets, groups, size, threshold)
    reached = connected_components(links)
    keyed = sets.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = keyed.where("n_ngrams > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return keyed.join(smallest, "root", "left").select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"),
        F.when(F.col("n_ngrams") > 0, F.col("least")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text in ascending order, and their bounds."""
    grams = window_hashes(hash_words(texts), size)
    text = np.repeat(np.arange(len(texts)), np.diff(grams.bounds))
    order = np.lexsort((grams.hashes, text))
    hashes, text = grams.hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit number per set; equal sets have equal numbers."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    n = np.diff(bounds).astype(np.uint64)
    return mix(total[bounds[1:]] - total[bounds[:-1]] + n)


def _count_ngrams(docs: DataFrame, size: int, most_short: int) -> DataFrame:
    """Two kinds of rows: one per document, and one per shared n-gram of each set.

    Document rows have ``doc_id``, ``fingerprint``, ``n_ngrams`` and ``n_low``,
    the n-grams in the lower half of the hash range. Shared n-grams have ``ngram``,
    ``fingerprint`` and ``n_sets``, the number of different sets they are in.
    """
    spark = docs.sparkSession
    # enough hash ranges that one range's n-grams stay small in memory
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // (64 << 20))

    def deal(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text")):
                rows = batch.slice(first, last - first)
                yield from _deal_batch(rows, size, ranges, most_short)

    def count(table):
        columns = [np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
                   for name, kind in (("ngrams", "<u8"), ("sets", "<u8"))]
        ngrams, sets = columns
        order = np.lexsort((sets, ngrams))
        ngrams, sets = ngrams[order], sets[order]
        new = np.ones(len(ngrams), dtype=bool)
        new[1:] = (ngrams[1:] != ngrams[:-1]) | (sets[1:] != sets[:-1])
        ngrams, sets = ngrams[new], sets[new]
        first = np.ones(len(ngrams), dtype=bool)
        first[1:] = ngrams[1:] != ngrams[:-1]
        counts = np.diff(np.append(np.flatnonzero(first), len(ngrams)))
        counts = np.repeat(counts, counts)
        shared = counts > 1
        n = int(shared.sum())
        return pa.table({
            "doc_id": pa.nulls(n, pa.int64()), "ngram": ngrams[shared].view(np.int64),
            "fingerprint": sets[shared].view(np.int64), "n_ngrams": pa.nulls(n, pa.int64()),
            "n_low": pa.nulls(n, pa.int64()), "n_sets": counts[shared].astype(np.int64)})

    def merge(key, table):
        if key[0].as_py() >= 0:
            return count(table)
        parts = table.column("ngrams").to_pylist()
        doc_ids, prints, n_ngrams, n_low = np.concatenate(
            [np.frombuffer(x, np.int64).reshape(4, -1) for x in parts], axis=1)
        n = len(doc_ids)
        return pa.table({
            "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID), "ngram": pa.nulls(n, pa.int64()), "fingerprint": prints,
            "n_ngrams": n_ngrams, "n_low": n_low, "n_sets": pa.nulls(n, pa.int64())})

    return docs.mapInArrow(deal, "range int, ngrams binary, sets binary") \
        .groupBy("range").applyInArrow(
            merge, "doc_id bigint, ngram bigint, fingerprint bigint, n_ngrams bigint, "
                   "n_low bigint, n_sets bigint")


def _candidate_groups(facts: DataFrame, threshold: Fraction) -> DataFrame:
    """``node`` (a fingerprint) and ``root``: sets that share a prefix n-gram."""
    allowed = F.expr(f"n_ngrams - (n_ngrams * {threshold.numerator} + "
                     f"{threshold.denominator - 1}) div {threshold.denominator}")
    shared = facts.where("ngram is not null").select(
        "ngram", "fingerprint", "n_sets", F.expr("ngram & 1").alias("kind"))
    sizes = facts.where("ngram is null and n_ngrams > 0").groupBy("fingerprint").agg(
        F.first("n_ngrams").alias("n_ngrams"), F.first("n_low").alias("n_low"))
    one_set = Window.partitionBy("fingerprint", "kind")
    ranked = shared.withColumn("n_shared", F.count("*").over(one_set)) \
        .withColumn("place", F.row_number().over(one_set.orderBy("n_sets", "ngram")))
    unshared = F.when(F.col("kind") == 1, F.col("n_ngrams")).otherwise(F.col("n_low")) \
        - F.col("n_shared")
    prefix = ranked.join(sizes, "fingerprint").where(F.col("place") <= allowed - unshared + 1) \
        .select("ngram", "fingerprint")
    least = prefix.groupBy("ngram").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")) \
        .where("n > 1").select("ngram", "a")
    return connected_components(prefix.join(least, "ngram").select(
        "a", F.col("fingerprint").alias("b")))


def _match_groups(docs: DataFrame, sets: DataFrame, groups: DataFrame, size: int,
                  threshold: Fraction) -> DataFrame:
    """Links ``(a, b)`` between fingerprints that connect all linked sets."""
    spark = docs.sparkSession
    members = materialize(
        sets.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"),
                                        F.first("n_ngrams").alias("n_ngrams"))
        .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint"), "members")
    n_members, n_grams = members.agg(F.count("*"), F.sum("n_ngrams")).first()
    blocks = F.ceil(F.col("total") / F.lit(BLOCK_NGRAMS)).cast("int")
    totals = members.groupBy("root").agg(F.sum("n_ngrams").alias("total")) \
        .select("root", blocks.alias("blocks"))
    members = members.join(totals, "root").withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                -(-(n_grams or 0) // BLOCK_NGRAMS))
    # a small group goes into one task with others, a large one into all pairs of its blocks
    pairs = F.expr("transform(sequence(0, blocks - 1), i -> "
                   "struct(root, least(i, block) as low, greatest(i, block) as high))")
    bins = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("root"), F.lit(tasks)))) \
        .otherwise(F.transform(pairs, lambda p: F.lit(tasks) + F.abs(F.xxhash64(p) / 4)
                               .cast("bigint")))
    members = members.select("doc_id", "fingerprint", "root", bins.alias("bins"))
    if n_members <= 1_000_000:
        members = F.broadcast(members)

    def gather(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text")):
                rows = batch.slice(first, last - first)
                hashes, bounds = _sets(rows.column("text"), size)
                same = _fingerprints(hashes, bounds).view(np.int64) \
                    == rows.column("fingerprint").to_numpy()
                held = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("bins"), rows.column("root"), rows.column("fingerprint"),
                     pa.array(held, pa.binary())],
                    names=["bins", "root", "fingerprint", "ngrams"]).filter(pa.array(same))

    def link(table):
        held = [np.frombuffer(x, np.uint64) for x in table.column("ngrams").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in held])])
        prints = table.column("fingerprint").to_numpy()
        a, b = link_sets(table.column("root").to_numpy(), np.concatenate(held), bounds, threshold)
        # one row per linked set, however many links it has
        a, b = edge_stars(prints[a], prints[b])
        return pa.table({"a": a, "b": b})

    return docs.join(members, "doc_id") \
        .mapInArrow(gather, "bins array<bigint>, root bigint, fingerprint bigint, ngrams binary") \
        .select(F.explode("bins").alias("bin"), "root", "fingerprint", "ngrams") \
        .groupBy("bin").applyInArrow(link, "a bigint, b bigint")


def _deal_batch(rows: pa.RecordBatch, size: int, ranges: int, most_short: int):
    """Split a batch's sets by hash range; ranges below 0 carry the documents."""
    hashes, bounds = _sets(rows.column("text"), size)
    n = np.diff(bounds)
    prints = _fingerprints(hashes, bounds)
    text = np.repeat(np.arange(len(n)), n)
    is_low = hashes < _HALF
    low = np.bincount(text[is_low], minlength=len(n))
    # copies within the batch count once
    _, once = np.unique(prints, return_index=True)
    chosen = np.zeros(len(n), dtype=bool)
    chosen[once] = True
    # long sets' n-grams are kept apart from short sets' by the lowest bit
    short = chosen[text] & (n <= most_short)[text]
    long = chosen[text] & (n >= LONG)[text] & is_low
    grams = np.concatenate([hashes[short] | np.uint64(1), hashes[long] & ~np.uint64(1)])
    owner = np.concatenate([text[short], text[long]])
    where = (mix(grams) % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(where, kind="stable")
    grams, owners = grams[order], prints[owner[order]]
    ends = np.searchsorted(where[order], np.arange(ranges + 1))
    full = np.flatnonzero(np.diff(ends))
    doc_ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
    facts = np.stack([doc_ids, prints.view(np.int64), n, low])
    home = int(mix(prints[:1])[0] % np.uint64(ranges)) if len(prints) else 0
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1 - home, *full.tolist()], pa.int32()),
         pa.array([facts.astype(np.int64).tobytes(),
                   *(grams[ends[i]:ends[i + 1]].tobytes() for i in full)], pa.binary()),
         pa.array([b"", *(owners[ends[i]:ends[i + 1]].tobytes() for i in full)], pa.binary())],
        names=["range", "ngrams", "sets"])
