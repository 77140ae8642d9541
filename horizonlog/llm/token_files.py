"""Corpus token files: all documents' ids in document order, randomly addressable.

A token folder holds Parquet rows of coded runs (see ``direct_codes``). Runs
are written by Spark's own committer, so a lost executor leaves no half-written
file, and any store that Spark writes to will do.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonlog.llm.direct_codes import DirectCodes, encode_ids
from horizonlog.llm.token_ids import encoder, vocabulary_path
from horizonlog.llm.words import text_slices

# Ids in one coded run; a longer document is a run of its own.
RUN_TOKENS = 1 << 20

_RUN_SCHEMA = ("part int, first_token long, doc_ids array<bigint>, n_tokens array<bigint>, "
               "codes binary")


def write_token_files(docs: DataFrame, path: str, end_id: int,
                      vocabulary: str | None = None) -> None:
    """Encode every text, append ``end_id`` to it and write all ids by ascending doc_id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text is its end id alone. Documents without an id come first; rows
    with equal ids are kept, ordered by their ids' bytes. Texts are encoded
    where they are read, and only ids are shuffled, to ranges of doc_id cut at
    its quantiles.
    """
    spark, file = docs.sparkSession, vocabulary_path(vocabulary)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / n_parts for i in range(1, n_parts)] or [0.5]
    bounds = docs.select(F.percentile_approx("doc_id", cuts, 10 * n_parts)).first()[0] or []
    bounds = np.unique(np.array(bounds, dtype=np.int64)) if n_parts > 1 else np.zeros(0, np.int64)

    def encode(batches):
        ids_of = encoder(file).encode
        for batch in batches:
            for first, last in text_slices(batch.column("text")):
                rows = batch.slice(first, last - first)
                ids, ends = ids_of(rows.column("text"))
                doc_ids = rows.column("doc_id")
                part = np.searchsorted(bounds, doc_ids.fill_null(-(1 << 63)).to_numpy())
                tokens = [ids[a:b].astype("<u4").tobytes() if ids.itemsize > 2
                          else ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), doc_ids, pa.array(tokens, pa.binary())],
                    names=["part", "doc_id", "tokens"])

    def pack(batches):
        width = encoder(file).dtype
        end = np.array([end_id], dtype=np.uint32)
        part, before, held, doc_ids, lengths = None, 0, [], [], []

        def run():
            ids = np.concatenate(held)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([encode_ids(ids)], pa.binary())],
                names=["part", "first_token", "doc_ids", "n_tokens", "codes"])

        for batch in batches:
            for at, doc_id, tokens in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (at != part or sum(lengths) >= RUN_TOKENS):
                    yield run()
                    before = before + sum(lengths) if at == part else 0
                    held, doc_ids, lengths = [], [], []
                part = at
                held += [np.frombuffer(tokens, width).astype(np.uint32), end]
                doc_ids.append(doc_id)
                lengths.append(len(held[-2]) + 1)
        if held:
            yield run()

    docs.select("doc_id", "text") \
        .mapInArrow(encode, "part int, doc_id bigint, tokens binary") \
        .repartitionById(n_parts, "part").sortWithinPartitions("part", "doc_id", "tokens") \
        .mapInArrow(pack, _RUN_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Runs of a token folder with ``start``, the number of ids before each run.

    The starts of the ranges are summed from one row per range; there are no
    more ranges than the shuffle partitions of the session that wrote them.
    """
    runs = spark.read.schema(_RUN_SCHEMA).parquet(path)
    size = F.expr("aggregate(n_tokens, 0L, (total, n) -> total + n)")
    parts = runs.groupBy("part").agg(F.sum(size).alias("size")).orderBy("part").collect()
    starts, total = {}, 0
    for row in parts:
        starts[row["part"]] = total
        total += row["size"]
    offsets = [starts.get(i, 0) for i in range(max(starts, default=0) + 1)]
    return runs.withColumn("start", F.col("first_token") + F.element_at(
        F.lit(offsets).cast("array<bigint>"), F.col("part") + 1))


def document_digests(runs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the document's ids, end id included, as
    little-endian unsigned 32-bit integers, read through the codes' directory.
    """
    def digest(batches):
        for batch in batches:
            for doc_ids, lengths, codes, start in zip(
                    *(batch.column(i).to_pylist() for i in range(4))):
                reader = DirectCodes(codes)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [zlib.crc32(reader.slice(a, b).astype("<u4").tobytes())
                        for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + begins, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return runs.select("doc_ids", "n_tokens", "codes", "start").mapInArrow(
        digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
