"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces are dealt into partitions and packed there by best-fit decreasing. Dual
feasible functions give a lower bound on the sequences each partition needs.
Where the packing meets the bound it is proven best and stays; partitions with
a gap hand the documents of their sequences with free space on, and so does
every partition with its emptiest sequence. Those documents are mixed and
packed again, in as many partitions as they fill. After a few rounds only the
emptiest sequences are handed on, until one partition holds what is left.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.llm.token_ids import encoder, vocabulary_path
from horizonlog.llm.words import text_slices
from horizonlog.session import materialize

# Tokens dealt into one partition, on average.
PARTITION_TOKENS = 1 << 24
# Rounds after which partitions with a gap hand on all their sequences with free space.
EXCHANGES = 3


def token_pieces(docs: DataFrame, capacity: int, end_id: int,
                 vocabulary: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode every text, append ``end_id`` and cut what is longer than ``capacity``.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers) and, if asked for, ``ids``. A NULL or empty text
    is one piece of its end id.
    """
    file = vocabulary_path(vocabulary)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" \
        + ", ids array<bigint>" * keep_ids

    def cut(batches):
        ids_of = encoder(file).encode
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for first, last in text_slices(batch.column("text")):
                rows = batch.slice(first, last - first)
                ids, ends = ids_of(rows.column("text"))
                doc_ids = rows.column("doc_id").to_pylist()
                out = []
                for doc_id, a, b in zip(doc_ids, ends[:-1].tolist(), ends[1:].tolist()):
                    tokens = np.concatenate([ids[a:b].astype("<u4"), end])
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        part = tokens[start:start + capacity]
                        out.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                                    *([part] if keep_ids else [])))
                columns = list(zip(*out))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                         pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tolist() for x in c] if i == 5 else c, types[i])
                     for i, c in enumerate(columns)],
                    names=[part.split()[0] for part in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's sequence and offset, and the sequences' fill.

    Sequences with equal free space are interchangeable, so they are kept in
    one stack per free space, and a bit mask finds the smallest that fits.
    """
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled, open_mask = [], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = open_mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                open_mask ^= 1 << free
        else:
            free, chosen = capacity, len(filled)
            filled.append(0)
        sequence[i], offset[i] = chosen, filled[chosen]
        filled[chosen] += length
        free -= length
        if free:
            by_free[free].append(chosen)
            open_mask |= 1 << free
    return sequence, offset, np.array(filled, dtype=np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs, from two families of dual feasible functions.

    The first counts items above ``capacity - e`` as whole sequences and drops
    those below ``e``, for every ``e`` up to half the capacity. The second
    rounds an item's share ``x`` to ``floor((k + 1) x) / k``, unless
    ``(k + 1) x`` is whole.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    weight = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    e = np.arange(0, capacity // 2 + 1)
    big = number[capacity] - number[capacity - e]
    middle = weight[capacity - e] - np.where(e > 0, weight[np.maximum(e - 1, 0)], 0)
    best = int(np.max(big + -(-middle // capacity)))
    size = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * size
        # in units of 1 / (k * capacity), to stay exact
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def pack_pieces(pieces: DataFrame, capacity: int,
                partition_tokens: int = PARTITION_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one sequence lie back to back from offset 0. Other columns stay.
    An empty table stays empty.
    """
    if partition_tokens < 2 * capacity:
        raise ValueError("a partition must hold more than one sequence")
    rows = materialize(pieces.withColumn("_item", F.monotonically_increasing_id()), "pieces")
    waiting, done, turn = rows.select("_item", "length"), None, 0
    while True:
        tokens = waiting.agg(F.sum("length")).first()[0] or 0
        n_parts = max(math.ceil(tokens / partition_tokens), 1)
        packed = materialize(_pack_partitions(waiting, capacity, n_parts, turn), "packing")
        stays = F.lit(n_parts == 1) | ~F.col("emptiest") & ~(F.col("gap") & F.lit(turn < EXCHANGES))
        settled = packed.where(stays).drop("emptiest", "gap")
        done = settled if done is None else done.unionByName(settled)
        if n_parts == 1:
            break
        waiting, turn = packed.where(~stays).select("_item", "length"), turn + 1
    return rows.join(done.drop("length"), "_item").drop("_item")


def _pack_partitions(items: DataFrame, capacity: int, n_parts: int, turn: int) -> DataFrame:
    """Pack each partition; marks its emptiest sequence, and free space it might not need."""
    def pack(key, table):
        lengths = table.column("length").to_numpy()
        sequence, offset, fill = best_fit(lengths, capacity)
        gap = (fill < capacity) & (len(fill) > lower_bound(lengths, capacity))
        number = ((turn << 24) + key[0].as_py() << 32) + sequence
        return pa.table({"_item": table.column("_item"), "length": table.column("length"),
                         "sequence_id": pa.array(number, pa.int64()),
                         "offset": pa.array(offset, pa.int64()),
                         "emptiest": pa.array(sequence == np.argmin(fill)),
                         "gap": pa.array(gap[sequence])})

    return items.withColumn("part", F.pmod(F.xxhash64("_item", F.lit(turn)), F.lit(n_parts))) \
        .groupBy("part").applyInArrow(
            pack, "_item bigint, length bigint, sequence_id bigint, offset bigint, "
                  "emptiest boolean, gap boolean")
