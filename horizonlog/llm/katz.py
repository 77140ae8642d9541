"""Katz backoff bigram model: trained on part of a corpus, scoring all of it.

The probability of a word after another is its Good-Turing discounted count
over the first word's count if the pair was seen in training. Otherwise the
model backs off to the word's own probability, times a weight that makes the
probabilities after each word sum to exactly one. A word's own probability is
its count plus one half over all counts, with one more slot for unseen words.

The counts live in tables partitioned by hash, and no table is ever gathered.
Texts are cut into blocks. A block asks each table partition for the counts of
its distinct words and pairs and gets them back in the order it asked, so a
reply holds counts alone. Backoff weights are summed per word in a second set
of partitions, and a block asks there once for each word it backs off from.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.llm.words import hash_words, mix, text_slices
from horizonlog.session import materialize

BLOCK_BYTES = 10 << 20
_SLICE_BYTES = 2 << 20

# The end of a text, which is counted as a word, and what stands before its first word.
_END, _BEGIN = np.uint64(0x1D8AF3B5), np.uint64(0x2C1E5A97)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

# Counts of counts are kept up to here; Turing's estimate is used up to _DIRECT.
_MOST_COUNT, _DIRECT = 60, 5


def score_texts(docs: DataFrame) -> DataFrame:
    """Log probability (base 10) of every text under a model of the ``learn`` rows.

    ``docs`` has ``doc_id``, ``text`` and boolean ``learn``; NULL ``learn``
    counts as false. Words are lower-cased in A-Z and split at ASCII white
    space, and each text ends with an end word; a NULL or empty text is that
    word alone. Returns one row per document, repeated ids included:
    ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (words seen in training),
    ``train_tokens``, ``base_score`` (words on their own) and ``score``. If
    nothing is there to learn from, every word has probability one.
    """
    spark = docs.sparkSession
    blocks = materialize(_make_blocks(docs), "text-blocks")
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    ranges = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (32 << 20)),
                 1 << 16)
    replies = materialize(_count_keys(blocks, ranges), "ngram-counts")
    model = _Model(replies.where("block < 0").select("range", "stats").collect(), ranges)
    return _score_blocks(blocks, replies.where("block >= 0"), model, ranges)


def _make_blocks(docs: DataFrame) -> DataFrame:
    def make(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(first, last - first)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema) as writer:
                    writer.write_batch(rows)
                data = sink.getvalue()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([data.size], pa.int64()),
                     pa.array([zstandard.ZstdCompressor(3).compress(data)], pa.binary())],
                    names=["n_bytes", "rows"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.coalesce("learn", F.lit(False)).alias("learn")) \
        .mapInArrow(make, "n_bytes bigint, rows binary") \
        .withColumn("block", F.monotonically_increasing_id())


class _Tokens:
    """A block's tokens and the tokens before them."""

    def __init__(self, packed: bytes):
        data = zstandard.ZstdDecompressor().decompress(packed)
        rows = pa.ipc.open_stream(data).read_all().combine_chunks()
        texts = rows.column("text").combine_chunks()
        # a slice at a time, as splitting takes several times the memory of its result
        found = [hash_words(texts.slice(first, last - first))
                 for first, last in text_slices(texts, _SLICE_BYTES)]
        self.doc_ids = rows.column("doc_id").to_pylist()
        self.learn = rows.column("learn").to_numpy()
        self.n_tokens = np.concatenate([np.diff(f.bounds) for f in found]) + 1
        self.ends = np.cumsum(self.n_tokens) - 1
        self.words = np.full(self.ends[-1] + 1, _END)
        inside = np.ones(len(self.words), dtype=bool)
        inside[self.ends] = False
        self.words[inside] = np.concatenate([f.hashes for f in found])

    def history(self) -> np.ndarray:
        history = np.concatenate([[_BEGIN], self.words[:-1]])
        history[self.ends[:-1] + 1] = _BEGIN
        return history

    def pairs(self) -> np.ndarray:
        keys = mix(self.history())
        keys *= _GOLDEN
        keys += self.words
        return mix(keys)


def _by_partition(distinct: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of ascending keys by the table partition that counts them, and its bounds."""
    partition = (distinct & np.uint64(0xFFFF)).astype(np.int32) % ranges
    order = np.argsort(partition, kind="stable").astype(np.int32)
    return order, np.searchsorted(partition[order], np.arange(ranges + 1))


def _requests(keys: np.ndarray, learn: np.ndarray, ranges: int):
    """Per partition: distinct keys without their 16 lowest bits, and training counts."""
    learned = np.sort(keys[learn])
    distinct = np.unique(keys)
    counts = (np.searchsorted(learned, distinct, side="right")
              - np.searchsorted(learned, distinct)).astype("<u4")
    order, ends = _by_partition(distinct, ranges)
    for i in np.flatnonzero(np.diff(ends)).tolist():
        part = order[ends[i]:ends[i + 1]]
        short = (distinct[part] >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)
        yield i, short[:, :6].tobytes(), counts[part].tobytes()


class _Keys:
    """Where distinct keys first occur, in the order that ``_requests`` asks for them."""

    def __init__(self, keys: np.ndarray, ranges: int):
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        order, _ = _by_partition(distinct, ranges)
        place = np.empty_like(order)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.first, self.which = first[order], place[which]


def _count_keys(blocks: DataFrame, ranges: int) -> DataFrame:
    """Training counts of every block's keys: words in the first ranges, then pairs."""
    def ask(batches):
        for batch in batches:
            for block, packed in zip(*(batch.column(i).to_pylist() for i in range(2))):
                tokens = _Tokens(packed)
                learn = np.repeat(tokens.learn, tokens.n_tokens)
                # words are done with before pairs are made
                for shift, keys in ((0, lambda: tokens.words), (ranges, tokens.pairs)):
                    for rows in batched(_requests(keys(), learn, ranges), 64):
                        parts, short, counts = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([shift + part for part in parts], pa.int32()),
                             pa.array([block] * len(parts), pa.int64()),
                             pa.array(short, pa.binary()), pa.array(counts, pa.binary())],
                            names=["range", "block", "keys", "counts"])

    def count(key, table):
        counts = [np.frombuffer(x, "<u4") for x in table.column("counts").to_pylist()]
        ends = np.cumsum([len(x) for x in counts])
        short = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, 6)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, :6] = short
        counts = np.concatenate(counts).astype(np.int64)
        distinct, which = np.unique(keys.view("<u8").ravel(), return_inverse=True)
        total = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
        # the lowest bit marks the one block that answers for a key seen in training
        learned = np.flatnonzero(counts)
        owner = np.zeros(len(counts), dtype=np.int64)
        owner[learned[np.unique(which[learned], return_index=True)[1]]] = 1
        reply = (total[which] * 2 + owner).astype("<u8" if total.max() >> 31 else "<u4")
        tag = reply.dtype.str.encode()
        stats = [int(total.sum()), int((total > 0).sum()),
                 *np.bincount(total[(total > 0) & (total <= _MOST_COUNT)],
                              minlength=_MOST_COUNT + 1)[1:].tolist()]
        n = table.num_rows
        return pa.table({
            "block": pa.concat_arrays([table.column("block").combine_chunks(),
                                       pa.array([-1], pa.int64())]),
            "range": pa.array([key[0].as_py()] * (n + 1), pa.int32()),
            "reply": pa.array([tag + x.tobytes() for x in np.split(reply, ends[:-1])] + [None],
                              pa.binary()),
            "stats": pa.array([None] * n + [stats], pa.list_(pa.int64()))})

    return blocks.select("block", "rows") \
        .mapInArrow(ask, "range int, block bigint, keys binary, counts binary") \
        .groupBy("range").applyInArrow(
            count, "block bigint, range int, reply binary, stats array<bigint>")


class _Model:
    """Corpus totals, word probabilities and discounted pair counts."""

    def __init__(self, stats: list, ranges: int):
        words = np.sum([r["stats"] for r in stats if r["range"] < ranges] or
                       [[0] * (_MOST_COUNT + 2)], axis=0)
        pairs = np.sum([r["stats"] for r in stats if r["range"] >= ranges] or
                       [[0] * (_MOST_COUNT + 2)], axis=0)
        self.n_tokens, self.n_words = int(words[0]), int(words[1])
        self.total = self.n_tokens + 0.5 * (self.n_words + 1)
        self.slope, self.turing = good_turing(pairs[2:])

    def word(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / self.total

    def discounted(self, count: np.ndarray) -> np.ndarray:
        """The count that a pair keeps; always below the count itself."""
        count = np.maximum(count, 1)
        smooth = count * (1 + 1 / count) ** (self.slope + 1)
        return np.where(count <= _DIRECT, self.turing[np.minimum(count, _DIRECT)], smooth)


def good_turing(counts_of_counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Slope of the log-linear fit to counts of counts, and discounted counts 0 to 5.

    ``counts_of_counts[r - 1]`` pairs were seen r times. Turing's estimate
    ``(r + 1) n[r + 1] / n[r]`` holds for low counts where it lies between 0
    and r; elsewhere the fit's estimate does, whose slope is kept below -1.1 so
    that every count is discounted.
    """
    n = np.asarray(counts_of_counts, dtype=float)
    r = np.arange(1, len(n) + 1)
    seen = n > 0
    slope = -2.0
    if seen.sum() > 1:
        slope = float(np.polyfit(np.log(r[seen]), np.log(n[seen]), 1)[0])
    slope = min(slope, -1.1)
    kept = np.zeros(_DIRECT + 1)
    for i in range(1, _DIRECT + 1):
        turing = (i + 1) * n[i] / n[i - 1] if n[i - 1] else 0.0
        kept[i] = turing if 0 < turing < i else i * (1 + 1 / i) ** (slope + 1)
    return slope, kept


def _score_blocks(blocks: DataFrame, replies: DataFrame, model: _Model, ranges: int) -> DataFrame:
    """Score what each block can score itself, then add the backoff weights it asks for.

    A block asks for a word's weight once, however often it needs it.
    """
    def score(key, texts, counts):
        block = key[0].as_py()
        if not texts.num_rows:
            raise ValueError(f"counts for block {block}, which has no texts")
        tokens = _Tokens(texts.column("rows")[0].as_py())
        n_docs = len(tokens.doc_ids)
        doc = np.repeat(np.arange(n_docs, dtype=np.uint32), tokens.n_tokens)
        got = {r: np.frombuffer(x, x[:3].decode(), offset=3).astype(np.int64) for r, x in
               zip(counts.column("range").to_pylist(), counts.column("reply").to_pylist())}
        of_word = np.concatenate([got[r] for r in sorted(got) if r < ranges]) >> 1
        of_pair = np.concatenate([got[r] for r in sorted(got) if r >= ranges])
        owned, of_pair = (of_pair & 1).astype(bool), of_pair >> 1
        word_count = of_word[_Keys(tokens.words, ranges).which]
        before = np.concatenate([[0], word_count[:-1]])
        # as many texts begin as end
        before[np.concatenate([[0], tokens.ends[:-1] + 1])] = word_count[tokens.ends[0]]
        pairs = _Keys(tokens.pairs(), ranges)
        pair_count, first = of_pair[pairs.which], pairs.first[owned]
        del pairs
        lower = model.word(word_count)
        log_word = np.log10(lower)
        seen = pair_count > 0
        log_score = log_word.copy()
        log_score[seen] = np.log10(model.discounted(pair_count[seen]) / before[seen])
        known, base, total = (np.bincount(doc, x, n_docs) for x in
                              (word_count > 0, log_word, log_score))
        # the share of each history's probability that its seen pairs take
        history = tokens.history()
        words, which = np.unique(history[first], return_inverse=True)
        taken = np.bincount(which, model.discounted(pair_count[first]) / before[first])
        others = np.bincount(which, lower[first])
        order, ends = _by_partition(words, ranges)
        # words to back off from
        unseen = np.flatnonzero(~seen & (before > 0))
        asked, which = np.unique(history[unseen], return_inverse=True)
        ask_order, ask_ends = _by_partition(asked, ranges)
        place = np.empty_like(ask_order)
        place[ask_order] = np.arange(len(asked), dtype=np.int32)
        facts = pa.table({
            "doc_id": pa.array(tokens.doc_ids, pa.int64()), "learn": tokens.learn,
            "n_tokens": tokens.n_tokens, "n_known": known.astype(np.int64), "base_score": base,
            "score": total})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, facts.schema) as writer:
            writer.write_table(facts)
        rows = [(-1, sink.getvalue().to_pybytes(), doc[unseen].tobytes(),
                 place[which].tobytes(), None)]
        for i in np.flatnonzero(np.diff(ends) + np.diff(ask_ends)).tolist():
            own = order[ends[i]:ends[i + 1]]
            rows.append((i, words[own].tobytes(), taken[own].tobytes(), others[own].tobytes(),
                         asked[ask_order[ask_ends[i]:ask_ends[i + 1]]].tobytes()))
        parts, *packed = zip(*rows)
        return pa.table([pa.array([block] * len(rows), pa.int64()), pa.array(parts, pa.int32()),
                         *(pa.array(x, pa.binary()) for x in packed)],
                        names=["block", "range", "a", "b", "c", "asked"])

    def weigh(table):
        words, taken, others = (
            np.concatenate([np.frombuffer(x, kind) for x in table.column(c).to_pylist()])
            for c, kind in (("a", np.uint64), ("b", np.float64), ("c", np.float64)))
        words, which = np.unique(words, return_inverse=True)
        left, free = (1 - np.bincount(which, x, len(words)) for x in (taken, others))
        weights = np.log10(left / free)
        return pa.table({
            "block": table.column("block"), "range": table.column("range"),
            "weights": pa.array([weights[np.searchsorted(words, np.frombuffer(x, np.uint64))]
                                 .tobytes() for x in table.column("asked").to_pylist()],
                                pa.binary())})

    def add_weights(own, weighed):
        facts = pa.ipc.open_stream(own.column("a")[0].as_py()).read_all()
        doc, place = (np.frombuffer(own.column(c)[0].as_py(), np.uint32) for c in ("b", "c"))
        found = weighed.sort_by("range").column("weights").to_pylist()
        weights = np.frombuffer(b"".join(found), np.float64)
        more = np.bincount(doc, weights[place], facts.num_rows)
        return facts.set_column(facts.num_columns - 1, "score", pa.array(
            facts.column("score").to_numpy() + more))

    scored = materialize(
        blocks.select("block", "rows").groupBy("block")
        .cogroup(replies.select("block", "range", "reply").groupBy("block"))
        .applyInArrow(score, "block bigint, range int, a binary, b binary, c binary, asked binary"),
        "block-scores")
    weights = scored.where("range >= 0").groupBy("range") \
        .applyInArrow(weigh, "block bigint, range int, weights binary")
    return scored.where("range < 0").select("block", "a", "b", "c").groupBy("block") \
        .cogroup(weights.groupBy("block")) \
        .applyInArrow(add_weights, "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, "
                                   "base_score double, score double") \
        .withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint")) \
        .select("doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score")
