"""Joins, files, packing, shards and searches against brute force on small rows."""

import os
import random
import re
import zlib
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from horizonlog.llm import (ngram_join, packing, piece_sampling, posting_lists, sharding,
                            token_files)
from horizonlog.llm.components import connected_components
from horizonlog.llm.direct_codes import DirectCodes, encode_ids
from horizonlog.llm.token_ids import encoder, vocabulary_path
from horizonlog.session import fresh_work_dir

ODD = [None, "", " \n ", "one", "One", "a b c d", "a b c d", "It's 12 o'clock<|endoftext|> X",
       "H̱i İstanbul ΣΑΣ a b ▁x café CAFÉ x² _foo_ 漢字", "word " * 3000, "é" * 500]


def _texts():
    """Made-up word lists with copies, near copies and chains of them."""
    draw = random.Random(1)
    out = list(ODD)
    for _ in range(12):
        words = [str(draw.randrange(5000)) for _ in range(draw.choice([12, 60, 450, 700]))]
        for _ in range(5):
            out.append(" ".join(words))
            for _ in range(len(words) // 60 + draw.randrange(2)):
                words[draw.randrange(len(words))] = str(draw.randrange(5000))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(_texts())],
                                 "doc_id long, text string, piece string").repartition(3)


def _components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(docs, small_chunks):
    sets = []
    for text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words
                    else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(len(sets), links)
    got = {r["doc_id"]: r for r in ngram_join.ngram_components(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(sets))] == expected
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


def test_sets_of_unlike_sizes_are_linked_at_a_low_threshold(spark):
    # 501 and 399 n-grams, all of the smaller set in the larger: similarity 0.796
    words = [f"w{i}" for i in range(505)]
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:403]))],
                                 "doc_id long, text string")
    rows = ngram_join.ngram_components(pair, threshold=Fraction(7, 10)).collect()
    assert {(r["n_shingles"], r["component_id"]) for r in rows} == {(501, 1), (399, 1)}


def test_components_of_a_path_and_an_empty_graph(spark):
    path = [(i, i + 1) for i in range(30)] + [(50, 51), (7, 7)]
    edges = spark.createDataFrame(path, "a long, b long")
    for chunk in (4, 1000):
        got = {r["node"]: r["root"] for r in connected_components(edges, chunk).collect()}
        assert got == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("top", [1, 200, 256, 70_000, 1 << 32])
def test_direct_codes_give_back_any_id(top):
    ids = np.random.default_rng(top).integers(0, top, 3000, dtype=np.uint64)
    codes = DirectCodes(encode_ids(ids))
    assert (codes.slice(0, 3000) == ids).all() and (codes.slice(511, 1025) == ids[511:1025]).all()
    assert [codes[i] for i in (0, 7, 8, 511, 512, 2999)] == ids[[0, 7, 8, 511, 512, 2999]].tolist()
    assert len(DirectCodes(encode_ids(np.zeros(0, int)))) == 0


def test_cached_encoding_equals_the_tokenizer():
    encode = encoder(vocabulary_path())
    ids, bounds = encode.encode(pa.array(_texts()))
    for text, a, b in zip(_texts(), bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == encode.tokenizer.encode(
            text or "", add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "RUN_TOKENS", 500)
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, end_id=2)
    rows = token_files.document_digests(token_files.read_token_files(spark, path)) \
        .orderBy("start").collect()
    encode, start = encoder(vocabulary_path()).tokenizer.encode, 0
    for doc_id, (row, text) in enumerate(zip(rows, _texts(), strict=True)):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids),
                              zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_packing_is_gapless_and_near_the_bound(docs):
    pieces = packing.token_pieces(docs, 512, end_id=1)
    rows = packing.pack_pieces(pieces, 512, partition_tokens=4096).collect()
    assert len(rows) == pieces.count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    lengths = np.array([r["length"] for r in rows])
    assert len(sequences) <= packing.lower_bound(lengths, 512) + 1
    assert packing.pack_pieces(pieces.limit(0), 512).count() == 0


def test_packing_never_gathers_awkward_lengths_in_one_partition(spark):
    """Lengths that leave free space in almost every sequence."""
    draw = np.random.default_rng(2)
    lengths = draw.integers(900, 1400, 6000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)],
                                   "doc_id bigint, length bigint")
    rows = packing.pack_pieces(pieces, 4096, partition_tokens=400_000).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(lengths)))
    fill = rows.groupby("sequence_id")["length"].sum()
    assert fill.max() <= 4096
    assert len(fill) <= 1.01 * len(np.unique(packing.best_fit(lengths, 4096)[0]))
    # the upper half of a sequence's number names the partition that packed it
    assert fill.groupby(fill.index // 2 ** 32).sum().max() < 2 * 400_000


def test_pieces_are_those_of_the_tokenizer(docs):
    ids_of = Tokenizer.from_file(vocabulary_path(None)).encode
    expected = {}
    for r in docs.collect():
        ids = np.array(ids_of(r["text"] or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = ids[start:start + 512]
            expected[r["doc_id"], piece] = (start, len(part), zlib.crc32(part.tobytes()))
    got = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"])
           for r in packing.token_pieces(docs, 512, end_id=1).collect()}
    assert got == expected


def test_lower_bound_counts_items_that_cannot_share():
    assert packing.lower_bound(np.array([60] * 5), 100) == 5
    assert packing.lower_bound(np.array([40] * 5), 100) == 3
    assert packing.lower_bound(np.array([100, 1]), 100) == 2


def test_shards_are_balanced_and_move_little(docs, spark):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    shards = sharding.assign_shards(ids, 7).collect()
    for shard in range(7):
        slots = sorted(r["slot"] for r in shards if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (714, 715)
    assert {r["size"] for r in shards} == {18}
    before = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(ids, 7, 0.2).collect()}
    after = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(ids, 8, 0.2).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)
    odd = sharding.assign_shards(docs, 3).where("doc_id < 3").collect()
    assert {(r["size"], r["text_crc32"]) for r in odd} >= {(16, 0)}
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_sampled_pieces_are_lossless_and_reproducible(docs):
    first = {r["doc_id"]: r for r in piece_sampling.sample_pieces(docs).collect()}
    again = {r["doc_id"]: r for r in piece_sampling.sample_pieces(docs.repartition(5)).collect()}
    other = {r["doc_id"]: r for r in piece_sampling.sample_pieces(docs, seed=1).collect()}
    assert all(r["lossless"] for r in first.values())
    assert first == again
    assert first != other


def test_sampling_follows_the_lattice():
    sampler = piece_sampling.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"],
                                                       piece_sampling.DEFAULT_PIECES))
    ids, bounds = sampler.encode(pa.array(["the"] * 20_000), np.arange(20_000, dtype=np.uint64))
    seen = {}
    for a, b in zip(bounds[:-1], bounds[1:]):
        cut = tuple(ids[a:b].tolist())
        seen[cut] = seen.get(cut, 0) + 1
    log_p = {i: p for i, p in sampler.log_p.values()}
    weight = {cut: np.exp(sum(log_p[i] for i in cut)) for cut in seen}
    for cut, n in seen.items():
        expected = 20_000 * weight[cut] / sum(weight.values())
        assert abs(n - expected) < 6 * np.sqrt(expected) + 5


def test_long_runs_and_unknown_characters_are_sampled_like_short_ones():
    sampler = piece_sampling.sampler(piece_sampling.piece_file())
    texts = ["the" * 300, "\U0001F600" * 3, "a\u2581b", "  \n\n x ", "", None, "anderen" * 40]
    keys = np.arange(len(texts), dtype=np.uint64)
    ids, bounds = sampler.encode(pa.array(texts), keys)
    assert sampler.decode(ids, bounds) == [t or "" for t in texts]
    for i, text in enumerate(texts):
        alone, _ = sampler.encode(pa.array([text], pa.string()), keys[i:i + 1])
        assert alone.tolist() == ids[bounds[i]:bounds[i + 1]].tolist()


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 8)).round(3)
    vectors[50:150] = vectors[50]                       # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] \
        + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in posting_lists.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    exact = vectors.astype(np.float32).astype(float)
    assert set(got) == set(range(0, 300, 20))
    for query, found in got.items():
        score = np.einsum("d,nd->n", exact[query], exact)
        score[query] = -np.inf
        assert [found[k] for k in range(1, 6)] == np.argsort(-score, kind="stable")[:5].tolist()
    assert posting_lists.nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_vectors_are_searched_among_those_of_their_length(spark):
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(size=3 if i % 3 else 5).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = posting_lists.nearest_neighbours(table, table.where("vec_id < 4"), 2).collect()
    for query in range(4):
        same = [(-float(np.dot(v, rows[query][1])), i) for i, v in rows
                if i != query and len(v) == len(rows[query][1])]
        found = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == query)
        assert [v for _, v in found] == [i for _, i in sorted(same)[:2]]


def test_search_over_many_lists_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_SIZE", 16)
    draw = np.random.default_rng(10)
    middles = draw.normal(size=(30, 16))
    vectors = middles[draw.integers(0, 30, 3000)] + 0.5 * draw.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    got = posting_lists.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect()
    found = 0
    for query in range(0, 3000, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        found += len(set(np.argsort(-score)[:10].tolist())
                     & {r["vec_id"] for r in got if r["query_id"] == query})
    assert found >= 0.9 * 150 * 10
