"""Near copies, clusters and word runs against brute force on small rows."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from horizonlog.llm import minhash_copies, pivot_clusters, queries, word_runs

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "one", "One", "a b", "A\x0bB", "a b c", "é ü 漢字 é ü", "x " * 3000]


def _near_copy_texts():
    """Made-up word lists in chains of near copies, one of them long."""
    draw = random.Random(5)
    out = list(ODD)
    for n, copies in ((12, 4), (60, 6), (90, 60), (700, 5)):
        for _ in range(3):
            words = [str(draw.randrange(4000)) for _ in range(n)]
            for _ in range(copies):
                out.append(" ".join(words))
                for _ in range(n // 40 + draw.randrange(2)):
                    words[draw.randrange(n)] = str(draw.randrange(4000))
    return out


def _components(texts, size=2):
    sets = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))}
                    if words else set())
    root = list(range(len(sets)))
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


@pytest.mark.parametrize("block_runs", [minhash_copies.BLOCK_RUNS, 700])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block_runs):
    # with small blocks, groups of near copies are spread over many tasks
    monkeypatch.setattr(minhash_copies, "BLOCK_RUNS", block_runs)
    monkeypatch.setattr(minhash_copies, "SEEDS", 2)
    texts = _near_copy_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_shingles int").repartition(3)
    got = sorted(minhash_copies.near_copies(docs).collect())
    sizes, expected = _components(texts)
    assert [r["doc_id"] for r in got] == list(range(len(texts)))
    assert [r["n_shingles"] for r in got] == sizes
    assert [r["component_id"] for r in got] == expected
    assert [r["kept"] for r in got] == [r == i for i, r in enumerate(expected)]


def test_signatures_agree_as_often_as_sets_do():
    draw = np.random.default_rng(2)
    for n in (10, 1000):
        agree = []
        for _ in range(30):
            pool = draw.integers(0, 1 << 63, 3 * n, dtype=np.uint64)
            sets = [np.unique(pool[:2 * n]), np.unique(pool[n:])]
            bounds = np.cumsum([0, *map(len, sets)])
            a, b = minhash_copies.signatures(np.concatenate(sets), bounds)
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - 1 / 3) < 0.05


def test_no_documents_give_no_components(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_copies.near_copies(docs).count() == 0


def _plain_clusters(points, k, rounds):
    """Compare every vector with every centroid, in Python's integers."""
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in order[:k]]

    def nearest(point):
        return min((sum((x - y) ** 2 for x, y in zip(point, c)), i)
                   for i, c in enumerate(centroids))

    for _ in range(rounds):
        which = [nearest(p)[1] for _, p in points]
        for i in range(len(centroids)):
            own = [p for (_, p), w in zip(points, which) if w == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((v, *nearest(p)[::-1]) for v, p in points), centroids


def test_clusters_equal_plain_ones(spark):
    draw = random.Random(3)
    middles = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(9)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(middles)]) for i in range(900)]
    rows += [(7, rows[7][1]), (900, [0.0] * 5), (901, [1e30] * 5), (902, [-0.01] * 5)]
    odd = [(950, None), (951, [1.0]), (952, [None] * 5), (953, [float("nan")] * 5),
           (954, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int")
    vectors = pivot_clusters.integer_vectors(table.repartition(4), length=5, scale=64)
    most = pivot_clusters.LARGEST
    points = [(v, [int(np.floor(min(max(64 * x, -most), most))) for x in e]) for v, e in rows]
    assert sorted((r["vec_id"], r["point"]) for r in vectors.collect()) == sorted(points)
    got, centroids = pivot_clusters.cluster_vectors(vectors, clusters=12, rounds=3)
    expected, expected_centroids = _plain_clusters(points, 12, 3)
    assert sorted(map(tuple, got.collect())) == expected
    assert centroids.tolist() == expected_centroids
    few, centroids = pivot_clusters.cluster_vectors(vectors.where("vec_id < 3"), 12, 1)
    assert few.count() == len(centroids) == 3
    none, centroids = pivot_clusters.cluster_vectors(vectors.where("vec_id < 0"), 12, 1)
    assert none.count() == len(centroids) == 0


def test_pivot_distances_rule_centroids_out():
    draw = np.random.default_rng(4)
    middles = draw.integers(-500, 500, (16, 8))
    points = middles[draw.integers(0, 16, 3000)] + draw.integers(-9, 9, (3000, 8))
    pivots = pivot_clusters.distant_points(points, 8)
    gaps = [np.sqrt(pivot_clusters.squared_distances(x, pivots)) for x in (points, middles)]
    bound = np.abs(gaps[0][:, None] - gaps[1][None]).max(axis=2)
    which, best = pivot_clusters.nearest_centroids(points, gaps[0], middles, gaps[1])
    assert (best == pivot_clusters.squared_distances(points, middles).min(axis=1)).all()
    assert (bound <= np.sqrt(best)[:, None]).sum(axis=1).mean() < 2


def _plain_runs(words):
    """Every run, from the definition."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(end - q, start) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_word_runs_equal_plain_ones(spark):
    draw = random.Random(6)
    texts = [*ODD, "a b " * 2 + "a b a b c " * 5, "A a " * 9 + "a " * 7, " x" * 5, " x" * 6]
    for _ in range(600):
        words = []
        while len(words) < draw.choice([5, 40, 300]):
            part = [draw.choice("abcD") for _ in range(draw.choice([1, 2, 3, 7, 20]))]
            words += part * draw.choice([1, 1, 3, 5, 9])
            words = words[:len(words) - draw.randrange(3)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string").repartition(3)
    got = sorted(word_runs.find_word_runs(docs).collect())
    digests = {r["doc_id"]: r for r in queries.word_run_digests(docs).collect()}
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        words = re.findall(WORD, text or "")
        runs = _plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row["collapsed"] == collapsed
        digest = digests[row["doc_id"]]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (digest["n_runs"], digest["start"], digest["length"], digest["period"]) \
            == (len(runs), *best)
        assert digest["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert digest["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert digest["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()


def test_no_texts_give_no_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_runs.find_word_runs(docs).count() == 0
    runs, collapsed = word_runs._runs_and_texts(pa.array([], pa.string()))
    assert len(runs) == len(collapsed) == 0
