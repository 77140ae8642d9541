"""Corpus jobs over a folder of tables (``<folder>/<table>.parquet``).

Every function takes ``(spark, tables_dir)``, reads whole tables and returns a
DataFrame. Parameters are the ones for production use.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonlog.llm import (katz, minhash_copies, ngram_join, packing, piece_sampling,
                            pivot_clusters, posting_lists, quality_rules, secret_scan, sharding,
                            token_files, toxicity, word_runs)
from horizonlog.session import fresh_work_dir, materialize
from horizonlog.sources.tables import table_path

SEQUENCE_TOKENS = 4096
SHARDS = 40
TOXIC_FROM = 0.7


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def near_duplicate_components(spark, tables_dir) -> DataFrame:
    """Every document's component of texts with 80 % of their five-word runs in common."""
    return ngram_join.ngram_components(read_documents(spark, tables_dir))


def token_file_digests(spark, tables_dir) -> DataFrame:
    """Write the corpus as token files and read every document's place and checksum back."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, tables_dir), path, end_id=2)
    return token_files.document_digests(token_files.read_token_files(spark, path))


def packed_sequences(spark, tables_dir) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    pieces = packing.token_pieces(read_documents(spark, tables_dir), SEQUENCE_TOKENS, end_id=1)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def document_shards(spark, tables_dir) -> DataFrame:
    """Put every document into one of 40 shards of equal document counts."""
    shards = sharding.assign_shards(read_documents(spark, tables_dir), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark, tables_dir) -> DataFrame:
    """Score all documents with a bigram model trained on four fifths of them."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = katz.score_texts(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def quality_verdicts(spark, tables_dir) -> DataFrame:
    """Measure every document and judge it by the limits of its language and source."""
    docs = read_documents(spark, tables_dir)
    measured = quality_rules.measure_documents(docs.select("doc_id", "text", "lang", "source"))
    stored = materialize(measured.drop("text"), "quality-measures")
    return quality_rules.judge_documents(stored).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def secret_spans(spark, tables_dir) -> DataFrame:
    """Every document's secrets: counts by known form, and all spans."""
    found = secret_scan.find_secrets(read_documents(spark, tables_dir).select("doc_id", "text"))
    known = F.filter("spans", lambda x: x["kind"] < len(secret_scan.FORMS))
    counts = {f"n_{kind}": secret_scan.count_kind(F.col("spans"), kind)
              for kind in secret_scan.FORMS}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark, tables_dir) -> DataFrame:
    """Score every document; a third of the ids is held out of training."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def embedding_neighbours(spark, tables_dir) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return posting_lists.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20)


def sampled_segmentations(spark, tables_dir) -> DataFrame:
    """One sampled segmentation of every document, the same on every run."""
    return piece_sampling.sample_pieces(read_documents(spark, tables_dir))


def near_copy_components(spark, tables_dir) -> DataFrame:
    """Every document's component of texts with 80 % of their word pairs in common."""
    return minhash_copies.near_copies(read_documents(spark, tables_dir))


def embedding_clusters(spark, tables_dir) -> DataFrame:
    """Put every embedding into one of 16 clusters; distances are in 64ths, squared."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = pivot_clusters.integer_vectors(table, length=64, scale=64)
    assigned, centroids = pivot_clusters.cluster_vectors(vectors, clusters=16, rounds=3)
    assigned = materialize(assigned, "clusters")
    # one row per cluster
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = [(number, sums.get(number, 0), sum(sums.values()),
              hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
             for number, centroid in enumerate(centroids)]
    facts = spark.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Each document's most repeated run, and digests of all its runs and its collapsed text."""
    found = word_runs.find_word_runs(docs)
    # runs are in order of start and period, so the first of equals stays
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda x: F.concat(
        F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
