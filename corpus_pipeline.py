"""Prepare training sequences from raw documents, one stored stage after another.

Toxic and poor documents go, one of each group of near copies stays, secrets
are masked, and what is left is packed into sequences. Every stage but the last
returns documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizonlog.llm import ngram_join, packing, quality_rules, secret_scan, toxicity
from horizonlog.llm.queries import SEQUENCE_TOKENS, TOXIC_FROM, read_documents
from horizonlog.session import materialize
from horizonlog.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches 0.7; learns from the ``labels`` table."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels), TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents beyond the limits of their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group; texts without words all stay."""
    groups = ngram_join.ngram_components(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in every text, and count its characters anew."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(docs, SEQUENCE_TOKENS, end_id=1)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is stored and read again."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
