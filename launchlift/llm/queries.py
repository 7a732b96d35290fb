"""Jobs over the tables of a folder, ``job(spark, folder)``: one for each text and vector operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.llm import (
    corpus, lattice, line_templates, packing, pieces, quality, secrets, simhash, topk, toxicity, warc, whitening,
)
from launchlift.session import output_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted without the held-out labels."""
    docs = table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        corpus.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, distance=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a digest of those, and all spans."""
    docs = corpus.keyed_texts(table(spark, folder, "documents"))
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("spans"))
    kinds = F.transform("spans", lambda s: s["kind"])
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        *[
            (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
            for k, name in enumerate(secrets.KINDS[:3])
        ],
        F.sha2(secrets.written(base), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted without the held-out labels."""
    docs = table(spark, folder, "documents")
    model = quality.train_quality(docs, table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model, at_cut=0.3)
    return scored.select(
        "doc_id",
        corpus.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to others with a cosine of 0.9 or more, and its group."""
    return lattice.near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads, and list what the archives hold."""
    path = output_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's eight leading principal components, scaled to unit variance."""
    rows = table(spark, folder, "embeddings")
    return whitening.whiten(rows.select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector")))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the ten others with the largest inner product, out of all vectors."""
    rows = table(spark, folder, "embeddings")
    rows = rows.select("vec_id", whitening.fixed_point(F.col("embedding"), 1024).alias("vector"))
    return topk.top_products(rows, F.col("vec_id") % 100 == 0, k=10)
