"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hapstats.llm import (
    centroids,
    decontamination,
    language,
    language_model,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    suffixes,
    token_counts,
    whitening,
)

FOLDS = 5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """Fold 0 to 4 of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the current policies."""
    ledger = quality_rules.quality_ledger(read(spark, folder, "documents"))
    failures = F.col("failures")
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(failures, "base-1")).alias("base_failed"),
        quality_rules.passes(failures, "web-1").alias("kept"), "failures")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw fold 0."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).filter(fold() != 0)
    scored = quality_classifier.quality_scores(docs, quality_classifier.train(docs, labels))
    return scored.select("row.doc_id", (fold("row.doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    cleaned = line_dedup.drop_boilerplate(read(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "row.source", "text", "dropped_lines")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of byte tokens."""
    bins = packing.pack(read(spark, folder, "documents"), packing.byte_tokens())
    return bins.select("*", F.col("segments.doc_id").alias("doc_ids"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw fold 0."""
    docs = read(spark, folder, "documents")
    predicted = language.predict(docs, language.train(docs.filter(fold() != 0)))
    return predicted.select("row.doc_id", (fold("row.doc_id") == 0).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), max_bits=2, shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return suffixes.repeated_passages(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches, and all spans."""
    docs = read(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != secrets.LIKELY)
    return found.select("row.doc_id", *map(count, secrets.KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models that never saw fold 1."""
    docs = read(spark, folder, "documents")
    scored = language_model.score(docs, docs.filter(fold() != 1))
    return scored.select("doc_id", (fold() == 1).alias("held_out"), *scored.columns[1:])


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a tokenizer's JSON file; the default lies in the folder ``TOKENIZER_DIR``.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.token_counts(read(spark, folder, "documents"), file)
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, after three rounds of k-means."""
    by_hash = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = centroids.k_means(read(spark, folder, "embeddings"), by_hash, dims=64, k=16, rounds=3)
    return found.select("row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row per component."""
    vectors = read(spark, folder, "embeddings")
    model = whitening.fit(vectors, dims=64, components=16)
    found = whitening.whiten(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                        "whitened", shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
