"""Ready-to-run jobs of (spark, data folder) for training-data preparation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import fingerprints, language_model, mixing, pieces, quality_classifier, quality_rules, ranked_search, sharding, top_k, whitening
from tessera.llm import near_duplicates as near_dup
from tessera.llm.frames import read_table


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file of a tokenizer folder (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document once, and judge it by the current rule policy."""
    return quality_rules.apply_policy(quality_rules.quality_ledger(read_table(spark, folder, "documents")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat and drop documents so that small sources weigh more, in one random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 16 shards of near equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k.top_k_products(top_k.integer_vectors(read_table(spark, folder, "embeddings")), "vec_id % 100 = 0")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), piece_model())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, a tenth of them held out from training."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dup.near_duplicate_classes(read_table(spark, folder, "documents"))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by classifiers learned from the labelled ones."""
    return quality_classifier.classify_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the class of documents with fingerprints like it."""
    return fingerprints.fingerprint_components(read_table(spark, folder, "documents"))
