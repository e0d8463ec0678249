"""Turn crawled documents into tokenized training data, one stored table per stage.

Every stage is a function of (session, documents, data folder).  All but the last
return documents with unchanged columns, extra ones included; the last returns token
ids.  A null text counts as an empty one, and a null in any other column is a value
of its own.  Every row is a document, also with a repeated ``doc_id`` or none, so of
repeated rows the near-duplicate stage keeps one.  Without documents every stage
returns an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import jobs, mixing, near_duplicates, pieces, quality_classifier, quality_rules
from tessera.llm.frames import read_table, stored


BATCH_BYTES = 8 << 20


def hold_less_text(spark: SparkSession) -> None:
    """Hand documents to Python in small batches, as one executor's workers serve all stages after each other."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current rule policy."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifiers, learned from the folder's labels, find harmful or worthless."""
    hold_less_text(spark)
    return quality_classifier.keep_classified(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    hold_less_text(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that small sources weigh more."""
    return mixing.mix_sources(docs, number=None)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    hold_less_text(spark)
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenizing", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
