"""Audit raw files as they land and keep a running quarantine of rejected ones.

Each micro-batch judges its files exactly as the batch audit does, with the
catalogs and set list read afresh, and appends the rejected ones to the
quarantine log under the batch id.  The file source checkpoint remembers which
files were judged, so a restart does not judge them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.context import ArchiveRun
from tessera.sinks import tables

VERDICT_COLUMNS = ["path", "set_id", "archive_type", "day", "n_rows", "error"]


def audit_batch(spark: SparkSession, root: str, batch: DataFrame, out: str, batch_id: int) -> None:
    run = ArchiveRun(spark, root, overrides={"raw_archives": batch})
    rejected = run.audit.where(F.col("error").isNotNull()).select(*VERDICT_COLUMNS)
    tables.write_quarantine(rejected, out, batch_id)


def start_audit_stream(spark: SparkSession, root: str, files: DataFrame, out: str, checkpoint: str,
                       available_now: bool = False, every: str = "1 minute") -> StreamingQuery:
    """Start auditing the raw files of the ``files`` stream into the quarantine log under ``out``."""
    writer = files.writeStream.foreachBatch(lambda df, batch_id: audit_batch(spark, root, df, out, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def quarantined_files(spark: SparkSession, out: str) -> DataFrame:
    """Every rejected file judged so far, once, with its latest verdict."""
    log = tables.read_log(spark, out, "quarantine")
    if log is None:
        return spark.createDataFrame(
            [], "path string, set_id string, archive_type string, day date, n_rows bigint, error string"
        )
    return tables.latest_by_key(log, ["path"]).select(*VERDICT_COLUMNS)
