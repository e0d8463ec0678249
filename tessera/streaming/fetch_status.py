"""The latest download outcome of every archive key, maintained from the log as a stream.

The stream keeps per-key state in Spark's state store: repeated log rows are
dropped by attempt id, and each archive key accumulates its GET attempt count,
the latest GET attempt (by requested time, then attempt id), whether any GET
succeeded, and whether a HEAD probe of that day answered 200.  Late rows simply
update their key.  Changed keys are appended to a status log per micro-batch;
the view labels each key's latest attempt with the same rule as the batch
classification, whose probe facts come from the state rows of the probed days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.catalog import LayoutCatalog, first_history_day
from tessera.operators.fetches import outcome_of, probe_context
from tessera.sinks import tables
from tessera.sources.tables import ArchiveTables
from tessera.settings import clock_of

KEY = ["set_id", "archive_type", "day"]


def key_state(log: DataFrame) -> DataFrame:
    """Per-archive-key aggregates of a (streaming or static) download log."""
    is_get = F.col("method") == "GET"
    return (
        log.dropDuplicates(["attempt_id"])
        .groupBy(*KEY)
        .agg(
            F.count(F.when(is_get, F.col("attempt_id"))).alias("n_attempts"),
            F.max(F.when(is_get, F.col("requested_at"))).alias("last_at"),
            F.max(
                F.when(is_get, F.struct("requested_at", "attempt_id", "http_status", "content_length"))
            ).alias("last_get"),
            F.max(is_get & (F.col("http_status") == 200) & (F.col("content_length") > 0)).alias("ever_ok"),
            F.max((F.col("method") == "HEAD") & (F.col("http_status") == 200)).alias("head_ok"),
        )
    )


def _write_changes(df: DataFrame, batch_id: int, out: str) -> None:
    tables._write_log(df, os.path.join(out, "status"), batch_id)


def start_fetch_status_stream(log_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                              every: str = "1 minute") -> StreamingQuery:
    """Start maintaining per-key download state from ``log_stream`` into ``out``."""
    writer = (
        key_state(log_stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_changes(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def status_view(spark: SparkSession, root: str, state: DataFrame) -> DataFrame:
    """Label the latest GET attempt of every key of ``state`` (one row per key)."""
    t = ArchiveTables(spark, root)
    catalog = LayoutCatalog(t.archive_layouts, t.layout_columns)
    clock = clock_of(spark)
    history = first_history_day(t.set_series, t.series_ranges, catalog, clock.timeframe_ms)
    probes = state.where(F.col("head_ok")).select(*KEY)
    context = probe_context(history, probes)
    gets = state.where(F.col("n_attempts") > 0).join(context, ["set_id", "archive_type"], "left")
    outcome = outcome_of(
        catalog, clock.as_of, F.col("last_get.http_status"), F.col("last_get.content_length"), F.col("day"),
        F.col("no_history"), F.col("probed"), F.col("archive_type"),
    )
    return gets.select(
        *KEY, "n_attempts", "last_at", outcome.alias("last_outcome"), F.col("ever_ok").cast("boolean").alias("ever_ok")
    )


def streamed_fetch_status(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The per-key download status maintained so far by the stream writing to ``out``."""
    log = tables.read_log(spark, out, "status")
    if log is None:
        return spark.createDataFrame(
            [], "set_id string, archive_type string, day date, n_attempts bigint, last_at timestamp, "
            "last_outcome string, ever_ok boolean"
        )
    return status_view(spark, root, tables.latest_by_key(log, KEY))
