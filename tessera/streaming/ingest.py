"""Fragment raw archives continuously as they land.

Each micro-batch is one batch run over the files that arrived, with the catalogs
and the set list read afresh (so set changes apply from the next batch) and no
settle delay, because a file only reaches the stream once it is complete.

Which file owns an archive key does not depend on arrival order: a file replaces
the key's current owner only when it ranks before it (canonical before legacy,
then the smaller path) or is the owner itself delivered again.  The owners log
keeps every change; a winning file rewrites the fragments of its whole day, and
its manifest rows (0 rows for a rejected archive or an emptied series) settle
which fragment rows are published.  Rejected files go to the quarantine log.

Every write of a micro-batch is keyed by its batch id and overwrites only its own
partitions, and the file source checkpoint records which files were consumed,
so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import fragment
from tessera.plans.context import ArchiveRun
from tessera.settings import RunClock
from tessera.sinks import tables

KEY = ["set_id", "archive_type", "day"]
OWNER_COLUMNS = [*KEY, "path", "rank", "error"]


def _rank() -> Column:
    return F.when(F.col("layout") == "canonical", F.lit(0)).otherwise(F.lit(1))


def current_owners(spark: SparkSession, out: str, before_run: int | None = None) -> DataFrame | None:
    """The file that owns each archive key, from the owners log."""
    log = tables.read_log(spark, out, "owners")
    if log is None:
        return None
    if before_run is not None:
        log = log.where(F.col("run_id") < before_run)
    return tables.latest_by_key(log, KEY).select(*OWNER_COLUMNS)


def ingest_batch(spark: SparkSession, root: str, batch: DataFrame, out: str, batch_id: int) -> None:
    """Fragment one micro-batch of landed raw files into the tables under ``out``."""
    run = ArchiveRun(spark, root, clock=RunClock(now=datetime.max), overrides={"raw_archives": batch})
    keyed = run.inventory.where(F.col("set_id").isNotNull())
    best = keyed.groupBy(*KEY).agg(F.min(F.struct(_rank().alias("rank"), F.col("path"))).alias("b")).select(
        *KEY, "b.rank", "b.path"
    )
    owners = current_owners(spark, out, before_run=batch_id)
    if owners is not None:
        o = owners.select(*KEY, F.col("path").alias("o_path"), F.col("rank").alias("o_rank"))
        best = best.join(o, KEY, "left").where(
            F.col("o_path").isNull()
            | (F.col("path") == F.col("o_path"))
            | (F.struct("rank", "path") < F.struct("o_rank", "o_path"))
        ).select(*KEY, "rank", "path")
    winners = best.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen = run.keyed_raw.join(winners.select("path"), "path", "left_semi")
        cells = fragment.decoded_cells(chosen, run.catalog).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = fragment.normalize_values(fragment.fragment_records(cells, run.catalog), run.precision)
            tables.write_fragments(rows, out, batch_id)
            verdicts = run.audit.join(winners.select("path"), "path", "left_semi").select("path", "n_rows", "error")
            keys = winners.join(verdicts, "path", "left")
            series = keys.select(*KEY, F.explode(run.catalog.series_of(F.col("archive_type"))).alias("series"))
            counts = tables.written_rows(spark, out, batch_id).groupBy("set_id", "series", "day").agg(F.count(F.lit(1)).alias("n"))
            manifest = series.join(counts, ["set_id", "series", "day"], "left").select(
                *tables.MANIFEST_COLUMNS[:3], "series", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
            )
            tables.write_quarantine(
                run.audit.where(F.col("error").isNotNull()).select("path", *KEY, "n_rows", "error"), out, batch_id
            )
            tables._write_log(keys.select(*OWNER_COLUMNS), os.path.join(out, "owners"), batch_id)
            tables.write_manifest(manifest, out, batch_id)
        finally:
            cells.unpersist()
    finally:
        winners.unpersist()


def start_ingest_stream(spark: SparkSession, root: str, files: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False, every: str = "1 minute") -> StreamingQuery:
    """Start fragmenting the raw files of the ``files`` stream into the tables under ``out``.

    ``root`` holds the catalogs and the set list, re-read every micro-batch.
    With ``available_now`` the query processes what has landed and stops.
    """
    writer = files.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(spark, root, df, out, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def streamed_fragments(spark: SparkSession, out: str) -> DataFrame:
    """The fragments the stream has published so far."""
    return tables.published_fragments(spark, out)
