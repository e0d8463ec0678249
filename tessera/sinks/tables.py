"""The published fragments table and the logs that make its updates safe.

Layout under one output folder::

    fragments/   Parquet, partitioned by run_id and sorted by set_id, series,
                 day and row_no.  A run writes only a partition of its own, so
                 what earlier runs published stays readable until its manifest
                 replaces it.  Many fragments share a file, so the number of
                 files follows the amount of data, not the number of fragments.
    manifest/    Parquet log, partitioned by run_id: one row per fragment the
                 run settled, with its row count (0 for an emptied fragment).
    quarantine/  Parquet log, partitioned by run_id: rejected raw files.
    rows/        Parquet log, partitioned by run_id: single rows that were rejected.
    downloads/   Parquet log, partitioned by run_id: planned downloads.
    picks/       Parquet log, partitioned by run_id: the file a run chose per
                 archive key, with its verdict.

The manifest is written after the fragments.  The published view keeps a row
only when the latest manifest entry of its fragment names the run that wrote
it, so an emptied fragment (n_rows = 0) hides its old files without deleting
them, and a run that dies before its manifest leaves the old entries in force.
Every write is keyed by ``run_id`` and overwrites only its own partitions, so a
retried run writes the same table again instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast

FRAGMENT_KEY = ["set_id", "series", "day"]
FRAGMENT_COLUMNS = ["set_id", "series", "day", "row_no", "time", "value"]
MANIFEST_COLUMNS = ["set_id", "archive_type", "day", "series", "n_rows"]


def _path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, through the Hadoop file system of the path."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _of_run(df: DataFrame, run_id: int | None) -> DataFrame:
    """Rows marked with their run; without ``run_id`` they must carry their own."""
    return df if run_id is None else df.withColumn("run_id", F.lit(run_id).cast("bigint"))


def _write_log(df: DataFrame, path: str, run_id: int | None) -> None:
    (
        _of_run(df, run_id)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def write_fragments(fragments: DataFrame, root: str, run_id: int | None = None) -> None:
    """Write a run's fragment rows beside those of earlier runs.

    All rows of a fragment lie in one file, ordered by ``row_no``, and each file is
    sorted by fragment, so a reader of a few fragments skips most of the data.
    Without ``run_id`` the rows name their runs themselves.
    """
    (
        _of_run(fragments, run_id).select("run_id", *FRAGMENT_COLUMNS)
        .repartition("run_id", *FRAGMENT_KEY)
        .sortWithinPartitions("run_id", *FRAGMENT_KEY, "row_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(_path(root, "fragments"))
    )


def write_manifest(manifest: DataFrame, root: str, run_id: int | None = None) -> None:
    """Append a run's manifest; call only after its fragments are written.

    The delivery or file that a fragment comes from is kept where the manifest names it.
    """
    columns = [*MANIFEST_COLUMNS, *(c for c in ("delivery_id", "path") if c in manifest.columns)]
    _write_log(_of_run(manifest, run_id).select("run_id", *columns), _path(root, "manifest"), None)


def write_quarantine(rejected: DataFrame, root: str, run_id: int | None = None) -> None:
    """Append a run's rejected raw files with their reason."""
    _write_log(rejected, _path(root, "quarantine"), run_id)


def write_rejected_rows(rows: DataFrame, root: str, run_id: int) -> None:
    """Append single rows that a run could not place, with their reason."""
    _write_log(rows, _path(root, "rows"), run_id)


def write_verdicts(verdicts: DataFrame, root: str) -> None:
    """Append verdicts on raw files, each marked with its run; earlier ones stay."""
    verdicts.write.mode("append").partitionBy("run_id").parquet(_path(root, "verdicts"))


def write_picks(picks: DataFrame, root: str) -> None:
    """Append the file that a run chose for each archive key, with its verdict; call last in the run."""
    _write_log(picks, _path(root, "picks"), None)


def write_download_plan(plan: DataFrame, root: str, run_id: int) -> None:
    """Append a run's download plan."""
    _write_log(plan, _path(root, "downloads"), run_id)


def publish(fragments: DataFrame, manifest: DataFrame, root: str, run_id: int) -> None:
    """Write fragments, then the manifest that makes them visible."""
    write_fragments(fragments, root, run_id)
    write_manifest(manifest, root, run_id)


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """An append-only log under ``root``; None until a run has written rows to it."""
    path = _path(root, name)
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        # Runs that wrote no rows leave the folder without data files.
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def written_rows(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Keys of the fragment rows that a run has written, to count them without making them again."""
    rows = read_log(spark, root, "fragments")
    if rows is None:
        return spark.createDataFrame([], "set_id string, series string, day date")
    return rows.where(F.col("run_id") == run_id).select(*FRAGMENT_KEY)


def latest_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest manifest entry of every fragment, with the run that wrote it."""
    log = read_log(spark, root, "manifest")
    if log is None:
        return None
    return log.groupBy(*FRAGMENT_KEY).agg(
        F.max_by(F.struct("archive_type", "n_rows", "run_id"), "run_id").alias("m")
    ).select(*FRAGMENT_KEY, "m.archive_type", "m.n_rows", "m.run_id")


def published_fragments(spark: SparkSession, root: str, with_run: bool = False) -> DataFrame:
    """Rows of every fragment as its latest manifest entry says, in table columns.

    ``with_run`` adds the ``run_id`` of the run that wrote each row.
    """
    columns = [*FRAGMENT_COLUMNS, "run_id"] if with_run else FRAGMENT_COLUMNS
    manifest = latest_manifest(spark, root)
    rows = read_log(spark, root, "fragments")
    if manifest is None or rows is None:
        names = "set_id string, series string, day date, row_no bigint, time string, value string, run_id bigint"
        return spark.createDataFrame([], names).select(*columns)
    live = manifest.where(F.col("n_rows") > 0).select(*FRAGMENT_KEY, "run_id")
    return rows.join(bounded_broadcast(live), [*FRAGMENT_KEY, "run_id"], "left_semi").select(*columns)


def restated_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Per run and fragment that an earlier run had published: rows before, after, removed and added.

    Rows are equal if time and value are; a repeated row counts once per copy.
    Fragments whose rows stayed the same are left out.
    """
    log, rows = read_log(spark, root, "manifest"), read_log(spark, root, "fragments")
    names = "run_at timestamp, set_id string, series string, day date, n_before bigint, n_after bigint, n_removed bigint, n_added bigint"
    if log is None or rows is None:
        return spark.createDataFrame([], names)
    before = F.lag("run_id").over(Window.partitionBy(*FRAGMENT_KEY).orderBy("run_id"))
    replaced = log.select(*FRAGMENT_KEY, F.col("run_id").alias("by"), before.alias("old")).where(F.col("old").isNotNull())
    sides = replaced.select(*FRAGMENT_KEY, "by", F.explode(F.array("old", "by")).alias("run_id"))
    is_new = F.col("run_id") == F.col("by")
    kinds = rows.join(sides, [*FRAGMENT_KEY, "run_id"]).groupBy("by", *FRAGMENT_KEY, "time", "value").agg(
        F.count(F.when(~is_new, 1)).alias("b"), F.count(F.when(is_new, 1)).alias("a")
    )
    changes = kinds.groupBy("by", *FRAGMENT_KEY).agg(
        F.sum("b").alias("n_before"), F.sum("a").alias("n_after"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_removed"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_added"),
    )
    return changes.where("n_removed + n_added > 0").select(
        F.timestamp_seconds("by").alias("run_at"), *FRAGMENT_KEY, "n_before", "n_after", "n_removed", "n_added"
    )


def compact_tables(spark: SparkSession, root: str, target: str) -> DataFrame | None:
    """Write what readers of ``root`` see to the new folder ``target`` and return its manifest.

    All fragments then belong to the latest run: one manifest entry and one
    file each, and the latest verdict per rejected path.  ``root`` stays as it
    is, so a broken-off compaction loses nothing; switch readers to ``target``
    afterwards.  Compacting ``target`` again gives the same tables.
    """
    if os.path.normpath(root) == os.path.normpath(target):
        raise ValueError("compaction needs a folder of its own")
    log = read_log(spark, root, "manifest")
    if log is None:
        return None
    run_id = log.agg(F.max("run_id")).first()[0]
    columns = [c for c in log.columns if c not in FRAGMENT_KEY]
    latest = log.groupBy(*FRAGMENT_KEY).agg(F.max_by(F.struct(*columns), "run_id").alias("m")).select(*FRAGMENT_KEY, "m.*")
    write_fragments(published_fragments(spark, root), target, run_id)
    write_manifest(latest, target, run_id)
    rejected = read_log(spark, root, "quarantine")
    if rejected is not None:
        write_quarantine(latest_by_key(rejected, ["path"]), target, run_id)
    return read_log(spark, target, "manifest")


def latest_by_key(log: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest run per key of an append-only log."""
    w = Window.partitionBy(*key)
    return log.withColumn("_last", F.max("run_id").over(w)).where(F.col("run_id") == F.col("_last")).drop("_last")


def next_run_id(spark: SparkSession, root: str) -> int:
    """One more than the largest run id in the manifest log (1 for a new folder)."""
    log = read_log(spark, root, "manifest")
    if log is None:
        return 1
    last = log.agg(F.max("run_id")).first()[0]
    return int(last or 0) + 1


def unused_run_id(spark: SparkSession, root: str) -> int:
    """A run id past every published run and past the rows of runs that broke off before their manifest."""
    rows = read_log(spark, root, "fragments")
    last = rows.agg(F.max("run_id")).first()[0] if rows is not None else 0
    return max(next_run_id(spark, root), int(last or 0) + 1)
