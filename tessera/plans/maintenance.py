"""Plans that combine coverage and fragmentation: repair, catch-up, a refresh tick.

The plain functions return the DataFrames a run would write; the ``perform_*``
functions also write them under an output folder (see ``tessera.sinks.tables``).
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import audit, coverage, fragment, sets
from tessera.operators.catalog import eligible_series
from tessera.plans import ingest
from tessera.plans.context import ArchiveRun
from tessera.sinks import tables
from tessera.session import bounded_broadcast, cut_lineage
from tessera.settings import SETTLE_DELAY
from tessera.sources.archives import scan_archive_files

KEY = coverage.WORK_KEY


def chosen_paths(run: ArchiveRun, settle: bool = True) -> DataFrame:
    """Per archive key, the raw file a run reads: settled, canonical before legacy, smallest path."""
    keyed = run.inventory.where(F.col("set_id").isNotNull())
    if settle:
        keyed = keyed.where(F.col("modified_at") <= F.lit(run.clock.now - SETTLE_DELAY))
    rank = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(F.when(F.col("layout") == "canonical", 0).otherwise(1), "path")
    )
    return keyed.select(*KEY, "path", rank.alias("r")).where(F.col("r") == 1).drop("r")


def chosen_verdicts(run: ArchiveRun, settle: bool = True) -> DataFrame:
    """Audit verdict of each key's chosen raw file."""
    return chosen_paths(run, settle).join(run.audit.select("path", "error"), "path", "left")


def _fragments_of_keys(run: ArchiveRun, keys: DataFrame) -> DataFrame:
    """Fragments of the given archive keys; no other file is decoded."""
    raw = run.keyed_raw.join(bounded_broadcast(keys.select(*KEY).distinct()), KEY, "left_semi")
    return fragment.normalize_values(fragment.fragment_records(run.cells(raw=raw), run.catalog), run.precision)


def repair_incomplete_days(run: ArchiveRun) -> DataFrame:
    """All fragments of each incomplete day whose settled archive passes audit."""
    return _fragments_of_keys(run, run.pending_fragmentation)


def rejected_repairs(run: ArchiveRun) -> DataFrame:
    """Incomplete days whose chosen archive is rejected: their old fragments stay in place."""
    return run.pending_fragmentation.join(chosen_verdicts(run), KEY).where(F.col("error").isNotNull()).select(
        *KEY, "path", "error"
    )


def store_coverage(run: ArchiveRun, out: str) -> DataFrame:
    """Move coverage over the fragments now complete, and write the new ``series_ranges`` table to ``out``.

    A fragment is complete if its file exists or the manifest of this run lists
    it.  Returns old and new ends; planning runs read the new table from ``out``.
    """
    ranges, pair = run.tables.series_ranges, ["set_id", "series"]
    eligible = eligible_series(run.tables.set_series, run.sets).select(*pair)
    stored = run.fragment_inventory.where(F.col("kind") == "fragment").select(*pair, "day")
    done = stored.unionByName(run.manifest.select(*pair, "day"))
    covered = coverage.coverage_at_timeframe(eligible, ranges, run.clock.timeframe_ms)
    moved = cut_lineage(coverage.advance_coverage(covered, done, run.clock.as_of))
    is_minimum = F.col("timeframe_ms") == run.clock.timeframe_ms
    updated = ranges.join(moved.select(*pair, "new_end"), pair, "left").withColumn(
        "range_end", F.when(is_minimum, F.coalesce("new_end", "range_end")).otherwise(F.col("range_end"))
    )
    updated.select(*ranges.columns).write.parquet(os.path.join(out, "series_ranges.parquet"))
    return moved


def run_refresh_tick(run: ArchiveRun) -> DataFrame:
    """One polling pass: fragmentation items with their result, then planned downloads."""
    verdicts = chosen_verdicts(run)
    frag = run.pending_fragmentation.join(verdicts, KEY, "left").select(
        *KEY, F.lit("fragment").alias("kind"),
        F.when(F.col("path").isNotNull() & F.col("error").isNull(), F.lit("done")).otherwise(F.lit("rejected")).alias("status"),
    )
    downloads = run.plan_downloads.select(*KEY, F.lit("download").alias("kind"), F.lit("planned").alias("status"))
    return frag.unionByName(downloads)


def catch_up_until_idle(run: ArchiveRun, max_rounds: int = 100) -> DataFrame:
    """Fragment what is ready, round after round, until a round changes nothing.

    Each round adds the fragment files of every pending key whose chosen archive
    passes audit; only scalar counts reach the driver.  The growing set of present
    fragment paths is checkpointed to the shared checkpoint folder each round, so
    the plan of a later round does not carry every earlier round.
    """
    present = run.tables.fragment_files.select("path")
    verdicts = chosen_verdicts(run)
    accepted_keys = verdicts.where(F.col("error").isNull()).select(*KEY)
    rounds = 0
    while True:
        rounds += 1
        completeness = coverage.fragment_completeness(run.work, run.catalog, present)
        pending = coverage.pending_fragmentation(run.work, run.inventory, completeness, run.clock.now)
        ready = pending.join(accepted_keys, KEY, "left_semi")
        new_paths = coverage.expected_fragments(ready, run.catalog).select("path").join(present, "path", "left_anti")
        if new_paths.isEmpty() or rounds >= max_rounds:
            break
        present = cut_lineage(present.unionByName(new_paths).distinct())
    final = run.work.join(completeness.select(*KEY, "complete"), KEY, "left")
    any_file = run.inventory.where(F.col("set_id").isNotNull()).groupBy(*KEY).agg(F.lit(True).alias("has_file"))
    joined = final.join(verdicts.select(*KEY, F.col("path").alias("chosen"), "error"), KEY, "left").join(any_file, KEY, "left")
    status = (
        F.when(F.col("complete"), F.lit("complete"))
        .when(F.col("chosen").isNotNull(), F.lit("rejected"))
        .when(F.col("has_file"), F.lit("unsettled"))
        .otherwise(F.lit("missing"))
    )
    return joined.select(
        *KEY, status.alias("status"),
        F.when(status == "rejected", F.col("error")).alias("error"),
        F.lit(rounds).alias("rounds"),
    )


def reprocess_archive_day(run: ArchiveRun, set_id: str, archive_type: str, day: date | None = None) -> DataFrame:
    """Fragments of one named archive day, rebuilt whatever its completeness, with no settle delay.

    Without ``day`` the latest day with an archive passing audit is taken.
    """
    named = (F.col("set_id") == set_id) & (F.col("archive_type") == archive_type)
    if day is None:
        facts = scan_archive_files(run.keyed_raw.where(named))
        audited = audit.audit_archives(run.inventory.where(named).join(facts, "path", "left"), run.catalog)
        latest = audited.where(F.col("error").isNull()).agg(F.max("day").alias("day")).first()
        day = latest["day"] if latest else None
    raw = run.keyed_raw.where(named & (F.col("day") == F.lit(day).cast("date")))
    records = fragment.fragment_records(run.cells(now=None, raw=raw), run.catalog)
    return fragment.normalize_values(records, run.precision)


def cancelled_work(run_previous: ArchiveRun) -> DataFrame:
    """Pending work of sets removed from the list, evaluated as of the previous snapshot."""
    diff = sets.reconcile_set_snapshots(run_previous.tables.set_snapshots).where(F.col("change") == "removed")
    downloads = run_previous.pending_downloads.withColumn("kind", F.lit("download"))
    frags = run_previous.pending_fragmentation.withColumn("kind", F.lit("fragment"))
    return downloads.unionByName(frags).join(diff.select("set_id"), "set_id", "left_semi").select(*KEY, "kind")


def _publish_keys(run: ArchiveRun, out: str, keys: DataFrame, run_id: int | None, quarantine: bool = True) -> int:
    """Publish all fragments of the given archive keys (whole days), manifest last."""
    rows = _fragments_of_keys(run, keys)
    return ingest.publish_ingest(
        run, out, run_id, fragments=rows, manifest_keys=keys.select(*KEY), quarantine=quarantine
    )


def perform_repair(run: ArchiveRun, out: str, run_id: int | None = None) -> DataFrame:
    """Rebuild incomplete days into the fragments table under ``out``.

    Days whose chosen archive passes audit are rewritten whole; the others keep
    their old fragments and are returned with their error for inspection.
    """
    verdicts = chosen_verdicts(run)
    ready = run.pending_fragmentation.join(verdicts.where(F.col("error").isNull()).select(*KEY), KEY, "left_semi")
    _publish_keys(run, out, ready, run_id)
    return rejected_repairs(run)


def _changed(new: DataFrame, old: DataFrame | None) -> bool:
    """Whether two small tables differ as multisets of rows."""
    if old is None:
        return not new.isEmpty()
    cols = new.columns
    return not (new.exceptAll(old.select(*cols)).isEmpty() and old.select(*cols).exceptAll(new).isEmpty())


def perform_refresh_tick(run: ArchiveRun, out: str, run_id: int | None = None) -> DataFrame:
    """One polling pass with its writes: fragments of ready items, manifest, quarantine, download plan.

    Fragmentation comes first; the download plan is computed from the inputs of
    the tick, not from its own fragments.  A key is published again only when
    its chosen raw file (path, modification time, length) differs from the one
    it was last published from; a rejection is recorded once; the download plan
    is written only when it changed.  A repeated tick with unchanged inputs
    therefore writes nothing.  Returns the scheduled items.
    """
    spark = run.spark
    items = run_refresh_tick(run)
    done = items.where((F.col("kind") == "fragment") & (F.col("status") == "done")).select(*KEY)
    sources = chosen_paths(run).join(run.inventory.select("path", "modified_at", "length"), "path")
    source_cols = [*KEY, "path", "modified_at", "length"]
    previous = tables.read_log(spark, out, "sources")
    if previous is not None:
        same = sources.join(tables.latest_by_key(previous, KEY).select(*source_cols), source_cols, "left_semi")
        done = done.join(same.select(*KEY), KEY, "left_anti")
    run_id = run_id or tables.next_run_id(spark, out)
    if not done.isEmpty():
        _publish_keys(run, out, done, run_id, quarantine=False)
        tables._write_log(sources.join(done, KEY, "left_semi").select(*source_cols), os.path.join(out, "sources"), run_id)
    rejected = ingest.rejected_archives(run)
    quarantined = tables.read_log(spark, out, "quarantine")
    if quarantined is not None:
        rejected = rejected.join(quarantined.select("path", "error"), ["path", "error"], "left_anti")
    if not rejected.isEmpty():
        tables.write_quarantine(rejected, out, run_id)
    plan = run.plan_downloads
    written = tables.read_log(spark, out, "downloads")
    last = None if written is None else written.where(F.col("run_id") == written.agg(F.max("run_id")).first()[0])
    if _changed(plan, last):
        tables.write_download_plan(plan, out, run_id)
    return items
