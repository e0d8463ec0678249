"""Coverage: which (set, archive type, day) archives are needed, present or pending.

Each current set lists series with a coverage range per timeframe.  Everything
from the day the minimum-timeframe range ends up to the as-of day is still to be
archived.  A needed archive is complete when every fragment its layout yields is
stored; otherwise it waits for fragmentation (its raw file has settled) or for a
download (no usable raw file).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import archive_symbol
from tessera.operators.catalog import LayoutCatalog, eligible_series
from tessera.settings import REMOTE_BASE, SETTLE_DELAY
from tessera.sources.inventory import canonical_path, fragment_path

WORK_KEY = ["set_id", "archive_type", "day"]


def coverage_at_timeframe(eligible: DataFrame, series_ranges: DataFrame, timeframe_ms: int) -> DataFrame:
    """Coverage range of each eligible series at one timeframe; series without one are skipped."""
    ranges = series_ranges.where(
        (F.col("timeframe_ms") == timeframe_ms) & F.col("range_end").isNotNull()
    ).select("set_id", "series", "range_start", "range_end")
    return eligible.join(ranges, ["set_id", "series"])


def advance_coverage(coverage: DataFrame, done: DataFrame, as_of: date) -> DataFrame:
    """Each coverage end moved forward over the unbroken run of done days that starts on its own day.

    ``done`` holds ``set_id, series, day``.  ``n_stranded`` counts the done days
    before ``as_of`` that lie behind a gap.  Coverage never moves back.
    """
    pair, start = ["set_id", "series"], F.to_date("range_end")
    ahead = coverage.join(done.select(*pair, "day").distinct(), pair).where(
        (F.col("day") >= start) & (F.col("day") < F.lit(as_of))
    )
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("day"))
    counts = ahead.select(*pair, (F.date_diff("day", start) == place - 1).alias("unbroken")).groupBy(*pair).agg(
        F.count_if("unbroken").cast("int").alias("n_moved"), F.count_if(~F.col("unbroken")).alias("n_stranded")
    )
    moved = F.when(F.col("n_moved") > 0, F.date_add(start, F.col("n_moved")).cast("timestamp"))
    return coverage.join(counts, pair, "left").select(
        *pair, F.col("range_end").alias("old_end"), F.coalesce(moved, "range_end").alias("new_end"),
        F.coalesce("n_stranded", F.lit(0)).alias("n_stranded"),
    )


def missing_days(coverage: DataFrame, as_of: date) -> DataFrame:
    """One row per day from the UTC day of ``range_end`` (inclusive) to ``as_of`` (exclusive)."""
    start = F.to_date("range_end")
    last = F.date_sub(F.lit(as_of), 1)
    days = F.when(start <= last, F.sequence(start, last))
    return coverage.select("set_id", "series", F.explode(days).alias("day"))


def required_archives(days: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Each missing series-day with the archive type that supplies it; others are dropped."""
    return days.select("set_id", "series", "day", catalog.type_of(F.col("series")).alias("archive_type")).where(
        F.col("archive_type").isNotNull()
    )


def plan_refresh_work(sets: DataFrame, set_series: DataFrame, series_ranges: DataFrame, catalog: LayoutCatalog, as_of: date, timeframe_ms: int) -> DataFrame:
    """Distinct (set, archive type, day) archives still needed before ``as_of``."""
    eligible = eligible_series(set_series, sets)
    days = missing_days(coverage_at_timeframe(eligible, series_ranges, timeframe_ms), as_of)
    return required_archives(days, catalog).select(*WORK_KEY).distinct()


def expected_fragments(work: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Every fragment each needed archive must yield: one per series of its layout."""
    return work.select(*WORK_KEY, F.explode(catalog.series_of(F.col("archive_type"))).alias("series")).select(
        *WORK_KEY, "series", fragment_path(F.col("set_id"), F.col("series"), F.col("day")).alias("path")
    )


def fragment_completeness(work: DataFrame, catalog: LayoutCatalog, fragment_files: DataFrame) -> DataFrame:
    """For each needed archive: expected and found fragment files, and whether all exist."""
    expected = work.select(*WORK_KEY, F.explode_outer(catalog.series_of(F.col("archive_type"))).alias("series"))
    expected = expected.withColumn(
        "path", F.when(F.col("series").isNotNull(), fragment_path(F.col("set_id"), F.col("series"), F.col("day")))
    )
    found = fragment_files.select("path", F.lit(True).alias("found")).distinct()
    joined = expected.join(found, "path", "left")
    agg = joined.groupBy(*WORK_KEY).agg(
        F.count("series").alias("n_expected"),
        F.count(F.when(F.col("found"), 1)).alias("n_found"),
    )
    return agg.withColumn(
        "complete", (F.col("n_found") == F.col("n_expected")) & (F.col("n_expected") > 0)
    )


def settled_archives(inventory: DataFrame, now: datetime) -> DataFrame:
    """Raw files with an archive key, modified at least two minutes before ``now``."""
    return inventory.where(
        F.col("set_id").isNotNull() & (F.col("modified_at") <= F.lit(now - SETTLE_DELAY))
    ).select("path", "set_id", "archive_type", "day", "modified_at")


def incomplete(work: DataFrame, completeness: DataFrame) -> DataFrame:
    done = completeness.where("complete").select(*WORK_KEY)
    return work.join(done, WORK_KEY, "left_anti")


def pending_downloads(work: DataFrame, inventory: DataFrame, completeness: DataFrame, unusable: DataFrame) -> DataFrame:
    """Needed, incomplete archives without a usable canonical raw file.

    ``unusable`` lists paths whose canonical file does not count as present (an
    invalid ZIP is fetched again).  Legacy files never count as present.
    """
    present = (
        inventory.where(F.col("layout") == "canonical")
        .join(unusable.select("path"), "path", "left_anti")
        .select(*WORK_KEY)
        .distinct()
    )
    return incomplete(work, completeness).join(present, WORK_KEY, "left_anti").select(*WORK_KEY)


def pending_fragmentation(work: DataFrame, inventory: DataFrame, completeness: DataFrame, now: datetime) -> DataFrame:
    """Needed, incomplete archives with at least one settled raw file (canonical or legacy)."""
    settled = settled_archives(inventory, now).select(*WORK_KEY).distinct()
    return incomplete(work, completeness).join(settled, WORK_KEY, "left_semi").select(*WORK_KEY)


def _with_symbol(keys: DataFrame, sets: DataFrame) -> DataFrame:
    return keys.join(sets.select("set_id", archive_symbol(F.col("id_parts")).alias("symbol")), "set_id", "left")


def _legacy_and_remote(keys: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    day = F.date_format("day", "yyyy-MM-dd")
    dirs, kinds = [], []
    for t, h in catalog.heads.items():
        dirs += [F.lit(t), F.lit(h.legacy_dir)]
        kinds += [F.lit(t), F.lit(h.legacy_kind)]
    legacy_dir = F.try_element_at(F.create_map(*dirs), F.col("archive_type")) if dirs else F.lit(None)
    legacy_kind = F.try_element_at(F.create_map(*kinds), F.col("archive_type")) if kinds else F.lit(None)
    return keys.select(
        "*",
        F.format_string("legacy/%s/%s/%s-%s-%s.zip", "symbol", legacy_dir, "symbol", legacy_kind, day).alias("legacy_path"),
        F.format_string(
            f"{REMOTE_BASE}/%s/daily/%s/%s-%s-%s.zip", legacy_dir, "symbol", "symbol", legacy_kind, day
        ).alias("remote_url"),
        legacy_dir.isNotNull().alias("has_layout"),
    )


def plan_downloads(pending: DataFrame, sets: DataFrame, catalog: LayoutCatalog, listing: DataFrame) -> DataFrame:
    """Pending downloads with their source: a legacy file when present, else the remote URL."""
    staged = _legacy_and_remote(_with_symbol(pending, sets), catalog)
    present = listing.select(F.col("path").alias("legacy_path"), F.lit(True).alias("legacy_present")).distinct()
    joined = staged.join(present, "legacy_path", "left")
    usable = F.col("has_layout") & F.col("symbol").isNotNull()
    kind = F.when(usable & F.col("legacy_present"), F.lit("legacy")).when(usable, F.lit("remote"))
    source = F.when(kind == "legacy", F.col("legacy_path")).when(kind == "remote", F.col("remote_url"))
    return joined.select(*WORK_KEY, kind.alias("source_kind"), source.alias("source"))


def resolve_sources(work: DataFrame, sets: DataFrame, catalog: LayoutCatalog, inventory: DataFrame) -> DataFrame:
    """Where each needed archive's raw file is: canonical file, legacy file, or remote URL."""
    canonical = (
        inventory.where(F.col("layout") == "canonical")
        .groupBy(*WORK_KEY)
        .agg(F.min("path").alias("canonical_path"))
    )
    staged = _legacy_and_remote(_with_symbol(work, sets), catalog).join(canonical, WORK_KEY, "left")
    present = inventory.select(F.col("path").alias("legacy_path"), F.lit(True).alias("legacy_present"))
    joined = staged.join(present, "legacy_path", "left")
    usable = F.col("has_layout") & F.col("symbol").isNotNull()
    kind = (
        F.when(~F.col("has_layout"), F.lit(None))
        .when(F.col("canonical_path").isNotNull(), F.lit("canonical"))
        .when(usable & F.col("legacy_present"), F.lit("legacy"))
        .when(usable, F.lit("remote"))
    )
    source = (
        F.when(kind == "canonical", F.col("canonical_path"))
        .when(kind == "legacy", F.col("legacy_path"))
        .when(kind == "remote", F.col("remote_url"))
    )
    return joined.select(*WORK_KEY, kind.alias("source_kind"), source.alias("source"))


def coverage_report(work: DataFrame, completeness: DataFrame, to_fragment: DataFrame, to_download: DataFrame) -> DataFrame:
    """Per set and archive type: needed days split into complete, to fragment, to download, other."""
    flags = (
        work.join(completeness.select(*WORK_KEY, "complete"), WORK_KEY, "left")
        .join(to_fragment.select(*WORK_KEY, F.lit(True).alias("frag")), WORK_KEY, "left")
        .join(to_download.select(*WORK_KEY, F.lit(True).alias("dl")), WORK_KEY, "left")
    )
    agg = flags.groupBy("set_id", "archive_type").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("complete"), 1)).alias("n_complete"),
        F.count(F.when(F.col("frag"), 1)).alias("n_to_fragment"),
        F.count(F.when(F.col("dl") & F.col("frag").isNull(), 1)).alias("n_to_download"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return agg.select(
        "set_id",
        "archive_type",
        "n_days",
        "n_complete",
        "n_to_fragment",
        "n_to_download",
        (F.col("n_days") - F.col("n_complete") - F.col("n_to_fragment") - F.col("n_to_download")).alias("n_other"),
        "first_day",
        "last_day",
    )


def legacy_adoption_plan(inventory: DataFrame) -> DataFrame:
    """Legacy files to copy into the canonical layout because their key has no canonical file."""
    canonical = inventory.where(F.col("layout") == "canonical").select(*WORK_KEY).distinct()
    legacy = inventory.where(F.col("layout") == "legacy")
    return legacy.join(canonical, WORK_KEY, "left_anti").select(
        "path", *WORK_KEY, canonical_path(F.col("set_id"), F.col("archive_type"), F.col("day")).alias("target")
    )


def stale_fragment_files(fragments: DataFrame, inventory: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Finished fragment files no archive explains, or older than their newest raw archive."""
    finished = fragments.where(F.col("kind") == "fragment").select(
        "path", "set_id", "series", "day", "modified_at", catalog.type_of(F.col("series")).alias("archive_type")
    )
    newest = (
        inventory.where(F.col("set_id").isNotNull())
        .groupBy(*WORK_KEY)
        .agg(F.max("modified_at").alias("archive_modified_at"))
    )
    joined = finished.join(newest, WORK_KEY, "left")
    reason = (
        F.when(F.col("archive_type").isNull(), F.lit("unknown_series"))
        .when(F.col("archive_modified_at").isNull(), F.lit("no_archive"))
        .when(F.col("modified_at") < F.col("archive_modified_at"), F.lit("older_than_archive"))
    )
    return joined.select("path", "set_id", "series", "day", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def manifest_storage_gaps(manifest: DataFrame, fragments: DataFrame) -> DataFrame:
    """Fragments the manifest lists but storage lacks, and stored ones it does not list."""
    key = ["set_id", "series", "day"]
    listed = manifest.select(*key, F.lit(True).alias("listed")).distinct()
    stored = fragments.where(F.col("kind") == "fragment").select(*key, F.lit(True).alias("stored")).distinct()
    both = listed.join(stored, key, "full_outer")
    side = F.when(F.col("stored").isNull(), F.lit("missing_file")).when(
        F.col("listed").isNull(), F.lit("unlisted_file")
    )
    return both.select(*key, side.alias("side")).where(F.col("side").isNotNull())


def fragment_gap_runs(fragment_inventory: DataFrame) -> DataFrame:
    """Per set and series, each run of consecutive days without a finished fragment file.

    Only gaps between the first and last day that have a fragment are reported,
    as (first_missing, last_missing, n_days).  One (set, series) holds at most
    one row per calendar day, so its window partition stays small however much
    data a day holds.
    """
    days = fragment_inventory.where(F.col("kind") == "fragment").select("set_id", "series", "day").distinct()
    previous = F.lag("day").over(Window.partitionBy("set_id", "series").orderBy("day"))
    with_prev = days.select("set_id", "series", "day", previous.alias("prev_day"))
    gaps = with_prev.where(F.datediff("day", "prev_day") > 1)
    return gaps.select(
        "set_id",
        "series",
        F.date_add("prev_day", 1).alias("first_missing"),
        F.date_sub("day", 1).alias("last_missing"),
        (F.datediff("day", "prev_day") - 1).cast("bigint").alias("n_days"),
    )
