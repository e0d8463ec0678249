"""Ready-to-run jobs: each reads the tables under ``root`` and returns one result.

Every function takes ``(spark, root)``; the run clock comes from the session
(see ``tessera.settings``).  The functions are thin: they wire the operators of
``tessera.operators`` through one ``ArchiveRun``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audit as audit_ops
from tessera.operators import catalog as catalog_ops
from tessera.operators import coverage, fetches, fragment, markets, quality, sets
from tessera.operators.deliveries import run_ids, verdict_states
from tessera.operators.transforms import BACKTEST_RULES, Transform
from tessera.plans import deliveries as delivery_plans
from tessera.plans import ingest, maintenance
from tessera.plans.context import ArchiveRun
from tessera.session import scratch_path
from tessera.settings import AUDIT_RUNS, PANEL_HOURS, PUBLISH_RUNS, REPROCESS_SINCE
from tessera.sinks import tables as sink_tables
from tessera.sinks.exports import read_fragment_exports
from tessera.sources.archives import decode_records


def _run(spark: SparkSession, root: str) -> ArchiveRun:
    return ArchiveRun(spark, root)


# ---------------------------------------------------------------- further sources


def ingest_declared_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Fragments of feeds whose layouts say whether their files have a header row."""
    t = _run(spark, root).tables
    return ingest.publish_feeds(t.files("feed_files"), t.read("feed_layouts"), scratch_path(spark, "feeds"))


# ---------------------------------------------------------------- set list and catalogs


def latest_valid_sets(spark: SparkSession, root: str) -> DataFrame:
    """The current set list: latest snapshot, one entry per set, valid entries only."""
    return _run(spark, root).sets


def invalid_set_entries(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot entries that cannot be processed, with the reason."""
    return sets.invalid_set_entries(_run(spark, root).tables.set_snapshots)


def reconcile_set_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Sets added, kept or removed between the previous and the latest snapshot."""
    return sets.reconcile_set_snapshots(_run(spark, root).tables.set_snapshots)


def validate_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the archive layouts; empty when they are usable."""
    t = _run(spark, root).tables
    return catalog_ops.validate_layouts(t.archive_layouts, t.layout_columns)


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    """Directly archived series of current sets."""
    run = _run(spark, root)
    return catalog_ops.eligible_series(run.tables.set_series, run.sets)


def attach_precision(spark: SparkSession, root: str) -> DataFrame:
    """Decimal precision of every current set and layout series."""
    return _run(spark, root).precision


def inherit_precision(spark: SparkSession, root: str) -> DataFrame:
    """Precision under the legacy inheritance rule."""
    run = _run(spark, root)
    return catalog_ops.inherit_precision(run.tables.set_series, run.catalog, run.sets)


def derived_series_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each input of each derived series is archived for its set."""
    run = _run(spark, root)
    return catalog_ops.derived_series_inputs(run.tables.set_series, run.tables.layout_columns, run.sets)


def first_history_day(spark: SparkSession, root: str) -> DataFrame:
    """Day history starts per set and archive type."""
    run = _run(spark, root)
    return catalog_ops.first_history_day(run.tables.set_series, run.tables.series_ranges, run.catalog, run.clock.timeframe_ms)


# ---------------------------------------------------------------- coverage and planning


def coverage_at_timeframe(spark: SparkSession, root: str) -> DataFrame:
    """Coverage range of each eligible series at the minimum timeframe."""
    run = _run(spark, root)
    eligible = catalog_ops.eligible_series(run.tables.set_series, run.sets)
    return coverage.coverage_at_timeframe(eligible, run.tables.series_ranges, run.clock.timeframe_ms)


def advance_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coverage of each series moved forward over the days now complete, and stored for the next planning run.

    Without ``out`` the new ``series_ranges`` table goes to a fresh folder under the shared checkpoint folder.
    """
    return maintenance.store_coverage(_run(spark, root), out or scratch_path(spark, "coverage"))


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days still to be archived per eligible series."""
    run = _run(spark, root)
    cov = coverage_at_timeframe(spark, root)
    return coverage.missing_days(cov, run.clock.as_of)


def required_archives(spark: SparkSession, root: str) -> DataFrame:
    """Missing series-days with the archive type that supplies them."""
    run = _run(spark, root)
    return coverage.required_archives(missing_days(spark, root), run.catalog)


def plan_refresh_work(spark: SparkSession, root: str) -> DataFrame:
    """(set, archive type, day) archives still needed."""
    return _run(spark, root).work


def expected_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Every fragment each needed archive must yield."""
    run = _run(spark, root)
    return coverage.expected_fragments(run.work, run.catalog)


def fragment_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each needed archive already has all its fragment files."""
    return _run(spark, root).completeness


def settled_archives(spark: SparkSession, root: str) -> DataFrame:
    """Raw files old enough to read."""
    run = _run(spark, root)
    return coverage.settled_archives(run.inventory, run.clock.now)


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Needed, incomplete archives without a usable canonical file."""
    return _run(spark, root).pending_downloads


def pending_fragmentation(spark: SparkSession, root: str) -> DataFrame:
    """Needed, incomplete archives whose raw file has settled."""
    return _run(spark, root).pending_fragmentation


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Pending downloads with their source."""
    return _run(spark, root).plan_downloads


def resolve_sources(spark: SparkSession, root: str) -> DataFrame:
    """Where each needed archive's raw file is or can be fetched."""
    run = _run(spark, root)
    return coverage.resolve_sources(run.work, run.sets, run.catalog, run.inventory)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per set and archive type: needed days by state."""
    run = _run(spark, root)
    return coverage.coverage_report(run.work, run.completeness, run.pending_fragmentation, run.pending_downloads)


def cancelled_work(spark: SparkSession, root: str) -> DataFrame:
    """Pending work of sets that left the set list."""
    return maintenance.cancelled_work(ArchiveRun(spark, root, snapshot_rank=2))


def legacy_adoption_plan(spark: SparkSession, root: str) -> DataFrame:
    """Legacy raw files to copy into the canonical layout."""
    return coverage.legacy_adoption_plan(_run(spark, root).inventory)


# ---------------------------------------------------------------- files and audit


def list_archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Raw files indexed by archive key from their paths."""
    return _run(spark, root).inventory


def fragment_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Fragment files indexed by set, series and day."""
    return _run(spark, root).fragment_inventory


def fragment_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days without a finished fragment file, per set and series."""
    return coverage.fragment_gap_runs(_run(spark, root).fragment_inventory)


def stale_fragment_files(spark: SparkSession, root: str) -> DataFrame:
    """Fragment files no archive explains or older than their archive."""
    run = _run(spark, root)
    return coverage.stale_fragment_files(run.fragment_inventory, run.inventory, run.catalog)


def decode_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every raw file decoded into data rows with its header map, or one error row."""
    return decode_records(_run(spark, root).tables.raw_archives)


def detect_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header verdict of every decodable raw file."""
    return audit_ops.detect_headers(_run(spark, root).all_file_facts)


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Position each target column of each decodable file is read from."""
    run = _run(spark, root)
    return audit_ops.resolve_columns(run.keyed_files, run.catalog)


def audit_archives(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per raw file."""
    return _run(spark, root).audit


def quarantine_rejected_archives(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw files with reason and refetch flag."""
    run = _run(spark, root)
    return audit_ops.quarantine_rejected_archives(run.audit, run.inventory)


def read_bare_csv(spark: SparkSession, root: str) -> DataFrame:
    """Bare trades CSV files as named text columns."""
    return quality.read_bare_csv(_run(spark, root).tables.raw_archives)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw archives that landed well after their day."""
    return quality.late_arrivals(_run(spark, root).inventory)


def duplicate_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive keys with several raw files."""
    run = _run(spark, root)
    return quality.duplicate_archives(run.inventory, run.tables.raw_archives)


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival delay distribution per archive type."""
    return quality.arrival_delay_quantiles(_run(spark, root).inventory)


def archive_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily raw volume per archive type."""
    run = _run(spark, root)
    return quality.archive_volume_by_day(run.audit, run.inventory)


def out_of_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted archive: backwards times and repeated rows."""
    run = _run(spark, root)
    accepted = run.keyed_raw.where(F.col("set_id").isNotNull())
    return quality.out_of_order_rows(fragment.decoded_cells(accepted, run.catalog, with_fields=True))


# ---------------------------------------------------------------- fragmentation


def extract_row_times(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed time of every data row of every accepted archive."""
    run = _run(spark, root)
    cells = fragment.decoded_cells(run.keyed_raw.where(F.col("set_id").isNotNull()), run.catalog)
    return fragment.extract_row_times(cells)


def fragment_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted archives unpivoted to long rows, blank values dropped."""
    return _run(spark, root).fragment_records


def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    """Fragment rows with numeric values formatted to the series' precision."""
    return _run(spark, root).fragments


def ingest_archives_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fragments of every settled, accepted archive at catalog precision."""
    return _run(spark, root).fragments


def publish_archives_daily(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the daily ingest to the fragments table under ``out`` and return what it publishes."""
    ingest.publish_ingest(_run(spark, root), out)
    return sink_tables.published_fragments(spark, out)


def export_fragment_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every manifest fragment written as a zipped two-column CSV; one row per file.

    Without ``out`` the files go to a fresh folder under the shared checkpoint folder.
    """
    return ingest.export_fragments(_run(spark, root), out or scratch_path(spark, "fragment-exports"))


def reimport_fragment_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Fragment rows read back from the zipped CSV exports under ``folder``."""
    return read_fragment_exports(spark, folder)


def blank_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per fragment: data rows, blank values, kept values."""
    run = _run(spark, root)
    return fragment.blank_value_counts(run.chosen_cells, run.catalog)


def fragment_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every fragment that must exist."""
    return _run(spark, root).manifest


def fragment_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Published fragments against the non-blank cells of their archives."""
    run = _run(spark, root)
    return fragment.fragment_row_reconciliation(fragment.series_counts(run.chosen_cells, run.catalog), run.fragments)


def manifest_storage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries without files and files without manifest entries."""
    run = _run(spark, root)
    return coverage.manifest_storage_gaps(run.manifest, run.fragment_inventory)


def repair_incomplete_days(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt fragments of incomplete days with an accepted archive."""
    return maintenance.repair_incomplete_days(_run(spark, root))


def catch_up_until_idle(spark: SparkSession, root: str) -> DataFrame:
    """Final state of every needed archive after fragmenting until idle."""
    return maintenance.catch_up_until_idle(_run(spark, root))


def run_refresh_tick(spark: SparkSession, root: str) -> DataFrame:
    """Items scheduled by one polling pass."""
    return maintenance.run_refresh_tick(_run(spark, root))


def reprocess_archive_day(spark: SparkSession, root: str, set_id: str = "zolt-usdz", archive_type: str = "trades") -> DataFrame:
    """Fragments of the latest accepted day of one set and archive type, rebuilt on demand."""
    return maintenance.reprocess_archive_day(_run(spark, root), set_id, archive_type)


# ---------------------------------------------------------------- fragment analysis


def approx_fragment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, sets and approximate distinct times per series and day."""
    return quality.approx_fragment_counts(_run(spark, root).fragments)


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of numeric values per fragment."""
    return quality.approx_value_quantiles(_run(spark, root).fragments)


def non_numeric_values(spark: SparkSession, root: str) -> DataFrame:
    """Text values per set and series, with an example."""
    return quality.non_numeric_values(_run(spark, root).fragment_records)


def fragment_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last time per fragment."""
    return quality.fragment_time_bounds(_run(spark, root).fragments)


def typed_fragment_view(spark: SparkSession, root: str) -> DataFrame:
    """Fragments with parsed event time and numeric value."""
    return quality.typed_fragment_view(_run(spark, root).fragments)


def fragment_with_transforms(spark: SparkSession, root: str, transforms: dict[str, Transform] = BACKTEST_RULES) -> DataFrame:
    """Fragments with user transforms applied; a failed check rejects the whole archive."""
    return _run(spark, root).transformed_fragments(transforms)


def build_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low, close and volume of spot trades per minute, hour and day."""
    return markets.trade_bars(typed_fragment_view(spark, root))


def order_book_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Order book notional per set, hour and distance from the price."""
    return markets.order_book_liquidity(typed_fragment_view(spark, root))


# ---------------------------------------------------------------- deliveries over time


def _publish(spark: SparkSession, root: str, instants) -> str:
    """Publish the folder's deliveries as runs at ``instants`` do, into a fresh folder."""
    out = scratch_path(spark, "published")
    run = _run(spark, root)
    delivery_plans.publish_deliveries(run, run.tables.files("archive_deliveries"), out, run_ids(instants))
    return out


def published_fragment_table(spark: SparkSession, root: str) -> DataFrame:
    """What readers of the fragments table see after several runs over changing raw files."""
    return sink_tables.published_fragments(spark, _publish(spark, root, PUBLISH_RUNS))


def reprocess_published_days(spark: SparkSession, root: str, transforms: dict[str, Transform] = BACKTEST_RULES) -> DataFrame:
    """The published table after recent days were made anew with user transforms; ``reprocessed`` marks their rows."""
    out, run = _publish(spark, root, PUBLISH_RUNS), _run(spark, root)
    files = run.tables.files("archive_deliveries")
    run_id = delivery_plans.reprocess_days(run, files, out, run.clock.now, REPROCESS_SINCE, transforms)
    rows = sink_tables.published_fragments(spark, out, with_run=True)
    return rows.withColumn("reprocessed", F.col("run_id") == run_id).drop("run_id")


def restated_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Published fragments that a later run changed, with the rows removed and added."""
    return sink_tables.restated_fragments(spark, _publish(spark, root, PUBLISH_RUNS))


def derive_basis_series(spark: SparkSession, root: str) -> DataFrame:
    """Futures price less the latest spot price, from the published table."""
    typed = quality.typed_fragment_view(published_fragment_table(spark, root))
    return markets.basis_series(typed, _run(spark, root).tables.set_series)


def match_trades_to_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each published spot trade with the bid and ask in force, and the spread it paid."""
    quotes = ingest_declared_feeds(spark, root)
    key = ["set_id", "day", "row_no"]
    sides = quotes.where(F.col("series") == "quote_side").select(*key, F.col("value").alias("side"))
    prices = quality.typed_fragment_view(quotes.where(F.col("series") == "quote_price"))
    trades = published_fragment_table(spark, root).where(F.col("series") == "trade_price")
    return markets.trades_with_quotes(quality.typed_fragment_view(trades), prices.join(sides, key))


def build_research_panel(spark: SparkSession, root: str) -> DataFrame:
    """Prices, open interest and trader ratios per set and hour, each as last known."""
    return markets.research_panel(quality.typed_fragment_view(published_fragment_table(spark, root)), *PANEL_HOURS)


def compact_published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the published tables after the remains of daily runs are merged."""
    compacted = sink_tables.compact_tables(spark, _publish(spark, root, AUDIT_RUNS), scratch_path(spark, "compacted"))
    return compacted.select("set_id", "archive_type", "day", "series", "n_rows", "delivery_id")


def quarantine_history(spark: SparkSession, root: str) -> DataFrame:
    """Every verdict each raw file received in daily runs, and whether the path was fixed since."""
    run = _run(spark, root)
    out = scratch_path(spark, "verdicts")
    return verdict_states(delivery_plans.judge_deliveries(run, run.tables.files("archive_deliveries"), out, run_ids(AUDIT_RUNS)))


# ---------------------------------------------------------------- download log


def classify_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every GET attempt."""
    return _run(spark, root).outcomes.drop("requested_at")


def known_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Days the source confirmed as empty."""
    return _run(spark, root).known_gaps


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and outcomes per set and archive type."""
    return fetches.retry_summary(_run(spark, root).outcomes)


def rate_limited_hours(spark: SparkSession, root: str) -> DataFrame:
    """Rate-limited share of attempts per hour."""
    return fetches.rate_limited_hours(_run(spark, root).tables.fetch_log)


def fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest outcome of every archive key with GET attempts."""
    return fetches.fetch_status(_run(spark, root).outcomes)
