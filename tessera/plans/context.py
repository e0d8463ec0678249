"""One archive run: the tables of a data folder, the run clock, and shared plans.

Every property is a lazy DataFrame built from the operators; properties are
cached on the instance so the same logical plan is reused within a run (Spark
still re-executes it per action unless a plan writes it out).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audit as audit_ops
from tessera.operators import catalog as catalog_ops
from tessera.operators import coverage, fetches, fragment, sets
from tessera.session import bounded_broadcast, cut_lineage
from tessera.settings import RunClock, clock_of
from tessera.operators import transforms as transforms_ops
from tessera.sources.archives import INVALID_ZIP, container_errors, decode_records, scan_archive_files
from tessera.sources.inventory import fragment_file_inventory, list_archive_inventory, with_archive_key
from tessera.sources.tables import ArchiveTables


class ArchiveRun:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: RunClock | None = None,
        snapshot_rank: int = 1,
        overrides: dict[str, DataFrame] | None = None,
    ):
        # Archive days are UTC days, whatever the session was set to.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.tables = ArchiveTables(spark, root, overrides or {})
        self.clock = clock or clock_of(spark)
        self.snapshot_rank = snapshot_rank

    # ------------------------------------------------------------ catalogs
    @cached_property
    def catalog(self) -> catalog_ops.LayoutCatalog:
        return catalog_ops.LayoutCatalog(self.tables.archive_layouts, self.tables.layout_columns).require_valid()

    @cached_property
    def sets(self) -> DataFrame:
        return sets.sets_at(self.tables.set_snapshots, self.snapshot_rank)

    @cached_property
    def precision(self) -> DataFrame:
        return catalog_ops.attach_precision(self.tables.set_series, self.catalog, self.sets)

    # ------------------------------------------------------------ raw files
    @cached_property
    def inventory(self) -> DataFrame:
        return list_archive_inventory(self.tables.raw_listing, self.catalog, self.sets)

    @cached_property
    def keyed_raw(self) -> DataFrame:
        """Raw archives with content and archive key (content is never shuffled)."""
        return with_archive_key(self.tables.raw_archives, self.catalog, self.sets)

    @cached_property
    def file_facts(self) -> DataFrame:
        """Decode facts of every keyed raw file."""
        return scan_archive_files(self.keyed_raw.where(F.col("set_id").isNotNull()))

    @cached_property
    def all_file_facts(self) -> DataFrame:
        """Decode facts of every raw file, keyed or not."""
        return scan_archive_files(self.tables.raw_archives)

    @cached_property
    def keyed_files(self) -> DataFrame:
        return self.inventory.join(self.file_facts, "path", "left")

    @cached_property
    def audit(self) -> DataFrame:
        return audit_ops.audit_archives(self.keyed_files, self.catalog)

    # ------------------------------------------------------------ coverage
    @cached_property
    def work(self) -> DataFrame:
        return coverage.plan_refresh_work(
            self.sets, self.tables.set_series, self.tables.series_ranges, self.catalog,
            self.clock.as_of, self.clock.timeframe_ms,
        )

    @cached_property
    def fragment_inventory(self) -> DataFrame:
        return fragment_file_inventory(self.tables.fragment_files)

    @cached_property
    def completeness(self) -> DataFrame:
        return coverage.fragment_completeness(self.work, self.catalog, self.tables.fragment_files)

    @cached_property
    def unusable_canonical(self) -> DataFrame:
        """Canonical raw files of needed archives that are invalid ZIPs (to be fetched again)."""
        candidates = (
            self.inventory.where((F.col("layout") == "canonical") & (F.col("extension") == "zip"))
            .join(self.work, coverage.WORK_KEY, "left_semi")
            .select("path")
        )
        raw = self.tables.raw_archives.join(bounded_broadcast(candidates), "path", "left_semi")
        return container_errors(raw).where(F.col("error") == INVALID_ZIP).select("path")

    @cached_property
    def pending_downloads(self) -> DataFrame:
        return coverage.pending_downloads(self.work, self.inventory, self.completeness, self.unusable_canonical)

    @cached_property
    def pending_fragmentation(self) -> DataFrame:
        return coverage.pending_fragmentation(self.work, self.inventory, self.completeness, self.clock.now)

    @cached_property
    def plan_downloads(self) -> DataFrame:
        return coverage.plan_downloads(self.pending_downloads, self.sets, self.catalog, self.tables.raw_listing)

    # ------------------------------------------------------------ downloads
    @cached_property
    def outcomes(self) -> DataFrame:
        return fetches.classify_fetch_outcomes(
            self.tables.fetch_log, self.tables.set_series, self.tables.series_ranges, self.catalog,
            self.clock.as_of, self.clock.timeframe_ms,
        )

    @cached_property
    def known_gaps(self) -> DataFrame:
        return fetches.known_gap_days(self.outcomes)

    @cached_property
    def known_empty(self) -> DataFrame:
        return fetches.known_empty_days(self.outcomes)

    # ------------------------------------------------------------ fragments
    def cells(self, now: datetime | None = "clock", raw: DataFrame | None = None) -> DataFrame:
        """Decoded cells of the archives chosen at ``now`` (None: no settle delay).

        ``raw`` narrows the keyed raw files, so that only its files are decoded.
        """
        when = self.clock.now if now == "clock" else now
        chosen = fragment.choose_archives(self.keyed_raw if raw is None else raw, self.inventory, when)
        return fragment.decoded_cells(chosen, self.catalog)

    @cached_property
    def chosen_cells(self) -> DataFrame:
        return self.cells()

    @cached_property
    def fragment_records(self) -> DataFrame:
        return fragment.fragment_records(self.chosen_cells, self.catalog)

    @cached_property
    def fragments(self) -> DataFrame:
        """The fragments of all settled, accepted archives at catalog precision."""
        return fragment.normalize_values(self.fragment_records, self.precision)

    @cached_property
    def accepted_keys(self) -> DataFrame:
        """Path and archive key of the keyed files that pass the audit, stored so that it runs once."""
        accepted = self.audit.where(F.col("error").isNull() & F.col("set_id").isNotNull())
        return cut_lineage(accepted.select("path", "set_id", "archive_type", "day"))

    def accepted_records(self, now: datetime | None = "clock") -> DataFrame:
        """Data rows of the chosen, accepted archives with all fields and the archive key."""
        when = self.clock.now if now == "clock" else now
        chosen = fragment.choose_archives(self.keyed_raw, self.inventory, when)
        return decode_records(chosen).where(F.col("row_no").isNotNull()).join(bounded_broadcast(self.accepted_keys), "path")

    def transformed_fragments(self, transforms: dict, now: datetime | None = "clock") -> DataFrame:
        """Fragments of the chosen, accepted archives with user transforms applied (see ``operators.transforms``)."""
        rows = transforms_ops.fragment_with_transforms(self.accepted_records(now), self.catalog, transforms)
        return fragment.normalize_values(rows, self.precision)

    @cached_property
    def accepted(self) -> DataFrame:
        return fragment.accepted_archives(self.chosen_cells)

    @cached_property
    def manifest(self) -> DataFrame:
        return fragment.manifest_from_cells(self.chosen_cells, self.known_empty, self.catalog)
