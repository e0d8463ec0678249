"""Fragmentation: wide daily archives to narrow per-series (time, value) rows.

The decoder hands over, per data row, the time cell and the cells of every
series of the archive type in layout order.  Everything after that is built-in
Spark: ``posexplode`` unpivots the cells, a literal lookup names each series,
blank values are dropped, and values are formatted to the set's precision after
a broadcast join with the (size-checked) precision table.  No data row is
shuffled on the way.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import trim_space, with_formatted
from tessera.operators.catalog import LayoutCatalog
from tessera.session import bounded_broadcast
from tessera.settings import SETTLE_DELAY
from tessera.sources.archives import decode_cells

FRAGMENT_KEY = ["set_id", "series", "day"]
FRAGMENT_COLUMNS = ["set_id", "series", "day", "row_no", "time", "value"]


def superseded_files(inventory: DataFrame, now: datetime | None) -> DataFrame:
    """Keyed, settled files that lose to another file of the same key.

    Per key a canonical file beats a legacy one, then the smaller path wins.
    With ``now`` None no settle delay applies.
    """
    keyed = inventory.where(F.col("set_id").isNotNull())
    if now is not None:
        keyed = keyed.where(F.col("modified_at") <= F.lit(now - SETTLE_DELAY))
    rank = F.row_number().over(
        Window.partitionBy("set_id", "archive_type", "day").orderBy(
            F.when(F.col("layout") == "canonical", 0).otherwise(1), "path"
        )
    )
    return keyed.select("path", rank.alias("rank")).where(F.col("rank") > 1).select("path")


def choose_archives(keyed_raw: DataFrame, inventory: DataFrame, now: datetime | None) -> DataFrame:
    """The one raw file to fragment per archive key: settled, canonical before legacy.

    ``keyed_raw`` carries the content; it is filtered by predicates and a
    broadcast anti-join on the (small, counted) list of losing files, so the
    content is never shuffled.
    """
    chosen = keyed_raw.where(F.col("set_id").isNotNull())
    if now is not None:
        chosen = chosen.where(F.col("modified_at") <= F.lit(now - SETTLE_DELAY))
    return chosen.join(bounded_broadcast(superseded_files(inventory, now)), "path", "left_anti")


def decoded_cells(chosen: DataFrame, catalog: LayoutCatalog, with_fields: bool = False) -> DataFrame:
    """Decode the chosen archives into marker rows and data rows (see ``decode_cells``)."""
    return decode_cells(chosen, catalog.targets, with_fields)


def accepted_archives(cells: DataFrame) -> DataFrame:
    """One row per accepted archive with its data-row count."""
    return cells.where(F.col("row_no").isNull()).select("set_id", "archive_type", "day", "path", "n_rows")


def _series_cells(cells: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    # The time is trimmed once per data row, before the unpivot multiplies rows.
    data = cells.where(F.col("row_no").isNotNull()).select(
        "set_id", "archive_type", "day", "path", "row_no", trim_space(F.col("time")).alias("time"), "cells"
    )
    exploded = data.select(
        "set_id", "archive_type", "day", "path", "row_no", "time", F.posexplode("cells").alias("pos", "cell")
    )
    series = F.element_at(catalog.series_of(F.col("archive_type")), F.col("pos") + 1)
    return exploded.select(
        "set_id", "archive_type", series.alias("series"), "day", "path", "row_no", "time",
        trim_space(F.col("cell")).alias("value"),
    )


def extract_row_times(cells: DataFrame) -> DataFrame:
    """Each data row's time cell, trimmed; a blank time is the empty string."""
    return cells.where(F.col("row_no").isNotNull()).select(
        "path", "row_no", trim_space(F.col("time")).alias("time")
    )


def fragment_records(cells: DataFrame, catalog: LayoutCatalog, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long rows (set, series, day, row, time, raw value); blank values are dropped.

    ``keep`` names further columns of the archive (``archive_type``, ``path``) to carry along.
    """
    return _series_cells(cells, catalog).where(F.length("value") > 0).select(*FRAGMENT_COLUMNS, *keep)


def normalize_values(fragments: DataFrame, precision: DataFrame) -> DataFrame:
    """Format numeric values to the (set, series) precision; other text is unchanged."""
    joined = fragments.join(bounded_broadcast(precision.select("set_id", "series", "decimals")), ["set_id", "series"], "left")
    return with_formatted(joined, "value", "decimals").select(*fragments.columns)


def series_counts(cells: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Per accepted archive and layout series: data rows, blank values and kept values.

    One aggregation per archive, combined map-side, yields the archive's data-row
    count (from its marker row) and the kept values of each series position, so
    the decoded cells are used in a single branch of the plan and every file is
    decoded once.  The positions are bounded by the widest layout.
    """
    width = max((len(v) for v in catalog.series_by_type.values()), default=0)
    exploded = cells.select(
        "set_id", "archive_type", "day", "row_no", "n_rows", F.posexplode_outer("cells").alias("pos", "cell")
    )
    data = F.col("row_no").isNotNull() & (F.length(trim_space(F.col("cell"))) > 0)
    kept = [F.count(F.when(data & (F.col("pos") == i), 1)) for i in range(width)]
    per_archive = exploded.groupBy("set_id", "archive_type", "day").agg(
        F.max(F.when(F.col("row_no").isNull(), F.col("n_rows"))).alias("n_rows"),
        (F.array(*kept) if kept else F.array().cast("array<bigint>")).alias("kept"),
    ).where(F.col("n_rows").isNotNull())
    per_series = per_archive.select(
        "set_id", "archive_type", "day", "n_rows", "kept",
        F.posexplode(catalog.series_of(F.col("archive_type"))).alias("slot", "series"),
    )
    n_kept = F.coalesce(F.get("kept", F.col("slot")), F.lit(0)).cast("bigint")
    return per_series.select(
        "set_id", "archive_type", "day", "series", F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - n_kept).cast("bigint").alias("n_blank"), n_kept.alias("n_kept"),
    )


def blank_value_counts(cells: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Per fragment of every accepted archive: data rows, blank values and kept values."""
    return series_counts(cells, catalog).select(*FRAGMENT_KEY, "n_rows", "n_blank", "n_kept")


def manifest_from_cells(cells: DataFrame, known_gaps: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """``fragment_manifest`` computed from the decoded cells in one pass.

    The row count of a fragment is the number of non-blank values of its
    series, which is what the fragments hold.  Known-empty days are merged by a
    grouped pick (an accepted archive wins) rather than a join back to the
    counts, so the decoded cells feed one branch only.
    """
    counts = series_counts(cells, catalog).select(
        "set_id", "archive_type", "day", "series", F.col("n_kept").alias("n_rows"), F.lit(0).alias("rank")
    )
    gaps = known_gaps.select(
        "set_id", "archive_type", "day", F.explode(catalog.series_of(F.col("archive_type"))).alias("series"),
        F.lit(0).cast("bigint").alias("n_rows"), F.lit(1).alias("rank"),
    )
    merged = counts.unionByName(gaps).groupBy("set_id", "archive_type", "day", "series").agg(
        F.min_by("n_rows", "rank").alias("n_rows")
    )
    return merged.select("set_id", "archive_type", "day", "series", F.col("n_rows").cast("bigint").alias("n_rows"))


def fragment_manifest(accepted: DataFrame, known_gaps: DataFrame, fragments: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Row count of every fragment that must exist, empty series and known-empty days included."""
    keys = accepted.select("set_id", "archive_type", "day").distinct()
    gaps = known_gaps.select("set_id", "archive_type", "day").join(keys, ["set_id", "archive_type", "day"], "left_anti")
    expected = keys.unionByName(gaps).select(
        "set_id", "archive_type", "day", F.explode(catalog.series_of(F.col("archive_type"))).alias("series")
    )
    counts = fragments.groupBy(*FRAGMENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return expected.join(counts, FRAGMENT_KEY, "left").select(
        "set_id", "archive_type", "day", "series", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
    )


def upsert_fragments(old: DataFrame, new: DataFrame, new_manifest: DataFrame) -> DataFrame:
    """Replace whole (set, series, day) fragments of ``old`` by those of ``new``.

    Keys listed in ``new_manifest`` take exactly ``new``'s rows (none when the
    fragment became empty); every other old row is kept.  Merging twice changes
    nothing.
    """
    replaced = new_manifest.select(*FRAGMENT_KEY).distinct()
    kept = old.join(replaced, FRAGMENT_KEY, "left_anti")
    return kept.select(*FRAGMENT_COLUMNS).unionByName(new.select(*FRAGMENT_COLUMNS))


def fragment_row_reconciliation(counts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Per fragment of an accepted archive: expected non-blank cells against stored rows.

    ``counts`` is ``series_counts`` of the decoded cells; ``fragments`` are the
    rows to check.  The two sides are computed independently, each decoding the
    archives once.
    """
    found = fragments.groupBy(*FRAGMENT_KEY).agg(F.count(F.lit(1)).alias("found"))
    joined = counts.select(*FRAGMENT_KEY, "n_kept").join(found, FRAGMENT_KEY, "left")
    expected = F.coalesce("n_kept", F.lit(0)).cast("bigint")
    found_n = F.coalesce("found", F.lit(0)).cast("bigint")
    return joined.select(*FRAGMENT_KEY, expected.alias("expected"), found_n.alias("found"), (expected == found_n).alias("match"))