"""Auditing raw archives: header detection, column resolution and one verdict per file.

The per-file facts come from one decoding pass (``scan_archive_files``); the rules
that turn them into verdicts are plain column expressions over that small
one-row-per-file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import LayoutCatalog
from tessera.sources.archives import CONTAINER_ERRORS, INVALID_ZIP

UNKNOWN_KEY = "unknown_key"
COLUMN_NOT_FOUND = "column_not_found"


def detect_headers(files: DataFrame) -> DataFrame:
    """Header verdict of each file that opens as a CSV and has at least one row."""
    return files.where(
        (F.col("error").isNull() | ~F.col("error").isin(*CONTAINER_ERRORS)) & F.col("first_row").isNotNull()
    ).select("path", "has_header", "first_row", "header")


def _targets(catalog: LayoutCatalog, archive_type: Column) -> Column:
    """Literal per-type array of struct(series, title, index): the time column first."""
    pairs = []
    for t, layout in catalog.targets.items():
        items = [
            F.struct(F.lit(c.name).alias("series"), F.lit(c.title).alias("title"), F.lit(c.index).alias("idx"))
            for c in (layout.time, *layout.series)
        ]
        pairs += [F.lit(t), F.array(*items)]
    if not pairs:
        return F.lit(None).cast("array<struct<series:string,title:string,idx:int>>")
    return F.try_element_at(F.create_map(*pairs), archive_type)


def resolve_columns(keyed_files: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Which position each target column of each decodable keyed file is read from.

    ``keyed_files`` is one row per file with its archive key and decode facts.
    """
    decodable = keyed_files.where(F.col("set_id").isNotNull() & F.col("error").isNull())
    exploded = decodable.select(
        "path", "header", "width", "n_rows", F.explode(_targets(catalog, F.col("archive_type"))).alias("t")
    )
    title = F.lower(F.col("t.title"))
    by_title = (F.length(title) > 0) & F.col("header").isNotNull() & F.map_contains_key("header", title)
    position = F.when(by_title, F.col("header")[title]).when(F.col("t.idx") >= 0, F.col("t.idx"))
    resolved_by = F.when(by_title, F.lit("title")).when(F.col("t.idx") >= 0, F.lit("index"))
    staged = exploded.select(
        "path", F.col("t.series").alias("series"), position.cast("int").alias("position"),
        resolved_by.alias("resolved_by"), "width", "n_rows",
    )
    ok = (F.col("n_rows") == 0) | (F.col("position").isNotNull() & (F.col("position") < F.col("width")))
    return staged.select("path", "series", "position", "resolved_by", ok.alias("ok"))


def _all_resolved(catalog: LayoutCatalog) -> Column:
    """Whether every target column of a file's type resolves inside its row width.

    A per-row test over the literal list of the type's targets, so the file
    facts are used once; null (no layout) counts as resolved.
    """
    def ok(t: Column) -> Column:
        title = F.lower(t["title"])
        by_title = (F.length(title) > 0) & F.col("header").isNotNull() & F.map_contains_key("header", title)
        position = F.when(by_title, F.try_element_at("header", title)).when(t["idx"] >= 0, t["idx"])
        return position.isNotNull() & (position < F.col("width"))

    return F.coalesce(F.forall(_targets(catalog, F.col("archive_type")), ok), F.lit(True))


def audit_archives(keyed_files: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """One verdict per raw file: accepted with its data-row count, or the first reason it fails."""
    error = (
        F.when(F.col("set_id").isNull(), F.lit(UNKNOWN_KEY))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(~_all_resolved(catalog) & (F.col("n_rows") > 0), F.lit(COLUMN_NOT_FOUND))
    )
    return keyed_files.select(
        "path", "set_id", "archive_type", "day",
        F.when(error.isNull(), F.col("n_rows")).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        error.alias("error"),
    )


def quarantine_rejected_archives(audit: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rejected raw files with their reason; canonical invalid ZIPs are to be fetched again."""
    rejected = audit.where(F.col("error").isNotNull()).join(inventory.select("path", "layout"), "path", "left")
    refetch = (F.col("error") == INVALID_ZIP) & F.coalesce(F.col("layout") == "canonical", F.lit(False))
    return rejected.select("path", "set_id", "archive_type", "day", "error", refetch.alias("refetch"))
