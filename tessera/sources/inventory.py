"""Indexing raw archives and fragment files by their paths, without reading content.

Canonical raw paths are ``archives/<set_id>/<archive_type>/<YYYY-MM-DD>.<ext>``.
Legacy raw paths are ``legacy/<SYMBOL>/<legacy_dir>/<SYMBOL>-<legacy_kind>-<YYYY-MM-DD>.zip``,
where the (legacy_dir, legacy_kind) pair names the archive type and the symbol
names a set of the current list.  Fragment paths are
``fragments/<set_id>/<series>/<YYYY-MM-DD>.zip``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import LayoutCatalog
from tessera.session import bounded_broadcast

_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
CANONICAL_PATH = rf"^archives/([^/]+)/([^/]+)/{_DATE}\.([^/.]+)$"
LEGACY_PATH = rf"^legacy/([^/]+)/([^/]+)/([^/]+)-{_DATE}\.zip$"
FRAGMENT_PATH = rf"^fragments/([^/]+)/([^/]+)/{_DATE}\.zip$"
FRAGMENT_FOLDERS = rf"^fragments/([^/]+)/([^/]+)/{_DATE}"


def parse_day(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; null when empty or not a real day."""
    return F.when(F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd"))


def file_extension(path: Column) -> Column:
    """Text after the last dot of the file name; empty when it has none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit(""))


def _legacy_type(catalog: LayoutCatalog, folder: Column, kind: Column) -> Column:
    pairs = []
    for t, h in catalog.heads.items():
        pairs += [F.lit(f"{h.legacy_dir}\u0000{h.legacy_kind}"), F.lit(t)]
    if not pairs:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*pairs), F.concat_ws("\u0000", folder, kind))


def with_archive_key(files: DataFrame, catalog: LayoutCatalog, sets: DataFrame) -> DataFrame:
    """Add ``layout``, ``set_id``, ``archive_type``, ``day`` and ``extension`` from ``path``.

    Keeps every other column of ``files`` (content included) and never shuffles
    it: the set list is joined by broadcast after its size is checked.
    """
    p = F.col("path")
    c_set = F.regexp_extract(p, CANONICAL_PATH, 1)
    c_type = F.regexp_extract(p, CANONICAL_PATH, 2)
    c_day = parse_day(F.regexp_extract(p, CANONICAL_PATH, 3))
    is_canonical = p.rlike(CANONICAL_PATH) & catalog.has_layout(c_type) & c_day.isNotNull()

    l_symbol = F.regexp_extract(p, LEGACY_PATH, 1)
    l_dir = F.regexp_extract(p, LEGACY_PATH, 2)
    l_stem = F.regexp_extract(p, LEGACY_PATH, 3)
    l_day = parse_day(F.regexp_extract(p, LEGACY_PATH, 4))
    prefix = F.concat(l_symbol, F.lit("-"))
    l_kind = F.when(l_stem.startswith(prefix), F.substring(l_stem, F.length(prefix) + 1, 1 << 30))
    l_type = _legacy_type(catalog, l_dir, l_kind)

    staged = files.select(
        "*",
        F.when(is_canonical, F.lit("canonical"))
        .when(p.rlike(LEGACY_PATH) & l_type.isNotNull() & l_day.isNotNull(), F.lit("legacy"))
        .alias("_layout"),
        c_set.alias("_c_set"),
        c_type.alias("_c_type"),
        c_day.alias("_c_day"),
        l_symbol.alias("_symbol"),
        l_type.alias("_l_type"),
        l_day.alias("_l_day"),
    )
    symbols = sets.groupBy("symbol").agg(F.min("set_id").alias("_l_set"))
    joined = staged.join(
        bounded_broadcast(symbols),
        (staged["_layout"] == "legacy") & (staged["_symbol"] == symbols["symbol"]),
        "left",
    )
    legacy_ok = (F.col("_layout") == "legacy") & F.col("_l_set").isNotNull()
    layout = F.when(F.col("_layout") == "canonical", F.lit("canonical")).when(legacy_ok, F.lit("legacy"))

    def pick(canonical: str, legacy: str) -> Column:
        return F.when(F.col("_layout") == "canonical", F.col(canonical)).when(legacy_ok, F.col(legacy))

    base_cols = [c for c in files.columns]
    return joined.select(
        *base_cols,
        layout.alias("layout"),
        pick("_c_set", "_l_set").alias("set_id"),
        pick("_c_type", "_l_type").alias("archive_type"),
        pick("_c_day", "_l_day").alias("day"),
        file_extension(F.col("path")).alias("extension"),
    )


def list_archive_inventory(listing: DataFrame, catalog: LayoutCatalog, sets: DataFrame) -> DataFrame:
    """One row per raw file with its archive key, read from the path alone."""
    keyed = with_archive_key(listing.select("path", "length", "modified_at"), catalog, sets)
    return keyed.select(
        "path", "layout", "set_id", "archive_type", "day", "extension", "length", "modified_at"
    )


def fragment_file_inventory(fragment_files: DataFrame) -> DataFrame:
    """One row per fragment file: finished fragments, or leftovers such as ``.tmp`` files."""
    p = F.col("path")
    exact = p.rlike(FRAGMENT_PATH)
    folders = p.rlike(FRAGMENT_FOLDERS)
    day = parse_day(F.regexp_extract(p, FRAGMENT_FOLDERS, 3))
    kind = F.when(exact & day.isNotNull(), F.lit("fragment")).otherwise(F.lit("leftover"))
    return fragment_files.select(
        "path",
        kind.alias("kind"),
        F.when(folders, F.regexp_extract(p, FRAGMENT_FOLDERS, 1)).alias("set_id"),
        F.when(folders, F.regexp_extract(p, FRAGMENT_FOLDERS, 2)).alias("series"),
        F.when(folders, day).alias("day"),
        "length",
        "modified_at",
    )


def fragment_path(set_id: Column, series: Column, day: Column) -> Column:
    """Path of the fragment file of one (set, series, day)."""
    return F.format_string("fragments/%s/%s/%s.zip", set_id, series, F.date_format(day, "yyyy-MM-dd"))


def canonical_path(set_id: Column, archive_type: Column, day: Column, extension: str = "zip") -> Column:
    return F.format_string(
        "archives/%s/%s/%s.%s", set_id, archive_type, F.date_format(day, "yyyy-MM-dd"), F.lit(extension)
    )
