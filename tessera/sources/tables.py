"""Loading the catalog, state and archive tables of one data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers select only
the columns an operator needs, so Parquet column pruning and filter pushdown
apply; in particular the ``content`` column of ``raw_archives`` is only read by
the decoders.

Tables whose rows may be repeated are de-duplicated on the key that identifies a
copy, so every operator sees each logical row once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.archives import spread_files

# Key columns that identify exact copies of one logical row, per table.
COPY_KEYS = {
    "layout_columns": ("archive_type", "column_ordinal"),
    "set_snapshots": ("snapshot_at", "position"),
    "series_ranges": ("set_id", "series", "timeframe_ms"),
    "fetch_log": ("attempt_id",),
}


@dataclass(frozen=True)
class ArchiveTables:
    """Lazy handles on the tables under one folder.

    ``overrides`` replaces named tables by given DataFrames of the same shape,
    for example the raw archives of one landing batch or a filtered subset.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name in self.overrides:
            df = self.overrides[name]
        else:
            df = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(list(keys)) if keys else df

    @property
    def archive_layouts(self) -> DataFrame:
        return self.read("archive_layouts")

    @property
    def layout_columns(self) -> DataFrame:
        return self.read("layout_columns")

    @property
    def set_snapshots(self) -> DataFrame:
        return self.read("set_snapshots")

    @property
    def set_series(self) -> DataFrame:
        return self.read("set_series")

    @property
    def series_ranges(self) -> DataFrame:
        return self.read("series_ranges")

    @property
    def fetch_log(self) -> DataFrame:
        return self.read("fetch_log")

    @property
    def fragment_files(self) -> DataFrame:
        return self.read("fragment_files")

    @property
    def raw_listing(self) -> DataFrame:
        """Raw archive metadata only: the file content is never read."""
        return self.read("raw_archives").select("path", "modified_at", "length")

    @property
    def raw_archives(self) -> DataFrame:
        """Raw archives with their bytes, or the folder in which each lies."""
        return self.files("raw_archives")

    def files(self, name: str) -> DataFrame:
        """A table of files to decode; one that is stored is spread over the cores."""
        df = self.read(name)
        return df if name in self.overrides else spread_files(df)
