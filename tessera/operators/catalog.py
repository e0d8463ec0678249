"""Series catalogs and archive layouts.

``set_series`` lists the series of each set with a precision (``decimals``) and
optional dependencies (a derived series is computed from others and is never
archived).  ``archive_layouts`` and ``layout_columns`` describe which series each
archive type yields and where its time column is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.archives import ColumnTarget, LayoutTargets

# Above this many layout columns the layouts are not a catalog and are rejected.
MAX_LAYOUT_COLUMNS = 10_000


def _is_primary(dependencies):
    return F.coalesce(F.size(dependencies), F.lit(0)) <= 0


def first_listing(set_series: DataFrame) -> DataFrame:
    """Each (set_id, series) once: its lowest-ordinal catalog entry."""
    return set_series.groupBy("set_id", "series").agg(
        F.min_by(F.struct("ordinal", "decimals", "dependencies"), "ordinal").alias("e")
    ).select("set_id", "series", "e.ordinal", "e.decimals", "e.dependencies")


def eligible_series(set_series: DataFrame, sets: DataFrame) -> DataFrame:
    """Series of current sets that are archived directly, not derived."""
    listed = first_listing(set_series).join(sets.select("set_id"), "set_id", "left_semi")
    return listed.where(_is_primary(F.col("dependencies"))).select("set_id", "series")


def attach_precision(set_series: DataFrame, catalog: LayoutCatalog, sets: DataFrame) -> DataFrame:
    """Decimal precision of every (current set, layout series) pair; null when unlisted."""
    pairs = sets.select("set_id", F.explode(catalog.all_columns()).alias("c")).select(
        "set_id", "c.series"
    ).distinct()
    listed = first_listing(set_series).select("set_id", "series", "decimals")
    return pairs.join(listed, ["set_id", "series"], "left").select(
        "set_id", "series", F.col("decimals").cast("int").alias("decimals")
    )


def inherit_precision(set_series: DataFrame, catalog: LayoutCatalog, sets: DataFrame) -> DataFrame:
    """Legacy precision rule: an unlisted series takes the last listed precision before it."""
    pairs = sets.select("set_id", F.explode(catalog.all_columns()).alias("c")).select(
        "set_id", "c.archive_type", "c.column_ordinal", "c.series"
    )
    listed = first_listing(set_series).select(
        "set_id", "series", "decimals", F.lit(True).alias("listed")
    )
    joined = pairs.join(listed, ["set_id", "series"], "left")
    w = (
        Window.partitionBy("set_id", "archive_type")
        .orderBy("column_ordinal")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.last(F.when(F.col("listed"), F.col("decimals")), ignorenulls=True).over(w)
    decimals = F.when(F.col("listed").isNotNull(), F.col("decimals")).otherwise(earlier)
    return joined.select(
        "set_id", "archive_type", "series", decimals.cast("int").alias("decimals")
    )


def derived_series_inputs(set_series: DataFrame, layout_columns: DataFrame, sets: DataFrame) -> DataFrame:
    """For each derived series, whether each of its inputs is archived for the set."""
    current = set_series.join(sets.select("set_id"), "set_id", "left_semi")
    derived = current.where(~_is_primary(F.col("dependencies"))).select(
        "set_id", "series", F.explode("dependencies").alias("dependency")
    ).distinct()
    archived_names = layout_columns.select(F.col("series").alias("dependency")).distinct()
    primary = (
        current.where(_is_primary(F.col("dependencies")))
        .select("set_id", F.col("series").alias("dependency"))
        .distinct()
        .join(F.broadcast(archived_names), "dependency", "left_semi")
        .withColumn("archived", F.lit(True))
    )
    return derived.join(primary, ["set_id", "dependency"], "left").select(
        "set_id", "series", "dependency", F.coalesce("archived", F.lit(False)).alias("archived")
    )


def validate_layouts(layouts: DataFrame, layout_columns: DataFrame) -> DataFrame:
    """One row per problem in the archive layouts; empty when they are usable."""
    cols = layout_columns.select("archive_type", "column_ordinal", "series", "title", "source_index")
    no_columns = layouts.join(cols, "archive_type", "left_anti").select(
        "archive_type", F.lit(None).cast("string").alias("series"), F.lit("no_columns").alias("problem")
    )
    w = Window.partitionBy("series")
    dup = (
        cols.withColumn("n", F.count(F.lit(1)).over(w))
        .where(F.col("n") > 1)
        .select("archive_type", "series", F.lit("duplicate_series").alias("problem"))
    )
    unresolvable = cols.where(
        (F.length(F.trim("title")) == 0) & (F.col("source_index") < 0)
    ).select("archive_type", "series", F.lit("unresolvable").alias("problem"))
    no_time = layouts.where(
        (F.length(F.trim(F.coalesce("time_title", F.lit("")))) == 0) & (F.col("time_index") < 0)
    ).select("archive_type", F.lit(None).cast("string").alias("series"), F.lit("no_time").alias("problem"))
    unknown = cols.join(layouts.select("archive_type"), "archive_type", "left_anti").select(
        "archive_type", F.lit(None).cast("string").alias("series"), F.lit("unknown_type").alias("problem")
    ).distinct()
    return no_columns.unionByName(dup).unionByName(unresolvable).unionByName(no_time).unionByName(unknown)


class InvalidLayouts(ValueError):
    """Raised before any archive is read when the layouts have problems."""


class LayoutCatalog:
    """The archive layouts as plain values, for the decoder and for literal lookups.

    Layouts are a fixed catalog (a handful of archive types), so they are brought
    to the driver once per job; a catalog above ``MAX_LAYOUT_COLUMNS`` rows is
    refused.  Operators use it to expand rows into the series of their archive
    type with a generator instead of a join.
    """

    def __init__(self, layouts: DataFrame, layout_columns: DataFrame):
        cols = layout_columns.select(
            "archive_type", "column_ordinal", "series", "title", "source_index"
        )
        rows = cols.limit(MAX_LAYOUT_COLUMNS + 1).collect()
        if len(rows) > MAX_LAYOUT_COLUMNS:
            raise InvalidLayouts("layout_columns is too large to be a layout catalog")
        heads = layouts.select(
            "archive_type", "time_title", "time_index", "lookback_days", "legacy_dir", "legacy_kind"
        ).collect()
        self.columns = sorted(
            ((r.archive_type, int(r.column_ordinal), r.series, r.title or "", int(r.source_index)) for r in rows)
        )
        self.heads = {h.archive_type: h for h in heads}
        by_type: dict[str, list] = {}
        for c in self.columns:
            by_type.setdefault(c[0], []).append(c)
        self.series_by_type = {t: [c[2] for c in cs] for t, cs in by_type.items()}
        self.targets = {
            t: LayoutTargets(
                time=ColumnTarget("_time", h.time_title or "", int(h.time_index)),
                series=tuple(ColumnTarget(c[2], c[3], c[4]) for c in by_type.get(t, [])),
            )
            for t, h in self.heads.items()
        }

    def require_valid(self) -> LayoutCatalog:
        """Fail before any archive is read if the layouts have a problem that ``validate_layouts`` lists.

        A type without columns yields nothing and harms no other one, so it passes.
        """
        series = [c[2] for c in self.columns]
        problems = [f"{s}: duplicate_series" for s in sorted({s for s in series if series.count(s) > 1})]
        problems += [f"{c[2]}: unresolvable" for c in self.columns if not c[3].strip(" ") and c[4] < 0]
        problems += [f"{t}: no_time" for t, layout in self.targets.items() if not layout.time.title.strip(" ") and layout.time.index < 0]
        problems += [f"{t}: unknown_type" for t in self.series_by_type if t not in self.heads]
        if problems:
            raise InvalidLayouts("; ".join(problems))
        return self

    def all_columns(self) -> Column:
        """Literal array of every layout column as struct(archive_type, column_ordinal, series)."""
        return F.array(
            *[
                F.struct(
                    F.lit(t).alias("archive_type"),
                    F.lit(o).alias("column_ordinal"),
                    F.lit(s).alias("series"),
                )
                for t, o, s, _, _ in self.columns
            ]
        ) if self.columns else F.array().cast(
            "array<struct<archive_type:string,column_ordinal:int,series:string>>"
        )

    def series_of(self, archive_type: Column) -> Column:
        """Array of the series an archive type yields, in column order; null if none."""
        pairs = []
        for t, names in self.series_by_type.items():
            pairs += [F.lit(t), F.array(*[F.lit(n) for n in names])]
        if not pairs:
            return F.lit(None).cast("array<string>")
        return F.element_at(F.create_map(*pairs), archive_type)

    def type_of(self, series: Column) -> Column:
        """The archive type whose layout names a series (exact match), else null."""
        pairs = []
        seen = set()
        for t, _, s, _, _ in self.columns:
            if s not in seen:
                seen.add(s)
                pairs += [F.lit(s), F.lit(t)]
        if not pairs:
            return F.lit(None).cast("string")
        return F.try_element_at(F.create_map(*pairs), series)

    def has_layout(self, archive_type: Column) -> Column:
        return archive_type.isin(*self.heads.keys()) if self.heads else F.lit(False)


def series_archive_types(layout_columns: DataFrame) -> DataFrame:
    """Which archive type supplies each series (series names are unique across types)."""
    return layout_columns.select("series", "archive_type").distinct()


def first_history_day(set_series: DataFrame, series_ranges: DataFrame, catalog: LayoutCatalog, timeframe_ms: int) -> DataFrame:
    """Per set and archive type, the UTC day history starts (of the last matched series).

    Null when any matched series has no range at the minimum timeframe.
    """
    listed = (
        set_series.select("set_id", "series")
        .distinct()
        .select("set_id", "series", F.explode(catalog.all_columns()).alias("c"))
        .where(F.col("c.series") == F.col("series"))
        .select("set_id", "series", "c.archive_type", "c.column_ordinal")
    )
    ranges = series_ranges.where(F.col("timeframe_ms") == timeframe_ms).select(
        "set_id", "series", "range_start"
    )
    matched = listed.join(ranges, ["set_id", "series"], "left")
    agg = matched.groupBy("set_id", "archive_type").agg(
        F.bool_and(F.col("range_start").isNotNull()).alias("all_ranged"),
        F.max_by(F.col("range_start"), F.col("column_ordinal")).alias("last_start"),
    )
    return agg.select(
        "set_id",
        "archive_type",
        F.when(F.col("all_ranged"), F.to_date("last_start")).alias("day"),
    )
