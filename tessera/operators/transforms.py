"""User transforms on the time column and on series values.

A transform is a function ``transform(value, field) -> Column``.  ``value`` is
the raw cell of that column in the row, and ``field(title, index)`` resolves any
sibling cell of the same row, by header name if the file has it, else by
position.  The result replaces the cell before trimming.  A blank result drops
the value from that series only.  A transform may therefore derive a value
from other cells, clean it, or drop it.  It stays a Spark expression: built-in
functions keep it inside whole-stage code generation, and arbitrary Python can
be plugged in as a ``pandas_udf`` call.

A transform may also carry ``check(value, field) -> Column``, a boolean per row.
A row for which it is false or null fails the whole archive.  That archive
yields nothing, and its path is reported with the error ``transform_error``.
This matches the all-or-nothing rule for other decode errors.

Transforms work on fully decoded records (every field and the header map).
Rows are never shuffled.  Only the failing paths are grouped, which is a tiny
shuffle, and they are removed with a broadcast anti-join after their count is
checked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_space
from tessera.operators.catalog import LayoutCatalog
from tessera.session import bounded_broadcast, cut_lineage

TRANSFORM_ERROR = "transform_error"
TIME = "_time"

FieldFn = Callable[[str, int], Column]


@dataclass(frozen=True)
class Transform:
    """A user transform of one column, with an optional row check."""

    apply: Callable[[Column, FieldFn], Column]
    check: Callable[[Column, FieldFn], Column] | None = None


def epoch_times(*archive_types: str) -> Transform:
    """For the time column: ``YYYY-MM-DD HH:MM:SS`` (UTC) of these archive types as epoch milliseconds."""

    def apply(value: Column, field: FieldFn) -> Column:
        text = trim_space(value)
        is_instant = F.col("archive_type").isin(*archive_types) & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        millis = F.when(is_instant, F.unix_millis(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
        return F.coalesce(millis.cast("string"), value)

    return Transform(apply)


def only_purchases(title: str, index: int) -> Transform:
    """Drop the value unless the row's buyer-is-maker cell says ``false``."""
    return Transform(lambda value, field: F.when(F.lower(trim_space(field(title, index))) == "false", value))


def reject_negative() -> Transform:
    """Keep values, but reject an archive that holds a number below zero, however large or small."""
    negative = r"^-(?=[0-9.]*[1-9])([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return Transform(
        lambda value, field: value,
        check=lambda value, field: ~F.coalesce(trim_space(value).rlike(negative), F.lit(False)),
    )


# Purchase prices, one time format for all series, and no archive with negative futures quantities.
BACKTEST_RULES = {
    "_time": epoch_times("book_depth", "metrics"),
    "trade_price": only_purchases("is_buyer_maker", 5),
    "fut_qty": reject_negative(),
}


def field_resolver(fields: Column, header: Column) -> FieldFn:
    """``field(title, index)``: the cell by lower-cased header name if present, else by position."""

    def field(title: str, index: int) -> Column:
        name = (title or "").lower()
        by_name = F.try_element_at(header, F.lit(name)) if name else F.lit(None).cast("int")
        position = F.coalesce(by_name, F.lit(index) if index >= 0 else F.lit(None).cast("int"))
        return F.get(fields, position)

    return field


def _per_type(catalog: LayoutCatalog, build: Callable[[str], Column | None], default: Column) -> Column:
    """A CASE over archive types of a per-type expression."""
    expr = None
    for archive_type in catalog.targets:
        value = build(archive_type)
        if value is None:
            continue
        cond = F.col("archive_type") == archive_type
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def transformed_cells(records: DataFrame, catalog: LayoutCatalog, transforms: dict[str, Transform]) -> DataFrame:
    """Per data row: the (transformed) time and series cells, and whether every check passed.

    ``records`` has set_id, archive_type, day, path, row_no, fields and header, one
    row per data row of an accepted archive.  ``transforms`` maps a series name,
    or ``"_time"`` for the time column, to its transform.
    """
    field = field_resolver(F.col("fields"), F.col("header"))

    def column_of(target) -> tuple[Column, Column | None]:
        raw = field(target.title, target.index)
        t = transforms.get(target.name)
        if t is None:
            return raw, None
        return t.apply(raw, field), (t.check(raw, field) if t.check else None)

    def time_of(archive_type: str) -> Column:
        return column_of(catalog.targets[archive_type].time)[0]

    def cells_of(archive_type: str) -> Column | None:
        series = catalog.targets[archive_type].series
        if not series:
            return None
        return F.array(*[column_of(s)[0].cast("string") for s in series])

    def ok_of(archive_type: str) -> Column | None:
        layout = catalog.targets[archive_type]
        checks = [c for c in (column_of(t)[1] for t in (layout.time, *layout.series)) if c is not None]
        if not checks:
            return None
        ok = None
        for c in checks:
            c = F.coalesce(c, F.lit(False))
            ok = c if ok is None else ok & c
        return ok

    return records.select(
        "set_id", "archive_type", "day", "path", "row_no",
        _per_type(catalog, time_of, F.lit(None).cast("string")).cast("string").alias("time"),
        _per_type(catalog, cells_of, F.lit(None).cast("array<string>")).alias("cells"),
        _per_type(catalog, ok_of, F.lit(True)).alias("ok"),
    )


def failed_archives(cells: DataFrame) -> DataFrame:
    """Paths of archives with at least one row failing a check, with the error."""
    return cells.where(~F.col("ok")).groupBy("path").agg(F.lit(TRANSFORM_ERROR).alias("error"))


def fragment_with_transforms(records: DataFrame, catalog: LayoutCatalog, transforms: dict[str, Transform]) -> DataFrame:
    """Long (set, series, day, row, time, raw value) rows with the transforms applied.

    As ``fragment_records``, but every time and series cell first goes through
    its transform; archives failing a check yield nothing.
    """
    cells = transformed_cells(records, catalog, transforms)
    failed = cut_lineage(failed_archives(cells).select("path"))
    kept = cells.join(bounded_broadcast(failed), "path", "left_anti")
    exploded = kept.select(
        "set_id", "archive_type", "day", "row_no", "time", F.posexplode("cells").alias("pos", "cell")
    )
    series = F.element_at(catalog.series_of(F.col("archive_type")), F.col("pos") + 1)
    return exploded.select(
        "set_id", series.alias("series"), "day", "row_no",
        trim_space(F.coalesce(F.col("time"), F.lit(""))).alias("time"),
        trim_space(F.col("cell")).alias("value"),
    ).where(F.length("value") > 0)
