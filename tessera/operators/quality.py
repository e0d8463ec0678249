"""Monitoring and analysis over raw archives and published fragments.

These are aggregations with map-side partial aggregation (or approximate
sketches where the purpose allows), so a hot set or a huge day never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import hours_between, is_integer_text, parse_integer, parse_number, trim_space
from tessera.settings import LATE_THRESHOLD
from tessera.sources.archives import decode_records

# Base-2 logarithm of the distinct-time sketch's slots: a standard error of 0.6%,
# so well under 1% of groups exceed 2% error.
TIME_SKETCH_SIZE = 15
# Accuracy of approximate percentiles: the rank error is at most n / accuracy,
# here 0.1% of a group's values.
PERCENTILE_ACCURACY = 1_000

KEY = ["set_id", "archive_type", "day"]


def _delay_hours(inventory: DataFrame):
    day_end = F.to_timestamp(F.date_add("day", 1))
    return hours_between(F.col("modified_at"), day_end)


def late_arrivals(inventory: DataFrame) -> DataFrame:
    """Raw archives that landed more than the threshold after their day ended."""
    keyed = inventory.where(F.col("set_id").isNotNull()).select("path", *KEY, _delay_hours(inventory).alias("delay_hours"))
    return keyed.where(F.col("delay_hours") > LATE_THRESHOLD.total_seconds() / 3600.0)


def arrival_delay_quantiles(inventory: DataFrame) -> DataFrame:
    """Per archive type: how many archives and the approximate 50/90/99% arrival delay."""
    keyed = inventory.where(F.col("set_id").isNotNull()).select("archive_type", _delay_hours(inventory).alias("d"))
    agg = keyed.groupBy("archive_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return agg.select("archive_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def duplicate_archives(inventory: DataFrame, raw: DataFrame) -> DataFrame:
    """Archive keys with several raw files, and whether the copies are byte-identical.

    Contents are reduced to a SHA-256 digest and length below the join, so no
    shuffle moves them.
    """
    keyed = inventory.where(F.col("set_id").isNotNull()).select("path", *KEY)
    dup_keys = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") >= 2)
    dup_files = keyed.join(dup_keys, KEY, "left_semi")
    digests = raw.select(
        "path", F.sha2("content", 256).alias("digest"), F.length("content").alias("size")
    )
    joined = dup_files.join(digests, "path", "left")
    agg = joined.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list("path")).alias("paths"),
        (F.count_distinct("digest", "size") == 1).alias("identical"),
    )
    return agg


def archive_volume_by_day(audit: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per archive type and day: files, rejected files, bytes, data rows and sets."""
    rows = audit.where(F.col("set_id").isNotNull()).join(inventory.select("path", "length"), "path")
    return rows.groupBy("archive_type", "day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count("error").alias("n_rejected"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("set_id").alias("n_sets"),
    )


def approx_fragment_counts(fragments: DataFrame) -> DataFrame:
    """Per series and day: exact rows and sets, approximate distinct times.

    Each set's times are sketched first, and the compact sketches are merged.
    """
    by_set = fragments.groupBy("series", "day", "set_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("time", TIME_SKETCH_SIZE).alias("sketch")
    )
    return by_set.groupBy("series", "day").agg(
        F.sum("n").alias("n_rows"),
        F.count("set_id").alias("n_sets"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_times"),
    )


def approx_value_quantiles(fragments: DataFrame) -> DataFrame:
    """Per fragment: count and approximate 1/50/99% quantiles of its numeric values."""
    numeric = fragments.select("set_id", "series", "day", parse_number(F.col("value")).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    agg = numeric.groupBy("set_id", "series", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.01, 0.5, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return agg.select("set_id", "series", "day", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def non_numeric_values(records: DataFrame) -> DataFrame:
    """Per set and series with text values: counts and the smallest non-numeric value."""
    flagged = records.select("set_id", "series", "value", parse_number(F.col("value")).isNull().alias("text"))
    agg = flagged.groupBy("set_id", "series").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.col("text"), 1)).alias("n_non_numeric"),
        F.min(F.when(F.col("text"), F.col("value"))).alias("example"),
    )
    return agg.where(F.col("n_non_numeric") > 0)


def fragment_time_bounds(fragments: DataFrame) -> DataFrame:
    """Per fragment: rows, first and last non-empty time, and rows with a blank time."""
    t = F.col("time")
    present = F.length(t) > 0
    as_long = parse_integer(t)
    agg = fragments.groupBy("set_id", "series", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~present, 1)).alias("n_blank_time"),
        F.bool_and(F.when(present, is_integer_text(t) & as_long.isNotNull())).alias("all_int"),
        F.min_by(F.when(present, t), F.when(present, as_long)).alias("min_int"),
        F.max_by(F.when(present, t), F.when(present, as_long)).alias("max_int"),
        F.min(F.when(present, t)).alias("min_text"),
        F.max(F.when(present, t)).alias("max_text"),
    )
    use_int = F.coalesce("all_int", F.lit(False))
    return agg.select(
        "set_id", "series", "day", "n_rows",
        F.when(use_int, F.col("min_int")).otherwise(F.col("min_text")).alias("min_time"),
        F.when(use_int, F.col("max_int")).otherwise(F.col("max_text")).alias("max_time"),
        "n_blank_time",
    )


# Epoch milliseconds of the first and last instants a timestamp can hold
# (0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC).
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def event_time(time: Column) -> Column:
    """The instant that a row time names, as epoch milliseconds or ``YYYY-MM-DD HH:MM:SS`` (UTC), else null."""
    millis = parse_integer(time)
    return F.when(millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(millis)).when(
        time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def typed_fragment_view(fragments: DataFrame) -> DataFrame:
    """Fragments with a parsed event time and a numeric value next to the text.

    An integer time outside the range of timestamps gives a null event time
    instead of failing the query.
    """
    return fragments.select(
        "set_id", "series", "day", "row_no", event_time(F.col("time")).alias("event_time"),
        parse_number(F.col("value")).alias("num_value"), F.col("value").alias("text_value"),
    )


def out_of_order_rows(cells: DataFrame) -> DataFrame:
    """Per accepted archive: rows whose time runs backwards and rows repeating the previous one.

    ``cells`` are decoded cells with all fields (``decode_cells(..., with_fields=True)``),
    so one decoding pass yields both the row time and the whole row.  A file is
    decoded by one task and cannot be split, so ordering within a file is a
    window over that one file; the window spills to disk when large.  The
    file's marker row (no row number, time or fields) sorts first and takes
    part in no comparison, so an accepted file without data rows still gets a
    row from the same branch.
    """
    rows = cells.select("path", "row_no", trim_space(F.col("time")).alias("time"), "fields")
    by_file = Window.partitionBy("path")
    ordered = by_file.orderBy(F.col("row_no").asc_nulls_first())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("time")
    present = F.coalesce(F.length(t) > 0, F.lit(False))
    as_long = parse_integer(t)
    staged = rows.select(
        "path", "row_no", "fields", t.alias("time"), present.alias("present"),
        F.when(present, as_long).alias("t_long"),
        F.bool_and(F.when(present, is_integer_text(t) & as_long.isNotNull())).over(by_file).alias("all_int"),
        F.max(F.when(present, as_long)).over(before).alias("max_long"),
        F.max(F.when(present, t)).over(before).alias("max_text"),
        F.lag("fields").over(ordered).alias("prev_fields"),
    )
    use_int = F.coalesce("all_int", F.lit(False))
    backwards = F.col("present") & F.when(use_int, F.col("t_long") < F.col("max_long")).otherwise(
        F.col("time") < F.col("max_text")
    )
    data = F.col("row_no").isNotNull()
    return staged.groupBy("path").agg(
        F.count(F.when(data, 1)).alias("n_rows"),
        F.count(F.when(data & backwards, 1)).alias("n_backwards"),
        F.count(F.when(data & (F.col("fields") == F.col("prev_fields")), 1)).alias("n_repeats"),
    )


TRADE_COLUMNS = ("id", "price", "qty", "quote_qty", "time", "is_buyer_maker")
BARE_TRADES_PATH = r"^archives/[^/]+/trades/[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"


def read_bare_csv(raw: DataFrame) -> DataFrame:
    """Bare trades CSV files as named text columns, honouring each file's own header."""
    records = decode_records(raw.where(F.col("path").rlike(BARE_TRADES_PATH)))
    data = records.where(F.col("row_no").isNotNull())
    cols = []
    for i, name in enumerate(TRADE_COLUMNS):
        pos = F.coalesce(F.try_element_at("header", F.lit(name)), F.lit(i))
        cols.append(F.get("fields", pos).alias(name))
    return data.select("path", "row_no", *cols)
