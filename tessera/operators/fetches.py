"""The download log: classifying each attempt and summarising outcomes.

A 404 for a recent day means "not yet published"; for an older day it is a
confirmed gap ("known empty") when the source answers a HEAD probe of the set's
first history day, else "unavailable".  The log is the largest table by rows and
may be dominated by one hot set, so everything here is a map-side aggregation or
a broadcast join against per-(set, archive type) summaries whose row count is
checked first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import LayoutCatalog, first_history_day
from tessera.session import bounded_broadcast
from tessera.settings import GAP_GRACE_DAYS

OUTCOMES = (
    "ok",
    "not_yet_published",
    "known_empty",
    "unavailable",
    "rate_limited",
    "failed",
    "invalid_size",
    "unclassified",
)


def probe_context(history: DataFrame, probes: DataFrame) -> DataFrame:
    """Per (set, archive type): is history unknown, and did its first day answer a probe?

    ``history`` is ``first_history_day``; ``probes`` lists (set_id, archive_type,
    day) whose HEAD probe answered 200.
    """
    return history.join(probes.withColumn("probed", F.lit(True)), ["set_id", "archive_type", "day"], "left").select(
        "set_id",
        "archive_type",
        F.col("day").isNull().alias("no_history"),
        F.coalesce("probed", F.lit(False)).alias("probed"),
    )


def outcome_of(catalog: LayoutCatalog, as_of: date, status: Column, length: Column, day: Column,
               no_history: Column, probed: Column, archive_type: Column) -> Column:
    """The outcome label of one GET attempt (see the module notes)."""
    lookback = []
    for t, h in catalog.heads.items():
        lookback += [F.lit(t), F.lit(int(h.lookback_days))]
    lookback_days = F.try_element_at(F.create_map(*lookback), archive_type) if lookback else F.lit(None)
    recent = day >= F.date_sub(F.lit(as_of), (lookback_days + GAP_GRACE_DAYS).cast("int"))
    return (
        F.when(lookback_days.isNull(), F.lit("unclassified"))
        .when((status == 200) & (length > 0), F.lit("ok"))
        .when(F.coalesce(no_history, F.lit(False)), F.lit("unclassified"))
        .when(status == 200, F.lit("invalid_size"))
        .when(status == 429, F.lit("rate_limited"))
        .when((status == 404) & recent, F.lit("not_yet_published"))
        .when((status == 404) & F.coalesce(probed, F.lit(False)), F.lit("known_empty"))
        .when(status == 404, F.lit("unavailable"))
        .otherwise(F.lit("failed"))
    )


def classify_fetch_outcomes(fetch_log: DataFrame, set_series: DataFrame, series_ranges: DataFrame, catalog: LayoutCatalog, as_of: date, timeframe_ms: int) -> DataFrame:
    """One outcome per distinct GET attempt."""
    history = first_history_day(set_series, series_ranges, catalog, timeframe_ms)
    probes = (
        fetch_log.where((F.col("method") == "HEAD") & (F.col("http_status") == 200))
        .select("set_id", "archive_type", "day")
        .distinct()
    )
    per_type = probe_context(history, probes)
    gets = fetch_log.where(F.col("method") == "GET").join(
        bounded_broadcast(per_type), ["set_id", "archive_type"], "left"
    )
    outcome = outcome_of(
        catalog, as_of, F.col("http_status"), F.col("content_length"), F.col("day"),
        F.col("no_history"), F.col("probed"), F.col("archive_type"),
    )
    return gets.select(
        "attempt_id", "set_id", "archive_type", "day", "http_status", outcome.alias("outcome"), "requested_at"
    )


def known_gap_days(outcomes: DataFrame) -> DataFrame:
    """Days confirmed empty by the source and never fetched successfully."""
    agg = outcomes.groupBy("set_id", "archive_type", "day").agg(
        F.min(F.when(F.col("outcome") == "known_empty", F.col("requested_at"))).alias("first_seen"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_ok"),
    )
    return agg.where(F.col("first_seen").isNotNull() & (F.col("n_ok") == 0)).select(
        "set_id", "archive_type", "day", "first_seen"
    )


def known_empty_days(outcomes: DataFrame) -> DataFrame:
    """Days that any attempt confirmed as empty, whatever other attempts brought."""
    return outcomes.where(F.col("outcome") == "known_empty").select("set_id", "archive_type", "day").distinct()


def retry_summary(outcomes: DataFrame) -> DataFrame:
    """Per set and archive type: attempts, distinct days and how the attempts ended."""
    o = F.col("outcome")
    agg = outcomes.groupBy("set_id", "archive_type").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("day").alias("n_days"),
        F.count(F.when(o == "ok", 1)).alias("n_ok"),
        F.count(F.when(o == "rate_limited", 1)).alias("n_rate_limited"),
        F.count(F.when(o == "failed", 1)).alias("n_failed"),
    )
    return agg.select(
        "*",
        (F.col("n_attempts") - F.col("n_ok") - F.col("n_rate_limited") - F.col("n_failed")).alias("n_other"),
        F.when(F.col("n_ok") > 0, F.col("n_attempts") / F.col("n_ok")).alias("attempts_per_ok"),
    )


def rate_limited_hours(fetch_log: DataFrame) -> DataFrame:
    """Attempts and rate-limited attempts per UTC hour, all methods."""
    agg = fetch_log.groupBy(F.date_trunc("hour", "requested_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("n_429"),
    )
    return agg.select("window_start", "n_attempts", "n_429", (F.col("n_429") / F.col("n_attempts")).alias("share_429"))


def fetch_status(outcomes: DataFrame) -> DataFrame:
    """Latest outcome of every archive key that has GET attempts."""
    agg = outcomes.groupBy("set_id", "archive_type", "day").agg(
        F.count_distinct("attempt_id").alias("n_attempts"),
        F.max("requested_at").alias("last_at"),
        F.max_by("outcome", F.struct("requested_at", "attempt_id")).alias("last_outcome"),
        F.bool_or(F.col("outcome") == "ok").alias("ever_ok"),
    )
    return agg
