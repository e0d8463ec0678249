"""The set list: snapshots of traded instruments as fetched over time.

A snapshot may list a set twice (the later position is meant) and may hold
invalid entries (blank id or fewer than two id parts).  These operators pick the
current list, explain rejected entries and diff consecutive snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import archive_symbol, trim_space


def _ranked_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``snapshot_rank`` 1 for the latest, 2 for the previous, ..."""
    instants = snapshots.select("snapshot_at").distinct()
    ranked = instants.withColumn(
        "snapshot_rank", F.dense_rank().over(Window.orderBy(F.col("snapshot_at").desc()))
    )
    # One row per snapshot instant: a tiny table, ranked in a single task on purpose.
    return snapshots.join(F.broadcast(ranked), "snapshot_at")


def _winning_entries(snapshot: DataFrame) -> DataFrame:
    """One entry per set_id of a snapshot: the one at the largest position."""
    return snapshot.groupBy("set_id").agg(
        F.max_by(F.struct("id_parts", "position"), "position").alias("e")
    ).select("set_id", "e.id_parts", "e.position")


def _is_valid(set_id, id_parts):
    return (F.length(trim_space(set_id)) > 0) & (F.coalesce(F.size(id_parts), F.lit(0)) >= 2)


def sets_at(snapshots: DataFrame, rank: int = 1) -> DataFrame:
    """Valid sets of the snapshot ``rank`` steps back (1 is the latest)."""
    chosen = _ranked_snapshots(snapshots).where(F.col("snapshot_rank") == rank)
    winners = _winning_entries(chosen)
    return winners.where(_is_valid(F.col("set_id"), F.col("id_parts"))).select(
        "set_id", "id_parts", archive_symbol(F.col("id_parts")).alias("symbol")
    )


def sets_in_force(snapshots: DataFrame, epoch_seconds: int) -> DataFrame:
    """Valid sets of the latest snapshot taken at or before an instant."""
    return sets_at(snapshots.where(F.unix_micros("snapshot_at") <= epoch_seconds * 1_000_000), 1)


def latest_valid_sets(snapshots: DataFrame) -> DataFrame:
    """The current set list: latest snapshot, one entry per set, invalid ones removed."""
    return sets_at(snapshots, 1)


def invalid_set_entries(snapshots: DataFrame) -> DataFrame:
    """Every snapshot entry that is blank, has too few id parts, or is superseded."""
    w = Window.partitionBy("snapshot_at", "set_id")
    marked = snapshots.withColumn("last_position", F.max("position").over(w))
    reason = (
        F.when(F.length(trim_space(F.col("set_id"))) == 0, F.lit("blank_id"))
        .when(F.coalesce(F.size("id_parts"), F.lit(0)) < 2, F.lit("too_few_parts"))
        .when(F.col("position") < F.col("last_position"), F.lit("superseded"))
    )
    return marked.select("snapshot_at", "position", "set_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def reconcile_set_snapshots(snapshots: DataFrame) -> DataFrame:
    """Diff of the previous and the latest snapshot: added, kept or removed sets."""
    ranked = _ranked_snapshots(snapshots)
    new = _winning_entries(ranked.where(F.col("snapshot_rank") == 1)).select(
        "set_id", F.col("id_parts").alias("new_parts")
    )
    old = _winning_entries(ranked.where(F.col("snapshot_rank") == 2)).select(
        "set_id", F.col("id_parts").alias("old_parts")
    )
    both = new.join(old, "set_id", "full_outer")
    change = (
        F.when(F.col("old_parts").isNull(), F.lit("added"))
        .when(F.col("new_parts").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept"))
    )
    return both.select(
        "set_id", change.alias("change"), F.coalesce("new_parts", "old_parts").alias("id_parts")
    )
