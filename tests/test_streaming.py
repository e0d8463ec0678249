"""Streams converge to the batch result whatever the arrival order, across restarts."""

import collections
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans.context import ArchiveRun
from tessera.settings import RunClock
from tessera.streaming import audit as audit_stream
from tessera.streaming import fetch_status as status_stream
from tessera.streaming import ingest as ingest_stream
from tessera.streaming.sources import fetch_log_stream, raw_table_stream


def counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


def land_in_waves(waves, landing, start):
    """Land each wave as new files, then run the stream to the end of what landed."""
    for wave in waves:
        wave.coalesce(2).write.mode("append").parquet(landing)
        start().awaitTermination()


def with_legacy_copy(spark, root):
    """The raw files plus a legacy file for a key that also has a canonical ZIP.

    The legacy file holds another archive of the same type, so the result shows
    which of the two won.
    """
    raw = spark.read.parquet(f"{root}/raw_archives.parquet")
    audit = jobs.audit_archives(spark, root).where("error is null and n_rows > 0 and path like 'archives/%.zip'")
    first = audit.orderBy("path").first()
    donor = audit.where(F.col("archive_type") == first.archive_type).where(F.col("path") != first.path).orderBy("path").first()
    symbol = jobs.latest_valid_sets(spark, root).where(F.col("set_id") == first.set_id).first().symbol
    layout = spark.read.parquet(f"{root}/archive_layouts.parquet").where(F.col("archive_type") == first.archive_type).first()
    path = f"legacy/{symbol}/{layout.legacy_dir}/{symbol}-{layout.legacy_kind}-{first.day:%Y-%m-%d}.zip"
    copy = raw.where(F.col("path") == donor.path).withColumn("path", F.lit(path))
    return raw, copy


@pytest.mark.parametrize("legacy_first", [True, False])
def test_ingest_stream_ignores_arrival_order(spark, data_dir, scratch, legacy_first):
    root = str(data_dir / "odd")
    raw, copy = with_legacy_copy(spark, root)
    waves = [copy, raw] if legacy_first else [raw, copy]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))

    def start():
        files = raw_table_stream(spark, landing, max_files_per_trigger=1)
        return ingest_stream.start_ingest_stream(spark, root, files, out, ckpt, available_now=True)

    land_in_waves(waves, landing, start)
    everything = raw.unionByName(copy)
    batch = ArchiveRun(spark, root, clock=RunClock(now=datetime(2100, 1, 1)), overrides={"raw_archives": everything})
    expected = counter(batch.fragments)
    assert counter(ingest_stream.streamed_fragments(spark, out)) == expected
    # The canonical file won: the legacy copy's key is fragmented from the canonical file.
    canonical_only = ArchiveRun(spark, root, clock=RunClock(now=datetime(2100, 1, 1)), overrides={"raw_archives": raw})
    assert expected == counter(canonical_only.fragments)
    # A restart with nothing new changes nothing.
    start().awaitTermination()
    assert counter(ingest_stream.streamed_fragments(spark, out)) == expected


def test_audit_stream_quarantines_rejected_files(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    raw = spark.read.parquet(f"{root}/raw_archives.parquet")
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))

    def start():
        files = raw_table_stream(spark, landing, max_files_per_trigger=1)
        return audit_stream.start_audit_stream(spark, root, files, out, ckpt, available_now=True)

    land_in_waves(raw.randomSplit([0.5, 0.5], seed=3), landing, start)
    expected = jobs.audit_archives(spark, root).where(F.col("error").isNotNull())
    assert counter(audit_stream.quarantined_files(spark, out)) == counter(expected)


def test_fetch_status_with_late_probes_and_repeats(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    log = spark.read.parquet(f"{root}/fetch_log.parquet")
    # HEAD probes arrive after the GETs they classify, and every GET arrives twice.
    gets = log.where(F.col("method") == "GET")
    waves = [gets, gets.unionByName(log.where(F.col("method") == "HEAD"))]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))

    def start():
        stream = fetch_log_stream(spark, landing, max_files_per_trigger=1)
        return status_stream.start_fetch_status_stream(stream, out, ckpt, available_now=True)

    land_in_waves(waves, landing, start)
    got = counter(status_stream.streamed_fetch_status(spark, root, out))
    assert got == counter(jobs.fetch_status(spark, root))


def test_ingest_stream_from_landed_files(spark, data_dir, scratch):
    """Raw files landed on disk under their own paths, read by the binaryFile source."""
    from tessera.streaming.sources import raw_file_stream

    root = str(data_dir / "odd")
    raw = spark.read.parquet(f"{root}/raw_archives.parquet")
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    # Zero-byte files are skipped by file listings, so land only files with content.
    landed = [r for r in raw.select("path", "content").collect() if r.content]
    for r in landed:
        target = os.path.join(landing, r.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(r.content)
    files = raw_file_stream(spark, landing, max_files_per_trigger=5)
    ingest_stream.start_ingest_stream(spark, root, files, out, ckpt, available_now=True).awaitTermination()
    kept = raw.where(F.col("path").isin([r.path for r in landed]))
    batch = ArchiveRun(spark, root, clock=RunClock(now=datetime(2100, 1, 1)), overrides={"raw_archives": kept})
    assert counter(ingest_stream.streamed_fragments(spark, out)) == counter(batch.fragments)
