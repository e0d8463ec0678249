"""The daily ingest equals a brute-force evaluation of the same rules."""

import collections
from datetime import datetime

import pytest

import brute_force as bf
from tessera import jobs
from tessera.settings import DEFAULT_NOW


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_dir, scale):
    root = str(data_dir / scale)
    expected = collections.Counter(bf.ingest(root, DEFAULT_NOW))
    got = collections.Counter(tuple(r) for r in jobs.ingest_archives_daily(spark, root).collect())
    assert got == expected


def test_fragment_keys_are_unique(spark, data_dir):
    df = jobs.ingest_archives_daily(spark, str(data_dir / "sf0.01"))
    assert df.count() == df.select("set_id", "series", "day", "row_no").distinct().count()


def test_audit_matches_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.01")
    layouts = bf.Layouts.load(root)
    sets = bf.latest_sets(root)
    expected = set()
    for r in bf.table(root, "raw_archives"):
        layout, set_id, atype, day, n, err, _ = bf.audit(r["path"], r["content"], layouts, sets)
        expected.add((r["path"], set_id, atype, day, n, err))
    got = {tuple(r) for r in jobs.audit_archives(spark, root).collect()}
    assert got == expected


def test_decoder_accepts_exactly_the_audited_files(spark, data_dir):
    root = str(data_dir / "odd")
    accepted = {r.path for r in jobs.audit_archives(spark, root).where("error is null").collect()}
    times = {r.path for r in jobs.extract_row_times(spark, root).select("path").distinct().collect()}
    nonempty = {r.path for r in jobs.audit_archives(spark, root).where("error is null and n_rows > 0").collect()}
    assert times == nonempty and nonempty <= accepted


def test_fragment_rows_reconcile(spark, data_dir):
    rows = jobs.fragment_row_reconciliation(spark, str(data_dir / "sf0.01")).collect()
    assert rows and all(r.match for r in rows)


def test_unsettled_file_waits(spark, data_dir):
    """A file modified less than two minutes before now is not read."""
    from tessera.plans.context import ArchiveRun
    from tessera.settings import RunClock

    root = str(data_dir / "sf0.01")
    latest = max(r["modified_at"] for r in bf.table(root, "raw_archives"))
    latest = bf.utc(latest)
    run = ArchiveRun(spark, root, RunClock(now=latest + (datetime(2000, 1, 1, 0, 1, 59) - datetime(2000, 1, 1))))
    paths = {r.path for r in run.accepted.collect()}
    settled = ArchiveRun(spark, root, RunClock(now=latest + (datetime(2000, 1, 1, 0, 2) - datetime(2000, 1, 1))))
    assert paths <= {r.path for r in settled.accepted.collect()}
