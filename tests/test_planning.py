"""Download planning and the coverage report against a brute-force evaluation.

The needed archives and their completeness come from the Spark jobs (they have
their own SQL checks); the rules on raw files are evaluated here row by row.
"""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from tessera import jobs
from tessera.plans import maintenance
from tessera.plans.context import ArchiveRun
from tessera.settings import REMOTE_BASE


def keys(df):
    return {tuple(r) for r in df.collect()}


def expected_downloads(spark, root):
    work = keys(jobs.plan_refresh_work(spark, root))
    complete = {(r.set_id, r.archive_type, r.day) for r in jobs.fragment_completeness(spark, root).collect() if r.complete}
    layouts = bf.Layouts.load(root)
    sets = bf.latest_sets(root)
    present = set()
    paths = set()
    for r in bf.table(root, "raw_archives"):
        paths.add(r["path"])
        layout, set_id, atype, day, _, error, _ = bf.audit(r["path"], r["content"], layouts, sets)
        if layout == "canonical" and error != "invalid_zip":
            present.add((set_id, atype, day))
    pending = {k for k in work if k not in complete and k not in present}
    plan = set()
    for set_id, atype, day in pending:
        head = layouts.heads.get(atype)
        if head is None or set_id not in sets:
            plan.add((set_id, atype, day, None, None))
            continue
        sym = bf.symbol(sets[set_id])
        name = f"{sym}-{head['legacy_kind']}-{day:%Y-%m-%d}.zip"
        legacy = f"legacy/{sym}/{head['legacy_dir']}/{name}"
        if legacy in paths:
            plan.add((set_id, atype, day, "legacy", legacy))
        else:
            plan.add((set_id, atype, day, "remote", f"{REMOTE_BASE}/{head['legacy_dir']}/daily/{sym}/{name}"))
    return work, complete, pending, plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_downloads_and_report(spark, data_dir, scale):
    root = str(data_dir / scale)
    work, complete, pending, plan = expected_downloads(spark, root)
    assert keys(jobs.pending_downloads(spark, root)) == pending
    assert keys(jobs.plan_downloads(spark, root)) == plan

    to_fragment = keys(jobs.pending_fragmentation(spark, root))
    report = collections.defaultdict(lambda: [0, 0, 0, 0, None, None])
    for k in work:
        row = report[k[:2]]
        row[0] += 1
        row[1] += k in complete
        row[2] += k in to_fragment
        row[3] += k in pending and k not in to_fragment
        row[4] = k[2] if row[4] is None else min(row[4], k[2])
        row[5] = k[2] if row[5] is None else max(row[5], k[2])
    expected = {
        (s, t, n, c, f, d, n - c - f - d, lo, hi) for (s, t), (n, c, f, d, lo, hi) in report.items()
    }
    assert keys(jobs.coverage_report(spark, root)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fragment_gap_runs(spark, data_dir, scale):
    import re
    from datetime import date, timedelta

    root = str(data_dir / scale)
    pattern = re.compile(r"^fragments/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$")
    days = collections.defaultdict(set)
    for r in bf.table(root, "fragment_files"):
        m = pattern.match(r["path"])
        if m:
            try:
                days[(m.group(1), m.group(2))].add(date.fromisoformat(m.group(3)))
            except ValueError:
                pass
    expected = set()
    for key, present in days.items():
        ordered = sorted(present)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).days > 1:
                expected.add((*key, a + timedelta(days=1), b - timedelta(days=1), (b - a).days - 1))
    assert keys(jobs.fragment_gap_runs(spark, root)) == expected


def with_coverage_to_move(spark, source, root) -> str:
    """The tables of ``source``, but one series is made to be covered only up to its first day with a fragment."""
    root.mkdir()
    for table in source.iterdir():
        if table.name != "series_ranges.parquet":
            (root / table.name).symlink_to(table)
    ranges = spark.read.parquet(str(source / "series_ranges.parquet"))
    days = jobs.fragment_manifest(spark, str(source)).groupBy("set_id", "series").agg(F.min("day").alias("first_day"))
    behind = ranges.join(days, ["set_id", "series"]).where("range_start <= first_day").orderBy("set_id", "series").first()
    chosen = (F.col("set_id") == behind.set_id) & (F.col("series") == behind.series)
    end = F.when(chosen, F.lit(behind.first_day).cast("timestamp")).otherwise(F.col("range_end"))
    ranges.withColumn("range_end", end).write.parquet(str(root / "series_ranges.parquet"))
    return str(root)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_coverage_moves_over_complete_days(spark, data_dir, scratch, name):
    root = with_coverage_to_move(spark, data_dir / name, scratch / "tables")
    run = ArchiveRun(spark, root)
    moved = {(r.set_id, r.series): r for r in jobs.advance_coverage(spark, root, str(scratch / "first")).collect()}
    done = {(r.set_id, r.series, r.day) for r in jobs.fragment_manifest(spark, root).collect()}
    done |= {(r.set_id, r.series, r.day) for r in run.fragment_inventory.where("kind = 'fragment'").collect()}
    covered = jobs.coverage_at_timeframe(spark, root).collect()
    assert len(covered) == len(moved)
    as_of, one = run.clock.as_of, dt.timedelta(days=1)
    for r in covered:
        day = r.range_end.date()
        while day < as_of and (r.set_id, r.series, day) in done:
            day += one
        new = r.range_end if day == r.range_end.date() else dt.datetime.combine(day, dt.time())
        stranded = 0
        while day < as_of:
            stranded += (r.set_id, r.series, day) in done
            day += one
        hit = moved[r.set_id, r.series]
        assert (hit.old_end, hit.new_end, hit.n_stranded) == (r.range_end, new, stranded)
    assert any(r.old_end != r.new_end for r in moved.values())

    # The next run reads the stored table: it has nothing left to move.
    stored = spark.read.parquet(str(scratch / "first" / "series_ranges.parquet"))
    again = ArchiveRun(spark, root, overrides={"series_ranges": stored})
    assert maintenance.store_coverage(again, str(scratch / "second")).where("old_end <> new_end").count() == 0
    assert stored.count() == run.tables.series_ranges.count()
