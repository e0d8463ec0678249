"""Runs over raw files that replace each other, against a row-by-row model of the same rules."""

import collections
import contextlib
import datetime as dt
from decimal import Decimal

import brute_force as model
import pytest

from tessera import jobs
from tessera.settings import AUDIT_RUNS, PUBLISH_RUNS, REPROCESS_SINCE
from tessera.sinks import tables

SETTLE = dt.timedelta(minutes=2)


class History:
    """Every run's picks and verdicts, delivery by delivery."""

    def __init__(self, root):
        self.layouts, self.sets = model.Layouts.load(root), model.latest_sets(root)
        self.precision = model.precision(root, self.sets)
        rows = model.table(root, "archive_deliveries")
        self.deliveries = sorted(rows, key=lambda r: (model.utc(r["delivered_at"]), r["delivery_id"]))
        self.judged, self.root, self.snapshots = {}, root, model.table(root, "set_snapshots")
        latest = max(model.utc(r["snapshot_at"]) for r in self.snapshots)
        self.latest_snapshot = (latest - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    def audit(self, r):
        if r["delivery_id"] not in self.judged:
            self.judged[r["delivery_id"]] = model.audit(r["path"], r["content"], self.layouts, self.sets)
        return self.judged[r["delivery_id"]]

    def sets_at(self, run, late, gone):
        """The set list in force at ``run``, with ``late`` only in the latest snapshot and ``gone`` only before it."""
        shots = sorted({model.utc(r["snapshot_at"]) for r in self.snapshots}, reverse=True)
        rank = next(i for i, at in enumerate(shots, 1) if at <= run)
        return {s: p for s, p in model.latest_sets(self.root, rank).items() if s != (gone if rank == 1 else late)}

    def seen(self, run):
        files = {r["path"]: r for r in self.deliveries if model.utc(r["delivered_at"]) <= run}
        return [r for r in files.values() if model.utc(r["delivered_at"]) <= run - SETTLE]

    def published(self, runs):
        """After each run: the delivery that every archive key's fragments come from."""
        now, states = {}, []
        for run in runs:
            picks = {}
            for r in self.seen(run):
                layout, *key = model.archive_key(r["path"], self.layouts, self.sets)
                if layout:
                    picks.setdefault(tuple(key), []).append(((layout != "canonical", r["path"]), r))
            for key, files in picks.items():
                best = min(files, key=lambda f: f[0])[1]
                if self.audit(best)[5] is None:
                    now[key] = best
            states.append(dict(now))
        return states

    def fragments(self, state):
        """Rows per (set, series, day), empty fragments included."""
        found = {}
        for (set_id, kind, day), r in state.items():
            d = self.audit(r)[6]
            head = self.layouts.heads[kind]
            for c in self.layouts.columns.get(kind, []):
                out = found.setdefault((set_id, c["series"], day), [])
                if d.data:
                    at, _ = model.resolve(head["time_title"], head["time_index"], d.header)
                    pos, _ = model.resolve(c["title"], c["source_index"], d.header)
                    decimals = self.precision.get((set_id, c["series"]))
                    out += [(i, row[at].strip(), model.normalize(row[pos].strip(), decimals))
                            for i, row in enumerate(d.data) if row[pos].strip()]
        return found


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def history(folder):
    return History(folder)


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_published_table(spark, folder, history):
    last = history.fragments(history.published(PUBLISH_RUNS)[-1])
    want = collections.Counter((*key, *r) for key, found in last.items() for r in found)
    assert rows(jobs.published_fragment_table(spark, folder)) == want


def test_restated_fragments(spark, folder, history):
    states = [history.fragments(s) for s in history.published(PUBLISH_RUNS)]
    want = collections.Counter()
    for run, before, after in zip(PUBLISH_RUNS[1:], states, states[1:]):
        for key, old in before.items():
            a, b = (collections.Counter(r[1:] for r in x) for x in (old, after[key]))
            if a != b:
                want[(run, *key, len(old), len(after[key]), (a - b).total(), (b - a).total())] += 1
    assert rows(jobs.restated_fragments(spark, folder)) == want


def test_compacted_manifest(spark, folder, history):
    state = history.published(AUDIT_RUNS)[-1]
    found = history.fragments(state)
    want = collections.Counter(
        (*key, c["series"], len(found[key[0], c["series"], key[2]]), r["delivery_id"])
        for key, r in state.items() for c in history.layouts.columns.get(key[1], [])
    )
    assert rows(jobs.compact_published_tables(spark, folder)) == want


def test_verdicts(spark, folder, history):
    first, by_path = {}, {}
    for run in AUDIT_RUNS:
        for r in history.seen(run):
            if r["delivery_id"] not in first:
                first[r["delivery_id"]] = run
                by_path.setdefault(r["path"], []).append((run, r["delivery_id"], *history.audit(r)[1:4], history.audit(r)[5]))
    want = collections.Counter()
    for path, verdicts in by_path.items():
        errors = [v[-1] for v in verdicts]
        state = "failing" if errors[-1] else "fixed" if any(errors) else "clean"
        want.update((path, *v, state) for v in verdicts)
    assert rows(jobs.quarantine_history(spark, folder)) == want


def with_rules(layouts, kind, d):
    """Data rows after the backtest rules, as (time, cell per series), or None where a check fails."""
    head = layouts.heads[kind]
    at, _ = model.resolve(head["time_title"], head["time_index"], d.header) if d.data else (0, None)
    where = {c["series"]: model.resolve(c["title"], c["source_index"], d.header)[0] for c in layouts.columns.get(kind, [])}
    out = []
    for row in d.data:
        size = row[where["fut_qty"]].strip() if "fut_qty" in where else ""
        if model.NUMBER.match(size) and Decimal(size) < 0:
            return None
        time, cells = row[at].strip(), {s: row[pos].strip() for s, pos in where.items()}
        if kind in ("book_depth", "metrics"):
            with contextlib.suppress(ValueError):
                instant = dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
                time = str((instant - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))
        if "trade_price" in cells and cells["trade_buyer_maker"].lower() != "false":
            cells["trade_price"] = ""
        out.append((time, cells))
    return out


def test_reprocessed_days(spark, folder, history):
    before = history.fragments(history.published(PUBLISH_RUNS)[-1])
    want = {key: [(*r, False) for r in found] for key, found in before.items()}
    picks = {}
    for r in history.seen(PUBLISH_RUNS[-1]):
        layout, *key = model.archive_key(r["path"], history.layouts, history.sets)
        if layout and key[2] >= REPROCESS_SINCE:
            picks.setdefault(tuple(key), []).append((layout != "canonical", r["path"], r["delivery_id"], r))
    for (set_id, kind, day), files in picks.items():
        *_, error, d = history.audit(min(files)[3])
        made = None if error else with_rules(history.layouts, kind, d)
        for c in history.layouts.columns.get(kind, []) if made is not None else []:
            s, decimals = c["series"], history.precision.get((set_id, c["series"]))
            want[set_id, s, day] = [(i, t, model.normalize(v[s], decimals), True) for i, (t, v) in enumerate(made) if v[s]]
    got = rows(jobs.reprocess_published_days(spark, folder))
    assert got == collections.Counter((*key, *r) for key, found in want.items() for r in found)


# Made-up fragments of three runs: the second restates one, the third only writes another again.
FRAGMENTS = "run_id bigint, set_id string, series string, day date, row_no bigint, time string, value string"
MANIFEST = "run_id bigint, set_id string, archive_type string, day date, series string, n_rows bigint, delivery_id bigint"
DAY = dt.date(2026, 1, 15)


def test_compaction_keeps_what_readers_see(spark, scratch):
    old, once, twice = (str(scratch / name) for name in ("old", "once", "twice"))
    tables.write_fragments(spark.createDataFrame([
        (1, "s", "price", DAY, 0, "1", "5"), (1, "s", "qty", DAY, 0, "1", "7"), (2, "s", "price", DAY, 0, "1", "6"),
        (3, "s", "price", DAY, 0, "1", "9"),  # run 3 broke off before its manifest
    ], FRAGMENTS), old)
    tables.write_manifest(spark.createDataFrame([
        (1, "s", "trades", DAY, "price", 1, 10), (1, "s", "trades", DAY, "qty", 1, 10),
        (2, "s", "trades", DAY, "price", 1, 11), (2, "s", "trades", DAY, "qty", 0, 11),
    ], MANIFEST), old)
    want = collections.Counter({("s", "price", DAY, 0, "1", "6"): 1})
    assert rows(tables.published_fragments(spark, old)) == want
    manifest = tables.compact_tables(spark, old, once)
    assert rows(tables.published_fragments(spark, once)) == want
    assert rows(tables.compact_tables(spark, once, twice)) == rows(manifest)
    assert rows(tables.published_fragments(spark, twice)) == want
    assert rows(tables.read_log(spark, twice, "fragments")) == rows(tables.read_log(spark, once, "fragments"))
    with pytest.raises(ValueError, match="folder of its own"):
        tables.compact_tables(spark, once, once)
