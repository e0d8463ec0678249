"""Market measures against plain loops over the same published rows, and user rules on real archives."""

import bisect
import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import brute_force as model
import pytest

from tessera import jobs
from tessera.operators import quality
from tessera.session import cut_lineage
from tessera.settings import DEFAULT_NOW
from tessera.sinks import tables

EPOCH = dt.datetime(1970, 1, 1)
DAY = dt.date(2026, 1, 15)
TYPED = "set_id string, series string, day date, row_no bigint, event_time timestamp, num_value decimal(38,18)"


def floor(t, ms):
    return t - (t - EPOCH) % dt.timedelta(milliseconds=ms)


def pairs(typed, a, b):
    cells = collections.defaultdict(dict)
    for r in typed:
        if r.num_value is not None and r.event_time is not None:
            cells[r.set_id, r.day, r.row_no][r.series] = r
    return [(k, c[a].event_time, c[a].num_value, c[b].num_value) for k, c in cells.items() if a in c and b in c]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_trade_bars(spark, folder):
    bars = collections.defaultdict(list)
    for (set_id, day, row), t, price, qty in pairs(jobs.typed_fragment_view(spark, folder).collect(), "trade_price", "trade_qty"):
        for ms in (60_000, 3_600_000, 86_400_000):
            bars[set_id, ms, floor(t, ms)].append((t, day, row, price, float(qty)))
    got = jobs.build_trade_bars(spark, folder).collect()
    assert len(got) == len(bars)
    for r in got:
        trades = sorted(bars[r.set_id, r.timeframe_ms, r.bar_start])
        prices = [t[3] for t in trades]
        assert (r.open, r.high, r.low, r.close, r.n_trades) == (prices[0], max(prices), min(prices), prices[-1], len(trades))
        assert r.volume == pytest.approx(sum(t[4] for t in trades))


def test_order_book_liquidity(spark, folder):
    levels = collections.defaultdict(list)
    for (set_id, _, _), t, pct, notional in pairs(jobs.typed_fragment_view(spark, folder).collect(), "depth_pct", "depth_notional"):
        levels[set_id, floor(t, 3_600_000), pct].append(notional)
    got = jobs.order_book_liquidity(spark, folder).collect()
    assert len(got) == len(levels)
    for r in got:
        found = levels[r.set_id, r.hour_start, r.depth_pct]
        assert (r.n_readings, r.min_notional, r.max_notional) == (len(found), min(found), max(found))
        assert r.avg_notional == pytest.approx(float(sum(found)) / len(found))


@pytest.fixture(scope="module")
def published(spark, folder):
    return cut_lineage(quality.typed_fragment_view(jobs.published_fragment_table(spark, folder)))


def in_order(typed):
    """Usable rows by set, each set's in the order of time, day and row."""
    found = collections.defaultdict(list)
    for r in typed:
        if r.num_value is not None and r.event_time is not None:
            found[r.set_id].append((r.event_time, r.day, r.row_no, r))
    return {s: sorted(rows, key=lambda x: x[:3]) for s, rows in found.items()}


def with_rules(root):
    """The daily ingest with the backtest rules applied row by row."""
    layouts, sets = model.Layouts.load(root), model.latest_sets(root)
    precision = model.precision(root, sets)
    files = {}
    for r in model.table(root, "raw_archives"):
        layout, *key = model.archive_key(r["path"], layouts, sets)
        if layout and model.utc(r["modified_at"]) <= DEFAULT_NOW - dt.timedelta(minutes=2):
            files.setdefault(tuple(key), []).append((layout != "canonical", r["path"], r["content"]))
    out = collections.Counter()
    for (set_id, kind, day), found in files.items():
        _, path, content = min(found)
        *_, error, d = model.audit(path, content, layouts, sets)
        if error or not d.data:
            continue
        at, _ = model.resolve(layouts.heads[kind]["time_title"], layouts.heads[kind]["time_index"], d.header)
        where = {c["series"]: model.resolve(c["title"], c["source_index"], d.header)[0] for c in layouts.columns.get(kind, [])}
        if "fut_qty" in where:
            sizes = [row[where["fut_qty"]].strip() for row in d.data]
            if any(model.NUMBER.match(s) and Decimal(s) < 0 for s in sizes):
                continue
        for i, row in enumerate(d.data):
            time = row[at].strip()
            if kind in ("book_depth", "metrics"):
                try:
                    instant = dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
                    time = str((instant - EPOCH) // dt.timedelta(milliseconds=1))
                except ValueError:
                    pass
            for series, pos in where.items():
                value = row[pos].strip()
                if series == "trade_price" and row[where["trade_buyer_maker"]].strip().lower() != "false":
                    value = ""
                if value:
                    out[set_id, series, day, i, time, model.normalize(value, precision.get((set_id, series)))] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_user_rules(spark, data_dir, name):
    root = str(data_dir / name)
    got = collections.Counter(tuple(r) for r in jobs.fragment_with_transforms(spark, root).collect())
    want = with_rules(root)
    assert not (got - want) and not (want - got)
