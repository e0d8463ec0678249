"""Fragment-level reports against a brute-force evaluation of the archive rules."""

import collections
from datetime import timedelta

import pytest

import brute_force as bf
from tessera import jobs
from tessera.settings import DEFAULT_NOW


def chosen_accepted(root):
    """(set_id, archive_type, day) -> decoded file, for each chosen archive passing audit."""
    layouts = bf.Layouts.load(root)
    sets = bf.latest_sets(root)
    candidates = collections.defaultdict(list)
    for r in bf.table(root, "raw_archives"):
        layout, set_id, atype, day = bf.archive_key(r["path"], layouts, sets)
        if set_id is None or bf.utc(r["modified_at"]) > DEFAULT_NOW - timedelta(minutes=2):
            continue
        candidates[(set_id, atype, day)].append((0 if layout == "canonical" else 1, r["path"], r))
    out = {}
    for key, files in candidates.items():
        _, path, r = sorted(files, key=lambda x: (x[0], x[1]))[0]
        *_, err, d = bf.audit(path, r["content"], layouts, sets)
        if not err:
            out[key] = d
    return layouts, out


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_bounds(spark, data_dir, scale):
    root = str(data_dir / scale)
    groups = collections.defaultdict(list)
    for set_id, series, day, _, time, _ in bf.ingest(root, DEFAULT_NOW):
        groups[(set_id, series, day)].append(time)
    expected = collections.Counter()
    for key, times in groups.items():
        present = [t for t in times if t]
        as_int = all(t.lstrip("+-").isdigit() and t[0] in "+-0123456789" for t in present)
        order = (lambda t: int(t)) if as_int else (lambda t: t)
        lo = min(present, key=order) if present else None
        hi = max(present, key=order) if present else None
        expected[(*key, len(times), lo, hi, len(times) - len(present))] += 1
    assert rows(jobs.fragment_time_bounds(spark, root)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_manifest_and_blank_counts(spark, data_dir, scale):
    root = str(data_dir / scale)
    layouts, accepted = chosen_accepted(root)
    counts = collections.Counter((s, series, day) for s, series, day, *_ in bf.ingest(root, DEFAULT_NOW))
    gaps = {tuple(r) for r in jobs.known_gap_days(spark, root).select("set_id", "archive_type", "day").collect()}
    manifest = collections.Counter()
    blanks = collections.Counter()
    for key in set(accepted) | gaps:
        set_id, atype, day = key
        for c in layouts.columns.get(atype, []):
            manifest[(set_id, atype, day, c["series"], counts[(set_id, c["series"], day)])] += 1
    for (set_id, atype, day), d in accepted.items():
        for c in layouts.columns.get(atype, []):
            pos, _ = bf.resolve(c["title"], c["source_index"], d.header)
            n_blank = sum(1 for row in d.data if not bf.trim(row[pos]))
            blanks[(set_id, c["series"], day, len(d.data), n_blank, len(d.data) - n_blank)] += 1
    assert rows(jobs.fragment_manifest(spark, root)) == manifest
    assert rows(jobs.blank_value_counts(spark, root)) == blanks


def exact_number(value):
    """The decimal of a finite plain number below 1e20 in magnitude, else None."""
    from decimal import Decimal, InvalidOperation

    if not bf.NUMBER.match(value):
        return None
    try:
        v = Decimal(value)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e20") else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_non_numeric_values(spark, data_dir, scale):
    root = str(data_dir / scale)
    per_series = collections.defaultdict(list)
    # Normalizing keeps numbers numeric and leaves text unchanged, so the counts
    # over the ingested rows equal those over the raw values.
    for set_id, series, _, _, _, value in bf.ingest(root, DEFAULT_NOW):
        per_series[(set_id, series)].append(value)
    expected = collections.Counter()
    for key, values in per_series.items():
        text = [v for v in values if exact_number(v) is None]
        if text:
            expected[(*key, len(values), len(text), min(text, key=lambda v: v.encode()))] += 1
    assert rows(jobs.non_numeric_values(spark, root)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_fragment_view(spark, data_dir, scale):
    from datetime import datetime, timezone
    from decimal import ROUND_HALF_UP, Decimal

    root = str(data_dir / scale)
    expected = collections.Counter()
    for set_id, series, day, row_no, time, value in bf.ingest(root, DEFAULT_NOW):
        if time.lstrip("+-").isdigit() and time[:1] in "+-0123456789":
            ms = int(time)
            in_range = -62_135_596_800_000 <= ms <= 253_402_300_799_999
            event = datetime(1970, 1, 1) + timedelta(milliseconds=ms) if in_range else None
        else:
            try:
                event = datetime.strptime(time, "%Y-%m-%d %H:%M:%S") if len(time) == 19 else None
            except ValueError:
                event = None
        number = exact_number(value)
        if number is not None:
            number = number.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
        expected[(set_id, series, day, row_no, event, number, value)] += 1
    got = collections.Counter()
    for r in jobs.typed_fragment_view(spark, root).collect():
        event = r.event_time
        if event is not None and event.tzinfo is not None:
            event = event.astimezone(timezone.utc).replace(tzinfo=None)
        got[(r.set_id, r.series, r.day, r.row_no, event, r.num_value, r.text_value)] += 1
    assert got == expected
