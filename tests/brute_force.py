"""A slow, obviously-correct model of the archive rules, for comparison in tests.

It reads the tables with pyarrow and applies every rule row by row in plain
Python (standard ``csv``, ``zipfile`` and ``decimal``), sharing no code with the
Spark implementation.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CANON = re.compile(r"^archives/([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})\.([^/.]+)$")
LEGACY = re.compile(r"^legacy/([^/]+)/([^/]+)/([^/]+)-(\d{4}-\d{2}-\d{2})\.zip$")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def to_day(text: str):
    try:
        return date.fromisoformat(text) if len(text) == 10 else None
    except ValueError:
        return None


def latest_sets(root: str, rank: int = 1) -> dict[str, list[str]]:
    snaps = table(root, "set_snapshots")
    instants = sorted({utc(r["snapshot_at"]) for r in snaps}, reverse=True)
    if len(instants) < rank:
        return {}
    chosen = instants[rank - 1]
    best: dict[str, tuple[int, list]] = {}
    for r in snaps:
        if utc(r["snapshot_at"]) == chosen:
            if r["set_id"] not in best or r["position"] > best[r["set_id"]][0]:
                best[r["set_id"]] = (r["position"], r["id_parts"])
    return {
        s: parts for s, (_, parts) in best.items() if s.strip() and parts is not None and len(parts) >= 2
    }


def symbol(parts: list[str]) -> str:
    return (parts[0] + parts[1]).upper()


@dataclass
class Layouts:
    heads: dict[str, dict]
    columns: dict[str, list[dict]] = field(default_factory=dict)

    @classmethod
    def load(cls, root: str) -> Layouts:
        heads = {r["archive_type"]: r for r in table(root, "archive_layouts")}
        seen = {}
        for r in table(root, "layout_columns"):
            seen[(r["archive_type"], r["column_ordinal"])] = r
        cols: dict[str, list[dict]] = {}
        for (t, _), r in sorted(seen.items()):
            cols.setdefault(t, []).append(r)
        return cls(heads, cols)

    def type_of(self, series: str):
        for t, cs in self.columns.items():
            for c in cs:
                if c["series"] == series:
                    return t
        return None


def archive_key(path: str, layouts: Layouts, sets: dict[str, list[str]]):
    m = CANON.match(path)
    if m and m.group(2) in layouts.heads and to_day(m.group(3)):
        return "canonical", m.group(1), m.group(2), to_day(m.group(3))
    m = LEGACY.match(path)
    if m and to_day(m.group(4)):
        sym, folder, stem = m.group(1), m.group(2), m.group(3)
        if stem.startswith(sym + "-"):
            kind = stem[len(sym) + 1 :]
            types = [t for t, h in layouts.heads.items() if h["legacy_dir"] == folder and h["legacy_kind"] == kind]
            owners = sorted(s for s, parts in sets.items() if symbol(parts) == sym)
            if types and owners:
                return "legacy", owners[0], types[0], to_day(m.group(4))
    return None, None, None, None


def csv_text(path: str, content: bytes):
    """(text, error) of a raw file's CSV."""
    name = path.rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[1] if "." in name else ""
    if ext == "csv":
        return content, None
    if ext != "zip":
        return None, "invalid_extension"
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None, "invalid_zip"
    names = [n for n in zf.namelist() if n.endswith(".csv") and "/" not in n]
    if len(names) != 1:
        return None, "csv_count"
    try:
        return zf.read(names[0]), None
    except zipfile.BadZipFile:  # wrong checksum
        return None, "invalid_zip"


def parse_csv(data: bytes):
    """(rows, error): rows with leading white space removed, blank lines skipped."""
    try:
        text = data.decode("utf-8")
        rows = [[f.lstrip() for f in row] for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row]
    except (UnicodeDecodeError, csv.Error):
        return None, "malformed_csv"
    if rows and any(len(r) != len(rows[0]) for r in rows):
        return None, "malformed_csv"
    return rows, None


def is_header(row: list[str]) -> bool:
    return any(w in f.lower() for f in row for w in ("time", "date", "id"))


def resolve(title: str, index: int, header):
    t = (title or "").lower()
    if t and header is not None and t in header:
        return header[t], "title"
    if index >= 0:
        return index, "index"
    return None, None


@dataclass
class Decoded:
    error: str | None
    header: dict | None = None
    data: list = field(default_factory=list)
    width: int | None = None


def decode(path: str, content: bytes) -> Decoded:
    text, err = csv_text(path, content)
    if err:
        return Decoded(err)
    rows, err = parse_csv(text)
    if err:
        return Decoded(err)
    if not rows:
        return Decoded(None)
    header = None
    data = rows
    if is_header(rows[0]):
        header = {}
        for i, n in enumerate(rows[0]):
            header[n.lower()] = i
        data = rows[1:]
    return Decoded(None, header, data, len(rows[0]))


def audit(path, content, layouts, sets):
    """(layout, set_id, type, day, n_rows, error, decoded)."""
    layout, set_id, atype, day = archive_key(path, layouts, sets)
    if set_id is None:
        return layout, None, None, None, 0, "unknown_key", None
    d = decode(path, content)
    if d.error:
        return layout, set_id, atype, day, 0, d.error, d
    if d.data:
        h = layouts.heads[atype]
        targets = [(h["time_title"], h["time_index"])] + [
            (c["title"], c["source_index"]) for c in layouts.columns.get(atype, [])
        ]
        for title, index in targets:
            pos, _ = resolve(title, index, d.header)
            if pos is None or pos >= d.width:
                return layout, set_id, atype, day, 0, "column_not_found", d
    return layout, set_id, atype, day, len(d.data), None, d


def trim(s: str) -> str:
    return s.strip()


def normalize(value: str, decimals):
    if decimals is None or not NUMBER.match(value):
        return value
    try:
        v = Decimal(value)
    except InvalidOperation:
        return value
    if abs(v) >= Decimal("1e20"):
        return value
    q = v.quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    if q == 0:
        q = abs(q)
    return f"{q:f}"


def precision(root: str, sets: dict) -> dict:
    best = {}
    for r in table(root, "set_series"):
        k = (r["set_id"], r["series"])
        if k not in best or r["ordinal"] < best[k]["ordinal"]:
            best[k] = r
    return {k: v["decimals"] for k, v in best.items() if k[0] in sets}


def ingest(root: str, now: datetime | None) -> list[tuple]:
    """Rows (set_id, series, day, row_no, time, value) of the daily ingest."""
    layouts = Layouts.load(root)
    sets = latest_sets(root)
    prec = precision(root, sets)
    raw = table(root, "raw_archives")
    candidates: dict[tuple, list] = {}
    for r in raw:
        layout, set_id, atype, day = archive_key(r["path"], layouts, sets)
        if set_id is None:
            continue
        if now is not None and utc(r["modified_at"]) > now - timedelta(minutes=2):
            continue
        candidates.setdefault((set_id, atype, day), []).append((0 if layout == "canonical" else 1, r["path"], r))
    out = []
    for (set_id, atype, day), files in candidates.items():
        _, path, r = sorted(files, key=lambda x: (x[0], x[1]))[0]
        *_, err, d = audit(path, r["content"], layouts, sets)
        if err:
            continue
        h = layouts.heads[atype]
        tpos, _ = resolve(h["time_title"], h["time_index"], d.header)
        for c in layouts.columns.get(atype, []):
            pos, _ = resolve(c["title"], c["source_index"], d.header)
            for i, row in enumerate(d.data):
                v = trim(row[pos])
                if v:
                    out.append((set_id, c["series"], day, i, trim(row[tpos]), normalize(v, prec.get((set_id, c["series"])))))
    return out
