"""Properties of the decoder on generated CSV files (no Spark needed)."""

import csv
import io
import zipfile

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.sources import archives as A

# Cell text: no header words (so a first data row is never taken for a header),
# with the characters that need quoting and some padding.
CELL = st.text(alphabet='abcxyz019.-+", \n\t', max_size=8)


def csv_bytes(rows, header=None):
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator="\n")
    if header:
        writer.writerow(header)
    writer.writerows(rows)
    return buf.getvalue().encode()


def zipped(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


def decoded_fields(path, content):
    batch = pa.RecordBatch.from_pydict({"path": [path], "content": [content]})
    out = []
    for b in A._records_batches(iter([batch])):
        out += [r for r in b.to_pylist() if r["row_no"] is not None]
    return [r["fields"] for r in sorted(out, key=lambda r: r["row_no"])]


def lstrip(cell):
    return cell.lstrip(" \t\n")


@settings(max_examples=60, deadline=None)
@given(
    width=st.integers(min_value=2, max_value=4),
    data=st.data(),
    zipped_file=st.booleans(),
)
def test_any_csv_round_trips(width, data, zipped_file):
    rows = data.draw(st.lists(st.lists(CELL, min_size=width, max_size=width), min_size=1, max_size=6))
    # A row whose cells are all blank after the writer is an empty line; the reader skips it.
    rows = [r for r in rows if any(c != "" for c in r)] or [["1"] * width]
    content = csv_bytes(rows)
    path, blob = ("a.zip", zipped("a.csv", content)) if zipped_file else ("a.csv", content)
    assert decoded_fields(path, blob) == [[lstrip(c) for c in r] for r in rows]


@settings(max_examples=40, deadline=None)
@given(
    values=st.lists(st.tuples(st.integers(0, 10**6), st.text(alphabet="0123456789.", max_size=6)), min_size=1, max_size=5),
    order=st.permutations(["time", "price", "qty"]),
)
def test_reordering_named_columns_changes_nothing(values, order):
    layout = A.LayoutTargets(A.ColumnTarget("_time", "time", 0), (A.ColumnTarget("price", "price", 1), A.ColumnTarget("qty", "qty", 2)))
    base = {"time": None, "price": None, "qty": None}

    def cells(names):
        rows = []
        for t, p in values:
            cell = dict(base, time=str(t), price=p, qty="1")
            rows.append([cell[n] for n in names])
        content = csv_bytes(rows, header=[n.upper() for n in names])
        batch = pa.RecordBatch.from_pydict(
            {"path": ["a.csv"], "set_id": ["s"], "archive_type": ["t"], "day": pa.array([None], pa.date32()), "content": [content]}
        )
        out = []
        for b in A._cells_function({"t": layout})(iter([batch])):
            out += [(r["row_no"], r["time"], tuple(r["cells"])) for r in b.to_pylist() if r["row_no"] is not None]
        return sorted(out)

    assert cells(list(order)) == cells(["time", "price", "qty"])


@settings(max_examples=40, deadline=None)
@given(rows=st.lists(st.lists(CELL, min_size=2, max_size=2), min_size=1, max_size=5), extra=CELL)
def test_a_ragged_row_rejects_the_whole_file(rows, extra):
    content = csv_bytes(rows) + csv_bytes([["1", "2", extra or "x"]])
    facts, _ = A.scan_file("a.csv", content)
    assert facts.error == A.MALFORMED_CSV
    assert decoded_fields("a.csv", content) == []
