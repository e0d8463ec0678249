"""A CSV file cut into byte ranges gives the same rows as when it is read whole."""

import csv
import io
import random

import pytest

from tessera.sources.archives import decode_records
from tessera.sources.folders import folder_files
from tessera.sources.large_csv import read_large_csv, scan_range


def made_up_csv(seed, header):
    """Rows with quoted commas, quotes and line breaks, blank lines, and fields longer than a range."""
    rng = random.Random(seed)
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]))
    if header:
        writer.writerow(["id", "a\nnote", "value"])
    for i in range(400):
        writer.writerow([i, "".join(rng.choices(['x', ',', '"', '\n', '""', " y", "\r\n", 'z"w'], k=rng.choice([0, 1, 3, 12, 12, 300 if i % 90 == 5 else 2]))), rng.random()])
        if i % 50 == 7:
            out.write("\n")
    return out.getvalue().encode()


@pytest.mark.parametrize("range_bytes", [7, 64, 1000, 1 << 20])
def test_ranges_never_show(spark, scratch, range_bytes):
    files = {f"{s}{h}.csv": made_up_csv(s, h) for s in range(2) for h in (True, False)}
    files |= {"empty.csv": b"", "blank.csv": b"\n\n", "one.csv": b"1,2", "plain.csv": b'5" pipe,1\n' * 50, "open.csv": b'1,2\n3,"4\n5,6\n'}
    if range_bytes < 64:
        files = {n: files[n] for n in ("empty.csv", "blank.csv", "one.csv", "open.csv", "plain.csv")}
    for name, data in files.items():
        (scratch / name).write_bytes(data)
    listed = folder_files(spark, str(scratch))
    whole = {(r.path, r.row_no, tuple(r.fields)) for r in decode_records(listed).collect() if r.row_no is not None}
    found = read_large_csv(listed, range_bytes).collect()
    broken = {r.path for r in found if r.error}
    assert {(r.path, r.row_no, tuple(r.fields)) for r in found if r.path not in broken} == {r for r in whole if r[0] not in broken}
    assert broken <= {"open.csv"} and len(found) >= len(whole)


def test_rows_of_another_width_are_an_error(spark, scratch):
    (scratch / "a.csv").write_bytes(b"1,2\n" * 100 + b"1,2,3\n" * 100)
    assert [r.error for r in read_large_csv(folder_files(spark, str(scratch)), 50).where("error IS NOT NULL").distinct().collect()] == ["malformed_csv"]


def test_scan_of_both_cases():
    assert scan_range(b'a,"b\nc"\nd\n\ne', False) == (False, 0, 3)
    assert scan_range(b'b\nc",1\nd\n', True) == (False, 7, 1)
    assert scan_range(b"b\nc\n", True) == (True, None, 0)
    assert scan_range(b'a\n"b\n', False) == (True, 0, 2)
