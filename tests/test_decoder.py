"""Decoder rules on small files built here, including odd and broken ones."""

import io
import zipfile

import pyarrow as pa
import pytest

from tessera.sources import archives as A


def zipped(*entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


LAYOUT = A.LayoutTargets(A.ColumnTarget("_time", "time", 0), (A.ColumnTarget("price", "price", 1),))


def cells(path, content):
    batch = pa.RecordBatch.from_pydict(
        {"path": [path], "set_id": ["s"], "archive_type": ["t"], "day": pa.array([None], pa.date32()), "content": [content]}
    )
    out = []
    for b in A._cells_function({"t": LAYOUT})(iter([batch])):
        out += [r for r in b.to_pylist() if r["row_no"] is not None]
    return [(r["time"].strip(), r["cells"][0].strip()) for r in out]


@pytest.mark.parametrize(
    "content, expected",
    [
        (b"time,price\n1,10\n", [("1", "10")]),
        (b"1,10\n2,20\n", [("1", "10"), ("2", "20")]),
        (b"PRICE,Time\n10,1\n", [("1", "10")]),
        (b"time,px\n1,10\n", [("1", "10")]),
        (b"time,price,price\n1,10,20\n", [("1", "20")]),
        (b"time,x,price \n1,10,20\n", [("1", "10")]),
        (b"1,10,bid\n2,20,ask\n", [("2", "20")]),
        (b"ts,px\n1,10\n", [("ts", "px"), ("1", "10")]),
        (b"", []),
        (b"time,price\n", []),
        (b"2,5\n1,5\n1,5\n", [("2", "5"), ("1", "5"), ("1", "5")]),
        (b'1,"a""b,c"\n', [("1", 'a"b,c')]),
        (b"1,10\n\n2,20\n", [("1", "10"), ("2", "20")]),
    ],
)
def test_csv_cases(content, expected):
    assert cells("archives/s/t/2024-01-01.csv", content) == expected


def test_ragged_row_rejects_file():
    facts, _ = A.scan_file("a.csv", b"1,10\n2\n")
    assert facts.error == A.MALFORMED_CSV
    assert cells("a.csv", b"1,10\n2\n") == []


def test_too_narrow_is_column_not_found():
    facts, _ = A.scan_file("a.csv", b"1\n2\n")
    assert facts.error is None and facts.width == 1
    assert A.resolve_targets(facts, LAYOUT) is None


@pytest.mark.parametrize(
    "path, content, error",
    [
        ("x.zip", zipped(("d.csv", b"1,2"), ("r.txt", b"x")), None),
        ("x.zip", zipped(("a.csv", b"1"), ("b.csv", b"2")), A.CSV_COUNT),
        ("x.zip", zipped(("r.txt", b"x")), A.CSV_COUNT),
        ("x.zip", zipped(("X.CSV", b"1,2")), A.CSV_COUNT),
        ("x.zip", zipped(("sub/x.csv", b"1,2")), A.CSV_COUNT),
        # Plain text saved under a .zip name, made up for the test.
        ("x.zip", b"time,price\n1,2\n", A.INVALID_ZIP),
        ("x.csv", b"1,2\n", None),
        ("x.gz", b"\x1f\x8b", A.INVALID_EXTENSION),
        ("x.ZIP", zipped(("d.csv", b"1,2")), A.INVALID_EXTENSION),
    ],
)
def test_container_cases(path, content, error):
    facts, _ = A.scan_file(path, content)
    assert facts.error == error


def test_empty_zipped_csv_is_accepted_with_no_rows():
    facts, _ = A.scan_file("x.zip", zipped(("d.csv", b"")))
    assert facts.error is None and facts.n_rows == 0


def test_header_detection_is_a_substring_match():
    assert A.is_header(["Valid", "x"]) and A.is_header(["bid"]) and not A.is_header(["ts", "px"])
    assert A.header_map(["A", "b", "a"]) == {"a": 2, "b": 1}


def test_large_file_streams_in_several_batches():
    rows = "".join(f"{i},{i * 2}\n" for i in range(300_000)).encode()
    got = cells("big.csv", rows)
    assert len(got) == 300_000 and got[-1] == ("299999", "599998")


LONG_CELL = "x" * (A._PEEK_BYTES + 100)


@pytest.mark.parametrize(
    "content, expected",
    [
        # The first record is longer than the peek, so the width comes from the parser.
        (f"time,price,note\n1,10,{LONG_CELL}\n".encode(), [("1", "10")]),
        (f"1,10,{LONG_CELL}\n2,20,y\n".encode(), [("1", "10"), ("2", "20")]),
        # Blank lines before the header, and a quoted line break in the first record.
        (b"\n\ntime,price\n1,10\n", [("1", "10")]),
        (b'time,"pri\nce",price\n1,5,10\n', [("1", "10")]),
    ],
)
def test_width_of_first_record(content, expected):
    assert cells("a.csv", content) == expected


def test_row_wider_than_first_is_malformed():
    facts, _ = A.scan_file("a.csv", b"time,price\n1,10\n2,20,30\n")
    assert facts.error == A.MALFORMED_CSV


def test_records_and_files_of_any_size():
    long = b"x" * (3 << 20)
    facts, source = A.scan_file("a.csv", b"time,price\n1," + long + b"\n2,20\n", keep=True)
    assert (facts.error, facts.n_rows) == (None, 2)
    wide = b",".join(b"%d" % i for i in range(20_000))
    facts, _ = A.scan_file("a.csv", wide + b"\n" + wide + b"\n")
    assert (facts.error, facts.width, facts.n_rows) == (None, 20_000, 2)


def test_white_space_before_quotes_and_odd_bytes():
    assert cells("a.csv", b'1, "a,b"\n2,\t"c"\n3,"d , ""e"""\n') == [("1", "a,b"), ("2", "c"), ("3", 'd , "e"')]
    assert cells("a.csv", b"1,caf\xe9\n2,5\n") == [("1", "caf\ufffd"), ("2", "5")]


def damaged(method):
    """A made-up ZIP whose compressed bytes are overwritten in the middle."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", method) as zf:
        zf.writestr("a.csv", "".join(f"{i},{i * 7}\n" for i in range(5000)))
    data = bytearray(buf.getvalue())
    data[200:260] = bytes(60)
    return bytes(data)


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_damaged_zip_is_invalid_in_audit_and_planning(method):
    assert A.scan_file("a.zip", damaged(method))[0].error == A.INVALID_ZIP
    assert A._container_error("a.zip", damaged(method)) == A.INVALID_ZIP


def test_encrypted_zip_is_invalid():
    data = bytearray(zipped(("a.csv", "1,2\n")))
    data[6] |= 1  # the flags in the local header and in the directory say that the entry is encrypted
    data[data.index(b"PK\x01\x02") + 8] |= 1
    assert A.scan_file("a.zip", bytes(data))[0].error == A.INVALID_ZIP
