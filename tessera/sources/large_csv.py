"""Read large CSV files with many tasks each, line breaks in quoted fields included.

A file is cut into byte ranges that begin after a line break.  Whether that break
lies in a quoted field depends on all text before it, so every range is first
scanned for both cases.  Going through the ranges of a file in order then tells
which case holds, where its first record begins, and how many came before.  With
that each piece is decoded on its own, and rows are numbered as in the whole file.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.archives import MALFORMED_CSV, _data_batches, _row_lists, is_header, open_in, scan_file

RANGE_BYTES = 64 << 20
LINE_BYTES = 1 << 16
RECORDS = "path string, row_no bigint, fields array<string>, header array<string>, error string"

# A quoted field after a comma, a line break or nothing, and white space; and what is left of
# one that began earlier.  The last group is empty if the text ends before the closing quote.
_QUOTED = re.compile(rb'(?:^|[,\n])[^\S\n]*("(?:[^"]++|"")*+("|\Z))')
_REST_OF_QUOTED = re.compile(rb'((?:[^"]++|"")*+("|\Z))')


def _after_line_break(stream: pa.NativeFile, at: int, length: int) -> int:
    """The first place from ``at`` on that follows a line break, or the end of the file."""
    if at == 0:
        return 0
    at -= 1
    while at < length:
        stream.seek(at)
        some = stream.read(LINE_BYTES)
        if (found := some.find(b"\n")) >= 0:
            return at + found + 1
        at += len(some)
    return length


def scan_range(data: bytes, quoted: bool) -> tuple[bool, int | None, int]:
    """For text that begins after a line break, in a quoted field or not: whether it ends in one, where the first record begins, and how many do."""
    codes = np.frombuffer(data, np.uint8)
    fields = [_REST_OF_QUOTED.match(data)] if quoted else []
    if b'"' in data:
        fields += _QUOTED.finditer(data, fields[0].end() if quoted else 0)
    breaks = np.flatnonzero(codes == 10)
    if fields:
        begins, ends = np.array([m.span(1) for m in fields]).T
        field = np.searchsorted(begins, breaks, "right") - 1
        breaks = breaks[(field < 0) | (breaks >= ends[field])]
    starts = breaks[breaks + 1 < len(data)] + 1
    if not quoted:
        starts = np.append(0, starts)
    after = codes[np.minimum(starts + 1, len(codes) - 1)]
    blank = (codes[starts] == 10) | ((codes[starts] == 13) & (after == 10))
    return bool(fields and not fields[-1][2]), (int(starts[0]) if len(starts) else None), int((~blank).sum())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for path, folder, length, part, size in zip(*(b.column(c).to_pylist() for c in ("path", "folder", "length", "part", "size")), strict=True):
            with open_in(folder, path) as stream:
                start, end = (_after_line_break(stream, min(p * size, length), length) for p in (part, part + 1))
                if start < end:
                    stream.seek(start)
                    data = stream.read(end - start)
                    found = [scan_range(data, quoted) for quoted in (False, True)]
                    rows.append((path, folder, length, start, *([f[i] for f in found] for i in range(3))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True) if rows else [[]] * 7,
                (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True,
            )],
            ["path", "folder", "length", "start", "quoted", "first", "records"],
        )


def _pieces(ranges: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one file, each beginning with a record, from its scanned ranges."""
    out, quoted, records = [], 0, 0
    for r in ranges.sort_values("start").itertuples():
        first = r.first[quoted]
        if first is not None and not np.isnan(first):
            out.append((r.path, r.folder, r.start + int(first), records))
        records += int(r.records[quoted])
        quoted = int(r.quoted[quoted])
    ends = [start for _, _, start, _ in out[1:]] + [ranges["length"].iloc[0]]
    return pd.DataFrame([(*piece, end) for piece, end in zip(out, ends, strict=False)], columns=["path", "folder", "start", "row_no", "end"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    for b in batches:
        for path, folder, start, row_no, end in zip(*(b.column(c).to_pylist() for c in ("path", "folder", "start", "row_no", "end")), strict=True):
            with open_in(folder, path) as stream:
                head = first_record(stream)
                stream.seek(start)
                data = stream.read(end - start)
            facts, source = scan_file("part.csv", data, keep=True)
            if facts.first_row is None and not facts.error:
                continue  # blank lines only
            if facts.error or facts.width != len(head):
                columns = [pa.array([path]), pa.nulls(1, pa.int64()), pa.nulls(1, texts), pa.nulls(1, texts), pa.array([MALFORMED_CSV])]
                yield pa.RecordBatch.from_arrays(columns, ["path", "row_no", "fields", "header", "error"])
                continue
            given = is_header(head)
            for at, rows in _data_batches(source, given and row_no == 0):
                n, first = rows.num_rows, at + row_no - (given and row_no > 0)
                header = pa.array([head if given else None], texts).take(pa.array(np.zeros(n, np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n), pa.array(np.arange(first, first + n)), _row_lists(list(rows.columns), n), header, pa.nulls(n, pa.string())],
                    ["path", "row_no", "fields", "header", "error"],
                )


def first_record(stream: pa.NativeFile) -> list[str]:
    """The fields of a file's first record that is not a blank line."""
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(stream, "utf-8", "replace", newline="")
    row = next(filter(None, csv.reader(lines, skipinitialspace=True)), [])
    lines.detach()
    return [field.lstrip() for field in row]


def read_large_csv(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Data rows of bare CSV files that lie in a folder (see ``folder_files``), each file read by many tasks.

    Returns ``path, row_no`` (from 0, in file order), ``fields`` and ``header`` (the
    first row, if its text marks it as a header).  A part with a row of another
    width gives one row with ``error`` instead, after which none of the file's rows
    should count.
    """
    size = F.lit(range_bytes).cast("long")
    parts = files.where("length > 0").select("path", "folder", "length", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("part"))
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    scanned = parts.repartition(tasks, "path", "part").mapInArrow(
        _scan, "path string, folder string, length bigint, start bigint, quoted array<boolean>, first array<bigint>, records array<bigint>"
    )
    pieces = scanned.groupBy("path").applyInPandas(_pieces, "path string, folder string, start bigint, row_no bigint, end bigint")
    return pieces.repartition(tasks, "path", "start").mapInArrow(_decode, RECORDS)
