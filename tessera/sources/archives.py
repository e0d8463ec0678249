"""Decoding raw daily archives on the executors.

A raw archive is a ZIP holding one CSV, or a bare CSV, stored as one binary cell
per file (the shape of Spark's ``binaryFile`` source).  A ZIP is not splittable, so
each file is decoded by exactly one task; within that task the CSV is streamed in
bounded Arrow batches by Arrow's C++ CSV parser, never held whole as Python rows.

Every file is read in two passes inside its task: the first validates the whole
file (container, CSV shape, row widths, header, column resolution) and the second
emits rows only when the first accepted it.  This keeps "all or nothing per
archive" a per-task decision: rejected archives never reach a shuffle or a sink,
and no join between rows and verdicts is needed.

Three outputs are offered:

* ``decode_records``   every data row with all its fields and the file's header map;
* ``scan_archive_files`` one fact row per file (error, width, first row, header);
* ``decode_cells``     per data row only the time cell and the cells of the
  configured series, in layout order -- the projection is pushed into the scan.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pcsv
from pyarrow import fs as filesystems
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Reasons a file cannot be decoded, in the order they are checked.
INVALID_EXTENSION = "invalid_extension"
INVALID_ZIP = "invalid_zip"
CSV_COUNT = "csv_count"
MALFORMED_CSV = "malformed_csv"
COLUMN_NOT_FOUND = "column_not_found"

CONTAINER_ERRORS = (INVALID_EXTENSION, INVALID_ZIP, CSV_COUNT)

# Words whose presence (case-insensitive substring) marks a first row as a header.
HEADER_WORDS = ("time", "date", "id")

# What a damaged, encrypted or unsupported ZIP raises when it is opened or read.
_ZIP_FAILURES = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError)

# Bytes the CSV parser reads per block; bounds the rows held per batch.
_BLOCK_BYTES = 1 << 20
# Parsed batches of a file up to this size are kept from the validating pass and
# replayed, so a typical file is parsed once; a larger file is parsed again.
_KEEP_BYTES = 64 << 20

RECORDS_SCHEMA = (
    "path string, row_no bigint, fields array<string>, header map<string,int>, error string"
)
FILES_SCHEMA = (
    "path string, error string, n_rows bigint, width int, "
    "first_row array<string>, has_header boolean, header map<string,int>"
)
CELLS_SCHEMA = (
    "set_id string, archive_type string, day date, path string, "
    "row_no bigint, time string, cells array<string>, n_rows bigint"
)

_STR_LIST = pa.list_(pa.string())
_HEADER_MAP = pa.map_(pa.string(), pa.int32())


@dataclass(frozen=True)
class ColumnTarget:
    """Where to read one output column: by header title if present, else by index."""

    name: str
    title: str
    index: int

    def position(self, header: dict[str, int] | None) -> int | None:
        title = self.title.lower()
        if title and header is not None and title in header:
            return header[title]
        if self.index >= 0:
            return self.index
        return None


@dataclass(frozen=True)
class LayoutTargets:
    """Columns one archive type must yield: its time column and its series, in order.

    ``header`` says whether the first row is a header: ``yes``, ``no``, or else as
    its text suggests.  Rows carry ``name``, or without one the archive type.
    """

    time: ColumnTarget
    series: tuple[ColumnTarget, ...]
    header: str = "auto"
    name: str | None = None


# --------------------------------------------------------------------------- #
# Container and CSV handling (pure Python, runs inside tasks)
# --------------------------------------------------------------------------- #


def file_extension(path: str) -> str:
    """Text after the last dot of the file name, case kept; empty without a dot."""
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[1] if "." in name else ""


def open_in(folder: str, path: str) -> pa.NativeFile:
    """Open a file of a folder that lies in local or remote storage, to read any part of it."""
    storage, base = filesystems.FileSystem.from_uri(folder)
    return storage.open_input_file(f"{base.rstrip('/')}/{path}")


Content = bytes | Callable[[], io.BufferedIOBase | pa.NativeFile]


def _content(batch: pa.RecordBatch, i: int) -> Content:
    """The bytes of a row's file, or for one that lies in a folder a function that opens it."""
    if "content" in batch.schema.names:
        return batch.column("content")[i].as_py() or b""
    folder, path = batch.column("folder")[i].as_py(), batch.column("path")[i].as_py()
    return lambda: open_in(folder, path)


def _csv_opener(path: str, content: Content):
    """Return (opener, error): ``opener()`` gives a fresh binary stream of the CSV."""
    ext = file_extension(path)
    opened = content if callable(content) else lambda: io.BytesIO(content)
    if ext == "csv":
        return opened, None
    if ext != "zip":
        return None, INVALID_EXTENSION
    try:
        archive = zipfile.ZipFile(opened())
        names = [n for n in archive.namelist() if n.endswith(".csv") and "/" not in n]
    except _ZIP_FAILURES:
        return None, INVALID_ZIP
    if len(names) != 1:
        return None, CSV_COUNT
    entry = names[0]
    return (lambda: archive.open(entry)), None


# Bytes read to find the width of a file's first record.
_PEEK_BYTES = 1 << 16

# A quoted field, or white space before one; the latter is not part of the field.
_SPACE_BEFORE_QUOTE = re.compile(r'("(?:[^"]|"")*")|(?:(?<=[,\n\r])|^)[^\S\n\r]+(?=")')


class _NeedsWholeFile(Exception):
    """The file cannot be parsed in blocks as it is."""


@dataclass(frozen=True)
class _Csv:
    """A CSV to parse: in blocks as stored, or (``size`` set) cleaned and in one block."""

    open: Callable[[], io.BufferedIOBase]
    size: int | None = None

    def whole(self) -> _Csv:
        """The same file as valid UTF-8 without white space before quoted fields.

        Bytes that are not UTF-8 become U+FFFD.  One block then holds records of
        any length and files of any width.
        """
        with self.open() as stream:
            text = stream.read().decode("utf-8", "replace")
        data = _SPACE_BEFORE_QUOTE.sub(lambda m: m[1] or "", text).encode()
        return _Csv(lambda: io.BytesIO(data), len(data))


def _first_width(source: _Csv) -> int | None:
    """Number of fields in the first non-empty record, or None if there is none."""
    peek = _PEEK_BYTES if source.size is None else source.size + 1
    with source.open() as stream:
        head = stream.read(peek)
    text = head.decode("utf-8", "replace")
    csv.field_size_limit(sys.maxsize)
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    try:
        first = next(records, None)
        if len(head) == peek and next(records, None) is None:
            raise _NeedsWholeFile  # the first record may go on after the peek
    except csv.Error:
        raise _NeedsWholeFile from None
    return len(first) if first else None


def _csv_batches(source: _Csv, on_invalid: str = "error") -> Iterator[pa.RecordBatch]:
    """Stream the CSV as batches of text columns, leading white space removed.

    A row narrower or wider than the first one makes the whole file malformed,
    unless ``on_invalid`` is ``skip``.
    """
    width = _first_width(source)
    if width is None:
        return
    block = _BLOCK_BYTES if source.size is None else min(source.size + 2, 2**31 - 1)
    reader = pcsv.open_csv(
        source.open() if source.size is None else pa.BufferReader(source.open().read() + b"\n"),
        read_options=pcsv.ReadOptions(autogenerate_column_names=True, use_threads=False, block_size=block),
        parse_options=pcsv.ParseOptions(
            delimiter=",", quote_char='"', double_quote=True, escape_char=False,
            newlines_in_values=True, ignore_empty_lines=True, invalid_row_handler=lambda row: on_invalid,
        ),
        convert_options=pcsv.ConvertOptions(
            column_types={f"f{i}": pa.string() for i in range(width)},
            strings_can_be_null=False, quoted_strings_can_be_null=False, null_values=[],
        ),
    )
    for batch in reader:
        if batch.num_rows == 0:
            continue
        trimmed = [pc.utf8_ltrim_whitespace(c) for c in batch.columns]
        if source.size is None:
            for before, after in zip(batch.columns, trimmed, strict=True):
                if pc.any(pc.and_not(pc.starts_with(after, '"'), pc.starts_with(before, '"'))).as_py():
                    raise _NeedsWholeFile  # white space hid the start of a quoted field
        yield pa.RecordBatch.from_arrays(trimmed, names=batch.schema.names)


def _lenient_first_row(source: _Csv) -> tuple[list[str] | None, int | None]:
    """First CSV row of a malformed file, read while skipping bad rows; None if unreadable."""
    try:
        for batch in _csv_batches(source, "skip"):
            return [c[0].as_py() for c in batch.columns], batch.num_columns
    except (pa.ArrowException, _NeedsWholeFile):
        pass
    return None, None


def is_header(fields: list[str]) -> bool:
    """A first row is a header if any field, lower-cased, contains a header word."""
    return any(w in f.lower() for f in fields for w in HEADER_WORDS)


def header_map(fields: list[str]) -> dict[str, int]:
    """Lower-cased names to positions; the last duplicate wins."""
    return {name.lower(): i for i, name in enumerate(fields)}


@dataclass
class FileFacts:
    error: str | None = None
    n_rows: int = 0
    width: int | None = None
    first_row: list[str] | None = None
    has_header: bool | None = None
    header: dict[str, int] | None = None

    def under(self, rule: str) -> FileFacts:
        """The facts if the first row is a header by this rule (see ``LayoutTargets``)."""
        if rule not in ("yes", "no") or self.first_row is None:
            return self
        given = rule == "yes"
        n_rows = self.n_rows + bool(self.has_header) - given
        return replace(self, n_rows=n_rows, has_header=given, header=header_map(self.first_row) if given else None)


class _Replay:
    """The parsed batches of a small file, kept from the validating pass."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self.batches = batches


def scan_file(path: str, content: Content | None, keep: bool = False) -> tuple[FileFacts, object]:
    """First pass: validate one file completely.

    Returns the facts and a source for the second pass: the CSV, or with
    ``keep`` and a file below ``_KEEP_BYTES`` of parsed text, its kept batches.
    A file that does not parse in blocks is parsed once more as a whole.
    """
    opener, error = _csv_opener(path, content or b"")
    if error:
        return FileFacts(error=error), None
    source = _Csv(opener)
    try:
        try:
            return _scan_csv(source, keep)
        except (pa.ArrowException, _NeedsWholeFile):
            source = source.whole()
            return _scan_csv(source, keep)
    except (pa.ArrowException, _NeedsWholeFile):
        facts = FileFacts(error=MALFORMED_CSV)
        facts.first_row, facts.width = _lenient_first_row(source)
        if facts.first_row is not None:
            facts.has_header = is_header(facts.first_row)
            facts.header = header_map(facts.first_row) if facts.has_header else None
        return facts, None
    except _ZIP_FAILURES:
        return FileFacts(error=INVALID_ZIP), None


def _scan_csv(source: _Csv, keep: bool) -> tuple[FileFacts, object]:
    """Read a CSV to its end; raises if it is malformed or its container is damaged."""
    facts, total = FileFacts(), 0
    kept: list[pa.RecordBatch] | None = [] if keep else None
    kept_bytes = 0
    for batch in _csv_batches(source):
        if facts.first_row is None:
            facts.width = batch.num_columns
            facts.first_row = [c[0].as_py() for c in batch.columns]
        total += batch.num_rows
        if kept is not None:
            kept_bytes += batch.nbytes
            if kept_bytes > _KEEP_BYTES:
                kept = None
            else:
                kept.append(batch)
    if facts.first_row is not None:
        facts.has_header = is_header(facts.first_row)
        if facts.has_header:
            facts.header = header_map(facts.first_row)
            total -= 1
    facts.n_rows = total
    return facts, (_Replay(kept) if kept is not None else source)


def resolve_targets(facts: FileFacts, layout: LayoutTargets) -> list[int] | None:
    """Positions of the time column then each series, or None if one is unusable."""
    positions = []
    for target in (layout.time, *layout.series):
        pos = target.position(facts.header)
        if facts.n_rows > 0 and (pos is None or pos >= (facts.width or 0)):
            return None
        positions.append(pos)
    return positions


def _data_batches(source, has_header: bool) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Second pass: (first row_no, batch) for every data row, header dropped."""
    row_no = 0
    skip = 1 if has_header else 0
    batches = source.batches if isinstance(source, _Replay) else _csv_batches(source)
    for batch in batches:
        if skip:
            batch = batch.slice(skip)
            skip = 0
        if batch.num_rows == 0:
            continue
        yield row_no, batch
        row_no += batch.num_rows


def data_batches(path: str, content: Content | None) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(first row_no, text columns) for every data row of one file; none if it cannot be decoded."""
    facts, source = scan_file(path, content, keep=True)
    if not facts.error and facts.n_rows:
        yield from _data_batches(source, bool(facts.has_header))


def _row_lists(columns: list[pa.Array], n: int) -> pa.Array:
    """Interleave column arrays into one list<string> per row."""
    w = len(columns)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * w)
    if w == 0 or n == 0:
        return pa.ListArray.from_arrays(offsets, pa.array([], pa.string()))
    flat = pa.concat_arrays([c if isinstance(c, pa.Array) else c.combine_chunks() for c in columns])
    order = (np.arange(w, dtype=np.int64)[None, :] * n + np.arange(n, dtype=np.int64)[:, None]).ravel()
    return pa.ListArray.from_arrays(offsets, flat.take(pa.array(order)))


def _repeat_map(header: dict[str, int] | None, n: int) -> pa.Array:
    if header is None:
        return pa.nulls(n, _HEADER_MAP)
    k = len(header)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
    order = pa.array(np.tile(np.arange(k, dtype=np.int32), n))
    return pa.MapArray.from_arrays(
        offsets,
        pa.array(list(header.keys()), pa.string()).take(order),
        pa.array(list(header.values()), pa.int32()).take(order),
    )


# --------------------------------------------------------------------------- #
# Arrow batch functions (one call per Spark partition)
# --------------------------------------------------------------------------- #


def _records_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        for i, path in enumerate(paths):
            facts, opener = scan_file(path, _content(batch, i), keep=True)
            if facts.error or facts.n_rows == 0:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path], pa.string()),
                        pa.nulls(1, pa.int64()),
                        pa.nulls(1, _STR_LIST),
                        pa.nulls(1, _HEADER_MAP),
                        pa.array([facts.error], pa.string()),
                    ],
                    schema=_RECORDS_ARROW,
                )
                continue
            for start, data in _data_batches(opener, bool(facts.has_header)):
                n = data.num_rows
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(pa.scalar(path, pa.string()), n),
                        pa.array(np.arange(start, start + n, dtype=np.int64)),
                        _row_lists(list(data.columns), n),
                        _repeat_map(facts.header, n),
                        pa.nulls(n, pa.string()),
                    ],
                    schema=_RECORDS_ARROW,
                )


def _files_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        rows = []
        for i, path in enumerate(paths):
            facts, _ = scan_file(path, _content(batch, i))
            rows.append((path, facts))
        if not rows:
            continue
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([p for p, _ in rows], pa.string()),
                pa.array([f.error for _, f in rows], pa.string()),
                pa.array([0 if f.error else f.n_rows for _, f in rows], pa.int64()),
                pa.array([f.width for _, f in rows], pa.int32()),
                pa.array([f.first_row for _, f in rows], _STR_LIST),
                pa.array([f.has_header for _, f in rows], pa.bool_()),
                pa.array(
                    [list(f.header.items()) if f.header is not None else None for _, f in rows],
                    _HEADER_MAP,
                ),
            ],
            schema=_FILES_ARROW,
        )


def _cells_function(layouts: dict[str, LayoutTargets | tuple[LayoutTargets, ...]], with_fields: bool = False):
    schema = _CELLS_FIELDS_ARROW if with_fields else _CELLS_ARROW
    several = {t: layout if isinstance(layout, tuple) else (layout,) for t, layout in layouts.items()}

    def layout_rows(key: tuple, facts: FileFacts, source: object, positions: list[int]) -> Iterator[pa.RecordBatch]:
        def batch_of(n: int, *columns: pa.Array) -> pa.RecordBatch:
            keys = [pa.repeat(pa.scalar(v, f.type), n) for v, f in zip(key, schema, strict=False)]
            return pa.RecordBatch.from_arrays([*keys, *columns[: len(schema) - len(key)]], schema=schema)

        # Marker row: the file was accepted, with its data-row count.
        none = pa.nulls(1, _STR_LIST)
        yield batch_of(1, pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), none, pa.array([facts.n_rows], pa.int64()), none)
        if facts.n_rows == 0:
            return
        time_pos, series_pos = positions[0], positions[1:]
        for start, data in _data_batches(source, bool(facts.has_header)):
            n = data.num_rows
            yield batch_of(
                n, pa.array(np.arange(start, start + n, dtype=np.int64)), data.column(time_pos),
                _row_lists([data.column(p) for p in series_pos], n), pa.nulls(n, pa.int64()),
                *([_row_lists(list(data.columns), n)] if with_fields else []),
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, types, set_ids, days = (batch.column(c).to_pylist() for c in ("path", "archive_type", "set_id", "day"))
            for i, path in enumerate(paths):
                wanted = several.get(types[i])
                if not wanted:
                    continue
                facts, source = scan_file(path, _content(batch, i), keep=True)
                if facts.error:
                    continue
                views = [facts.under(layout.header) for layout in wanted]
                positions = [resolve_targets(v, layout) for v, layout in zip(views, wanted, strict=True)]
                if None in positions:
                    continue
                for layout, view, places in zip(wanted, views, positions, strict=True):
                    yield from layout_rows((set_ids[i], layout.name or types[i], days[i], path), view, source, places)

    return run


_RECORDS_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("row_no", pa.int64()),
        ("fields", _STR_LIST),
        ("header", _HEADER_MAP),
        ("error", pa.string()),
    ]
)
_FILES_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("error", pa.string()),
        ("n_rows", pa.int64()),
        ("width", pa.int32()),
        ("first_row", _STR_LIST),
        ("has_header", pa.bool_()),
        ("header", _HEADER_MAP),
    ]
)
_CELLS_ARROW = pa.schema(
    [
        ("set_id", pa.string()),
        ("archive_type", pa.string()),
        ("day", pa.date32()),
        ("path", pa.string()),
        ("row_no", pa.int64()),
        ("time", pa.string()),
        ("cells", _STR_LIST),
        ("n_rows", pa.int64()),
    ]
)
_CELLS_FIELDS_ARROW = _CELLS_ARROW.append(pa.field("fields", _STR_LIST))


# --------------------------------------------------------------------------- #
# DataFrame entry points
# --------------------------------------------------------------------------- #


def spread_files(table: DataFrame) -> DataFrame:
    """Make sure every core gets files of a stored table to decode.

    A table that stores file contents may pack many files into one row group,
    and then into one scan task.  When the scan has fewer partitions than twice
    the default parallelism, rows are spread by path hash; a large table already
    has enough partitions and is left as it is, so its bytes are never shuffled.
    Call it on the table itself, before any join: counting the partitions of a
    join would run what comes before it.
    """
    target = 2 * table.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() >= target:
        return table
    return table.repartition(target, "path")


def _files(raw: DataFrame, *columns: str) -> DataFrame:
    """What the decoders read: these columns, and each file's ``content``, or the ``folder`` in which it lies."""
    return raw.select("path", *columns, "content" if "content" in raw.columns else "folder")


def decode_records(raw: DataFrame) -> DataFrame:
    """Every data row of every file with its fields and header map, or one error row.

    ``raw`` needs ``path`` and ``content``, or ``folder`` for files that lie there.  A file with a decode error yields one
    row carrying the error; a file without data rows yields one row with null
    ``row_no``, ``fields``, ``header`` and ``error``.
    """
    return _files(raw).mapInArrow(_records_batches, RECORDS_SCHEMA)


def scan_archive_files(raw: DataFrame) -> DataFrame:
    """One row of facts per file: decode error, data-row count, width, first row, header."""
    return _files(raw).mapInArrow(_files_batches, FILES_SCHEMA)


def decode_cells(raw: DataFrame, layouts: dict[str, LayoutTargets | tuple[LayoutTargets, ...]], with_fields: bool = False) -> DataFrame:
    """Time cell and series cells of every data row of every fully valid file.

    ``raw`` needs ``path``, ``set_id``, ``archive_type``, ``day`` and ``content``.
    Files whose type has no layout, that fail to decode, or whose time or series
    columns do not resolve inside the row width yield nothing.  An accepted file
    yields one marker row (null ``row_no``, its data-row count in ``n_rows``) and
    one row per data row, whose ``cells`` follow ``layouts[archive_type].series``.
    With ``with_fields`` every row also carries all its fields.  A type with several
    layouts gives the rows of each, if the file is valid under all of them.
    """
    schema = CELLS_SCHEMA + (", fields array<string>" if with_fields else "")
    return _files(raw, "set_id", "archive_type", "day").mapInArrow(_cells_function(layouts, with_fields), schema)


CONTAINER_SCHEMA = "path string, error string"


def _container_error(path: str, content: bytes) -> str | None:
    """The container verdict of one file; a ZIP entry is unpacked to its end to test its checksum."""
    opener, error = _csv_opener(path, content)
    if error or file_extension(path) != "zip":
        return error
    try:
        with opener() as stream:
            while stream.read(_BLOCK_BYTES):
                pass
    except _ZIP_FAILURES:
        return INVALID_ZIP
    return None


def _container_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        errors = [_container_error(p, _content(batch, i)) for i, p in enumerate(paths)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(errors, pa.string())],
            names=["path", "error"],
        )


def container_errors(raw: DataFrame) -> DataFrame:
    """Only the container verdict of each file (extension, ZIP validity, CSV count).

    Unpacks each ZIP but never parses the CSV, so it is cheap enough to run when
    planning downloads.
    """
    return _files(raw).mapInArrow(_container_batches, CONTAINER_SCHEMA)


# Tasks carry this module's code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
