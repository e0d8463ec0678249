"""Zipped two-column CSV exports of fragments, and reading them back.

Each fragment (set, series, day) becomes ``fragments/<set>/<series>/<day>.zip``
holding one entry ``<set>-<series>-<day>.csv``: the header ``time,<series>``
then one ``time,value`` line per row in ``row_no`` order.  A cell is quoted only
when it holds a comma, a double quote or a line break.  Empty fragments of the
manifest still get a header-only file.

The CSV lines are built by Spark expressions; executors only stream them into
ZIP files, one fragment at a time, through ``pyarrow.fs`` so the target may be
any shared file system (local, HDFS, S3, ...).  A file is written under a
temporary name and then renamed over the final path, so a retried task simply
replaces it.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
import zipfile
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.archives import data_batches
from tessera.sources.inventory import FRAGMENT_PATH

FRAGMENT_KEY = ["set_id", "series", "day"]
WRITTEN_SCHEMA = "set_id string, series string, day date, path string, n_rows bigint"
READ_SCHEMA = "set_id string, series string, day_text string, row_no bigint, time string, value string"


def csv_cell(c: Column) -> Column:
    """A CSV cell: quoted, with quotes doubled, only if it holds a comma, quote or line break."""
    return F.when(
        c.contains(",") | c.contains('"') | c.contains("\r") | c.contains("\n"),
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(c)


def fragment_relpath(set_id: str, series: str, day: str) -> str:
    return f"fragments/{set_id}/{series}/{day}.zip"


def _filesystem(root: str):
    """The pyarrow file system of ``root`` and the path within it (local paths and file: URIs included)."""
    from urllib.parse import urlparse

    from pyarrow import fs as pafs

    parsed = urlparse(root)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if parsed.scheme else root
    return pafs.FileSystem.from_uri(root)


class _FragmentFile:
    """One fragment ZIP being written: opened at its first row, renamed into place on close."""

    def __init__(self, fs, base: str, set_id: str, series: str, day: str):
        self.fs, self.key = fs, (set_id, series, day)
        self.rel = fragment_relpath(set_id, series, day)
        self.final = posixpath.join(base, self.rel)
        self.tmp = f"{self.final}.{uuid.uuid4().hex}.tmp"
        fs.create_dir(posixpath.dirname(self.final), recursive=True)
        self.raw = fs.open_output_stream(self.tmp)
        self.archive = zipfile.ZipFile(self.raw, "w", compression=zipfile.ZIP_DEFLATED)
        self.out = self.archive.open(f"{set_id}-{series}-{day}.csv", "w", force_zip64=True)
        self.out.write(f"time,{series}\n".encode())
        self.n_rows = 0

    def write(self, lines: pa.StringArray) -> None:
        """Append whole lines; null ones have no text."""
        ends = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
        if ends[0] < ends[-1]:
            self.out.write(memoryview(lines.buffers()[2])[ends[0] : ends[-1]])
        self.n_rows += len(lines) - lines.null_count

    def close(self) -> tuple:
        self.out.close()
        self.archive.close()
        self.raw.close()
        self.fs.move(self.tmp, self.final)
        return (*self.key, self.rel, self.n_rows)


def _written_batch(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([d[0] for d in done], pa.string()),
            pa.array([d[1] for d in done], pa.string()),
            pa.array([date.fromisoformat(d[2]) for d in done], pa.date32()),
            pa.array([d[3] for d in done], pa.string()),
            pa.array([d[4] for d in done], pa.int64()),
        ],
        names=["set_id", "series", "day", "path", "n_rows"],
    )


def _key_starts(batch: pa.RecordBatch) -> list[int]:
    """The rows of a batch at which another fragment begins, the first row included."""
    changed = np.zeros(batch.num_rows, bool)
    changed[:1] = True
    for name in ("set_id", "series", "day_text"):
        column = batch.column(name)
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed).tolist()


def _writer(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(root)
        current: _FragmentFile | None = None
        for batch in batches:
            done: list[tuple] = []
            lines = batch.column("line").cast(pa.string())
            starts = _key_starts(batch)
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
                key = tuple(batch.column(c)[start].as_py() for c in ("set_id", "series", "day_text"))
                if current is None or key != current.key:
                    if current is not None:
                        done.append(current.close())
                    current = _FragmentFile(fs, base, *key)
                current.write(lines[start:end])
            if done:
                yield _written_batch(done)
        if current is not None:
            yield _written_batch([current.close()])

    return run


def export_zipped_csv(fragments: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Lazy plan that writes one ZIP per manifest fragment and returns what it wrote.

    ``manifest`` lists every fragment to write (set_id, series, day); fragments
    without rows get a header-only file.  Rows are clustered by fragment with a
    hash repartition and ordered by ``row_no``; a fragment is written by exactly
    one task, streamed in bounded chunks.  Evaluate the result once (for example
    by writing it) -- every evaluation rewrites the same files.
    """
    keys = manifest.select(*FRAGMENT_KEY).distinct()
    lines = fragments.select(
        *FRAGMENT_KEY, "row_no", F.concat(csv_cell(F.col("time")), F.lit(","), csv_cell(F.col("value")), F.lit("\n")).alias("line")
    )
    # A left join from the keys keeps one null line for a fragment without rows
    # and clusters the lines by fragment in the same shuffle.  The keys are hashed,
    # so that the lines are sorted only once, by row.
    rows = (
        keys.hint("shuffle_hash").join(lines, FRAGMENT_KEY, "left")
        .repartition(*FRAGMENT_KEY)
        .sortWithinPartitions(*FRAGMENT_KEY, F.col("row_no").asc_nulls_first())
        .select("set_id", "series", F.date_format("day", "yyyy-MM-dd").alias("day_text"), "line")
    )
    return rows.mapInArrow(_writer(root), WRITTEN_SCHEMA)


def _exported_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            for start, data in data_batches(file["path"], file["content"]):
                n = data.num_rows
                cells = [*data.columns[:2], pa.nulls(n, pa.string())][:2]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.repeat(pa.scalar(file[c], pa.string()), n) for c in ("set_id", "series", "day_text")),
                        pa.array(np.arange(start, start + n, dtype=np.int64)),
                        *cells,
                    ],
                    names=["set_id", "series", "day_text", "row_no", "time", "value"],
                )


def read_fragment_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read the fragment ZIPs under ``root`` back into fragment rows.

    The header line is skipped; set, series and day come from the path, which is
    taken apart once per file; row_no counts data lines from 0, and time and value
    are the two cells.  Header-only files give no rows.
    """
    tail = F.regexp_extract("path", r"(fragments/[^/]+/[^/]+/[^/]+\.zip)$", 1)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(posixpath.join(root, "fragments"))
        .select(
            "path",
            *(F.regexp_extract(tail, FRAGMENT_PATH, i + 1).alias(c) for i, c in enumerate(("set_id", "series", "day_text"))),
            "content",
        )
    )
    return files.mapInArrow(_exported_rows, READ_SCHEMA).select(
        "set_id", "series", F.to_date("day_text").alias("day"), "row_no", "time", "value"
    )


# Tasks carry this module's code, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
