"""Raw files as they lie in a folder: listed, opened and copied by the tasks.

Spark's own file sources skip files without bytes and folders whose names start
with an underscore, and hold each file in one cell of at most 2 GB.  Here tasks
list the folders level by level, and the decoders open the files themselves.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.archives import open_in

LISTING_SCHEMA = "path string, is_folder boolean, modified_at timestamp, length bigint"
COPY_BYTES = 1 << 22


def _spread(paths: DataFrame) -> DataFrame:
    """A table of paths in enough partitions to keep all cores busy with storage requests."""
    return paths.repartition(4 * paths.sparkSession.sparkContext.defaultParallelism, "path")


def _uri(folder: str) -> str:
    """A folder's address; local ones become plain absolute paths."""
    if folder.startswith("file:"):
        return "/" + folder[5:].lstrip("/")
    return folder if "://" in folder else os.path.abspath(folder)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: ``path`` (relative to it), ``modified_at``, ``length`` and ``folder``, for the decoders."""
    folder = _uri(folder)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = filesystems.FileSystem.from_uri(folder)
        base = base.rstrip("/")
        for b in batches:
            for path in b.column("path").to_pylist():
                found = storage.get_file_info(filesystems.FileSelector(f"{base}/{path}".rstrip("/")))
                columns = (
                    [f.path[len(base) + 1 :] for f in found], [f.type == filesystems.FileType.Directory for f in found],
                    [(f.mtime_ns or 0) // 1000 for f in found], [f.size or 0 for f in found],
                )
                kinds = (pa.string(), pa.bool_(), pa.timestamp("us", "UTC"), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["path", "is_folder", "modified_at", "length"])

    folders, files = spark.createDataFrame([("",)], "path string"), None
    while not folders.isEmpty():  # a job per level
        level = cut_lineage(_spread(folders).mapInArrow(listed, LISTING_SCHEMA))
        found = level.where(~F.col("is_folder")).select("path", "modified_at", "length", F.lit(folder).alias("folder"))
        files = found if files is None else files.union(found)
        folders = level.where("is_folder").select("path")
    return _spread(files)


def with_digests(files: DataFrame) -> DataFrame:
    """``path``, ``length`` and ``sha256`` of files that lie in a folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = []
            for folder, path in zip(b.column("folder").to_pylist(), b.column("path").to_pylist(), strict=True):
                with open_in(folder, path) as stream:
                    sums.append(hashlib.file_digest(stream, "sha256").hexdigest())
            yield pa.RecordBatch.from_arrays([b.column("path"), b.column("length"), pa.array(sums, pa.string())], ["path", "length", "sha256"])

    return files.select("path", "length", "folder").mapInArrow(run, "path string, length bigint, sha256 string")


def copy_files(copies: DataFrame, folder: str) -> DataFrame:
    """Copy files within ``folder``: rows of ``path`` and ``target``, both relative to it; returns those copied.

    A copy is written under a name of its own and then renamed, so that a target
    never holds part of a file, and keeps the modification time where the storage
    allows it.  A target that exists stays, and its row is not returned.
    """
    folder = _uri(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = filesystems.FileSystem.from_uri(folder)
        for b in batches:
            done = []
            for path, target in zip(b.column("path").to_pylist(), b.column("target").to_pylist(), strict=True):
                source, wanted = (storage.get_file_info(f"{base}/{p}") for p in (path, target))
                if wanted.type == filesystems.FileType.NotFound:
                    storage.create_dir(os.path.dirname(wanted.path), recursive=True)
                    part = f"{wanted.path}.{uuid.uuid4().hex}.part"
                    with storage.open_input_stream(source.path, compression=None) as read, storage.open_output_stream(part, compression=None) as write:
                        while some := read.read(COPY_BYTES):
                            write.write(some)
                    if isinstance(storage, filesystems.LocalFileSystem):
                        os.utime(part, ns=(source.mtime_ns, source.mtime_ns))
                    storage.move(part, wanted.path)
                done.append(wanted.type == filesystems.FileType.NotFound)
            yield b.select(["path", "target"]).filter(pa.array(done, pa.bool_()))

    rows = _spread(copies.select("path", "target"))
    return cut_lineage(rows.mapInArrow(run, "path string, target string"))
