"""Streaming readers of landing folders.

Raw archives land either as files (read with Spark's ``binaryFile`` source) or as
Parquet tables shaped like ``raw_archives`` (path, modified_at, length, content).
Both come out in the ``raw_archives`` shape, with paths relative to the landing
root so the archive key can be read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
# The fixed schema of Spark's binaryFile source, which a stream must be given.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FETCH_LOG_SCHEMA = (
    "attempt_id bigint, set_id string, archive_type string, day date, method string, url string, "
    "requested_at timestamp, http_status int, content_length bigint"
)


# The raw-file layout under a landing root.  Spark's file listing hides folders
# whose names start with "_" (legacy folders such as "_spot"), so the files are
# matched by glob, which keeps every match.
LANDING_GLOB = "{archives/*/*/*,legacy/*/*/*}"


def raw_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw archive files under ``folder`` as they land (``binaryFile`` source)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{folder.rstrip('/')}/{LANDING_GLOB}")
    relative = F.regexp_extract("path", r"((archives|legacy)/[^/]+/[^/]+/[^/]+)$", 1)
    return files.select(
        F.when(F.length(relative) > 0, relative).otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def raw_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of raw-archive rows under ``folder`` as they land."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def fetch_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of download-log rows under ``folder`` as they land."""
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
