"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Settings every job relies on: UTC dates, adaptive execution, dynamic partition
# overwrite for idempotent per-fragment replacement, and no web UI.  Plans here have
# thousands of expressions; noting the Python line of each takes most of the time
# to build them, so error messages go without it.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Catalog-sized tables (sets, series, layouts, per-set summaries, path lists)
# are broadcast only below both bounds; above either one the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the job defaults, for development and tests."""
    builder = SparkSession.builder.master(master).appName("tessera")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder (``spark.checkpoint.dir``), also set as the context's checkpoint folder.

    Jobs write intermediate tables here.  On a cluster the folder must be
    configured.  With a ``local`` master the driver and executors share one
    machine, so an unset folder falls back to a fresh temporary one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        path = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and start a new lineage from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"tessera-{name}-{uuid.uuid4().hex}")


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after measuring it; above either bound it is shuffled.

    One aggregation counts the rows and the bytes of its text and binary
    columns, and of nested columns as JSON text; other columns count 8 bytes.
    """
    fixed = 0
    sized = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (StringType, BinaryType)):
            sized.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            sized.append(F.coalesce(F.sum(F.octet_length(F.to_json(c))), F.lit(0)))
        else:
            fixed += 8
    row = df.agg(F.count(F.lit(1)).alias("n"), *(c.alias(f"b{i}") for i, c in enumerate(sized))).first()
    n = row["n"]
    size = n * fixed + sum(row[f"b{i}"] for i in range(len(sized)))
    return F.broadcast(df) if n <= limit and size <= byte_limit else df
