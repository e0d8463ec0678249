"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    The optimizer may copy an ordinary projected expression into every place
    that uses it, which repeats costly array work.  It never does so with the
    output of a generator, so the value is exploded from an array of one.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in slices of about ``size`` bytes of a binary column, and its values; null is empty."""
    for b in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), b.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                rows = b.slice(start, end - start)
                yield rows, [t or b"" for t in rows.column(column).to_pylist()]


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function with which tasks get ``value``, sent to each executor once.

    Its classes travel along, so that executors need not have this package.
    """
    sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get() -> Any:
        held = sent.value  # a worker keeps it from task to task
        if "value" not in held:
            held["value"] = cloudpickle.loads(held.pop("pickled"))
        return held["value"]

    return get


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    Later reads then survive lost executors, and expensive steps run once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
