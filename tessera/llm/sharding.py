"""Cut a table into shards of near equal bytes by histogram sort.

Every row gets a 63-bit sort key.  The keys that cut the sorted order into parts
of equal bytes are found without sorting: in each round the exact bytes below a
few candidate boundaries per cut are counted over all partitions, and the
interval that holds the cut shrinks to the gap between two candidates.  When
every cut is within tolerance, rows move once, straight to their part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.frames import stored

KEY_BITS = 63
SPREAD_BITS = 23  # low bits that tell copies of one text apart


def copy_grouping_key(text: Column, row_id: Column) -> Column:
    """A sort key that keeps equal texts side by side, yet lets a cut fall within a large group of copies."""
    group = F.shiftrightunsigned(F.xxhash64(F.lit(1), text), 64 - (KEY_BITS - SPREAD_BITS))
    member = F.shiftrightunsigned(F.xxhash64(F.lit(2), row_id), 64 - SPREAD_BITS)
    return F.shiftleft(group, SPREAD_BITS).bitwiseOR(member)


def _histogram(keys: DataFrame, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``keys`` below each of the sorted ``edges``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(edges, b["key"].to_numpy(), side="right")
            np.add.at(size, at, b["size"].to_numpy())
            np.add.at(rows, at, 1)
        hit = np.flatnonzero(rows)
        yield pd.DataFrame({"slot": hit, "size": size[hit], "n": rows[hit]})

    found = keys.select("key", "size").mapInPandas(count, "slot long, size long, n long")
    sums = found.groupBy("slot").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas()
    size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    size[sums["slot"]], rows[sums["slot"]] = sums["size"], sums["n"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_cuts(keys: DataFrame, parts: int, tolerance: float = 0.002, probes: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The ``parts - 1`` keys that cut ``keys`` (``key, size``) into parts of equal bytes, and the rows below each.

    A cut is settled when the bytes below it are within ``tolerance`` of a part
    from its target, or when no key is left between its neighbours; then the
    nearer neighbour is taken.  Only sums per candidate reach the driver.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("s"), F.count(F.lit(1)).alias("n")).first()
    goal = np.arange(1, parts) * total["s"] / parts
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, 2**KEY_BITS - 1, np.int64)
    low_size, high_size = np.zeros(parts - 1), np.full(parts - 1, float(total["s"]))
    low_rows, high_rows = np.zeros(parts - 1, np.int64), np.full(parts - 1, total["n"])
    while True:
        near = np.minimum(goal - low_size, high_size - goal) <= tolerance * total["s"] / parts
        is_open = ~near & (high - low > 1) & (high_rows > low_rows)
        if not is_open.any():
            break
        width = (high[is_open] - low[is_open]) // (probes + 1)
        steps = np.maximum(width, 1)[:, None] * np.arange(1, probes + 1)[None, :]
        edges = np.unique(np.minimum(low[is_open][:, None] + steps, high[is_open][:, None]))
        size, rows = _histogram(keys, edges)
        for i in np.flatnonzero(is_open):
            after = int(np.searchsorted(size, goal[i]))  # the first edge with at least the wanted bytes below it
            if after < len(edges) and edges[after] <= high[i]:
                high[i], high_size[i], high_rows[i] = edges[after], size[after], rows[after]
            if after and edges[after - 1] >= low[i]:
                low[i], low_size[i], low_rows[i] = edges[after - 1], size[after - 1], rows[after - 1]
    lower = goal - low_size <= high_size - goal
    return np.where(lower, low, high), np.where(lower, low_rows, high_rows)


def shard_by_bytes(
    rows: DataFrame, shards: int = 16, parts_per_shard: int = 8, tolerance: float = 0.002, name: str = "shards"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard, in key order) to ``rows``.

    ``rows`` has a ``key`` (0 to 2^63 - 1) and a ``size`` in bytes.  Each shard
    is written by ``parts_per_shard`` tasks of near equal bytes; raise it with
    the volume.  Rows that share one key stay together.  An empty table gives
    an empty table.
    """
    rows = stored(rows, name)
    parts = shards * parts_per_shard
    cuts, below = find_cuts(rows, parts, tolerance)
    edges, starts = cuts.tolist(), [0, *below.tolist()]

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(edges, np.int64), key.to_numpy(), side="right").astype(np.int32))

    # Rows before a part within its shard.
    before = F.array(*[F.lit(starts[p] - starts[p - p % parts_per_shard]).cast("long") for p in range(parts)])
    order = Window.partitionBy("_part").orderBy("key", *[c for c in ("doc_id",) if c in rows.columns])
    return (
        rows.withColumn("_part", part_of("key"))
        .withColumn("_row", F.row_number().over(order))
        .withColumn("shard", F.floor(F.col("_part") / parts_per_shard).cast("int"))
        .withColumn("slot", F.get(before, F.col("_part")) + F.col("_row") - 1)
        .drop("_part", "_row")
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in a shard: ``doc_id, size, text_crc32, shard, slot``.

    The size is the UTF-8 length of the text plus one separator; a null text
    counts as empty.  Copies of a text lie side by side.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        copy_grouping_key(text, F.col("doc_id")).alias("key"),
    )
    return shard_by_bytes(keyed, shards).drop("key")
