"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints that differ in at most ``radius`` bits agree on some blocks of bits,
so those that agree on a choice of blocks form a shard.  Each shard is a BK-tree:
a node's children hang on edges numbered by the bits in which they differ from it.
By the triangle inequality a search follows only edges whose number lies within
the radius of the searched fingerprint's own distance.  The trees of many shards
are grown and searched together, level by level.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import stored, text_slices
from tessera.session import bounded_broadcast

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
SHARD_ROWS = 1 << 12  # fingerprints in one tree; larger shards have several trees
SEARCH_PAIRS = 1 << 18  # searches advanced at once
HASHES = 1 << 16  # hashes counted at once


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes both concern ASCII only
    if len(words) < SHINGLE_WORDS:
        shingles: Iterator[bytes] = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES):
        some = hashes[at : at + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, whose 64 bits are held in a signed long, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in text_slices(batches):
            found = np.array([fingerprint(t) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


class Trees:
    """BK-trees, one for each value of ``tree``, of the distinct fingerprints that belong to it."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray, members: np.ndarray) -> None:
        self.prints = prints
        edges, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        waiting, edge = members, -1 - tree[members]  # a root hangs on an edge of its own
        while len(waiting):
            # The first to wait at an edge becomes the node there, and the others go on below it.
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            nodes.append(waiting[first])
            node = waiting[first][which]
            below = waiting != node
            waiting, node = waiting[below], node[below]
            edge = node * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[node])
        order = np.argsort(np.concatenate(edges))
        self.edges, self.nodes = np.concatenate(edges)[order], np.concatenate(nodes)[order]

    def near(self, asked: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints ``asked`` and tree nodes that differ in at most ``radius`` bits."""
        root = np.searchsorted(self.edges, -1 - tree[asked])
        there = self.edges[np.minimum(root, len(self.edges) - 1)] == -1 - tree[asked]
        todo = [(asked[there], self.nodes[root[there]])]
        while todo:
            some, nodes = todo.pop()
            if len(some) > SEARCH_PAIRS:
                todo += [(some[SEARCH_PAIRS:], nodes[SEARCH_PAIRS:])]
                some, nodes = some[:SEARCH_PAIRS], nodes[:SEARCH_PAIRS]
            away = np.bitwise_count(self.prints[some] ^ self.prints[nodes]).astype(np.int64)
            hit = (away <= radius) & (some != nodes)
            yield some[hit], nodes[hit]
            start = np.searchsorted(self.edges, nodes * (BITS + 1) + np.maximum(away - radius, 0))
            n = np.searchsorted(self.edges, nodes * (BITS + 1) + np.minimum(away + radius, BITS), "right") - start
            if n.any():
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                todo.append((np.repeat(some, n), self.nodes[np.repeat(start, n) + at]))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give what the pairs ``a, b`` connect the smallest of its labels; ``labels[i]`` is the place of one that labels itself."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect all near fingerprints of each shard, fewer than it has rows."""

    def solve(shard: np.ndarray, prints: np.ndarray, role: np.ndarray) -> pa.RecordBatch:
        tree = np.cumsum(np.append(0, (shard[1:] != shard[:-1]).any(1)))
        labels = np.arange(len(prints))
        members = np.flatnonzero(role != 1)
        if len(members):
            for a, b in Trees(prints, tree, members).near(np.flatnonzero(role != 0), tree, radius):
                join_labels(labels, a, b)
        joined = np.flatnonzero(labels != np.arange(len(labels)))
        signed = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[joined]), pa.array(signed[labels[joined]])], ["a", "b"])

    kept: list[tuple[np.ndarray, ...]] = []  # the shard that may go on in the next batch
    for b in batches:
        if not b.num_rows:
            continue
        shard = np.column_stack([b.column(c).to_numpy() for c in ("blocks", "value", "part")])
        kept.append((shard, b.column("fingerprint").to_numpy().view(np.uint64), b.column("role").to_numpy()))
        if (shard[-1] == kept[0][0][0]).all():
            continue
        rows = [np.concatenate(x) for x in zip(*kept, strict=True)]
        last = np.flatnonzero((rows[0] != shard[-1]).any(1))[-1] + 1
        yield solve(*(x[:last] for x in rows))
        kept = [tuple(x[last:] for x in rows)]
    if kept:
        yield solve(*(np.concatenate(x) for x in zip(*kept, strict=True)))


def shared_blocks(n: int, radius: int) -> list[int]:
    """Masks such that any two of ``n`` fingerprints within ``radius`` agree on all bits of a mask.

    The bits are cut into more blocks than ``radius``, and a mask leaves ``radius``
    of these out.  More fingerprints take more blocks, so that few agree by chance.
    """
    count = radius + 1
    while n >> (BITS * (count - radius) // count) > SHARD_ROWS and count < 2 * radius + 2:
        count += 1
    ends = [BITS * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(ends)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, count - radius)]


def fingerprint_links(distinct: DataFrame, n: int, radius: int) -> DataFrame:
    """Links ``a, b`` that connect what chains of near fingerprints connect; ``distinct`` has ``n`` different ones."""
    masks = [m - (1 << BITS) if m >> BITS - 1 else m for m in shared_blocks(n, radius)]
    value = [F.struct(F.lit(i).cast("long").alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)]
    rows = distinct.select("fingerprint", F.explode(F.array(*value)).alias("s")).select("s.*", "fingerprint")
    # Fingerprints of a large shard are dealt out to several trees, and each tree goes to every part of the others.
    large = rows.groupBy("blocks", "value").count().where(F.col("count") > SHARD_ROWS)
    large = large.select("blocks", "value", F.ceil(F.col("count") / SHARD_ROWS).cast("long").alias("parts"))
    rows = rows.join(bounded_broadcast(large), ["blocks", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    role = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)  # 0: in the tree, 1: searches it, 2: both
    rows = rows.select("blocks", "value", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"), "fingerprint", role.alias("role"))
    shard = ["blocks", "value", "part"]
    return rows.repartition(*shard).sortWithinPartitions(*shard).mapInArrow(lambda b: _links(b, radius), "a long, b long")


def fingerprint_components(docs: DataFrame, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row of ``docs``.

    Two documents are linked if their fingerprints differ in at most ``radius``
    bits.  ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Texts count whole.  Null, empty and blank texts have
    the fingerprint zero, and are linked like any others.  Rows without ``doc_id``
    link others too, and get a null component only if nothing there has an id.
    Repeated rows each get a row.  Columns besides ``doc_id`` and ``text`` are not read.
    """
    marked = stored(with_fingerprints(docs), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), distinct.count(), radius)
    roots = stored(connected_components(links).withColumnRenamed("id", "fingerprint"), "roots")
    lowest = roots.join(distinct, "fingerprint").groupBy("root").agg(F.min("id").alias("low"))
    joined = roots.join(lowest, "root").select("fingerprint", "low")
    named = distinct.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("low", "id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
