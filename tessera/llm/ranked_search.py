"""Find the best documents for each query text by a sum of term impacts.

Documents are indexed in bounded blocks.  Every term has a list of its documents
with their impacts, and a sparse table that answers in constant time which of any
run of them has the largest impact.  A search starts with all documents of the
block as one interval.  The largest impacts of all terms, summed, bound what any
document in an interval can reach.  The intervals with the highest bounds are
split at their document of largest impact, which is then scored exactly, and
those that cannot reach the best found so far are left.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import shared, stored, text_slices

BLOCK_BITS = 13  # documents of a block: up to two to this power
BLOCK_POSTINGS = 1 << 20  # postings of a block, about
SPLITS = 256  # intervals split at once
QUERY_BYTES = 4 << 20  # text of the queries that are answered in one pass over the documents

# What each byte of a text becomes: letters and digits stay, A to Z in lower case, and the rest of ASCII separates terms.
SEPARATED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in order."""
    return text.translate(SEPARATED).split()


class PostingLists:
    """The documents of a block by term, with a sparse table of the largest impacts.

    An entry holds an impact and, in its lowest bits, the document's place in the
    block, so that the largest entry also names its document.
    """

    def __init__(self, place: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> None:
        self.keys = term << BLOCK_BITS | place
        order = np.argsort(self.keys)
        self.keys = self.keys[order]
        self.starts = np.searchsorted(self.keys, np.arange(terms + 1) << BLOCK_BITS)
        levels = [(impact << BLOCK_BITS | place)[order]]
        longest = int(np.diff(self.starts).max(initial=1))
        for step in (1 << i for i in range(longest.bit_length() - 1)):
            last = levels[-1]
            levels.append(np.append(np.maximum(last[:-step], last[step:]), last[-step:]))
        self.levels = np.stack(levels)
        self.level_of = np.array([max(n.bit_length() - 1, 0) for n in range(longest + 1)])

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The largest entry of each run of postings; 0 for an empty run."""
        level = self.level_of[end - start]
        some = end > start
        first, last = np.where(some, start, 0), np.where(some, end - (1 << level), 0)
        return np.where(some, np.maximum(self.levels[level, first], self.levels[level, last]), 0)

    def search(self, terms: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents, all those included that may be among the ``k`` best if ``k`` others reach ``least``."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        start, end = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        top = self.largest(start, end)
        bound = (top >> BLOCK_BITS).sum(1)
        places, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        best = np.full(k, least)
        while True:
            worth = np.flatnonzero(bound >= max(best[0], 1))
            if not len(worth):
                return np.concatenate(places), np.concatenate(scores)
            if len(worth) > SPLITS:
                worth = worth[np.argpartition(-bound[worth], SPLITS)]
            chosen, rest = worth[:SPLITS], worth[SPLITS:]
            split = top[chosen].max(1) & (1 << BLOCK_BITS) - 1
            wanted = terms << BLOCK_BITS | split[:, None]
            at, low, high = np.searchsorted(self.keys, wanted), start[chosen], end[chosen]
            posting = np.minimum(at, len(self.keys) - 1)
            there = self.keys[posting] == wanted
            after = at + there
            score = np.where(there, self.levels[0][posting] >> BLOCK_BITS, 0).sum(1)
            places.append(split)
            scores.append(score)
            best = np.sort(np.append(best, score))[-k:]
            halves = np.concatenate([low, after]), np.concatenate([at, high])
            found = self.largest(*halves)
            start, end = np.concatenate([start[rest], halves[0]]), np.concatenate([end[rest], halves[1]])
            top = np.concatenate([top[rest], found])
            bound = np.append(bound[rest], (found >> BLOCK_BITS).sum(1))


@dataclass(frozen=True)
class Queries:
    """The terms of each query as numbers, and the statistics of the corpus that weigh them."""

    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int

    def index(self, words: list[int], found: pa.ListArray, counts: pa.ListArray) -> PostingLists:
        """Posting lists of documents with so many ``words``, and with the counts of the terms found in each."""
        norm = np.array([10 + 90 * n * self.documents // self.length for n in words])
        place = np.repeat(np.arange(len(words)), found.value_lengths().to_numpy())
        term, times = found.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
        impact = self.weights[term] * (1_000_000_000 * times // (1_000 * times + 8 * norm[place]))
        return PostingLists(place, term, impact, len(self.weights))


def count_terms(docs: DataFrame, number_of: dict[bytes, int]) -> DataFrame:
    """By document its number of ``words``, and the number and count of each term that ``number_of`` knows."""
    known_terms = shared(docs.sparkSession, number_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_terms()
        for b, texts in text_slices(batches):
            words, sizes, numbers, times = [], [0], [], []
            for t in texts:
                counts = Counter(terms_of(t))
                words.append(counts.total())
                found = counts.keys() & known.keys()
                numbers += [known[w] for w in found]
                times += [counts[w] for w in found]
                sizes.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, kind)) for x, kind in ((numbers, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(words, pa.int64()), *lists], ["doc_id", "words", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, words long, terms array<int>, counts array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks of bounded rows and postings."""
    for b in batches:
        ends, at = np.cumsum(b.column("terms").value_lengths().to_numpy()), 0
        while at < b.num_rows:
            before = ends[at - 1] if at else 0
            fitting = int(np.searchsorted(ends, before + BLOCK_POSTINGS, "right")) - at
            rows = min(max(fitting, 1), 1 << BLOCK_BITS)
            yield b.slice(at, rows)
            at += rows


def _rank_for(docs: DataFrame, texts: list[list[str]], k: int) -> DataFrame:
    """``item`` (a query's place), ``doc_id`` and ``score``: the ``k`` best documents of each part of ``docs`` for each query's texts."""
    words = [{w for t in some for w in terms_of(t.encode())} for some in texts]
    number_of = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    counted = stored(count_terms(docs, number_of), "term-counts")
    size = counted.agg(F.count_if(F.col("words") > 0), F.sum("words")).first()
    holding = np.zeros(len(number_of), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many as the queries have terms
        holding[r["term"]] = r["count"]
    weights = [math.floor(1000 * math.log((2 * size[0] + 2) / (2 * int(n) + 1))) for n in holding]
    queries = Queries([np.array(sorted(number_of[w] for w in some), np.int64) for some in words], np.array(weights, np.int64), size[0], size[1] or 1)
    asked = shared(docs.sparkSession, queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = asked()
        best: list[list[tuple[int, bool, int | None]]] = [[] for _ in queries.terms]  # a score counts negative, so that the best come first
        for b in _blocks(batches):
            lists = queries.index(b.column("words").to_pylist(), b.column("terms"), b.column("counts"))
            ids = b.column("doc_id").to_pylist()
            for item, terms in enumerate(queries.terms):
                least = -best[item][-1][0] if len(best[item]) == k else 0
                places, scores = lists.search(terms, k, least)
                if len(scores) > k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                good = np.flatnonzero(scores >= max(least, 1))
                if len(good):
                    found = [(-s, ids[p] is None, ids[p]) for s, p in zip(scores[good].tolist(), places[good].tolist(), strict=True)]
                    best[item] = heapq.nsmallest(k, best[item] + found, key=lambda f: (f[0], f[1], f[2] or 0))
        rows = [(item, doc, -score) for item, some in enumerate(best) for score, _, doc in some]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], ["item", "doc_id", "score"])

    return counted.select("doc_id", "words", "terms", "counts").mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.  A
    term's weight grows as fewer documents hold it, and its impact with how often
    the document holds it, the less so the longer the document.  All but the
    logarithm in the weights is integer arithmetic, so scores do not depend on how
    the documents are divided.  Only scores above 0 count; equal ones are ranked by
    ``doc_id``, null last.  Null and blank texts hold no terms.  Queries with one
    ``item_id`` are one query of all their terms; a null id is an id as well.
    Repeated documents are ranked each.  Other columns are not read.  Queries are
    answered in blocks of bounded size, each in one pass over the documents.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    size = queries.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        items = own.groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], f"item int, item_id {kind}")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = _rank_for(docs, [r["texts"] for r in items], k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        out = out.union(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out
