"""Group near-duplicate documents by the weighted Jaccard similarity of their shingles.

A shingle is five words, weighted by how often it occurs in the text times the
mean inverse document frequency of its words.  (The frequency of the shingle
itself would weigh down exactly what copies share.)  Improved consistent
weighted sampling draws samples that two texts share with a probability equal
to their weighted Jaccard similarity.  Texts that agree on a whole band of
samples are compared, and links of at least the wanted similarity are joined
into classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import stored
from tessera.session import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 3
SAMPLES = BANDS * BAND_SAMPLES
DRAWS = 1 << 14  # prepared random draws per sample
IDF_WORDS = 50_000  # words with a document frequency of their own; rarer ones share that of the rarest
GROUP_ROWS = 20_000  # texts with one band value in a part; larger groups have several parts
MIDDLE_ROWS = 48  # texts of a group, about, among which its middle is found
PAIR_ROWS = 1 << 18
PROFILE_PARTS = 128  # parts into which a text's shingles fall by their hash
WORTH_CHECKING = 0.6  # estimated similarity from which a pair is verified
BATCH_BYTES = 1 << 21

HASH_BITS = np.uint64(48)
LOW = np.uint64((1 << 48) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.multiply.accumulate(np.full(4096, 0x5851F42D4C957F2D, np.uint64))
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 48-bit hash of every word (split at ASCII white space, A to Z in lower case) and the words per text.

    A text without words has one empty word.
    """
    parts = [t.encode().strip() or b"\0" for t in texts]
    data = np.frombuffer(b" ".join(parts).lower(), np.uint8)
    at = np.flatnonzero(~BLANK[data])
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    length = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, length)
    code = np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * PLACES[place & 4095], first)
    code = (code ^ (code >> np.uint64(32))) * MIX
    ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.bincount(np.searchsorted(ends, at[first], side="right"), minlength=len(parts))
    return code >> np.uint64(16), counts


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows in slices of about ``BATCH_BYTES`` of text and at most 4,096 rows."""
    for batch in batches:
        texts, start, size = batch.column(column).to_pylist(), 0, 0
        for i, t in enumerate(texts):
            size += len(t)
            if size > BATCH_BYTES or i - start == 4095 or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def document_frequencies(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``, the number of texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            kinds, which = np.unique(np.concatenate(codes), return_inverse=True)
            return kinds, np.bincount(which, np.concatenate(times), len(kinds)).astype(np.int64)

        for _, some in small_batches(batches):
            code, counts = word_hashes(some)
            once = np.unique(np.repeat(np.arange(len(some), dtype=np.uint64), counts) << HASH_BITS | code) & LOW
            kinds, n = np.unique(once, return_counts=True)
            codes.append(kinds)
            times.append(n)
            if len(codes) > 16:
                kinds, n = merged()
                codes, times = [kinds], [n]
        kinds, n = merged()
        yield pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Shingles:
    """Hashes and weights of the shingles of texts."""

    def __init__(self, words: np.ndarray, frequencies: np.ndarray, documents: int) -> None:
        """``words`` are the hashes of the most frequent words, ascending."""
        self.words = words
        rarest = frequencies.min() if len(frequencies) else 1
        self.idf = np.log((documents + 1) / np.append(frequencies, rarest)).astype(np.float32) + 1

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingle hashes, their weights, and where each text's shingles start, with the end.

        Within a text, hashes are distinct and ascending.  A text with fewer than
        five words is one shingle.
        """
        code, sizes = word_hashes(texts)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, code), len(self.words) - 1)
            idf = self.idf[np.where(self.words[at] == code, at, len(self.words))]
        else:
            idf = np.full(len(code), self.idf[-1])
        width = np.minimum(sizes, SHINGLE_WORDS)
        counts = sizes - width + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        at = np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
        full = width[owner]
        name, weight = np.zeros(len(at), np.uint64), np.zeros(len(at), np.float32)
        for k in range(SHINGLE_WORDS):
            place = at + np.minimum(k, full - 1)  # a short text repeats its last word
            name = (name ^ code[place]) * MIX
            name ^= name >> np.uint64(29)
            weight += idf[place]
        key = owner.astype(np.uint64) << HASH_BITS | name & LOW
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        starts = np.searchsorted(key[first] >> HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint64))
        return key[first] & LOW, np.add.reduceat(weight[order], first) / SHINGLE_WORDS, starts


class Sampler:
    """Improved consistent weighted sampling; the random draws of a shingle are looked up by its hash."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2, 1, (SAMPLES, DRAWS)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, (SAMPLES, DRAWS))).astype(np.float32)
        self.beta = rng.random((SAMPLES, DRAWS), np.float32)
        self.turn = rng.integers(1, 1 << 62, SAMPLES).astype(np.uint64) | np.uint64(1)

    def draw(self, name: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One 32-bit value per text and sample, for the shingle drawn and its quantised weight."""
        log_w = np.log(weight)
        out = np.empty((len(starts) - 1, SAMPLES), np.uint32)
        for s in range(SAMPLES):
            mixed = name * self.turn[s]
            at = (mixed >> np.uint64(50)).astype(np.int32)
            r, beta = self.r[s][at], self.beta[s][at]
            t = np.floor(log_w / r + beta)
            key = (self.log_c[s][at] - r * (t - beta + 1)).view(np.int32)  # log of the sampling key; the least wins
            key ^= (key >> 31) & 0x7FFFFFFF  # integers in the order of the floats
            drawn = (mixed >> np.uint64(18)).astype(np.uint32) ^ (t.astype(np.int32) * 40503).astype(np.uint32)
            out[:, s] = np.minimum.reduceat(key.astype(np.int64) << 32 | drawn, starts[:-1]).astype(np.uint32)
        return out


def _tools(shared: dict) -> tuple[Shingles, Sampler]:
    """Made once per Python worker from the broadcast frequencies, and kept with them."""
    if "tools" not in shared:
        shared["tools"] = Shingles(**shared["known"]), Sampler()
    return shared["tools"]


@dataclass
class Group:
    """Texts that share a band value; each array has an entry or row per text, ``seen`` a column."""

    ids: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    marks: np.ndarray
    seen: np.ndarray
    profiles: np.ndarray

    def pairs(self, i: int, others: np.ndarray) -> np.ndarray:
        """Pairs of text ``i`` and those of ``others`` that are worth verifying.

        Texts whose total weights or profiles differ too much cannot be similar
        enough: the weights that two texts do not share are at least the
        difference of their sums in every part of a profile.
        """
        near = others[(self.seen[:, others] == self.seen[:, i, None]).sum(0, dtype=np.uint8) >= WORTH_CHECKING * SAMPLES]
        w, v = self.weights[near], self.weights[i]
        near = near[np.minimum(w, v) >= (SIMILARITY - 1e-4) * np.maximum(w, v)]
        w = self.weights[near]
        apart = np.abs(self.profiles[near] * w[:, None] - self.profiles[i] * v).sum(1)
        near = near[apart <= ((1 - SIMILARITY) / (1 + SIMILARITY) + 2e-3) * (w + v)]  # profiles are rounded
        return np.column_stack([np.full(len(near), self.ids[i]), self.ids[near]])

    def links_to_middle(self) -> Iterator[np.ndarray]:
        """Pairs of the group's middle and texts of other classes.

        The middle is the marked text that is most like the other marked ones, as
        edited copies are most like their common source.
        """
        marked = np.flatnonzero(self.marks)
        if len(marked):
            some = self.seen[:, marked]
            middle = marked[np.argmax([(some == some[:, i, None]).sum() for i in range(len(marked))])]
            yield self.pairs(middle, np.flatnonzero(self.roots != self.roots[middle]))

    def links_between_classes(self) -> Iterator[np.ndarray]:
        """Pairs of texts of different classes; if only some texts are marked, pairs of a marked and an unmarked one."""
        _, which, sizes = np.unique(self.roots, return_inverse=True, return_counts=True)
        order = np.lexsort([which, sizes[which]])  # the largest class comes last, and is only compared with
        ends = np.append(np.flatnonzero(np.diff(which[order])) + 1, len(order))
        across = (self.marks != self.marks[0]).any()
        for start, end in zip(np.r_[0, ends[:-1]], ends[:-1], strict=False):
            for i in order[start:end]:
                later = order[end:]
                yield self.pairs(i, later[self.marks[later] != self.marks[i]] if across else later)


def candidate_pairs(texts: DataFrame, once: bool) -> DataFrame:
    """Distinct pairs ``a < b`` of texts (``id, root, samples, brief, weight, profile``) of different classes that share a band and look alike.

    With ``once``, each text is compared only with the middle of its groups, else
    with every text there.  Large groups are dealt out in parts: all parts get the
    texts among which the middle is found, or each pair of parts meets in a task.
    """
    bands = texts.select("id", "root", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.substring("samples", 4 * BAND_SAMPLES * b + 1, 4 * BAND_SAMPLES)) for b in range(BANDS)
    ])).alias("key"))
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    rows = bands.join(shared.where("low < high"), "key").select(
        "key", "id", "root", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("own"),
        (F.pmod(F.xxhash64(F.lit("middle"), "id"), F.ceil(F.col("n") / MIDDLE_ROWS)) == 0).alias("mark"),
    )
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    if once:
        rows = rows.withColumn("part", F.explode(F.when(F.col("mark"), every).otherwise(F.array("own"))))
    else:
        rows = rows.withColumn("other", F.explode(every)).withColumn("mark", F.col("own") < F.col("other"))
        rows = rows.withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
    rows = rows.select("key", "part", "id", "root", "mark").join(texts.select("id", "brief", "weight", "profile"), "id")
    rows = rows.repartition("key", "part").sortWithinPartitions("key", "part", "id")
    links = Group.links_to_middle if once else Group.links_between_classes

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []  # the group that may go on in the next batch

        def batch_of(found: list[np.ndarray]) -> pa.RecordBatch:
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        def pairs_of(group: np.ndarray, *facts: np.ndarray) -> Iterator[pa.RecordBatch]:
            cut = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
            found, size = [], 0
            for a, b in zip(np.r_[0, cut], np.r_[cut, len(group)], strict=True):
                *columns, seen, profiles = (x[a:b] for x in facts)
                for some in links(Group(*columns, np.ascontiguousarray(seen.T), profiles.astype(np.float32))):
                    if len(some):
                        found.append(some)
                        size += len(some)
                    if size >= PAIR_ROWS:
                        yield batch_of(found)
                        found, size = [], 0
            if size:
                yield batch_of(found)

        for b in batches:
            if not b.num_rows:
                continue
            group = np.column_stack([b.column("key").to_numpy(), b.column("part").to_numpy()])
            columns = [b.column(c).to_numpy(zero_copy_only=False) for c in ("id", "root", "weight", "mark")]
            seen = np.frombuffer(b"".join(b.column("brief").to_pylist()), np.uint8).reshape(-1, SAMPLES)
            profiles = np.frombuffer(b"".join(b.column("profile").to_pylist()), np.float16).reshape(-1, PROFILE_PARTS)
            kept.append((group, *columns, seen, profiles))
            if (group[-1] == kept[0][0][0]).all():
                continue
            all_rows = [np.concatenate(x) for x in zip(*kept, strict=True)]
            last = np.flatnonzero((all_rows[0] != group[-1]).any(1))[-1] + 1
            yield from pairs_of(*(x[:last] for x in all_rows))
            kept = [tuple(x[last:] for x in all_rows)]
        if kept:
            yield from pairs_of(*(np.concatenate(x) for x in zip(*kept, strict=True)))

    return rows.mapInArrow(compare, "a long, b long").distinct()


def _with_roots(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``texts`` with ``root``, the smallest id that links lead to."""
    roots = connected_components(links).withColumnRenamed("root", "_root")
    return texts.join(roots, "id", "left").withColumn("root", F.coalesce("_root", "id")).drop("_root")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` among the document and its near duplicates.

    Two texts are linked if the weighted Jaccard similarity of their shingles is
    at least 0.8; classes are what links connect, so a document without near
    duplicates is its own class.  Exact copies always share a class, and so do
    all null, empty and blank texts.  Rows with one ``doc_id`` share a class; a
    row without id gets the class of its exact copies, or null.  Other columns
    are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    frequencies = document_frequencies(texts)
    common = frequencies.orderBy(F.col("n").desc(), "word").limit(IDF_WORDS).toPandas().sort_values("word")
    known = {"words": common["word"].to_numpy().astype(np.uint64), "frequencies": common["n"].to_numpy(), "documents": texts.count()}
    shared = spark.sparkContext.broadcast({"known": known})

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sampler = _tools(shared.value)
        for b, some in small_batches(batches):
            name, weight, starts = shingles.of(some)
            drawn = sampler.draw(name, weight, starts)
            brief = (drawn * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            digests = [hashlib.md5(t.encode().strip(), usedforsecurity=False).digest() for t in some]
            total = np.add.reduceat(weight, starts[:-1], dtype=np.float64)
            part = np.repeat(np.arange(len(some)), np.diff(starts)) * PROFILE_PARTS + (name % np.uint64(PROFILE_PARTS)).astype(np.int64)
            profiles = np.bincount(part, weight, len(some) * PROFILE_PARTS).reshape(-1, PROFILE_PARTS) / total[:, None]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(digests, pa.binary()), pa.array([r.tobytes() for r in drawn], pa.binary()), pa.array([r.tobytes() for r in brief], pa.binary()),
                 pa.array(total), pa.array([r.tobytes() for r in profiles.astype(np.float16)], pa.binary())],
                ["doc_id", "digest", "samples", "brief", "weight", "profile"],
            )

    sampled = stored(texts.mapInArrow(sample, "doc_id long, digest binary, samples binary, brief binary, weight double, profile binary"), "samples")
    # Exact copies are one text from here on, named by the smallest of their ids.
    facts = ("samples", "brief", "weight", "profile")
    distinct = sampled.groupBy("digest").agg(F.min("doc_id").alias("id"), *(F.min(c).alias(c) for c in facts))
    distinct = stored(distinct, "texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, _ = _tools(shared.value)
        for b, some in small_batches(batches, "text_a"):
            name, weight, at = shingles.of(some)
            other_name, other_weight, to = shingles.of(b.column("text_b").to_pylist())
            alike = []
            for i in range(len(some)):
                x, y = name[at[i] : at[i + 1]], other_name[to[i] : to[i + 1]]
                v, w = weight[at[i] : at[i + 1]], other_weight[to[i] : to[i + 1]]
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                same = y[place] == x
                overlap = np.minimum(v[same], w[place[same]]).sum()
                alike.append(overlap >= SIMILARITY * (v.sum() + w.sum() - overlap))
            yield b.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are similar enough; only texts that occur in a pair are moved."""
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))).distinct()
        bodies = stored(texts.join(bounded_broadcast(wanted), "doc_id", "left_semi"), "bodies")
        both = pairs.join(bodies.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        both = both.join(bodies.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")

    # First each text is compared with the middle of its groups.  That joins most copies, so
    # few pairs are left when all texts of different classes that share a group are compared.
    named = distinct.where("id IS NOT NULL").withColumn("root", F.col("id"))
    first = stored(candidate_pairs(named, once=True), "pairs")
    links = stored(verified(first), "links")
    named = stored(_with_roots(named, links), "classes")
    more = stored(candidate_pairs(named, once=False).join(first, ["a", "b"], "left_anti"), "pairs")
    named = _with_roots(named, links.union(verified(more)))
    named = distinct.select("digest", "id").join(named.select("id", "root"), "id", "left").select("digest", F.col("root").alias("class_id"))
    return sampled.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, columns unchanged: that with the smallest ``doc_id``.

    Every row counts as a document of its own, also without ``doc_id`` or with a repeated one.
    """
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = stored(packed.select("row", F.monotonically_increasing_id().alias("key")), "rows")
    classes = near_duplicate_classes(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))).withColumnRenamed("doc_id", "key")
    named = rows.select("key", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = classes.join(named, "key").groupBy("class_id").agg(first).select(F.col("first.key").alias("key"))
    return rows.join(bounded_broadcast(kept), "key", "left_semi").select("row.*")
