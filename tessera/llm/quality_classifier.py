"""Tell documents worth keeping from harmful or worthless ones by co-training.

Two classifiers see different views of a document: one its words, the other its
page metadata (source, language, length and typographic profile).  Each weighs
the evidence that a view's marks give, which is how much more common they are in
bad documents.  Both start from labelled documents.  In every round each then
judges all unlabelled documents, and the other one counts the marks of those that
it is sure of.  At the end both views are calibrated on labelled documents whose
own marks were left out of the evidence, and combined.

Marks are counted in the tasks and summed by Spark.  No text reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import shared, stored, text_slices

LABELLED = 12_000  # labelled documents to learn from, about; chosen by a hash of their id
LEAST_LABELLED = 40  # with fewer nothing is learned, and all documents are kept
ROUNDS = 2
SURE = 0.98  # confidence from which a view teaches the other
FAULTS = ("harmful", "worthless")
FOLDS = 2  # labelled documents are judged by evidence from the other fold

WORD_BITS = 20
WORD_SLOTS = 1 << WORD_BITS
PAGE_SLOTS = 1 << 14  # these follow the slots of the words
DOCUMENTS = WORD_SLOTS + PAGE_SLOTS  # a slot that every document counts in
PREFIXES = (5, 7)  # bytes
FACETS = 9
SLICE_BYTES = 1 << 20  # text whose marks a task holds at once
BATCH_ROWS = 1 << 16  # counts that a task hands over at once

BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LinearModel:
    """Logistic regression on standardised features, fitted by Newton's method with a ridge."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.ones(0))

    def fit(self, x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> LinearModel:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        keep = np.r_[np.full(x.shape[1], ridge), 1e-3]
        w = np.zeros(z.shape[1])
        for _ in range(30):
            p = logistic(z @ w)
            slope = z.T @ (y - p) - keep * w
            step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(keep), slope)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        self.weights = w
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]


def word_marks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each word's marks, a row per word, and the text that it comes from.

    A word, A to Z in lower case, is marked by itself, by its beginnings, which
    inflected forms share, and by its last two bytes.  Words longer than 24 bytes
    with equal ends count as one.
    """
    data = np.frombuffer(b" ".join(texts).lower() + bytes(24), np.uint8)
    solid = ~BLANK[data]
    solid[-24:] = False
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    start, end = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from every place on
    n = end - start
    first = eight[start] & FIRST_BYTES[np.minimum(n, 8)]
    word = first * MIX[0] ^ (eight[start + 8] & FIRST_BYTES[np.clip(n - 8, 0, 8)]) * MIX[1]
    word ^= np.where(n > 16, eight[np.maximum(end - 8, 0)], 0).astype(np.uint64) * MIX[2]
    word = (word ^ word >> np.uint64(29)) * MIX[3]
    marks = [word]
    for k in PREFIXES:
        marks.append(np.where(n >= k, ((first & FIRST_BYTES[k]) + np.uint64(k)) * MIX[4], word))
    marks.append(np.where(n >= 2, ((eight[np.maximum(end - 2, 0)] & FIRST_BYTES[2]) + np.uint64(1)) * MIX[5], word))
    marks = np.column_stack(marks)
    return ((marks ^ marks >> np.uint64(32)) * MIX[0] >> np.uint64(64 - WORD_BITS)).astype(np.int32), owner


def page_marks(texts: Sequence[bytes], sources: Sequence[str | None], langs: Sequence[str | None]) -> np.ndarray:
    """The slots of each page's facets, a row per page: source, language, and sizes and shares in steps."""
    kinds = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts])
    n = kinds.sum(1)
    counts = [kinds[:, 65:91], kinds[:, 48:58], kinds[:, 97:123], kinds[:, 128:], kinds[:, [32, *range(9, 14)]]]
    upper, digits, lower, wide, blanks = (c.sum(1) for c in counts)
    shares = np.column_stack([upper, digits, n - upper - digits - lower - wide - blanks, wide, blanks]) / np.maximum(n, 1)[:, None]
    steps = np.column_stack([2 * np.log2(np.column_stack([n, kinds[:, 10]]) + 1), 20 * np.sqrt(shares)]).round().astype(int)
    rows = [[f"0={s}", f"1={g}", *(f"{i}={v}" for i, v in enumerate(row, 2))] for s, g, row in zip(sources, langs, steps.tolist(), strict=True)]
    return WORD_SLOTS + np.array([[zlib.crc32(m.encode()) % PAGE_SLOTS for m in row] for row in rows])


@dataclass(frozen=True)
class Evidence:
    """By slot, log ratios of how common a mark is in bad and in good documents; a column per fault."""

    slots: np.ndarray
    ratios: np.ndarray

    def table(self) -> np.ndarray:
        out = np.zeros((DOCUMENTS + 1, self.ratios.shape[1]), np.float32)
        out[self.slots] = self.ratios
        return out


def text_features(evidence: np.ndarray, marks: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """From the evidence that each text's different words give: the three strongest, and the sum by length."""
    out = np.zeros((texts, 4))
    by_word = evidence[marks].max(1)
    found = np.flatnonzero(by_word > 0)
    found = found[np.unique(owner[found] * WORD_SLOTS + marks[found, 0], return_index=True)[1]]
    found = found[np.lexsort([-by_word[found], owner[found]])]
    at, strength = owner[found], by_word[found]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    top = rank < 3
    out[at[top], rank[top]] = strength[top]
    out[:, 3] = np.bincount(at, strength, texts) / np.maximum(np.bincount(owner, minlength=texts), 10)
    return out


@dataclass
class Views:
    """The models of both views for each fault, and the one that combines them."""

    text: list[LinearModel]
    page: list[LinearModel]
    combined: list[LinearModel]

    @staticmethod
    def features(table: np.ndarray, marks: np.ndarray, owner: np.ndarray, pages: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """What the models of the text and of the page see, by fault."""
        faults = range(table.shape[1])
        columns = [np.ascontiguousarray(table[:, f]) for f in faults]
        return [text_features(c, marks, owner, len(pages)) for c in columns], [c[pages] for c in columns]

    @classmethod
    def fit(cls, texts: list[np.ndarray], pages: list[np.ndarray], bad: np.ndarray) -> Views:
        out = cls([], [], [])
        for text, page, y in zip(texts, pages, bad.T, strict=True):
            out.text.append(LinearModel().fit(text, y))
            out.page.append(LinearModel().fit(page, y))
            both = np.column_stack([out.text[-1].score(text), out.page[-1].score(page)]).clip(-12, 12)
            out.combined.append(LinearModel().fit(both, y))
        return out

    def odds(self, texts: list[np.ndarray], pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of each fault (columns) by the text, by the page, and by both."""
        text = np.column_stack([m.score(x) for m, x in zip(self.text, texts, strict=True)]).clip(-12, 12)
        page = np.column_stack([m.score(x) for m, x in zip(self.page, pages, strict=True)]).clip(-12, 12)
        both = [m.score(np.column_stack([text[:, f], page[:, f]])) for f, m in enumerate(self.combined)]
        return text, page, np.column_stack(both)


class Judge:
    """Finds the odds of documents; made once per Python worker."""

    def __init__(self, evidence: Evidence, views: Views) -> None:
        self.evidence, self.views, self.table = evidence, views, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}

    def odds(self, marks: np.ndarray, owner: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.table is None:
            self.table = self.evidence.table()
        return self.views.odds(*Views.features(self.table, marks, owner, pages))


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in slices of bounded size, with the marks and owners of their words and the marks of their pages."""
    for b, texts in text_slices(batches, "_text", SLICE_BYTES):
        yield b, *word_marks(texts), page_marks(texts, b.column("_source").to_pylist(), b.column("_lang").to_pylist())


def _count(rows: DataFrame, groups: int, labels: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """By slot, how many different words of each document, summed by group, have the mark, and how many pages do.

    ``labels`` gives two boolean matrices for a slice, of the groups in which each
    document (row) counts with its words, and of those with its page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((groups, DOCUMENTS + 1), np.int32)
        for b, marks, owner, pages in _marked(batches):
            by_words, by_page = labels(b, marks, owner, pages)
            some = np.flatnonzero(by_words.any(1)[owner])
            some = some[np.unique(owner[some] * WORD_SLOTS + marks[some, 0], return_index=True)[1]]
            for g in range(groups):
                total[g] += np.bincount(marks[some[by_words[owner[some], g]]].ravel(), minlength=DOCUMENTS + 1)
                total[g] += np.bincount(pages[by_page[:, g]].ravel(), minlength=DOCUMENTS + 1)
                total[g, DOCUMENTS] += by_words[:, g].sum()
        slots = np.flatnonzero(total.any(0))
        for at in range(0, len(slots), BATCH_ROWS):
            some = slots[at : at + BATCH_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(t[some].astype(np.int64)) for t in total)], ["slot", *(f"g{g}" for g in range(groups))])

    return rows.mapInArrow(run, ", ".join(["slot long", *(f"g{g} long" for g in range(groups))]))


def _evidence(labelled: DataFrame, taught: DataFrame | None) -> list[Evidence]:
    """The evidence without each fold of the labelled documents, and that from all; taught documents always count.

    Words count only as evidence of faults, and cautiously: by the least rate in bad
    documents and the highest in good ones that the counts leave likely.  All taught
    documents with one label weigh at most as much as the labelled ones, however many
    they are, as some of them are labelled wrongly.
    """
    groups = [c for c in labelled.columns if c != "slot"]
    extra = [f"t{g}" for g in range(2 * len(FAULTS))]
    none = [F.lit(0).cast("long").alias(c) for c in extra]
    rows = labelled.select("slot", *groups, *none)
    if taught is not None:
        rows = rows.union(taught.select("slot", *[F.lit(0).cast("long")] * len(groups), *taught.columns[1:]))
    rows = rows.groupBy("slot").agg(*(F.sum(c).alias(c) for c in (*groups, *extra)))
    rows = stored(rows, "mark-counts")
    total = rows.where(F.col("slot") == DOCUMENTS).first()

    def count(of: Callable[[str], Column | int], without: int, fault: int, bad: int) -> Column | int:
        kind = 2 * fault + bad
        known = [f"g{2 * len(FAULTS) * fold + kind}" for fold in range(FOLDS) if fold != without]
        weight = min(1.0, sum(total[c] for c in known) / max(total[f"t{kind}"], 1))
        return sum((of(c) for c in known), of(f"t{kind}") * weight)

    ratios = []
    for without in range(FOLDS + 1):
        for fault in range(len(FAULTS)):
            a, b = (count(F.col, without, fault, bad) for bad in (1, 0))
            n_bad, n_good = (count(total.__getitem__, without, fault, bad) for bad in (1, 0))
            likely = F.log(F.greatest(a - 1.5 * F.sqrt(a), F.lit(1e-9)) / (b + 1.5 * F.sqrt(b) + 1.5) * ((n_good + 1) / (n_bad + 1)))
            even = F.log((a + 0.5) / (b + 0.5) * ((n_good + 1) / (n_bad + 1)))
            ratios.append(F.when(F.col("slot") < WORD_SLOTS, F.greatest(likely, F.lit(0.0))).otherwise(even).cast("float").alias(f"r{len(ratios)}"))
    names = [f"r{i}" for i in range(len(ratios))]
    found = rows.where(F.col("slot") < DOCUMENTS).select("slot", *ratios).where(" OR ".join(f"{n} <> 0" for n in names)).toPandas()
    slots, values, width = found["slot"].to_numpy(), found[names].to_numpy(), len(FAULTS)
    return [Evidence(slots, values[:, i : i + width]) for i in range(0, len(names), width)]


def _with_views(docs: DataFrame, *others: Column | str) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("_text")
    return docs.select(*others, text, F.col("source").cast("string").alias("_source"), F.col("lang").cast("string").alias("_lang"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with both labels: ``id``, both views, a column per fault, and ``fold``, into which every kind of label is dealt evenly."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("toxic") == 1).alias(FAULTS[0]), F.max(F.col("quality") == 0).alias(FAULTS[1])
    )
    share = min(1.0, LABELLED / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    place = F.row_number().over(Window.partitionBy(*FAULTS).orderBy(F.xxhash64("id"), "id"))
    picked = picked.withColumn("fold", F.pmod(place, F.lit(FOLDS)))
    return _with_views(docs, "doc_id").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).drop("doc_id")


def learn(docs: DataFrame, labels: DataFrame) -> Judge | None:
    """Co-train both views on the labelled documents and all others; None with too few labels."""
    labelled = stored(labelled_documents(docs, labels), "labelled")
    if labelled.count() < LEAST_LABELLED:
        return None
    ids = labelled.select("id").distinct()  # about LABELLED at most
    others = _with_views(docs, "doc_id").join(F.broadcast(ids), F.col("doc_id") == F.col("id"), "left_anti")

    def known(b: pa.RecordBatch, *_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fold = b.column("fold").to_numpy()
        groups = np.column_stack([(fold == k) & (b.column(f).to_numpy(zero_copy_only=False) == bad) for k in range(FOLDS) for f in FAULTS for bad in (False, True)])
        return groups, groups

    counts, taught = stored(_count(labelled, 2 * FOLDS * len(FAULTS), known), "labelled-counts"), None
    for turn in range(ROUNDS + 1):
        *apart, together = _evidence(counts, taught)
        judge = Judge(together, _fit(labelled, apart))
        if turn < ROUNDS:
            taught = _taught(others, judge)
    return judge


def _fit(labelled: DataFrame, apart: list[Evidence]) -> Views:
    """Models that weigh the evidence from other folds than a document's own."""
    folds = shared(labelled.sparkSession, apart)

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [e.table() for e in folds()]
        for b, marks, owner, pages in _marked(batches):
            fold = b.column("fold").to_numpy()
            by_fold = [np.column_stack([x for view in Views.features(t, marks, owner, pages) for x in view]) for t in tables]
            seen = np.where(fold[:, None] == 0, *by_fold)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen)), *(b.column(f) for f in FAULTS)], ["seen", *FAULTS])

    rows = labelled.mapInArrow(see, "seen array<double>, " + ", ".join(f"{f} boolean" for f in FAULTS)).toPandas()
    seen, faults = np.stack(rows["seen"].to_numpy()), range(len(FAULTS))
    texts = [seen[:, 4 * f : 4 * f + 4] for f in faults]
    pages = [seen[:, 4 * len(FAULTS) + FACETS * f :][:, :FACETS] for f in faults]
    return Views.fit(texts, pages, rows[list(FAULTS)].to_numpy(float))


def _taught(others: DataFrame, judge: Judge) -> DataFrame:
    """Mark counts of unlabelled documents: words where the page is sure of a label, pages where the text is."""
    judge_of = shared(others.sparkSession, judge)
    least = np.log(SURE / (1 - SURE))

    def sure(b: pa.RecordBatch, marks: np.ndarray, owner: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, page, _ = judge_of().odds(marks, owner, pages)
        by_text, by_page = (np.column_stack([s * o[:, f] >= least for f in range(len(FAULTS)) for s in (-1, 1)]) for o in (text, page))
        return by_page, by_text

    return _count(others, 2 * len(FAULTS), sure)


def _judged(docs: DataFrame, judge: Judge, schema: str, finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """``docs``, which hold both views, as ``finish`` makes them of each slice and its odds."""
    judge_of = shared(docs.sparkSession, judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, *marks in _marked(batches):
            yield finish(b, judge_of().odds(*marks)[2])

    return docs.mapInArrow(run, schema)


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every whole document: ``doc_id, harmful_odds, worthless_odds, kept``.

    The odds are natural logarithms; a document is kept if neither is above 0.
    ``docs`` has ``doc_id, text, source, lang``, and ``labels`` has ``doc_id,
    quality`` (0: worthless) and ``toxic`` (1: harmful); labels with a null do
    not count, and of several for one document the bad ones do.  Null texts are
    empty, and a null source or language is a value of its own.  Repeated rows
    each get a row.  With fewer than 40 labelled documents nothing is learned: the
    odds are null and all are kept.  Other columns are not read.
    """
    judge = learn(docs, labels)
    if judge is None:
        unknown = F.lit(None).cast("double")
        return docs.select("doc_id", unknown.alias("harmful_odds"), unknown.alias("worthless_odds"), F.lit(True).alias("kept"))

    def verdict(b: pa.RecordBatch, odds: np.ndarray) -> pa.RecordBatch:
        columns = [b.column("doc_id"), pa.array(odds[:, 0]), pa.array(odds[:, 1]), pa.array(odds.max(1) <= 0)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "harmful_odds", "worthless_odds", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _judged(_with_views(docs, "doc_id"), judge, f"doc_id {kind}, harmful_odds double, worthless_odds double, kept boolean", verdict)


def keep_classified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, all columns unchanged.

    Each row is judged on its own, also without ``doc_id`` or with a repeated one.
    """
    judge = learn(docs, labels)
    if judge is None:
        return docs
    rows = _with_views(docs, F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    kept = _judged(rows, judge, f"_row {rows.schema['_row'].dataType.simpleString()}", lambda b, odds: b.select(["_row"]).filter(pa.array(odds.max(1) <= 0)))
    return kept.select("_row.*")
