"""Score texts with a log-bilinear neural language model.

The model predicts the class of the next word from the two words before it.
Frequent words are classes of their own; the others are classed by how they end
and are then chosen within their class by their counts, so every text gets a
normalised probability over an open vocabulary.

All counts cover the whole training part of the corpus.  Spark sums the words
and the class triples; the network, whose size does not depend on the corpus,
is trained in numpy on the weighted triples by noise-contrastive estimation.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored

OWN_CLASSES = 95  # most frequent words, each a class of its own
ENDING_CLASSES = 32  # the others, by a hash of their last three bytes
START = OWN_CLASSES + ENDING_CLASSES  # stands before the first word
CLASSES = START + 1
KNOWN_WORDS = 120_000  # words whose counts every task holds; the others are joined
KNOWN_BYTES = 64  # longer words are always joined
SMOOTHING = 0.1
END = b""  # the token after the last word
FLUSH_WORDS = 300_000
BATCH_ROWS = 1_000


def words_of(text: str) -> list[bytes]:
    """Words split at ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


def held_out(doc_id: Column) -> Column:
    """True for a tenth of the documents, chosen by their id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` over all ``text``; the empty word counts the texts' ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = list(seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array([ending_class(w) for w in words], pa.int32()), pa.array(seen.values(), pa.int64())],
                ["word", "ending", "n"],
            )

        for b in batches:
            for text in b.column("text"):
                seen.update(words_of(text.as_py()))
                seen[END] += 1
                if len(seen) > FLUSH_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    found = docs.select("text").mapInArrow(count, "word string, ending int, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


class _Classes(dict):
    """Class by word: frequent words are stored, others are classed by their ending."""

    def __missing__(self, word: bytes) -> int:
        return ending_class(word)


def count_triples(docs: DataFrame, classes: dict[bytes, int]) -> np.ndarray:
    """How often each class follows each pair of classes, over all ``text``: an array of three axes."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of = _Classes(shared.value).__getitem__
        seen = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                line: list[int] = []
                for text in batch.column("text").slice(at, BATCH_ROWS).to_pylist():
                    line += (START, START)
                    line += map(class_of, words_of(text))
                    line.append(class_of(END))
                c = np.array(line, np.int64)
                code = (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
                kinds, n = np.unique(code[c[2:] != START], return_counts=True)
                seen[kinds] += n
        hit = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(hit.astype(np.int32)), pa.array(seen[hit])], ["code", "n"])

    found = docs.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    sums = found.toArrow()  # at most CLASSES^3 rows, whatever the corpus
    out = np.zeros(CLASSES**3, np.int64)
    out[sums.column("code").to_numpy()] = sums.column("n").to_numpy()
    return out.reshape(CLASSES, CLASSES, CLASSES)


@dataclass
class LogBilinearModel:
    """``(vectors[a] @ first + vectors[b] @ second) @ targets[c] + bias[c]`` scores class c after a, b."""

    vectors: np.ndarray
    first: np.ndarray
    second: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Normalised log10 probabilities of every class after every pair of classes."""
        context = (self.vectors @ self.first)[:, None, :] + (self.vectors @ self.second)[None, :, :]
        scores = context.reshape(-1, context.shape[-1]) @ self.targets.T + self.bias
        scores[:, START] = -np.inf
        top = scores.max(1, keepdims=True)
        scores -= top + np.log(np.exp(scores - top).sum(1, keepdims=True))
        return (scores / np.log(10)).reshape(CLASSES, CLASSES, CLASSES)


def train_model(triples: np.ndarray, width: int = 48, noise: int = 24, batch: int = 1024, steps: int = 2000, seed: int = 7) -> LogBilinearModel:
    """Fit the network by noise-contrastive estimation with Adam.

    Each step draws ``batch`` triples by their counts and tells the true class
    from ``noise`` classes drawn by their frequency.
    """
    rng = np.random.default_rng(seed)
    kinds = np.flatnonzero(triples)
    total = triples.sum((0, 1)).astype(np.float64)
    share = (total + 1e-3) / (total + 1e-3).sum()
    p = {
        "vectors": rng.normal(0, 0.1, (CLASSES, width)), "first": np.eye(width) * 0.5, "second": np.eye(width),
        "targets": rng.normal(0, 0.1, (CLASSES, width)), "bias": np.log(share),
    }
    p = {k: v.astype(np.float32) for k, v in p.items()}
    if not len(kinds):
        return LogBilinearModel(**p)
    upto = np.cumsum(triples.reshape(-1)[kinds].astype(np.float64))
    noise_upto = np.cumsum(share)
    log_noise = np.log(noise * share).astype(np.float32)
    mean, square = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    rows, eye = np.arange(batch), np.eye(CLASSES, dtype=np.float32)
    for step in range(1, steps + 1):
        code = kinds[np.minimum(np.searchsorted(upto, rng.random(batch) * upto[-1], side="right"), len(kinds) - 1)]
        a, b, c = code // CLASSES**2, code // CLASSES % CLASSES, code % CLASSES
        va, vb = p["vectors"][a], p["vectors"][b]
        context = va @ p["first"] + vb @ p["second"]
        odds = 1 / (1 + np.exp(np.clip(log_noise - (context @ p["targets"].T + p["bias"]), -60, 60)))  # taken for data
        drawn = np.minimum(np.searchsorted(noise_upto, rng.random((batch, noise)), side="right"), CLASSES - 1)
        times = np.bincount((rows[:, None] * CLASSES + drawn).reshape(-1), minlength=batch * CLASSES).reshape(batch, CLASSES)
        error = -times * odds
        error[rows, c] += 1 - odds[rows, c]
        error = (error / batch).astype(np.float32)
        back = error @ p["targets"]
        grads = {
            "targets": error.T @ context, "bias": error.sum(0), "first": va.T @ back, "second": vb.T @ back,
            "vectors": eye[a].T @ (back @ p["first"].T) + eye[b].T @ (back @ p["second"].T),
        }
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            p[k] += rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return LogBilinearModel(**p)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text under the neural model and under word counts.

    Learns from the documents that :func:`held_out` leaves.  Output:
    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (smoothed word counts) and ``score`` (the
    model).  A null or empty text is one token, its end.  Repeated rows each get
    a row; other columns are not read.  Without training text, all words are
    equally unknown.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = stored(count_words(training), "words")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    all_tokens, base_rest = size["n"], np.log10(size["n"] + SMOOTHING * (size["v"] + 1))

    frequent = counts.where(F.octet_length("word") <= KNOWN_BYTES).orderBy(F.col("n").desc(), "word").limit(KNOWN_WORDS).toPandas()
    words = [w.encode() for w in frequent["word"]]
    own = words[:OWN_CLASSES]
    classes = {w: i for i, w in enumerate(own)}

    # Size of each class, to choose a word within it.
    inner = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    held, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    held[inner["ending"]], kinds[inner["ending"]] = inner["n"], inner["v"]
    for w, n in zip(own, frequent["n"], strict=False):
        held[ending_class(w)] -= n
        kinds[ending_class(w)] -= 1
    inner_rest = np.log10(held + SMOOTHING * (kinds + 1))

    table = train_model(count_triples(training, classes)).log_probabilities().astype(np.float32)
    log_count = np.log10(frequent["n"].to_numpy(np.float64) + SMOOTHING)
    shared = spark.sparkContext.broadcast((words, log_count, classes, inner_rest, table))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, log_count, classes, inner_rest, table = shared.value
        place = {w: i for i, w in enumerate(words)}.get
        class_at = np.array([classes.get(w, ending_class(w)) for w in words] or [0])
        table = table.reshape(-1)
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                b = batch.slice(at, BATCH_ROWS)
                n, known, base, model, rare = [], [], [], [], []
                for text in b.column("text"):
                    tokens = words_of(text.as_py())
                    tokens.append(END)
                    ids = np.array([place(w, -1) for w in tokens])
                    found = ids >= 0
                    c = np.empty(len(ids) + 2, np.int64)
                    c[:2] = START
                    c[2:] = class_at[ids]
                    others = [tokens[i] for i in np.flatnonzero(~found)]
                    if others:
                        c[2:][~found] = [classes.get(w, -1) if w in classes else ending_class(w) for w in others]
                    counted = log_count[ids[found]]
                    within = c[2:] >= OWN_CLASSES
                    n.append(len(ids))
                    known.append(int(found.sum()))
                    base.append(counted.sum() - len(ids) * base_rest)
                    model.append(
                        table[(c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]].sum(dtype=np.float64)
                        - inner_rest[c[2:][within]].sum() + counted[within[found]].sum()
                    )
                    rare.append(list(Counter(others).items()))
                pairs = [x for r in rare for x in r]
                ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
                entries = pa.StructArray.from_arrays(
                    [pa.array([w for w, _ in pairs], pa.binary()).cast(pa.string()), pa.array([k for _, k in pairs], pa.int32())], ["word", "times"]
                )
                ids = pa.array(range(next_id, next_id + b.num_rows), pa.int64())
                next_id += b.num_rows
                yield pa.RecordBatch.from_arrays(
                    [ids, b.column("doc_id"), b.column("held_out"), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(model, pa.float64()), pa.ListArray.from_arrays(pa.array(ends), entries)],
                    ["row_id", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(
        score,
        f"row_id long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word:string,times:int>>",
    ), "scores")
    # Words too rare for every task to hold get their counts by a join.
    pairs = scored.select("row_id", F.inline("rare"))
    log_n = F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))
    rest = (
        pairs.join(counts.select("word", "n"), "word", "left")
        .groupBy("row_id")
        .agg(F.sum(F.col("times") * log_n).alias("_log"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"))
    )
    return scored.join(rest, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_log", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_log", F.lit(0.0))).alias("score"),
    )
