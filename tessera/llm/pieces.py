"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer is compiled from a model file.  Its arcs rewrite white space,
read one vocabulary piece, or read a character outside the vocabulary as its
UTF-8 bytes.  An arc weighs the negative score of its piece, and two arcs may
follow each other only if the model would not merge across their border; other
transitions weigh infinity.  The tropical shortest path of a text is then
exactly the segmentation that the model's merges give.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_CHARS = 48  # longer stretches are not remembered
CACHED_ENTRIES = 300_000
BATCH_ROWS = 1_000


class PieceTransducer:
    """Encodes and decodes texts with a byte-pair SentencePiece model that has byte fallback."""

    def __init__(self, model: bytes) -> None:
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(m.get_piece_size())
        self.pieces = [m.id_to_piece(i) for i in ids]
        special = [m.is_control(i) or m.is_unknown(i) or m.is_unused(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if m.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        if m.normalize(" ﬁ  A") != f"{SPACE * 2}ﬁ{SPACE * 2}A":
            raise ValueError("the model rewrites characters other than spaces")
        self.ids = {self.pieces[i]: i for i in ids if not special[i] and not m.is_byte(i)}
        self.score = [m.get_score(i) for i in ids]
        # Arcs by what they have read so far: the piece that ends there, or -1.
        self.arcs: dict[str, int] = {}
        for p, i in self.ids.items():
            for n in range(1, len(p)):
                self.arcs.setdefault(p[:n], -1)
            self.arcs[p] = i
        # No piece reaches from a word into the space after it or over these controls, so paths split there.
        if any(SPACE in p.lstrip(SPACE) or re.search(r"[\n\t]", p) for p in self.ids):
            raise ValueError("the model has pieces that span words")
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}\n\t]+|[\n\t]|{SPACE}+").findall
        self.plain = [b"" if special[i] else self.pieces[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.plain[i] = bytes([value])
        self.borders: list[dict[int, bool]] = [{} for _ in range(len(self.pieces) + 1)]
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.known = _Remembered(self)

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge made ``piece`` last; None for a single character."""
        if piece not in self.halves:
            parts, last = list(self.pieces[piece]), None
            while len(parts) > 1:
                best, at = None, -1
                for i in range(len(parts) - 1):
                    p = self.ids.get(parts[i] + parts[i + 1])
                    if p is not None and (best is None or self.score[p] > best):
                        best, at = self.score[p], i
                if at < 0:
                    raise ValueError(f"piece {piece} cannot be made by merges")
                last = self.ids[parts[at]], self.ids[parts[at + 1]]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = last
        return self.halves[piece]

    def _border(self, left: int, right: int) -> bool:
        """Whether the merges of ``left + right`` never cross the border between the two.

        Undoes the merges on both sides from the last to the first.  At each
        point, a piece over the border that scores better than the merge undone
        last would have been made instead of it.
        """
        score, ids, pieces = self.score, self.ids, self.pieces
        undone, on_left = float("-inf"), False
        while True:
            over = ids.get(pieces[left] + pieces[right])
            # Of equal scores the leftmost merge comes first.
            if over is not None and (score[over] > undone or (score[over] == undone and not on_left)):
                return False
            a, b = self._halves(left), self._halves(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and score[left] < score[right]):
                undone, on_left, left = score[left], True, a[1]
            else:
                undone, on_left, right = score[right], False, b[0]

    def shortest_path(self, text: str) -> bytes:
        """The ids, as packed 32-bit integers, of the lightest path that reads ``text``."""
        n = len(text)
        infinite = float("inf")
        cost, last, start = [infinite] * (n + 1), [-1] * (n + 1), [0] * (n + 1)
        cost[0] = 0.0
        arcs, score = self.arcs, self.score
        for i in range(n):
            here = cost[i]
            if here == infinite:
                continue
            left, end = last[i], i + 1
            fits = self.borders[left]
            while end <= n and (p := arcs.get(text[i:end])) is not None:
                if p >= 0 and here - score[p] < cost[end]:
                    fit = fits.get(p)
                    if fit is None:
                        fit = fits[p] = left < 0 or self._border(left, p)
                    if fit:
                        cost[end], last[end], start[end] = here - score[p], p, i
                end += 1
            if text[i] not in self.ids:
                cost[i + 1], last[i + 1], start[i + 1] = here, -1, i
        back, at = [], n
        while at:
            i = start[at]
            back += [last[at]] if last[at] >= 0 else [self.bytes[b] for b in reversed(text[i:at].encode())]
            at = i
        back.reverse()
        return array("i", back).tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; none for an empty one."""
        if not text:
            return b""
        if text[0] != " " and text[-1] != " " and "  " not in text and SPACE not in text:
            return b"".join(map(self.known.__getitem__, text.split(" ")))
        return b"".join(map(self.shortest_path, self.stretches(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids.  A literal U+2581 comes back as a space."""
        text = b"".join(map(self.plain.__getitem__, memoryview(ids).cast("i"))).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


class _Remembered(dict):
    """Paths of the words seen last, each read with the space before it; found on first use.

    Two generations are kept: when the younger one is full, the older one goes,
    so frequent words stay.
    """

    def __init__(self, transducer: PieceTransducer) -> None:
        self.transducer, self.older = transducer, {}

    def __missing__(self, word: str) -> bytes:
        t = self.transducer
        if len(word) > CACHED_CHARS:
            return b"".join(map(t.shortest_path, t.stretches(SPACE + word)))
        if "\n" in word or "\t" in word:
            first, *rest = t.stretches(SPACE + word)
            return b"".join([self[first[1:]], *map(t.shortest_path, rest)])
        ids = self.older.get(word) or t.shortest_path(SPACE + word)
        if len(self) >= CACHED_ENTRIES:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def _compiled(shared: dict) -> PieceTransducer:
    """The transducer of a broadcast model, compiled once per Python worker and kept with it."""
    if "transducer" not in shared:
        shared["transducer"] = PieceTransducer(shared["model"])
    return shared["transducer"]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_ids, ids, lossless``.

    ``model`` is the content of a model file.  ``lossless`` says that decoding
    the ids gives the text back; it is false only for texts with U+2581, which
    the model uses for spaces.  A null or empty text has no ids.  Repeated rows
    each get their own row, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _compiled(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                b = batch.slice(at, BATCH_ROWS)
                texts = b.column("text").to_pylist()
                packed = [t.encode(x) for x in texts]
                same = [t.decode(p) == x for p, x in zip(packed, texts, strict=True)]
                ends = array("i", [0])
                for p in packed:
                    ends.append(ends[-1] + len(p) // 4)
                ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                counts = pa.array([len(p) // 4 for p in packed], pa.int64())
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), counts, lists, pa.array(same)], ["doc_id", "n_ids", "ids", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, n_ids long, ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` that the ids of each row stand for; empty for null ids."""
    shared = encoded.sparkSession.sparkContext.broadcast({"model": model})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _compiled(shared.value)
        for b in batches:
            texts = [t.decode(array("i", ids or []).tobytes()) for ids in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")
