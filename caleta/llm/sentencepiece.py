"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reads a text once. At every
position its output links name the pieces that end there, and each of them may
improve the best segmentation of the text up to that position:

* unigram models: the highest sum of piece scores wins (Viterbi);
* merge (BPE) models: the winner is the piece that merging would leave standing
  next to the best segmentation before it. There is exactly one such piece per
  position, so the single pass gives the same pieces as merging pair by pair.

Pieces never reach across a word start in the usual models, so the result of
each word is kept and reused.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caleta.llm.batches import slices, texts

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Words kept per Python worker; the store is emptied when it is full.
KEPT_WORDS = 400_000
# A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 2: None, 5: 4}[kind]
        if size is None:
            size = varint()
        yield tag >> 3, data[at:at + size]
        at += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says about segmentation."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    model_type: int
    byte_fallback: bool
    dummy_prefix: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Read a model file; a model that rewrites characters before segmenting is refused."""
        pieces, scores, kinds = [], [], []
        trainer: dict = {}
        normalizer: dict = {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append(piece.get(1, b"").decode("utf-8"))
                scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        model_type = trainer.get(3, UNIGRAM)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError(f"only unigram and BPE models are supported, not type {model_type}")
        if normalizer.get(2) or normalizer.get(4, 1) or trainer.get(24, 0) or USER_DEFINED in kinds:
            raise ValueError("models that normalise characters or white space, or have user-defined pieces, "
                             "are not supported")
        return cls(pieces, scores, kinds, model_type, bool(trainer.get(35, 0)), bool(normalizer.get(3, 1)))


class PieceCodec:
    """Encodes texts to packed 32-bit piece ids and back."""

    def __init__(self, data: bytes):
        self.model = model = PieceModel.parse(data)
        self.unknown = model.kinds.index(UNKNOWN)
        self.bytes = {int(p[1:-1], 16): i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == BYTE}
        self.ids = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == NORMAL}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if model.model_type == UNIGRAM or self._merge(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.worst = min((model.scores[i] for i in self.ids.values()), default=0.0)
        self.by_word = all(SPACE not in p.lstrip(SPACE) for p in self.ids)
        self.by_line = not any("\n" in p for p in self.ids)
        self.newline = self._pack(self._spell("\n")) if self.by_line else b""
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.words = _Kept(lambda word: self._word(word, SPACE))
        self.starts = _Kept(lambda word: self._word(word, ""))
        self.output = self._output()

    def encode(self, text: str) -> bytes:
        """The text's piece ids, four bytes each."""
        if not text:
            return b""
        if self.by_word and self.model.dummy_prefix and "  " not in text and text[0] != " " and text[-1] != " " \
                and SPACE not in text:
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        text = (SPACE if self.model.dummy_prefix else "") + text.replace(" ", SPACE)
        if not self.by_word:
            return self._pack(self._segment(text))
        packed, at = [], 0
        while at < len(text):
            start = at
            while at < len(text) and text[at] == SPACE:
                at += 1
            end = text.find(SPACE, at)
            end = len(text) if end < 0 else end
            packed.append(self._pack(self._segment(text[start:end])))
            at = end
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text that the ids spell. U+2581 stands for a space in pieces and comes back as one."""
        text = b"".join(map(self.output.__getitem__, memoryview(packed).cast("i"))).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text

    def _word(self, word: str, prefix: str) -> bytes:
        if self.by_line and "\n" in word:
            head, *rest = word.split("\n")
            first = self.words[head] if prefix else self.starts[head]
            return first + b"".join(self.newline + (self.starts[part] if part else b"") for part in rest)
        return self._pack(self._segment(prefix + word))

    def _segment(self, text: str) -> list[int]:
        """The best segmentation of ``text``: one pass of the automaton, then the way back."""
        n = len(text)
        last, back = [-1] * (n + 1), [0] * (n + 1)
        score = [0.0] + [-np.inf] * n
        unigram, scores, adjacent = self.model.model_type == UNIGRAM, self.model.scores, self.adjacent
        done = 0  # positions up to here have their best piece
        for end, (size, piece) in self.automaton.iter(text):
            end += 1
            while done < end - 1:
                done += 1
                if last[done] < 0:
                    self._unknown(done, last, back, score)
            start = end - size
            if unigram:
                total = score[start] + scores[piece]
                if total > score[end]:
                    score[end], last[end], back[end] = total, piece, start
            elif last[end] < 0:
                before = last[start]
                if start and before != self.unknown:
                    fits = adjacent.get((before, piece))
                    if fits is None:
                        if len(adjacent) > KEPT_WORDS:
                            adjacent.clear()
                        both = [self.model.pieces[before], self.model.pieces[piece]]
                        fits = adjacent[before, piece] = self._merge("".join(both)) == both
                    if not fits:
                        continue
                last[end], back[end] = piece, start
        while done < n:
            done += 1
            if last[done] < 0:
                self._unknown(done, last, back, score)
        found, at = [], n
        while at:
            if last[at] == self.unknown:
                found.extend(reversed(self._spell(text[back[at]:at])))
            else:
                found.append(last[at])
            at = back[at]
        if not self.model.byte_fallback:  # neighbouring unknown characters share one id
            found = [p for i, p in enumerate(found) if p != self.unknown or not i or found[i - 1] != p]
        return found[::-1]

    def _unknown(self, end: int, last: list, back: list, score: list) -> None:
        """Cover the character before ``end``, where no piece ends, as an unknown one."""
        score[end], last[end], back[end] = score[end - 1] + self.worst - UNKNOWN_PENALTY, self.unknown, end - 1

    def _spell(self, char: str) -> list[int]:
        """An unknown character: its bytes where the model has byte pieces, else the unknown id."""
        if self.model.byte_fallback:
            return [self.bytes[b] for b in char.encode("utf-8", "replace")]
        return [self.unknown]

    def _merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours of a short text until none form a piece."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.model.scores[piece] > best[0]):
                    best = (self.model.scores[piece], i)
            if best is None:
                return parts
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _output(self) -> list[bytes]:
        out = []
        for i, (piece, kind) in enumerate(zip(self.model.pieces, self.model.kinds)):
            if kind == BYTE:
                out.append(bytes([int(piece[1:-1], 16)]))
            elif kind == UNKNOWN:
                out.append(" ⁇ ".encode())
            else:
                out.append(b"" if kind == CONTROL else piece.replace(SPACE, " ").encode())
        return out

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)


class _Kept(dict):
    """Results by word; computed when first asked for, emptied when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self.compute(word)
        self[word] = found
        return found


_codecs: dict[int, PieceCodec] = {}


def _codec(data: bytes) -> PieceCodec:
    """One codec per model and Python worker."""
    key = hash(data)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(data)
    return _codecs[key]


def encode_documents(documents: DataFrame, model: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text, checked by decoding them again.

    Returns ``id_column``, ``piece_ids`` (array of int), ``n_pieces`` and
    ``round_trip`` (the ids decode to the text). A null or empty text has no
    pieces and decodes to the empty text. ``round_trip`` is false only for
    texts holding U+2581, which the format reads as a space, or characters a
    model without byte pieces does not know. Repeated rows give repeated rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        codec = _codec(shared.value)
        for batch in slices(batches):
            values = texts(batch, 1)
            packed = [codec.encode(text) for text in values]
            sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            same = pa.array([codec.decode(p) == text for p, text in zip(packed, values)])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(sizes), same], names=names)

    names = [id_column, "piece_ids", "n_pieces", "round_trip"]
    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        encode, f"`{id_column}` {kind}, piece_ids array<int>, n_pieces bigint, round_trip boolean")


def decode_documents(encoded: DataFrame, model: bytes, id_column: str = "doc_id",
                     ids_column: str = "piece_ids") -> DataFrame:
    """The text that each row's piece ids spell; null ids give an empty text, ids outside the model an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        codec = _codec(shared.value)
        for batch in slices(batches):
            values = [codec.decode(np.asarray(ids or [], np.int32).tobytes()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.string())], names=[id_column, "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, ids_column).mapInArrow(decode, f"`{id_column}` {kind}, text string")
