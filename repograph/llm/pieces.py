"""Merge-type subword encoding by backtracking, and decoding.

The usual way to encode joins the best pair of neighbouring pieces until none is
left, over a queue of pairs.  The same pieces come out without a queue: pieces are
right exactly if any two neighbours, joined and encoded by themselves, give those two
again.  So a text is read from its start, always taking the longest piece that
agrees with the one before it.  Where none does, the last piece is taken back and a
shorter one tried, and the position is marked, so that no path enters it twice.  An
Aho-Corasick automaton finds all pieces in one pass.

A text is cut before each space, as no piece holds a space after another character.
Words come again and again, so each worker remembers their pieces."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
"""The character that stands for a space in pieces."""
KNOWN_WORDS = 1 << 19
"""Words whose pieces a worker remembers; it then starts afresh."""
KNOWN_PAIRS = 1 << 21
"""Neighbouring pieces of which a worker remembers whether they agree."""
LONGEST_KNOWN = 64
"""Characters of the longest word that is remembered."""
TEXTS_AT_ONCE = 64


class Agreement(dict):
    """For each piece the ``Successors`` that were tried after it."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores, self.known = scores, 0

    def __missing__(self, before: str) -> Successors:
        if self.known >= KNOWN_PAIRS:
            self.clear()
            self.known = 0
        self[before] = after = Successors(self, before)
        return after


class Successors(dict):
    """Whether each piece agrees with the one before it, found out when first asked."""

    def __init__(self, agreement: Agreement, before: str):
        super().__init__()
        self.agreement, self.before = agreement, before

    def __missing__(self, piece: str) -> bool:
        pair = [self.before, piece] if self.before else [piece]
        self[piece] = agrees = merged(self.before + piece, self.agreement.scores) == pair
        self.agreement.known += 1
        return agrees


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Encode a short text by joining the best pair, the first of equals, at a time."""
    parts = list(text)
    while True:
        pairs = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not pairs:
            return parts
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


class PieceEncoder(dict):
    """Encodes texts with a merge-type sentencepiece model that falls back to bytes.

    As a mapping it gives the ids of a word and remembers them."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, ids)) or any(map(self.model.is_unused, ids)):
            raise ValueError("the model must fall back to bytes and have no unused pieces")
        special = lambda i: self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i)
        pieces = {self.model.id_to_piece(i): i for i in ids if not special(i)}
        self.ids = pieces
        self.scores = {piece: self.model.get_score(i) for piece, i in pieces.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in pieces:
            if len(piece) > 1:
                self.automaton.add_word(piece)
        self.automaton.make_automaton()
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else ".+", re.DOTALL)
        self.agreement = Agreement(self.scores)

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters without a piece stand alone."""
        # Matches come by their end, so lengths from one start rise.
        starts = [[1] for _ in word]
        for end, length in self.automaton.iter(word):
            starts[end + 1 - length].append(length)
        pieces, at, size, failed = [], 0, len(word), None
        after = self.agreement
        agrees = after[""]
        while at < size:
            lengths = starts[at]
            while lengths:
                end = at + lengths.pop()
                if failed and failed[end >> 3] >> (end & 7) & 1:
                    continue
                piece = word[at:end]
                if agrees[piece]:
                    pieces.append(piece)
                    at = end
                    agrees = after[piece]
                    break
            else:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces.pop())
                agrees = after[pieces[-1] if pieces else ""]
        return pieces

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = self.split(word)
        try:
            found = tuple([self.ids[piece] for piece in pieces])
        except KeyError:
            spelt = [[self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()] for p in pieces]
            found = tuple(chain.from_iterable(spelt))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= LONGEST_KNOWN:
            self[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text between the begin and end ids."""
        words = self.words.findall(self.model.normalize(text))
        return [self.model.bos_id(), *chain.from_iterable(map(self.__getitem__, words)), self.model.eos_id()]


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def _lists(lists: list[list[int]]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(x) for x in lists]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(chain.from_iterable(lists), pa.int32()))


def _arrays(lists: pa.ListArray) -> list[np.ndarray | None]:
    """Each list as an array; null lists stay null."""
    values, offsets = np.asarray(lists.values), lists.offsets.to_pylist()
    return [values[a:b] if valid else None for a, b, valid in zip(offsets, offsets[1:], lists.is_valid().to_pylist())]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text of ``documents`` (``doc_id``, ``text``), equal to
    those of the sentencepiece library with begin and end ids.

    ``model_file`` must be readable on every worker.  A null text counts as empty and has
    the begin and end ids alone.  Rows are encoded one by one: null or repeated ids and
    repeated rows stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in _slices(batches):
            ids = _lists([encoder.encode(text) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that ``ids`` stand for; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _encoder(model_file).model
        for batch in _slices(batches):
            texts = [None if ids is None else model.decode(ids.tolist()) for ids in _arrays(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of its ids, and SHA-256 digests of the ids as little-endian
    32-bit numbers and of the text that they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _encoder(model_file).model
        for batch in _slices(batches):
            every = _arrays(batch.column("ids"))
            columns = [
                batch.column("doc_id"),
                pa.array([len(ids) for ids in every], pa.int64()),
                pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in every]),
                pa.array([hashlib.sha256(model.decode(ids.tolist()).encode()).hexdigest() for ids in every]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_texts(documents, model_file).mapInArrow(run, schema)
