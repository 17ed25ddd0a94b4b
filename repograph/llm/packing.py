"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of documents of each length matters for a packing, and lengths
are at most one sequence, so the packing is planned on that small table at any
corpus size.  First, Martello and Toth's dominance test fixes sets that are part
of some optimal packing: a document with one that fills the sequence exactly, or
with the largest one that fits when no two would, or alone when none would.
What remains is packed best-fit, longest first, equal sequences at once.  The
plan then tells every document its sequence from its position among documents
of the same length."""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import numbered
from repograph.session import stored

KNOWN_PARTS = 600_000
PORTION_BYTES = 4 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
_LATIN = r"[\x21-\x7e\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+"
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x{df}-\x{f6}\x{f8}-\x{ff}]+|[0-9]|[^a-z\x{df}-\x{f6}\x{f8}-\x{ff}0-9]+"


class WordTokenizer:
    """Token ids of texts, for a tokenizer that never joins text across white space.

    Each different word is looked at once in a batch of texts.  Words of plain
    Latin letters skip the tokenizer's general normalisation: their parts, such as
    letters and punctuation, go straight to its merge rules, when the file declares
    the steps that this shortcut stands for.  All other words take the whole path.
    Ids of parts and of other words are kept for their next occurrence."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [chr(c) for c in (*range(0x21, 0x7F), *range(0xC0, 0x100))]
        self.letters = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in latin})
        self.shortcut = True
        samples = ["Don't", "x1,2!?", "Éàß'll...", "naïve-ÿ9"]
        self.shortcut = self.ids(pa.array(samples)).to_pylist() == [self._general(w) for w in samples]
        self.known, self.known_ids = self.known[:0], self.known_ids[:0]

    def _general(self, word: str) -> list[int]:
        return self.whole.encode(word, add_special_tokens=False).ids

    def _merged(self, part: str) -> list[int]:
        return [t.id for t in self.model.tokenize(part.translate(self.letters))]

    def _latin(self, words: pa.Array) -> pa.Array:
        """Whether each word may take the shortcut."""
        latin = pc.match_substring_regex(words, f"^{_LATIN}$")
        return pc.and_(pc.and_not(latin, pc.match_substring(words, "<|")), self.shortcut)

    def _looked_up(self, parts: pa.Array) -> pa.ListArray:
        """Ids of different parts or words, which are known from then on."""
        if len(self.known) > KNOWN_PARTS:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
        place = pc.index_in(self.known, value_set=parts)
        rows = np.full(len(parts), -1)
        rows[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        new = rows < 0
        rows[new] = len(self.known) + np.arange(new.sum())
        parts = parts.filter(pa.array(new))
        ids, ends = array("i"), array("i", [0])
        for part, latin in zip(parts.to_pylist(), self._latin(parts).to_pylist()):
            ids.extend(self._merged(part) if latin else self._general(part))
            ends.append(len(ids))
        lists = pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(ids)))
        self.known, self.known_ids = pa.concat_arrays([self.known, parts]), pa.concat_arrays([self.known_ids, lists])
        return self.known_ids.take(pa.array(rows))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; a null has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        word = words.flatten().dictionary_encode()
        apart = pc.replace_substring_regex(pc.utf8_lower(word.dictionary), _PARTS, r"\0 ")
        parts = pc.ascii_split_whitespace(pc.if_else(self._latin(word.dictionary), apart, word.dictionary))
        part = parts.flatten().dictionary_encode()
        return _joined(words, word.indices, _joined(parts, part.indices, self._looked_up(part.dictionary)))


def _joined(groups: pa.ListArray, rows: pa.Array, ids: pa.ListArray) -> pa.ListArray:
    """The ids of each group's members one after another; ``rows`` names each member's place in ``ids``."""
    found = ids.take(rows)
    return pa.ListArray.from_arrays(found.offsets.take(groups.offsets), found.values)


_loaded: dict[str, WordTokenizer] = {}


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in turn, about ``PORTION_BYTES`` of text at a time."""
    read = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(read // PORTION_BYTES)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _cutter(path: str, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded.get(path) or _loaded.setdefault(path, WordTokenizer(path))
        for whole in batches:
            for batch in _portions(whole):
                texts, rows = tokenizer.ids(batch.column("text")), []
                values, bounds = texts.values.to_numpy().astype("<i4", copy=False), texts.offsets.to_pylist()
                for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                    ids = values[first:last].tobytes() + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        numbers = np.frombuffer(part, dtype="<i4") if with_ids else None
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), numbers))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def dominant_sets(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take from ``counts`` the sets of lengths that some optimal packing holds,
    with how often each occurs; afterwards no such set of up to two is left."""
    fixed = []
    changed = True
    while changed:
        changed = False
        for length in sorted((x for x in counts if counts[x]), reverse=True):
            if not counts[length]:
                continue
            room, own = capacity - length, counts[length]
            counts[length] -= 1
            others = sorted(x for x in counts if counts[x] and x <= room)
            counts[length] += 1
            two = others[0] + (others[0] if counts[others[0]] - (others[0] == length) > 1 else others[1] if len(others) > 1 else room) if others else 0
            if not others:
                fixed.append(((length,), own))
                counts[length] = 0
            elif others[-1] == room or two > room:
                mate = others[-1]
                n = own // 2 if mate == length else min(own, counts[mate])
                fixed.append(((length, mate), n))
                counts[length] -= n
                counts[mate] -= n
            else:
                continue
            changed = True
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Pack the rest longest first, each into the fullest sequence with room.
    Returns patterns, as (length, times) pairs, and how many sequences have each."""
    open_bins: dict[int, list[tuple[tuple, int]]] = {}
    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=capacity)
            pattern, bins = open_bins[room].pop() if room in open_bins else ((), left)
            if room in open_bins and not open_bins[room]:
                del open_bins[room]
            each = min(room // length, left)
            used = min(bins, left // each)
            if pattern and used < bins:
                open_bins.setdefault(room, []).append((pattern, bins - used))
            open_bins.setdefault(room - each * length, []).append(((*pattern, (length, each)), used))
            left -= used * each
    return [x for same in open_bins.values() for x in same]


def plan(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first position, sequence, documents a sequence, offset), by
    length and position: where documents of a length go, in order."""
    counts = Counter(lengths)
    patterns = [(tuple(Counter(lengths_of).items()), n) for lengths_of, n in dominant_sets(counts, capacity)]
    rows, taken, sequence = [], Counter(), 0
    for pattern, n in [*patterns, *best_fit(counts, capacity)]:
        offset = 0
        for length, times in pattern:
            rows.append((length, taken[length], sequence, times, offset))
            taken[length] += n * times
            offset += length * times
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _placer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        key = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            length, position = np.asarray(batch.column("length")), np.asarray(batch.column("position"))
            at = rows[np.searchsorted(key, length << 44 | position, side="right") - 1] if len(rows) else rows
            nth = position - at[:, 1]
            batch = batch.drop_columns(["position"])
            batch = batch.append_column("sequence_id", pa.array(at[:, 2] + nth // at[:, 3]))
            yield batch.append_column("offset", pa.array(at[:, 4] + nth % at[:, 3] * length))

    return run


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into sequences of at most
    ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Only documents longer than a sequence are cut, into full
    pieces and a rest.  Returns per piece ``doc_id``, ``piece``, ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its
    place in the sequence), and the token ``ids`` themselves if asked for.
    Repeated rows are packed each; an empty table gives no rows.

    The tokenizer file must be readable under ``tokenizer_path`` on every worker,
    and its tokens must not reach across white space."""
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = docs.mapInArrow(_cutter(tokenizer_path, capacity, end_id, with_ids), PIECES)
    # The table is scanned more than once below; stored row numbers are the same each time.
    pieces = (pieces if with_ids else pieces.drop("ids")).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shared = docs.sparkSession.sparkContext.broadcast(plan(lengths, capacity))
    numbers = numbered(pieces.drop("ids"), "length", "_row", "position")
    schema = numbers.drop("position").schema.add("sequence_id", "long").add("offset", "long")
    placed = numbers.mapInArrow(_placer(shared), schema)
    if with_ids:
        # Token ids are most of the data.  They meet their place last, so no Python worker holds them again.
        ids = pieces.select("_row", "ids").hint("merge")
        placed = placed.join(ids, "_row").select(*numbers.drop("position").columns, "ids", "sequence_id", "offset")
    return placed.drop("_row")
