"""Vectorised words: split texts and hash every word with numpy.

A word is a run of bytes other than ASCII white space, with A to Z lowered and
all other characters left as they are.  Arrow hands a batch of texts over as
one buffer, so a whole batch is split and hashed with array operations instead
of a Python loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW = 1 << 16
"""Bytes hashed at a time; bounds the working memory for texts of any length."""

_M = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _M, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_codes() -> np.ndarray:
    """One 64-bit code per byte value; upper-case letters share the lower-case code."""
    code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    code[ord("A") : ord("Z") + 1] = code[ord("a") : ord("z") + 1]
    return code


_CODE = _byte_codes()
_POWER = _powers(_BASE, WINDOW + 1)
_UNPOWER = _powers(_INVERSE, WINDOW + 1)


def _window_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word starts and hashes within one window; ``breaks`` are text starts in it."""
    n = len(data)
    power, unpower = (_POWER, _UNPOWER) if n <= WINDOW else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum(_CODE[data] * power[:n])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return starts, mix((sums[ends] - before) * unpower[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of
    each text.  A null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[: offsets[-1]]
    text_starts = np.unique(offsets[:-1])
    at, stop = int(offsets[0]), int(offsets[-1])
    all_starts, all_hashes = [], []
    while at < stop:
        end = _cut(data, text_starts, at, stop)
        lo, hi = np.searchsorted(text_starts, (at, end))
        starts, hashes = _window_hashes(data[at:end], text_starts[lo:hi] - at)
        all_starts.append(starts + at)
        all_hashes.append(hashes)
        at = end
    starts = np.concatenate(all_starts)
    return np.concatenate(all_hashes), np.diff(np.searchsorted(starts, offsets))


def _cut(data: np.ndarray, text_starts: np.ndarray, at: int, stop: int) -> int:
    """End of the window from ``at``: a text start or white space, so that no
    word is cut.  Only a word longer than a window makes a longer window."""
    size = WINDOW
    while at + size < stop:
        border = text_starts[np.searchsorted(text_starts, at + size, side="right") - 1]
        if border > at:
            return int(border)
        spaces = np.flatnonzero(_SPACE[data[at : at + size]])
        if len(spaces):
            return at + int(spaces[-1]) + 1
        size *= 2
    return stop


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their number
    per text.  A text with fewer words gives one run, its whole sequence; a
    text without words gives none."""
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    starts = np.cumsum(counts) - counts
    total = int(out_counts.sum())
    text = np.repeat(np.arange(len(counts)), out_counts)
    first = starts[text] + np.arange(total) - np.repeat(np.cumsum(out_counts) - out_counts, out_counts)
    length = np.minimum(counts[text], size)
    h = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        nxt = mix(h * np.uint64(_BASE) + padded[first + k])
        h = np.where(length > k, nxt, h)
    return h, out_counts
