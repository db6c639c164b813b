"""Word and shingle hashes of whole Arrow text columns, computed with numpy on the UTF-8 bytes.

Words are runs of bytes outside space, tab, line feed, vertical tab, form feed and carriage
return. Each word is one 64-bit hash, so later steps compare and group integers instead of
strings. Batches are cut into slices of a few megabytes of text, which bounds a task's memory
whatever the number of rows in a batch; a single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_PUNCTUATION = np.ones(256, bool)
_PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACES = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """The words of several texts: text i has words first[i] up to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    running: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first `size` bytes (of the whole word if it is shorter)."""
        if not len(self.starts):
            return self.hashes
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.running[ends] - self.running[self.starts]) * _powers(_room(len(self.data)))[1][self.starts])

    def endings(self, size: int) -> np.ndarray:
        """Hashes of the words' last `size` bytes (of the whole word if it is shorter)."""
        if not len(self.starts):
            return self.hashes
        starts = np.maximum(self.ends - size, self.starts)
        return mix((self.running[self.ends] - self.running[starts]) * _powers(_room(len(self.data)))[1][starts])

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        return totals(of_words, self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive bounds; empty ranges give 0."""
    running = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _room(size: int) -> int:
    return 1 << max(21, int(size - 1).bit_length())


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP), np.full(size, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the bounds of each text in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, letters_only: bool = False) -> Words:
    """Find and hash the words of each text (null: none).

    lower folds the letters A to Z; letters_only also ends words at ASCII punctuation.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets, np.zeros(1, np.uint64))
    inside = ~(_PUNCTUATION if letters_only else _SPACE)[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # A word's hash is the difference of two prefix sums, moved back to position 0.
    up, down = _powers(_room(size))
    running = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:size], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets, running)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, in order, and the bounds of each text's runs.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    w, first = words.hashes, words.first
    length = np.diff(first)
    count = np.where(length == 0, 0, np.maximum(length - size + 1, 1))
    bounds = np.concatenate(([0], np.cumsum(count)))
    start = np.repeat(first[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    padded = np.concatenate((w, np.zeros(size, np.uint64)))
    runs = np.zeros(bounds[-1], np.uint64)
    short = np.repeat(length < size, count)
    for place in range(size):
        term = padded[start + place] * _PLACES[place]
        if short.any():
            beyond = short & (place >= np.repeat(length, count))
            term[beyond] = 0
        runs += term
    return mix(runs), bounds


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of whole rows that hold at most `limit` bytes of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end
