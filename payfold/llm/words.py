"""Hashes of words, shingles and sets over whole Arrow columns of text.

The functions work on the UTF-8 bytes of a column with numpy, so a batch costs a few array
passes instead of a Python call per word. A word is a run of characters other than the
space and the control characters tab to carriage return; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEPS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so any bits of the result can be used alone."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the end offsets of its texts (null: empty), from 0."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return raw, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one longer text.

    Working arrays are several times as large as the text they come from; this bounds them.
    """
    for batch in batches:
        _, ends = text_bytes(batch.column(text))
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Finds and hashes the words of a batch; keeps the power tables between batches.

    ``fold_case`` treats A-Z as a-z. ``apart`` says for each byte whether it lies between words,
    by default the white space; it may hold ASCII characters only. The bytes are taken in pieces
    that end at a word's end, so working memory does not grow with the length of a text.
    """

    def __init__(self, fold_case: bool = True, apart: np.ndarray = _SPACE):
        self.value = _LOWER_VALUE if fold_case else _BYTE_VALUE
        self.apart = apart
        self.up = self.down = np.empty(0, np.uint64)

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text the end index of its words, and per word its hash, start and end byte.

        The first array has one more entry than there are texts and starts at 0.
        """
        raw, ends = text_bytes(column)
        hashes, starts, stops = [], [], []
        for lo, hi in self._pieces(raw, ends):
            h, s, e = self._piece(raw[lo:hi], lo, ends)
            hashes.append(h)
            starts.append(s)
            stops.append(e)
        none = np.empty(0, np.int64)
        start = np.concatenate([none, *starts])
        bounds = np.searchsorted(start, ends)
        bounds[0] = 0
        return (bounds, np.concatenate([np.empty(0, np.uint64), *hashes]), start,
                np.concatenate([none, *stops]))

    def _pieces(self, raw: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        lo = 0
        while lo < len(raw):
            hi = min(lo + PIECE_BYTES, len(raw))
            while hi < len(raw) and not self.apart[raw[hi]] and not _at(ends, hi):
                later = np.flatnonzero(self.apart[raw[hi:hi + 4096]])
                cut = ends[np.searchsorted(ends, hi)]
                hi = min(hi + (int(later[0]) if len(later) else 4096), int(cut), len(raw))
            yield lo, hi
            lo = hi

    def _piece(self, raw, lo, ends):
        n = len(raw)
        if len(self.up) < n + 1:
            self.up, self.down = powers(_BASE, n + 1), powers(_BASE_INVERSE, n + 1)
        inside = np.empty(n + 2, dtype=bool)
        inside[0] = inside[-1] = False
        np.logical_not(self.apart[raw], out=inside[1:-1])
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = ends[np.searchsorted(ends, lo, "right"):np.searchsorted(ends, lo + n)] - lo
        begins[cuts] = inside[1:-1][cuts]
        stops[cuts - 1] = inside[1:-1][cuts - 1]
        s, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[raw] * self.up[:n], out=sums[1:])
        return mix((sums[e] - sums[s]) * self.down[s]), s + lo, e + lo


def _at(ends: np.ndarray, position: int) -> bool:
    k = np.searchsorted(ends, position)
    return k < len(ends) and ends[k] == position


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += hashes[k:k + n] * _STEPS[k]
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct ``width``-word shingles of a text's word hashes.

    A text with fewer words has its whole word sequence as its one shingle, and a text
    without words has none.
    """
    if not len(hashes):
        return np.empty(0, np.uint64)
    return np.unique(windows(hashes, min(width, len(hashes))))
