"""Whole texts as flat numpy arrays: bytes, words, word windows and their 64-bit hashes.

Spark hands a text column to Python as Arrow, whose buffers numpy reads in
place.  The functions here work on many texts at once, so the cost is per byte
rather than per word, and they never shorten a text.  A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is still handled whole.
PIECE_BYTES = 2 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every byte, A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240318).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Texts:
    """Some whole texts: their bytes one after another, and where each starts (one more than texts)."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text `mask` marks."""
        return sums_between(mask, self.starts)


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string or binary column; nulls become empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[starts[0] : starts[-1]], starts - starts[0]) if len(column) else Texts(whole[:0], np.zeros(1, np.int64))


def in_pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split Arrow batches into runs of rows whose texts together have about PIECE_BYTES."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(column))
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(texts.starts, texts.starts[at] + PIECE_BYTES, "right")) - 1
            end = min(max(end, at + 1), len(texts))
            first, last = texts.starts[at], texts.starts[end]
            yield batch.slice(at, end - at), Texts(texts.data[first:last], texts.starts[at : end + 1] - first)
            at = end


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` in each interval between successive bounds, empty intervals included."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power(which: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which the hash of any span of `data` follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [begin, end); equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[begin]) * _power("down", _INVERSE, len(sums))[begin])


def words_of(texts: Texts, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of the first word of each text (one more than texts)."""
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = ~space[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)  # a text ends a word too
    cut[texts.starts] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (cut | ~before))
    end = np.flatnonzero(before & (cut | ~inside))
    return begin, end, np.searchsorted(begin, texts.starts)


def lines_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every line, and the number of the first line of each text (one more than texts).

    A text has one line more than line feeds, so an empty text has one empty line.
    """
    feeds = np.flatnonzero(texts.data == 10)
    firsts = np.searchsorted(feeds, texts.starts) + np.arange(len(texts) + 1)
    begin = np.insert(feeds + 1, np.searchsorted(feeds, texts.starts[:-1]), texts.starts[:-1])
    end = np.insert(feeds, np.searchsorted(feeds, texts.starts[1:]), texts.starts[1:])
    return begin, end, firsts


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` items that stays within one text, and the number of its first item."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _BASE
        total += hashes[k : k + n]
    left = np.repeat(firsts[1:], np.diff(firsts))[:n] - np.arange(n)  # items up to the end of the text
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def text_numbers(firsts: np.ndarray) -> np.ndarray:
    """The number of the text to which each item belongs."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def by_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + _BASE * text.astype(np.uint64))


def distinct_per_text(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text, texts in order and hashes ascending, and where each text's begin."""
    text = text_numbers(firsts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(firsts)))


def list_column(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Arrow lists of 64-bit integers, one for each text."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values.view(np.int64)))
