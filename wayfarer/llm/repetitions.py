"""Find stretches of a text in which the same words come round again and again.

A run is a stretch of words with period q (words q apart are equal; q is the
smallest such number) that holds four periods and six words at least, and that
neither neighbouring word continues.

Each text is compressed to a grammar first (Re-Pair): pairs of neighbouring symbols
that come more than once in it are replaced by a new symbol, the most frequent ones
first, round after round.  What is left is halved into pairs too, so that every
stretch of the text crosses the middle of some symbol that holds all of it.  The
runs across a symbol's middle are worked out once and translated to every place
where the symbol stands.  Those that go on beyond it are dropped: a larger symbol
gives them at full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfarer.llm.textarrays import Texts, by_text, in_pieces, mix, prefix_sums, span_hashes, text_numbers, words_of

#: Periods and words that a run holds at least.
PERIODS, WORDS = 4, 6
#: Re-Pair goes on while it replaces more than one in so many symbols; halving does the rest.
FEW = 50

_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Spans:
    """Words by their hashes, with sums that tell how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.ones(len(words) + 1, np.uint64)
        np.cumprod(np.full(len(words), _BASE, np.uint64), out=self.powers[1:])
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words) * self.powers[:-1], out=self.sums[1:])

    def agree(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from `at` on equal those `apart` further on, `most` at most; step -1 looks at the words before `at`."""
        low, high = np.zeros_like(most), most.copy()
        while (open_ := low < high).any():
            half = (low + high + 1) // 2
            begin, end = (at, at + half) if step > 0 else (at - half, at)
            same = (self.sums[end] - self.sums[begin]) * self.powers[apart] == self.sums[end + apart] - self.sums[begin + apart]
            low, high = np.where(open_ & same, half, low), np.where(open_ & ~same, half - 1, high)
        return low


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of `counts` things in a group: the group, and a number from 0."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _across(spans: _Spans, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within [begin, end) that cross `middle`: the number of the interval, first word, end, and period.

    A run of four periods has two of them on one side of the middle at least.
    """
    words, found = spans.words, []
    longest = (end - begin) // PERIODS
    for after in (True, False):
        of, q = _numbered(np.minimum(longest, (end - middle if after else middle - begin) // 2))
        q += 1
        first = middle[of] if after else middle[of] - 2 * q  # two periods begin here
        same = words[first] == words[first + q]
        of, q, first = of[same], q[same], first[same]
        same = words[first + q - 1] == words[first + 2 * q - 1]
        of, q, first = of[same], q[same], first[same]
        forward = spans.agree(first, q, end[of] - first - q, 1)
        back = spans.agree(first, q, first - begin[of], -1)
        keep = (forward >= q) & (forward + back + q >= np.maximum(WORDS, PERIODS * q))
        found.append((of[keep], (first - back)[keep], (first + q + forward)[keep], q[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _frequent_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace, and a name for each: pairs that come more than once in their text, frequent ones first."""
    inside = text[1:] == text[:-1]
    names = by_text(mix(symbols[:-1]) + _BASE * symbols[1:], text[:-1])
    kinds, kind, count = np.unique(names, return_inverse=True, return_counts=True)
    rank = np.zeros(len(names) + 2, np.int64)  # with nothing before the first pair and after the last
    rank[1:-1] = np.where(inside & (count[kind] > 1), count[kind] * len(kinds) + kind, 0)
    here, before, behind = rank[1:-1], rank[:-2], rank[2:]
    number = np.arange(len(names))
    head = np.maximum.accumulate(np.where(here != before, number, 0))  # a symbol repeated on and on pairs up from its first
    chosen = (here > 0) & ((number - head) % 2 == 0) & ((head < number) | (here > before)) & (here >= behind)
    return np.flatnonzero(chosen), names


def find_runs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs in some texts, given the hashes of their words: text, first word, end and period, in this order."""
    spans, found = _Spans(words), []
    begin, symbols, text = np.arange(len(words) + 1), words, text_numbers(firsts)
    repeats = True
    while len(symbols) > 1:
        if repeats:
            at, names = _frequent_pairs(symbols, text)
            repeats = FEW * len(at) > len(symbols)
        if not repeats:
            place = np.arange(len(symbols)) - np.searchsorted(text, text)
            at = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
            names = np.arange(len(symbols), dtype=np.uint64)
            if not len(at):
                break
        long = at[begin[at + 2] - begin[at] >= WORDS]
        _, once, kind, times = np.unique(names[long], return_index=True, return_inverse=True, return_counts=True)
        model = begin[long[once]]
        of, start, end, q = _across(spans, model, begin[long[once] + 1], begin[long[once] + 2])
        run, nth = _numbered(times[of])
        places = begin[long[np.argsort(kind, kind="stable")]][(np.cumsum(times) - times)[of[run]] + nth]
        moved = places - model[of[run]]
        found.append((start[run] + moved, end[run] + moved, q[run]))
        symbols = symbols.copy()
        symbols[at] = mix(names[at])
        stays = np.ones(len(begin), bool)
        stays[at + 1] = False
        begin, symbols, text = begin[stays], symbols[stays[:-1]], text[stays[:-1]]
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    start, end, q = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(firsts, start, "right") - 1
    left, right = start > firsts[text], end < firsts[text + 1]
    left[left] = words[start[left] - 1] == words[(start + q)[left] - 1]
    right[right] = words[end[right]] == words[(end - q)[right]]
    text, start, end, q = (x[~left & ~right] for x in (text, start, end, q))
    order = np.lexsort((q, end, start))
    text, start, end, q = (x[order] for x in (text, start, end, q))
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])  # multiples of a period come after it
    text, start, end, q = (x[new] for x in (text, start, end, q))
    order = np.lexsort((q, start))
    return text[order], start[order], end[order], q[order]


def _without(texts: Texts, begin: np.ndarray, end: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The `kept` words of each text, joined by one space."""
    text = text_numbers(firsts)[kept]
    begin, end = begin[kept], end[kept]
    edge = np.zeros(len(texts.data) + 1, np.int8)
    edge[begin] += 1
    edge[end] -= 1
    stays = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
    gap = end[:-1][text[1:] == text[:-1]]
    data = texts.data.copy()
    data[gap] = 0x20
    stays[gap] = True
    at = np.zeros(len(data) + 1, np.int64)
    np.cumsum(stays, out=at[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(at[texts.starts]), pa.py_buffer(data[stays])]).cast(pa.large_string()).cast(pa.string())


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, its `runs` by first word and period, and its `collapsed` text.

    Words are separated by spaces, tabs and line breaks, numbered from 0 and compared
    exactly.  In the collapsed text each run keeps its first period only, and single
    spaces join the words.  A null or empty text has no runs and an empty collapsed text.
    Rows are taken one by one, so ids may be null or repeated.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_pieces(batches, "text"):
            begin, end, firsts = words_of(texts)
            text, start, stop, period = find_runs(span_hashes(prefix_sums(texts.data), begin, end), firsts)
            depth = np.bincount(start + period, minlength=len(begin) + 1) - np.bincount(stop, minlength=len(begin) + 1)
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - firsts[text], stop - start, period)], ["start", "length", "period"])
            at = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            collapsed = _without(texts, begin, end, firsts, np.cumsum(depth)[:-1] == 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(at, runs), collapsed], names=["id", "runs", "collapsed"])

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = dict(rows.dtypes)["id"]
    found = rows.mapInArrow(each, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
