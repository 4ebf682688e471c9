"""Counts that describe each document: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wayfarer.llm.textarrays import (
    Texts,
    by_text,
    in_pieces,
    lines_of,
    prefix_sums,
    span_hashes,
    sums_between,
    text_numbers,
    windows,
    words_of,
)

#: Characters that fill symbol spam.
SYMBOLS = b"#*$%&|<>"
#: Words in a window whose repetition counts.
REPEAT_WORDS = 8

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_lines", "n_upper",
    "n_digits", "n_marks", "n_distinct_words", "n_bare_words", "n_long_words", "n_capital_words",
]


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _UPPER, _DIGIT = _class(SYMBOLS), _class(bytes(range(65, 91))), _class(b"0123456789")
_MARK = _class(b"!?:;=+/\\^~_@{}[]()\"")
_LETTER = _class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def count_texts(texts: Texts) -> dict[str, np.ndarray]:
    """The COUNTS of some texts, a value for each text."""
    data, starts = texts.data, texts.starts
    begin, end, firsts = words_of(texts)
    letter_start = (data & 0xC0) != 0x80  # first byte of each code point
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(letter_start, out=chars[1:])
    length = chars[end] - chars[begin]
    out = {
        "n_words": np.diff(firsts),
        "word_chars": sums_between(length, firsts),
        "n_chars": chars[starts[1:]] - chars[starts[:-1]],
        "n_symbols": texts.per_text(_SYMBOL[data]),
        "n_upper": texts.per_text(_UPPER[data]),
        "n_digits": texts.per_text(_DIGIT[data]),
        "n_marks": texts.per_text(_MARK[data]),
    }
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LETTER[data], out=letters[1:])
    sums = prefix_sums(data)
    hashes = span_hashes(sums, begin, end)
    text = text_numbers(firsts)
    out["n_bare_words"] = sums_between(letters[end] == letters[begin], firsts)
    out["n_long_words"] = sums_between(length >= 20, firsts)
    out["n_capital_words"] = sums_between(_UPPER[data[begin]] & _UPPER[data[end - 1]] if len(begin) else begin, firsts)
    out["n_distinct_words"] = _distinct(by_text(hashes, text), text, len(texts))

    line_begin, line_end, line_firsts = lines_of(texts)
    line_text = text_numbers(line_firsts)
    out["n_lines"] = np.diff(line_firsts)
    # Lines without a word don't count as repeats.
    filled = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    key = by_text(span_hashes(sums, line_begin[filled], line_end[filled]), line_text[filled])
    out["n_dup_lines"] = np.bincount(line_text[filled], minlength=len(texts)) - _distinct(key, line_text[filled], len(texts))

    # Words inside any window of REPEAT_WORDS words that the text has twice or more.
    window, at = windows(hashes, firsts, REPEAT_WORDS)
    window = by_text(window, text[at])
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge = np.zeros(len(begin) + REPEAT_WORDS + 1, np.int64)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + REPEAT_WORDS, -1)
    out["n_repeat_words"] = sums_between(np.cumsum(edge)[: len(begin)] > 0, firsts)
    return out


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each text has; keys of different texts differ."""
    _, at = np.unique(keys, return_index=True)
    return np.bincount(text[at], minlength=n)


def with_statistics(docs: DataFrame, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """Add a struct column `into` with the COUNTS (long) of each row's whole text.

    Words are runs of characters other than white space.  A null text counts as
    empty: one line, no words.  Every row stays as it is, repeated ones too; an
    existing column named `into` is replaced.
    """
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema, T.StructField(into, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in in_pieces(batches, text_col):
            counts = count_texts(texts)
            struct = pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in COUNTS], names=COUNTS)
            yield pa.RecordBatch.from_arrays([*rows.columns, struct], names=[*rows.schema.names, into])

    return docs.mapInArrow(count, schema)
