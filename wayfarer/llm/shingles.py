"""Word shingles: the runs of five words by which texts are compared."""

from __future__ import annotations

import numpy as np

from wayfarer.llm.textarrays import LOWER, Texts, prefix_sums, span_hashes, windows, words_of

SHINGLE_WORDS = 5


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in lower case (A-Z), and the number of each text's first word."""
    begin, end, firsts = words_of(texts)
    return span_hashes(prefix_sums(LOWER[texts.data]), begin, end), firsts


def shingles_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles in order, and where each text's begin (one more than texts).

    A text of fewer than five words has one shingle, all of it; without words it has none.
    """
    words, firsts = word_hashes(texts)
    found, at = windows(words, firsts, SHINGLE_WORDS)
    short = {}
    for size in range(1, SHINGLE_WORDS):
        rows = np.flatnonzero(np.diff(firsts) == size)
        if len(rows):
            whole, place = windows(words, firsts, size)
            short[size] = (whole[np.isin(place, firsts[rows])], firsts[rows])
    hashes = np.concatenate([found, *(h for h, _ in short.values())])
    place = np.concatenate([at, *(p for _, p in short.values())])
    order = np.argsort(place, kind="stable")
    return hashes[order], np.searchsorted(place[order], firsts)
