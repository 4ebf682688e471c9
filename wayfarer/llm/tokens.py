"""Token ids of whole texts, at the speed that large corpora need.

Byte-level BPE never joins characters across the start of a white-space run, so
a text's ids are those of its words, one after another.  The tokenizers library
encodes each different word once and a worker remembers the ids.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from wayfarer.llm.textarrays import Texts, prefix_sums, span_hashes

#: Words that a worker remembers before it starts anew; about 30 MB.
REMEMBERED = 1 << 20
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, 0x0A]] = True
_OTHER_SPACE = np.zeros(256, bool)
_OTHER_SPACE[[0x09, 0x0B, 0x0C, 0x0D, *range(0x1C, 0x20)]] = True


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; each Python worker loads it once."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts word by word and remembers words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        pre, normalizer = (json.loads(self.tokenizer.to_str()).get(k) for k in ("pre_tokenizer", "normalizer"))
        if normalizer or not pre or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError(f"{path} is no plain byte-level tokenizer: its words can't be encoded one by one")
        plain = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip)]
        self.mark_id, self.mark = plain[0] if plain else (-1, "")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.keys, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # hashes of words, ascending
        self.flat, self.used = np.zeros(1 << 16, self.dtype), 1  # entry 0 is the end id, 0
        self.first, self.count = np.zeros(1 << 16, np.int32), np.ones(1 << 16, np.int32)

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words one after another, and how many each has.

        With a special token between them, many words take one call of the library.
        """
        joined = self.mark.join(words) if self.mark else ""
        if self.mark and joined.count(self.mark) == len(words) - 1:
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int64)
            marks = np.flatnonzero(ids == self.mark_id)
            return np.delete(ids, marks).astype(self.dtype), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for word in each for i in word], self.dtype), np.fromiter(map(len, each), np.int64, len(each))

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        parts = [self._ids(words[i : i + 64]) for i in range(0, len(words), 64)]
        new, count = (np.concatenate(x) for x in zip(*parts))
        while self.used + len(new) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        at = len(self.keys) + 1
        while at + len(keys) > len(self.first):
            self.first, self.count = (np.concatenate([a, np.zeros_like(a)]) for a in (self.first, self.count))
        self.flat[self.used : self.used + len(new)] = new
        self.first[at : at + len(keys)] = self.used + np.cumsum(count) - count
        self.count[at : at + len(keys)] = count
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")  # merges two ascending runs
        self.keys, self.number = keys[order], np.concatenate([self.number, np.arange(at, at + len(keys) - len(self.keys), dtype=np.int32)])[order]
        self.used += len(new)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by id 0, and where each text's begin (one more than texts)."""
        data = texts.data
        begin = self._word_starts(texts)
        end = np.append(begin[1:], len(data))
        keys, sample, which = np.unique(span_hashes(prefix_sums(data), begin, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw, at = data.tobytes(), sample[new]
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(begin[at].tolist(), end[at].tolist())])
        words = self.number[np.searchsorted(self.keys, keys)][which]
        firsts = np.searchsorted(begin, texts.starts)
        words = np.insert(words, firsts[1:], 0)
        count = self.count[words].astype(np.int64)
        ends = np.cumsum(count)
        ids = self.flat[np.repeat(self.first[words] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends[firsts[1:] + np.arange(len(texts))])

    @staticmethod
    def _word_starts(texts: Texts) -> np.ndarray:
        """Where a word may be cut off: at texts' starts, and at a space or line feed after no white space."""
        data = texts.data
        gap = _BREAK[data]
        starts = gap.copy()
        starts[1:] &= ~gap[:-1]
        starts[:1] = False
        at = np.flatnonzero(starts)
        last, second, third = data[at - 1], data[at - 2], data[at - 3]  # wide spaces are runs of two or three bytes
        wide = (second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (third == 0xE1) & (second == 0x9A) \
            | (third == 0xE2) & ((second == 0x80) | (second == 0x81)) & (last != 0x9C) & (last != 0x9D) & (last != 0x99) \
            | (third == 0xE3) & (second == 0x80) & (last == 0x80)
        starts[at[wide | _OTHER_SPACE[last]]] = False
        starts[texts.starts[:-1][np.diff(texts.starts) > 0]] = True
        return np.flatnonzero(starts)
