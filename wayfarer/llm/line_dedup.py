"""Drop lines that an earlier document already has.

Two Bloom filters tell which lines may stand in several documents:
one marks lines seen once, the other those seen again.  Every task fills its own
pair; merged, they never miss a repeat.  Only lines that the second filter
suspects are shuffled, by their hash, to confirm the repeat and to find the first
document.  The filters grow with the number of lines, up to a size that tasks can
hold; beyond it they suspect more lines than repeat, which costs time but never
changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.storage import read_documents, stored, unused_name
from wayfarer.llm.textarrays import (
    LOWER,
    Texts,
    distinct_per_text,
    in_pieces,
    lines_of,
    list_column,
    prefix_sums,
    span_hashes,
    texts_of,
    words_of,
)

#: Code points that a line has at least, without white space around it, to count as repeated.
MIN_CHARS = 10
#: Bits of each filter for a line: about one in twenty lines that occur once is then suspected.
LINE_BITS = 8
#: Bytes that each filter has at least and at most, and those of the slices in which tasks hand their filters on.
LEAST_BYTES, MOST_BYTES, SLICE_BYTES = 1 << 22, 1 << 27, 1 << 16


def line_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every line in lower case (A-Z) without white space around it, whether it is long enough, and each text's first line."""
    begin, end, firsts = lines_of(texts)
    word_begin, word_end, _ = words_of(texts)
    a, b = np.searchsorted(word_begin, begin), np.searchsorted(word_begin, end)
    filled = b > a
    begin, end = np.zeros_like(begin), np.zeros_like(end)
    begin[filled], end[filled] = word_begin[a[filled]], word_end[b[filled] - 1]
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
    return span_hashes(prefix_sums(LOWER[texts.data]), begin, end), chars[end] - chars[begin] >= MIN_CHARS, firsts


class SeenTwice:
    """Two Bloom filters: hashes seen once, and hashes seen again."""

    def __init__(self, size: int) -> None:
        self.once, self.twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    @staticmethod
    def _places(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (np.stack([keys, keys >> np.uint64(32)]) % np.uint64(8 * len(bits))).astype(np.int64)

    @classmethod
    def holds(cls, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Whether the filter has all bits of each key."""
        at = cls._places(bits, keys)
        return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)

    @classmethod
    def _mark(cls, bits: np.ndarray, keys: np.ndarray) -> None:
        at = cls._places(bits, keys).ravel()
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    def add(self, keys: np.ndarray) -> None:
        """Add the lines of some documents, each line once for each document."""
        keys, count = np.unique(keys, return_counts=True)
        self._mark(self.twice, keys[(count > 1) | self.holds(self.once, keys)])
        self._mark(self.once, keys)


def _suspects(lines: DataFrame) -> np.ndarray:
    """The merged filter of hashes that may stand in two documents or more."""
    wanted = LINE_BITS * (lines.agg(F.sum(F.size("keys"))).first()[0] or 0) // 8
    size = -(-min(max(wanted, LEAST_BYTES), MOST_BYTES) // SLICE_BYTES) * SLICE_BYTES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(size)
        for batch in batches:
            seen.add(batch.column("keys").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
        for at in range(0, size, SLICE_BYTES):
            once, twice = (bits[at : at + SLICE_BYTES] for bits in (seen.once, seen.twice))
            if once.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([once.tobytes()]), pa.array([twice.tobytes()])], names=["at", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for at, *new in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(x, np.uint8) for x in new)
                if at in merged:
                    merged[at][1] |= twice | (once & merged[at][0])
                    merged[at][0] |= once
                else:
                    merged[at] = [once.copy(), twice.copy()]
        for at, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([twice.tobytes()])], names=["at", "twice"])

    slices = lines.mapInArrow(fill, "at long, once binary, twice binary")
    found = np.zeros(size, np.uint8)
    for row in slices.repartition("at").mapInArrow(merge, "at long, twice binary").collect():  # `size` bytes in all
        found[row["at"] : row["at"] + SLICE_BYTES] = np.frombuffer(row["twice"], np.uint8)
    return found


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of `docs` without lines that a document with a smaller id has; adds `n_lines` and `n_dropped`.

    Lines are compared in lower case and without white space around them, and count
    from ten characters on.  A document keeps lines that it repeats itself, unless
    another has them first.  A null text becomes empty.  Rows without an id keep
    their lines; rows with the same id count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    owner, again = unused_name(docs, "owner"), unused_name(docs, "repeated")
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    kind = dict(pairs.dtypes)["id"]

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_pieces(batches, "text"):
            keys, counts, firsts = line_keys(texts)
            some = np.append(0, np.cumsum(counts))[firsts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), list_column(*distinct_per_text(keys[counts], some))], names=["id", "keys"])

    lines = stored(pairs.mapInArrow(keys_of, f"id {kind}, keys array<long>"), "line-keys")
    twice = _suspects(lines)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten()
            of = np.repeat(np.arange(batch.num_rows), batch.column("keys").value_lengths().to_numpy(zero_copy_only=False))
            some = np.flatnonzero(SeenTwice.holds(twice, keys.to_numpy(zero_copy_only=False).view(np.uint64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of[some])), keys.take(pa.array(some))], names=["id", "key"])

    suspects = lines.mapInArrow(suspected, f"id {kind}, key long")
    first = suspects.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    repeated = suspects.join(first, "key").where("id > first").groupBy("id").agg(F.collect_set("key").alias(again))
    joined = docs.join(repeated.withColumnRenamed("id", owner), F.col(id_col) == F.col(owner), "left").drop(owner)
    fields = [T.StructField(f.name, f.dataType) for f in docs.schema]
    schema = T.StructType([*fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_pieces(batches, text_col):
            n_lines = np.diff(lines_of(texts)[2])
            dropped = np.zeros(len(texts), np.int64)
            column = batch.column(text_col).fill_null("").to_pylist()
            some = np.flatnonzero(batch.column(again).is_valid().to_numpy(zero_copy_only=False))
            gone = batch.column(again).take(pa.array(some)).to_pylist()
            keys, counts, firsts = line_keys(texts_of(batch.column(text_col).take(pa.array(some))))
            for i, row in enumerate(some.tolist()):
                own = slice(firsts[i], firsts[i + 1])
                drop = counts[own] & np.isin(keys[own].view(np.int64), np.array(gone[i], np.int64))
                column[row] = "\n".join(line for line, no in zip(column[row].split("\n"), drop.tolist()) if not no)
                dropped[row] = drop.sum()
            out = [pa.array(column, pa.string()) if f.name == text_col else batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*out, pa.array(n_lines), pa.array(dropped)], names=schema.names)

    return joined.mapInArrow(rewrite, schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its lines, how many go because an earlier document has them, and a digest of the rest."""
    kept = drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
