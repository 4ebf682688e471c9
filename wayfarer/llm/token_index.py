"""Token ids stored as wavelet matrices: compressed files that answer look-ups.

A wavelet matrix keeps one bit of every id per plane, from the highest bit down;
after each plane the ids with a 0 there come first.  With the number of ones up
to any place (rank), one file gives the id at a place, the occurrences of an id
up to a place, and the place of its n-th occurrence, without being unpacked.

Each shard is one Parquet file, written by one task through Spark, so any store
that Spark reaches will do.  A shard holds documents in ascending order of their
ids, in blocks of whole documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.storage import read_documents, stored
from wayfarer.llm.textarrays import in_pieces
from wayfarer.llm.tokens import encoder, tokenizer_file

BLOCK_SCHEMA = "shard long, block long, n_tokens long, doc_ids array<{kind}>, doc_tokens array<long>, planes array<binary>"
#: Bytes between stored running counts of ones.
STEP = 64
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """Ids as bit planes, highest bit first, with rank and select."""

    def __init__(self, planes: list[bytes], n: int):
        self.n, self.bits = n, [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.append(0, np.cumsum(_ONES[b], dtype=np.int64))[::STEP] for b in self.bits]
        self.zeros = [n - self._ones(k, n) for k in range(len(planes))]

    @staticmethod
    def planes_of(ids: np.ndarray) -> list[bytes]:
        """The planes of some ids, 16 for ids of two bytes and 32 for those of four."""
        planes = []
        for k in range(8 * ids.itemsize - 1, -1, -1):
            one = (ids & ids.dtype.type(1 << k)) != 0
            planes.append(np.packbits(one).tobytes())
            ids = np.concatenate([ids.take(np.flatnonzero(~one)), ids.take(np.flatnonzero(one))])  # faster than by a mask
        return planes

    def _ones(self, plane: int, at: int) -> int:
        """Ones before place `at` of a plane."""
        byte = at >> 3
        step = byte // STEP
        total = int(self.ranks[plane][step]) + int(_ONES[self.bits[plane][step * STEP : byte]].sum())
        return total + (int(_ONES[self.bits[plane][byte] >> (8 - (at & 7))]) if at & 7 else 0)

    def _bit(self, plane: int, at: int) -> int:
        return int(self.bits[plane][at >> 3]) >> (7 - (at & 7)) & 1

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for k, zeros in enumerate(self.zeros):
            bit, ones = self._bit(k, at), self._ones(k, at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _descend(self, value: int, at: int) -> tuple[int, int]:
        """The interval of a value below the last plane, as far as its occurrences before `at`."""
        first = 0
        for k, zeros in enumerate(self.zeros):
            a, b = self._ones(k, first), self._ones(k, at)
            first, at = (zeros + a, zeros + b) if value >> (len(self.zeros) - 1 - k) & 1 else (first - a, at - b)
        return first, at

    def count(self, value: int, at: int | None = None) -> int:
        """Occurrences of an id before place `at` (default: all)."""
        first, last = self._descend(value, self.n if at is None else at)
        return last - first

    def select(self, value: int, nth: int) -> int:
        """The place of the n-th occurrence (from 0) of an id; -1 if there are fewer."""
        first, last = self._descend(value, self.n)
        if nth >= last - first:
            return -1
        at = first + nth
        for k in range(len(self.zeros) - 1, -1, -1):
            one = at >= self.zeros[k]
            rest, low, high = at - self.zeros[k] if one else at, 0, self.n
            while low < high:  # the place of that one (or zero) in the plane
                middle = (low + high) // 2
                ones = self._ones(k, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > rest else (middle + 1, high)
            at = low
        return at

    def all(self) -> np.ndarray:
        """All ids in order, plane by plane from the lowest bit up."""
        kind = np.uint16 if len(self.bits) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for k, (bits, zeros) in enumerate(zip(self.bits[::-1], self.zeros[::-1])):
            one = np.unpackbits(bits, count=self.n).view(bool)
            up = np.empty_like(ids)
            up[np.flatnonzero(~one)] = ids[:zeros]
            up[np.flatnonzero(one)] = ids[zeros:] | kind(1 << k)
            ids = up
        return ids


def write_token_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode every document, with id 0 after each, into wavelet-matrix files; returns the stored blocks.

    Ids ascend from shard to shard and inside shards; equal or null document ids
    stay side by side.  A null text is empty.  Other columns are not stored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = BLOCK_SCHEMA.format(kind=dict(rows.dtypes)["id"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = encoder(tokenizer or tokenizer_file()), TaskContext.get().partitionId()
        for block, (batch, texts) in enumerate(in_pieces(batches, "text")):
            ids, firsts = words.encode(texts)
            row = [[shard], [block], [len(ids)], None, [np.diff(firsts)], [WaveletMatrix.planes_of(ids)]]
            kinds = [pa.int64(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.binary())]
            docs_here = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column("id"))
            yield pa.RecordBatch.from_arrays([docs_here if k is None else pa.array(v, k) for v, k in zip(row, kinds)],
                                             names=["shard", "block", "n_tokens", "doc_ids", "doc_tokens", "planes"])

    ordered = rows.repartitionByRange(F.col("id")).sortWithinPartitions("id")
    return stored(ordered.mapInArrow(build, schema), "token-shards")


def read_token_shards(blocks: DataFrame) -> DataFrame:
    """Every document in stored blocks: doc_id, start (ids before it), n_tokens and the checksum of its ids."""
    order = Window.orderBy("shard", "block")  # a few numbers for each block of megabytes
    starts = blocks.select("shard", "block", "n_tokens").withColumn("before", F.sum("n_tokens").over(order) - F.col("n_tokens"))
    kind = dict(blocks.dtypes)["doc_ids"][len("array<") : -1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                n, count = row.column("n_tokens")[0].as_py(), row.column("doc_tokens").flatten().to_numpy()
                ids = WaveletMatrix(row.column("planes")[0].as_py(), n).all().astype("<u4")
                ends = np.cumsum(count)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - count).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array(row.column("before")[0].as_py() + ends - count), pa.array(count), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = blocks.join(stored(starts.drop("n_tokens"), "shard-starts"), ["shard", "block"])
    return rows.mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    return read_token_shards(write_token_shards(read_documents(spark, data_dir)))
