"""Pack documents of several sources into training sequences of a fixed length.

Sources take turns as in deficit round-robin: in every window of WINDOW tokens a
source may send its share, in grains of GRAIN tokens, and what is left of a share
carries over to the next window.  Since documents may be cut, the tokens that a
source has sent before any window follow from its share alone.  So each task can
place its documents by itself, given how many tokens of the source come before
them, and token ids never move between machines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.storage import read_documents, stored
from wayfarer.llm.textarrays import in_pieces
from wayfarer.llm.tokens import encoder, tokenizer_file

SEQUENCE, WINDOW, GRAIN = 1024, 1 << 17, 512


@dataclass
class Mixture:
    """The order in which sources send: tokens of each source, and its weight in the mixture."""

    totals: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        empty_at = np.sort(self.totals / self.weights)  # when each source has sent all
        self.clock = np.append(0.0, empty_at)
        self.sent_by = np.array([np.minimum(self.totals, self.weights * t).sum() for t in self.clock])
        self.windows = int(-(-self.totals.sum() // WINDOW))

    def sent(self, source: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Tokens of a source sent before a window."""
        clock = np.interp(window * float(WINDOW), self.sent_by, self.clock)
        total = self.totals[source]
        part = np.floor(np.minimum(total, self.weights[source] * clock) / GRAIN).astype(np.int64) * GRAIN
        return np.where(window >= self.windows, total, part)

    def window_of(self, source: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The window in which a source sends its token number `at`."""
        clock = (at // GRAIN + 1) * GRAIN / self.weights[source]
        window = np.clip(np.interp(clock, self.clock, self.sent_by) // WINDOW, 0, self.windows - 1).astype(np.int64)
        while (late := self.sent(source, window) > at).any():
            window -= late
        while (early := self.sent(source, window + 1) <= at).any():
            window += early
        return window

    def position(self, source: np.ndarray, window: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place of a token in the packed stream; in a window, sources follow one another."""
        which, row = np.unique(window, return_inverse=True)
        everyone = np.arange(len(self.totals))[None, :]
        before = self.sent(everyone, which[:, None])
        sends = self.sent(everyone, which[:, None] + 1) - before
        ahead = np.cumsum(sends, axis=1) - sends + before.sum(axis=1)[:, None] - before
        return ahead[row, source] + at


def cut(start: np.ndarray, length: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut off what lies beyond `until`: rows that go on, and the start and length of their rest."""
    more = np.flatnonzero(start + length > until)
    return more, until[more], start[more] + length[more] - until[more]


def pieces_of(mixture: Mixture, source: np.ndarray, at: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """Pieces of documents whose tokens [at, at + count) of their source are packed.

    `row`: the document; `start`: tokens of it before the piece; `length`; `position` in the packed stream.
    """
    found, row, begin, left = [], np.arange(len(at)), at.copy(), count.copy()
    while len(row):  # once for each window that the longest document reaches
        window = mixture.window_of(source[row], begin)
        until = mixture.sent(source[row], window + 1)
        length = np.minimum(left, until - begin)
        found.append((row, begin - at[row], length, mixture.position(source[row], window, begin)))
        more, begin, left = cut(begin, left, until)
        row = row[more]
    row, start, length, position = (np.concatenate(x) for x in zip(*found))
    parts = (position + length - 1) // SEQUENCE - position // SEQUENCE + 1  # and at the ends of sequences
    again = np.repeat(np.arange(len(row)), parts)
    nth = np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.where(nth == 0, position[again], (position[again] // SEQUENCE + nth) * SEQUENCE)
    last = np.minimum(position[again] + length[again], (first // SEQUENCE + 1) * SEQUENCE)
    out = {"row": row[again], "start": start[again] + first - position[again], "length": last - first, "position": first}
    order = np.lexsort((out["start"], out["row"]))
    return {k: v[order] for k, v in out.items()}


def tokenized(docs: DataFrame, id_col: str, text_col: str, source_col: str, tokenizer: str | None = None) -> DataFrame:
    """Store each document's ids, with end id 0, and how many tokens of its source come before it in its part.

    Columns: id, source (null: empty), part, before, n_tokens, ids (binary, 2 or 4 bytes each).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, sent = encoder(tokenizer or tokenizer_file()), TaskContext.get().partitionId(), {}
        for batch, texts in in_pieces(batches, "text"):
            ids, firsts = words.encode(texts)
            count, before = np.diff(firsts), []
            for source, n in zip(batch.column("source").to_pylist(), count.tolist()):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + n
            raw, size = ids.tobytes(), ids.itemsize
            data = pa.array([raw[a * size : b * size] for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"), pa.array(np.full(len(count), part)), pa.array(before, pa.int64()), pa.array(count), data],
                names=["id", "source", "part", "before", "n_tokens", "ids"])

    return stored(rows.mapInArrow(encode, f"id {kind}, source string, part long, before long, n_tokens long, ids binary"), "token-ids")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: dict[str, float] | None = None, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; one row for each piece, with its place and its token ids.

    Every document's ids, followed by id 0, appear once; a null text is empty and
    still has its end id.  Sequences have 1024 tokens without gaps, but for the
    very last one.  `weights` gives sources their target shares while they last
    (others: 1); by default all sources last to the end.  Repeated rows are packed
    each; an empty table gives no rows.

    Columns: the id, source, start, length, doc_tokens, sequence_id, offset, ids_crc32, token_ids.
    """
    ids = tokenized(docs, id_col, text_col, source_col, tokenizer)
    parts = ids.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    offsets = stored(parts.select("source", "part", "n", earlier.alias("offset")), "source-offsets")
    totals = {r.source: r.n for r in offsets.groupBy("source").agg(F.sum("n").alias("n")).collect()}  # one row for each source
    names = sorted(totals)
    number = {s: i for i, s in enumerate(names)}
    amount = np.array([totals[s] for s in names], np.int64)
    mixture = Mixture(amount, np.array([weights.get(s, 1.0) for s in names]) if weights else amount.astype(float)) if names else None
    kind = dict(ids.dtypes)["id"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
                count = column("n_tokens")
                source = np.array([number[s] for s in batch.column("source").to_pylist()], np.int64)
                p = pieces_of(mixture, source, column("offset") + column("before"), count)
                data = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4") for x, n in zip(batch.column("ids").to_pylist(), count.tolist())]
                parts = [data[r][s : s + n] for r, s, n in zip(p["row"].tolist(), p["start"].tolist(), p["length"].tolist())]
                rows = pa.array(p["row"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(p["length"])), pa.int32()), pa.array(np.concatenate(parts).view("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("source").take(rows), pa.array(p["start"]), pa.array(p["length"]),
                     pa.array(count[p["row"]]), pa.array(p["position"] // SEQUENCE), pa.array(p["position"] % SEQUENCE),
                     pa.array([zlib.crc32(x) for x in parts], pa.int64()), lists],
                    names=["id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "token_ids"])

    rows = ids.join(offsets.drop("n"), ["source", "part"])
    return rows.mapInArrow(place, f"id {kind}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long, token_ids array<int>") \
        .withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    return pack_documents(read_documents(spark, data_dir)).drop("token_ids", "source")
