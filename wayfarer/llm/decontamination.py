"""Find benchmark items inside documents, and take such documents out.

A short item hides in a long document, so their similarity says little; what
counts is the share of the item's shingles that the document contains.  MinHash
values of an item are shingles of its own.  A document that contains most of the
item contains almost surely one of them, however long it is.  Items are split by
size: small ones are looked up by all their shingles, larger ones by PROBES
minima.  Each document that holds a probe is then checked exactly.

Items are the query set: they go to all tasks, in blocks of a fixed size, and
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.shingles import SHINGLE_WORDS, shingles_of, word_hashes
from wayfarer.llm.storage import read_documents
from wayfarer.llm.textarrays import Texts, distinct_per_text, in_pieces, mix, texts_of, windows

#: Share of an item's shingles that a document must contain.
CONTAINED = 0.75
#: Minima of larger items; one in 4 ** PROBES documents just at the limit is missed.
PROBES = 24
#: Characters of items in one block.
BLOCK_CHARS = 8_000_000


@dataclass
class Items:
    """Items of one block whose shingles have the same number of words."""

    words: int
    ids: list
    shingles: np.ndarray
    firsts: np.ndarray
    probes: np.ndarray  # ascending
    item: np.ndarray  # of each probe

    @classmethod
    def of(cls, ids: list, texts: list[str], words: int) -> Items:
        shingles, firsts = distinct_per_text(*shingles_of(texts_of(pa.array(texts, pa.string()))))
        probes, item = [], []
        for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
            own = shingles[a:b]
            if len(own) > PROBES:
                own = np.unique([own[np.argmin(mix(own ^ np.uint64(seed)))] for seed in range(1, PROBES + 1)])
            probes.append(own)
            item.append(np.full(len(own), i))
        probes, item = np.concatenate(probes), np.concatenate(item)
        order = np.argsort(probes)
        return cls(words, ids, shingles, firsts, probes[order], item[order])

    def search(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """Text, item and number of shared shingles, for each item that a text contains."""
        words, firsts = word_hashes(texts)
        found, at = windows(words, firsts, self.words)
        low, high = (np.searchsorted(self.probes, found, side) for side in ("left", "right"))
        hit = np.flatnonzero(high > low)
        text = np.searchsorted(firsts, at[hit], "right") - 1
        pairs = {(t, i) for t, a, b in zip(text.tolist(), low[hit].tolist(), high[hit].tolist()) for i in self.item[a:b].tolist()}
        bounds = np.searchsorted(at, firsts)
        for t, i in sorted(pairs):
            own = self.shingles[self.firsts[i] : self.firsts[i + 1]]
            shared = int(np.isin(own, found[bounds[t] : bounds[t + 1]]).sum())
            if shared >= CONTAINED * len(own):
                yield t, i, shared


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Items]]:
    """All items that have a word, a block at a time."""
    chars = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == block).select(id_col, text_col).collect()
        rows = [r for r in rows if r[1]]
        count = np.diff(word_hashes(texts_of(pa.array([r[1] for r in rows], pa.string())))[1]).tolist()
        sizes = sorted({min(n, SHINGLE_WORDS) for n in count} - {0})
        if sizes:
            yield [Items.of(*(list(x) for x in zip(*(r for r, n in zip(rows, count) if min(n, SHINGLE_WORDS) == size))), size) for size in sizes]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents and the items they contain: doc id, item id, n_shared, n_shingles.

    Texts are compared in lower case (A-Z), by runs of five words; shorter items
    must occur whole.  Null and empty texts contain nothing and are contained in
    nothing.  Repeated rows are reported each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, item_kind = dict(rows.dtypes)["id"], items.select(item_id).schema[0].dataType
    schema = f"id {kind}, item_id {item_kind.simpleString()}, n_shared long, n_shingles long"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(block: list[Items]):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in in_pieces(batches, "text"):
                hits = [(t, g.ids[i], n, int(g.firsts[i + 1] - g.firsts[i])) for g in block for t, i, n in g.search(texts)]
                if hits:
                    text, item, shared, size = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text)), pa.array(item), pa.array(shared), pa.array(size)],
                                                     names=["id", "item_id", "n_shared", "n_shingles"])
        return each

    for block in item_blocks(items, item_id, item_text):
        found = found.union(rows.mapInArrow(search(block), schema))
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows of `docs` whose text contains no item; nothing is shuffled."""

    def clean(block: list[Items]):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in in_pieces(batches, text_col):
                keep = np.ones(len(texts), bool)
                keep[[t for group in block for t, _, _ in group.search(texts)]] = False
                yield batch.filter(pa.array(keep))
        return each

    for block in item_blocks(items, item_id, item_text):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that is there."""
    found = find_items(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
