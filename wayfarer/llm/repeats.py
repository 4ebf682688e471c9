"""Take out long strings that an earlier document, or the same one, already has.

Every string of LENGTH bytes is anchored by the gram in it with the least hash, so
equal strings have the same anchor at the same place, whatever surrounds them.
One anchor stands for some forty strings, and only anchors are shuffled:

1. Each task keeps the first of the anchors whose surroundings are equal; the
   others are repeats already.  So a passage that many documents share reaches the
   shuffle about once for each task.
2. Anchors meet by their gram.  Equal surroundings again are repeats, from end to end.
3. Where surroundings differ, as at the edges of a copied passage, the documents'
   bytes there meet and each string is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.storage import read_documents, stored
from wayfarer.llm.textarrays import Texts, by_text, in_pieces, prefix_sums, span_hashes, text_numbers, texts_of

#: Bytes of a string that counts as repeated, and of the grams that anchor it.
LENGTH, GRAM = 100, 20
_WINDOW = LENGTH - GRAM + 1
_PLACE = np.uint64((1 << 30) - 1)


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all LENGTH-byte strings of some texts: gram hash, anchor place, first and last string that it anchors.

    A string's anchor is the gram in it with the least hash, so equal strings have
    the same anchor at the same place, whatever surrounds them.
    """
    n = len(texts.data) - LENGTH + 1
    starts = np.arange(max(n, 0))
    inside = np.ones(len(starts), bool)
    for end in texts.starts[1:]:
        inside[max(end - LENGTH + 1, 0) : end] = False
    if not inside.any():
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    sums = prefix_sums(texts.data)
    grams = np.arange(len(texts.data) - GRAM + 1)
    hashes = span_hashes(sums, grams, grams + GRAM)
    least = (hashes & ~_PLACE) | grams.astype(np.uint64)
    width = 1
    while 2 * width <= _WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _WINDOW - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    place = (least[:n] & _PLACE).astype(np.int64)[inside]
    starts = starts[inside]
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return hashes[place[new]], place[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _runs(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join intervals of the same text that touch or overlap; rows ascend by text and begin."""
    if not len(text):
        return text, begin, end
    span = int(end.max()) + 1
    reach = np.maximum.accumulate(text * span + end)  # intervals of later texts always reach further
    new = np.flatnonzero(np.append(True, text[1:] * span + begin[1:] > reach[:-1]))
    return text[new], begin[new], reach[np.append(new[1:], len(text)) - 1] % span


def _first_of_each(texts: Texts, rank: np.ndarray) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
    """Anchors with surroundings that are new among these texts, and the byte runs that the others repeat."""
    gram, place, first, last = anchors(texts)
    around = span_hashes(prefix_sums(texts.data), first, last + LENGTH) + (place - first).astype(np.uint64)
    text = np.searchsorted(texts.starts, first, "right") - 1
    order = np.lexsort((first, rank[text], around, gram))
    new = np.append(True, (gram[order][1:] != gram[order][:-1]) | (around[order][1:] != around[order][:-1]))[: len(order)]
    keep, again = order[new], np.sort(order[~new])
    begin = texts.starts[text]
    rows = {"text": text[keep], "gram": gram[keep], "around": around[keep], "first": (first - begin)[keep], "last": (last - begin)[keep]}
    return rows, _runs(text[again], (first - begin)[again], (last - begin)[again] + LENGTH)


def _anchor_rows(docs: DataFrame, kind: str) -> DataFrame:
    """Anchors to compare (gram, around, id, first, last), and runs known as repeats (around null; from first to last)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_pieces(batches, "text"):
            rank = np.empty(len(texts), np.int64)
            rank[pc.sort_indices(batch.column("id")).to_numpy()] = np.arange(len(texts))
            rows, (text, begin, end) = _first_of_each(texts, rank)
            known = np.repeat([False, True], [len(rows["text"]), len(text)])
            join = lambda name, more: np.concatenate([rows[name], more])
            gram = join("gram", by_text(text.astype(np.uint64), rank[text]))  # repeats go anywhere
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(join("around", np.zeros(len(text), np.uint64)).view(np.int64), mask=known),
                 batch.column("id").take(pa.array(join("text", text))), pa.array(join("first", begin), pa.int32()), pa.array(join("last", end), pa.int32())],
                names=["gram", "around", "id", "first", "last"])

    return docs.mapInArrow(each, f"gram long, around long, id {kind}, first int, last int")


def _met(anchor_rows: DataFrame, kind: str) -> DataFrame:
    """Repeats (gram null; bytes from first to last), and anchors whose gram has different surroundings (gram; strings first to last)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first anchor of the latest surroundings may yet meet others
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held[0], batch]).combine_chunks()
            gram, first, last = (table.column(c).to_numpy() for c in ("gram", "first", "last"))
            known = table.column("around").is_null().to_numpy()
            around = table.column("around").fill_null(0).to_numpy()
            same_gram = np.append(False, (gram[1:] == gram[:-1]) & ~known[1:] & ~known[:-1])
            again = same_gram & np.append(False, around[1:] == around[:-1])
            heads = np.flatnonzero(~again & ~known)
            follows = same_gram[heads]
            if held is not None and len(heads) and heads[0] == 0:
                follows[0] = held[1]
            open_end = len(heads) > 0 and not known[-1]
            differs = follows | np.append(follows[1:], False)
            done = len(heads) - 1 if open_end else len(heads)
            repeats, edges = np.flatnonzero(again | known), heads[:done][differs[:done]]
            rows = np.concatenate([repeats, edges])
            is_repeat = np.arange(len(rows)) < len(repeats)
            end = last[rows] + np.where(is_repeat & ~known[rows], LENGTH, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[rows], mask=is_repeat), table.column("id").combine_chunks().take(pa.array(rows)), pa.array(first[rows]), pa.array(end, pa.int32())],
                names=["gram", "id", "first", "last"])
            held = (table.slice(heads[-1], 1).to_batches()[0], bool(follows[-1])) if open_end else None
        if held is not None and held[1]:
            yield held[0].select(["gram", "id", "first", "last"])

    ordered = anchor_rows.repartition("gram").sortWithinPartitions("gram", "around", "id", "first")
    return stored(ordered.mapInArrow(each, f"gram long, id {kind}, first int, last int"), "repeats")


def _edges(docs: DataFrame, met: DataFrame, kind: str) -> DataFrame:
    """Repeats (id, first, last) among the strings of anchors whose surroundings differ."""
    wanted = met.where("gram IS NOT NULL").groupBy("id").agg(F.collect_list(F.struct("gram", "first", "last")).alias("edges"))
    bytes_of = F.expr("transform(edges, e -> struct(e.gram, e.first, substring(text, e.first + 1, e.last - e.first + %d) AS data))" % LENGTH)
    data = docs.select("id", F.col("text").cast("binary").alias("text")).join(wanted, "id").select("id", F.explode(bytes_of).alias("e")).select("id", "e.*")

    def compare(table: pa.Table) -> pa.RecordBatch:
        texts = texts_of(table.column("data").combine_chunks())
        gram = table.column("gram").to_numpy()
        group = np.cumsum(np.append(0, gram[1:] != gram[:-1]))
        count = np.diff(texts.starts) - LENGTH + 1
        row = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = texts.starts[row] + offset
        key = by_text(span_hashes(prefix_sums(texts.data), begin, begin + LENGTH), group[row])
        order = np.argsort(key, kind="stable")
        again = np.sort(order[1:][key[order][1:] == key[order][:-1]])
        text, begin, end = _runs(row[again], offset[again], offset[again] + LENGTH)
        first = table.column("first").to_numpy()[text]
        return pa.RecordBatch.from_arrays([table.column("id").combine_chunks().take(pa.array(text)), pa.array(first + begin, pa.int32()), pa.array(first + end, pa.int32())],
                                          names=["id", "first", "last"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on in the next batch
            if cut or (rest and rest[-1].column("gram")[-1].as_py() != gram[0]):
                yield compare(pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks())
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield compare(pa.Table.from_batches(rest).combine_chunks())

    return data.repartition("gram").sortWithinPartitions("gram", "id", "first").mapInArrow(each, f"id {kind}, first int, last int")


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, `n_bytes`, `n_removed`, `n_spans` and `kept` (binary), the text without what is repeated.

    Each byte goes that lies in a string of 100 bytes which also starts earlier: in
    a document with a smaller id, or further up in the same one.  What counts is the
    text as given, overlaps included.  What is kept may begin or end inside a
    character.  A null text is empty.  Rows without an id are kept whole and compared with
    nothing, and so are rows that share one, since none of them comes first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]
    known = rows.where("id IS NOT NULL")
    shared = known.groupBy("id").count().where("count > 1").select("id")
    if not shared.isEmpty():
        known = known.join(shared, "id", "left_anti")
    met = _met(_anchor_rows(known, kind), kind)
    spans = met.where("gram IS NULL").select("id", "first", "last").union(_edges(known, met, kind))
    spans = spans.groupBy(F.col("id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    joined = rows.join(spans, F.col("id") == F.col("_id"), "left").select("id", F.col("text").cast("binary").alias("text"), F.col("spans.first").alias("first"), F.col("spans.last").alias("last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_pieces(batches, "text"):
            count = batch.column("first").value_lengths().fill_null(0).to_numpy()
            text, begin, end = _runs(text_numbers(np.append(0, np.cumsum(count))), *(batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("first", "last")))
            edge = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(edge, texts.starts[text] + begin, 1)
            np.add.at(edge, texts.starts[text] + end, -1)
            stays = np.cumsum(edge[:-1]) == 0
            left = np.append(0, np.cumsum(texts.per_text(stays)))
            data = texts.data[stays].tobytes()
            size = np.diff(texts.starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size), pa.array(size - np.diff(left)), pa.array(np.bincount(text, minlength=len(texts))),
                 pa.array([data[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())], pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how much of it an earlier place already has, and a digest of the rest."""
    kept = drop_repeated_strings(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
