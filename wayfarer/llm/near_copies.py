"""Join documents whose shingle sets have a Jaccard similarity of 0.75 or more.

Shingles are XORed into sketches, so that what two documents share cancels out
when sketches are compared.

* A sketch of bits, in which each shingle flips one: the number of bits in which
  two sketches differ never exceeds the number of shingles in which the sets do.
* A sketch of segments, each the XOR of whole 64-bit hashes.  Similar sets differ
  in few shingles, so among more segments than that some are equal (pigeonhole).
  Documents meet on equal segments, within bands of similar size.

A pair that meets is dropped if the bits already prove it too different; only the
rest is compared exactly, on whole texts.  Documents with equal sets are joined
first and go on as one.  Where many documents meet, each is compared with the
smallest id there and with some neighbours.  Those that this leaves apart meet once
more, on their rarest shingles: similar sets always share one among the rarest
quarter, while passages that many documents have bring nobody together there.  Two that
meet are compared only if enough shingles come after that one to make them similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.shingles import shingles_of
from wayfarer.llm.storage import read_documents, stored
from wayfarer.llm.textarrays import distinct_per_text, in_pieces, list_column, mix, sums_between, text_numbers, texts_of

#: Percentage of the union that two sets must share.
SIMILAR = 75
#: Sets up to this size meet on single shingles, larger ones on segments.
SMALL = 32
#: Segments looked at.  A pair just at the limit shares each with a probability of 0.35 or more, so 1 in 3e7 is missed.
SEGMENTS = 40
#: Documents on one segment up to which all of them are compared with one another.
CROWD = 12


def _segment_keys(hashes: np.ndarray, text: np.ndarray, level: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the segments of texts `rows` at a level each, and the text of each key."""
    mine = rows[text]
    hashes, text, level = hashes[mine], text[mine], level[text[mine]]
    top = (2 * SMALL) << level  # the largest set in the band
    segment = (mix(hashes + level.astype(np.uint64)) % (4 * top // 7).astype(np.uint64)).astype(np.int64)
    some = segment < SEGMENTS
    place = text[some] * SEGMENTS + segment[some]
    order = np.argsort(place, kind="stable")
    place = place[order]
    if not len(place):
        return np.zeros(0, np.uint64), place
    begin = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    folded = np.bitwise_xor.reduceat(mix(hashes[some][order]), begin)
    return mix(folded + (level[some][order][begin] * SEGMENTS + place[begin] % SEGMENTS).astype(np.uint64)), place[begin] // SEGMENTS


def sketch(hashes: np.ndarray, firsts: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The bit sketch of each set of hashes; keys on which similar sets meet, and where each set's begin."""
    size, text = np.diff(firsts), text_numbers(firsts)
    level = np.maximum(np.ceil(np.log2(np.maximum(size, 1) / SMALL)).astype(np.int64) - 1, 0)
    top = (2 * SMALL) << level
    small = (SIMILAR * size <= 100 * SMALL)[text]
    keys = [(mix(hashes[small]), text[small])]
    keys.append(_segment_keys(hashes, text, level, size > SMALL))
    keys.append(_segment_keys(hashes, text, level + 1, (size > SMALL) & (100 * size > SIMILAR * top)))  # meets the next band too
    key, of = (np.concatenate(x) for x in zip(*keys))
    order = np.argsort(of, kind="stable")
    bits = np.append(0, np.cumsum(2 * top))
    flips = np.bincount(bits[text] + (hashes % (2 * top[text]).astype(np.uint64)).astype(np.int64), minlength=bits[-1]) & 1
    packed = np.packbits(flips.astype(bool), bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip((bits[:-1] >> 3).tolist(), (bits[1:] >> 3).tolist())], key[order], np.searchsorted(of[order], np.arange(len(size) + 1))


def bits_apart(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ; the longer is folded, which keeps the bound."""
    if len(a) < len(b):
        a, b = b, a
    x, width = int.from_bytes(a, "little"), 8 * len(a)
    while width > 8 * len(b):
        width //= 2
        x = (x >> width) ^ (x & ((1 << width) - 1))
    return (x ^ int.from_bytes(b, "little")).bit_count()


def _sketched(docs: DataFrame) -> DataFrame:
    """Store for each document the size of its set, a hash of it, its bit sketch and its keys."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in in_pieces(batches, "text"):
            hashes, firsts = distinct_per_text(*shingles_of(texts))
            bits, keys, at = sketch(hashes, firsts)
            whole = sums_between(mix(hashes).view(np.int64), firsts)  # wraps around
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(firsts), pa.int64()), pa.array(whole), pa.array(bits, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.view(np.int64)))],
                names=["id", "n_shingles", "set_hash", "bits", "keys"])

    kind = dict(docs.dtypes)["id"]
    return stored(docs.mapInArrow(each, f"id {kind}, n_shingles long, set_hash long, bits binary, keys array<long>"), "sketches")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) that are similar: first by their bits, then exactly by their texts."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, bits_a, bits_b = (batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b"))
            keep = [7 * bits_apart(x, y) <= n + m for n, m, x, y in zip(n_a, n_b, bits_a, bits_b)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first in in_pieces(batches, "text_a"):
            (x, at), (y, to) = (distinct_per_text(*shingles_of(t)) for t in (first, texts_of(batch.column("text_b"))))
            rows = np.concatenate([text_numbers(at), text_numbers(to)])
            both, place = np.concatenate([x, y]), np.lexsort((np.concatenate([x, y]), rows))
            both, rows = both[place], rows[place]
            shared = np.bincount(rows[1:][(both[1:] == both[:-1]) & (rows[1:] == rows[:-1])], minlength=len(first))
            keep = 100 * shared >= SIMILAR * (np.diff(at) + np.diff(to) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    kind = dict(pairs.dtypes)["a"]
    side = lambda s: sets.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {SIMILAR} * greatest(n_a, n_b)")
    close = stored(sized.mapInArrow(near, f"a {kind}, b {kind}"), "close-pairs")
    text = lambda s: texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    return close.join(text("a"), "a").join(text("b"), "b").mapInArrow(same, f"a {kind}, b {kind}")


def _rare_keys(texts: DataFrame) -> DataFrame:
    """The rarest shingles (key) of each document (id, n of its shingles), of which two similar documents share one at least, and how many rarer ones it has.

    Whatever order all sets are sorted in, similar ones share a member of the first
    quarter.  Here the order is by the number of documents that have a shingle, so that
    those that only one document has come first and bring nobody together.
    """
    kind = dict(texts.dtypes)["id"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in in_pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), list_column(*distinct_per_text(*shingles_of(some)))], names=["id", "shingles"])

    held = stored(texts.mapInArrow(hashed, f"id {kind}, shingles array<long>"), "shingles").select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    shared = held.groupBy("key").agg(F.count("*").alias("often")).where("often > 1")
    common = held.join(shared, "key").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "key"))).alias("common"))
    single = F.expr("n - size(common)")
    needed = F.expr(f"n - ({SIMILAR} * n + 99) DIV 100 + 1")
    first = common.select("id", "n", single.alias("single"), F.posexplode(F.slice("common", F.lit(1), F.greatest(F.lit(0), needed - single).cast("int"))).alias("place", "one"))
    return first.select("id", "n", F.col("one.key").alias("key"), (F.col("single") + F.col("place")).alias("rarer"))


def _still_apart(keys: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of `keys` (key, id) with their `part`, and the `main` part of the key, where documents of several parts meet."""
    rows = keys.join(found.withColumnRenamed("node", "id"), "id", "left").select(*keys.columns, F.coalesce("component", "id").alias("part"))
    parts = rows.groupBy("key", "part").count().groupBy("key").agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts"))
    return rows.join(parts.where("parts > 1").drop("parts"), "key")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, `n_shingles`, and `component_id`, the smallest id that it reaches through similar documents.

    Shingles are runs of five words in lower case (A-Z); a shorter text is one
    shingle.  Null and empty texts have none and reach only themselves.  Ids must be
    unique; rows without an id stand alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = _sketched(texts)
    groups = sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy("n_shingles", "set_hash").agg(F.min("id").alias("first"))
    first = stored(groups, "equal-sets")
    distinct = sets.join(first.select(F.col("first").alias("id")), "id")

    keys = stored(distinct.select("id", F.explode("keys").alias("key")), "meeting-keys")
    crowds = keys.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(crowds, "key"), "meetings")
    star = met.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_verified(star, distinct, texts), "links")
    found = stored(connected_components(links), "components")

    # Documents that met but are not joined yet: all pairs in small crowds, neighbours in an order by other keys in large ones.
    part = F.coalesce("component", "id")
    rest = met.join(found.withColumnRenamed("node", "id"), "id", "left").select("key", "id", "n", part.alias("part"))
    apart = rest.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    rest = stored(rest.join(apart, "key"), "apart")
    few = rest.where(f"n <= {CROWD}")
    pairs = few.select("key", F.col("id").alias("a"), F.col("part").alias("p")).join(few.select("key", F.col("id").alias("b"), F.col("part").alias("q")), "key")
    pairs = pairs.where("a < b AND p <> q").select("a", "b")
    order = sets.select("id", F.array_min("keys").alias("low"), F.array_max("keys").alias("high"))
    many = rest.where(f"n > {CROWD}").join(order, "id")
    for by in ("low", "high"):
        span = Window.partitionBy("key", F.pmod(by, F.lit(64))).orderBy(by, "id")
        next_to = many.select(F.col("id").alias("a"), "part", F.lead("id").over(span).alias("b"), F.lead("part").over(span).alias("q"))
        pairs = pairs.union(next_to.where("part <> q").select(F.least("a", "b"), F.greatest("a", "b")))
    more = _verified(pairs.distinct().join(star, ["a", "b"], "left_anti"), distinct, texts)
    links = stored(links.union(more), "links")
    found = stored(connected_components(links), "components")

    # What large crowds still leave apart meets on its rarest shingles; nobody is compared within a part.
    left = _still_apart(met.where(f"n > {CROWD}").select("key", "id"), found).select("id").distinct()
    rest = stored(_still_apart(_rare_keys(texts.join(left, "id")), found), "rare-meetings")
    side = lambda x: ("key", F.col("id").alias(x), F.col("part").alias(f"part_{x}"), F.col("n").alias(f"n_{x}"), F.expr("n - rarer").alias(f"left_{x}"))
    pairs = rest.where("part <> main").select(*side("a")).join(rest.select(*side("b")), "key").where("part_a <> part_b")
    pairs = pairs.where(f"{100 + SIMILAR} * least(left_a, left_b) >= {SIMILAR} * (n_a + n_b)")  # or else too few are left to share from their first common one on
    last = _verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), distinct, texts)
    found = stored(connected_components(links.union(last)), "components")

    joined = first.join(found, F.col("first") == F.col("node"), "left").select("n_shingles", "set_hash", F.coalesce("component", "first").alias("component_id"))
    rows = sets.select("id", "n_shingles", "set_hash").join(joined, ["n_shingles", "set_hash"], "left")
    alone = F.col("id").isNull() | F.col("component_id").isNull()
    return rows.select(F.col("id").alias(id_col), "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of `docs` without near copies: of each group of similar documents the smallest id stays."""
    gone = near_copies(docs, id_col, text_col).where(f"component_id < {id_col}").select(id_col)
    return docs.join(gone, id_col, "left_anti")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents to which each document belongs."""
    return near_copies(read_documents(spark, data_dir))
