"""Find the vectors nearest to given ones by cosine, in a forest of random-projection trees.

A tree cuts space in two again and again, each time across the line between two random
vectors, at the median.  The trees are grown on a sample of at most SAMPLE vectors, and every
vector of the table is then sorted into one leaf of each.  A search walks down all trees
at once: one queue holds the branches not taken, those whose cuts lie nearest to the
searched vector first, and gives it so many leaves.  Vectors and searches meet in the
leaves, where true cosines decide.

How many leaves a search gets is measured, not guessed: searches within the sample are
compared with all of it, and the number is the least that finds RECALL of the nearest.
The whole table has nearer neighbours than the sample, which are easier to find.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.storage import read_documents, stored
from wayfarer.llm.vectors import is_finite, is_zero, matrix

#: Trees, vectors they are grown on at most, and vectors of the sample in a leaf.
TREES, SAMPLE, LEAF = 4, 1 << 16, 256
#: Share of the nearest vectors that searches within the sample must find, and how many searches tell.
RECALL, TRIALS = 0.97, 256
#: Vectors and searches of one leaf that meet in one task; larger leaves are dealt out in blocks.
BLOCK = 16_384
#: Cosines that differ by less may be equal; the exact order of sums decides then.
_ERROR = 1e-12
#: What tells searched vectors apart.
SEARCH = "struct<id:long,hash:long>"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the same directions."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@dataclass
class Forest:
    """Trees of equal depth: for each tree and inner node a direction and the place of its cut."""

    directions: np.ndarray
    cuts: np.ndarray
    leaves: int  # of one tree
    visits: int = 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        out = np.empty((len(vectors), len(self.cuts)), np.int64)
        for t, (direction, cut) in enumerate(zip(self.directions, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            while self.leaves > 1 and len(node) and node[0] < self.leaves - 1:
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, direction[node]) > cut[node])
            out[:, t] = (t - 1) * self.leaves + 1 + node
        return out

    def search(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """For each vector the `visits` leaves whose cuts are least in its way."""
        inner = self.leaves - 1
        sides = np.einsum("ij,tnj->itn", vectors, self.directions) - self.cuts
        out = np.empty((len(vectors), visits), np.int64)
        for row, side in enumerate(sides.tolist()):
            queue = [(0.0, t, 0) for t in range(len(side))]
            for k in range(visits):
                cost, t, node = heapq.heappop(queue)
                while node < inner:
                    x = side[t][node]
                    heapq.heappush(queue, (cost + x * x, t, 2 * node + 1 + (x <= 0)))
                    node = 2 * node + 1 + (x > 0)
                out[row, k] = (t - 1) * self.leaves + 1 + node
        return out


def grow(sample: np.ndarray, near: int) -> Forest:
    """A forest for unit vectors like those of `sample`, with as many visits as the `near` nearest need."""
    draw = np.random.default_rng(len(sample))
    depth = max(int(np.log2(max(len(sample), 1) / LEAF)), 0)
    inner = (1 << depth) - 1
    directions, cuts = np.zeros((TREES, inner, sample.shape[1])), np.zeros((TREES, inner))
    for t in range(TREES):
        members = [np.arange(len(sample))]
        for node in range(inner):
            mine = members[node]
            across = np.subtract(*sample[draw.choice(mine, 2, replace=False)]) if len(mine) > 1 else draw.normal(size=sample.shape[1])
            directions[t, node] = across / np.sqrt(across @ across)
            place = sample[mine] @ directions[t, node]
            cuts[t, node] = np.median(place) if len(mine) else 0
            right = place > cuts[t, node]
            members += [mine[~right], mine[right]]
    forest = Forest(directions, cuts, inner + 1)
    everything = TREES * forest.leaves
    trials = draw.choice(len(sample), min(TRIALS, len(sample)), replace=False)
    if len(sample) > near:
        cosines = sample[trials] @ sample.T
        cosines[np.arange(len(trials)), trials] = -2
        nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        order = np.argsort(forest.search(sample[trials], everything), axis=1)  # when each leaf is reached
        leaves = forest.leaf_of(sample)[nearest]
        reached = np.sort(np.take_along_axis(order[:, None, :], leaves, axis=2).min(axis=2).ravel())
        forest.visits = int(reached[int(np.ceil(RECALL * len(reached))) - 1]) + 1
    else:
        forest.visits = everything
    return forest


def _best(searches: pa.Table, points: pa.Table, near: int) -> pa.Table:
    """For each search the `near` nearest of some points, by cosine and then by id."""
    asked, there = (unit(matrix(t.column("vector").combine_chunks())) for t in (searches, points))
    ids = points.column("ids").combine_chunks()
    owner = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy(zero_copy_only=False))
    ids, scores, chosen, sizes = ids.flatten().to_numpy(zero_copy_only=False), [], [], []
    for some in np.array_split(asked, len(asked) // 256 + 1):
        cosines = some @ there.T
        least = np.partition(cosines, -min(near, len(there)), axis=1)[:, -min(near, len(there))]
        for vector, row, low in zip(some, cosines, least):
            candidate = np.flatnonzero((row >= low - _ERROR)[owner])
            exact = (there[owner[candidate]] * vector).sum(axis=1)
            first = np.lexsort((ids[candidate], -exact))[:near]
            chosen.append(ids[candidate[first]])
            scores.append(exact[first])
            sizes.append(len(first))
    pairs = pa.StructArray.from_arrays([pa.array(-np.concatenate(scores)), pa.array(np.concatenate(chosen))], ["away", "id"])
    return pa.table({"search": searches.column("search"), "found": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pairs)})


def nearest_vectors(vectors: DataFrame, asked: str, near: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `near` vectors nearest to each one for which the SQL condition `asked` holds: `query_id`, `rank` from 1, the id, and `score`, the cosine.

    Equal scores go by id.  A vector is no neighbour of its own id; with fewer others,
    all are returned.  Null, empty and zero vectors, and those with a null, NaN or infinite
    component, take no part, nor do rows without an id.  Ids are whole numbers; equal
    rows count once, and an id with several vectors is searched for each of them.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(vector_col) & ~is_zero(vector_col) & F.col(id_col).isNotNull())
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(asked).alias("asked"))
    kind = dict(rows.dtypes)["vector"]

    # Of equal vectors only the smallest ids can be among the nearest, and one more in case the searched one is among them.
    same = Window.partitionBy("vector").orderBy("id")
    few = rows.select("vector", "id").withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= near + 1)
    points = stored(few.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "points")
    queries = rows.where("asked").select("id", "vector").distinct()
    searches = stored(queries.groupBy("vector").agg(F.struct(F.min("id").alias("id"), F.xxhash64("vector").alias("hash")).alias("search")), "searches")

    total, wanted = points.count(), searches.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sampled = points if share == 1 else points.where(F.pmod(F.xxhash64("ids"), F.lit(1 << 20)) < int(0.99 * share * (1 << 20)))
    sample = sampled.select("vector").toArrow().column("vector").combine_chunks()  # about SAMPLE rows at most
    if not total or not wanted:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed("vec_id", id_col)
    forest = grow(unit(matrix(sample)), near + 1)
    parts = -(-total // (forest.leaves * BLOCK))
    asked_parts = -(-wanted * forest.visits // (TREES * forest.leaves * BLOCK))

    def in_leaves(find, names: list[str]):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in (batch.slice(k, 2048) for k in range(0, batch.num_rows, 2048)):
                    leaf = find(unit(matrix(some.column("vector"))))
                    again = pa.array(np.repeat(np.arange(len(leaf)), leaf.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(leaf.ravel()), *(some.column(c).take(again) for c in names)], names=["leaf", *names])
        return each

    # In a leaf too large for one task, each block of vectors meets each block of searches.
    placed = points.mapInArrow(in_leaves(forest.leaf_of, ["vector", "ids"]), f"leaf long, vector {kind}, ids array<long>")
    placed = placed.withColumn("a", F.expr(f"pmod(xxhash64(ids), {parts})")).withColumn("b", F.explode(F.expr(f"sequence(0L, {asked_parts - 1}L)")))
    sent = searches.mapInArrow(in_leaves(lambda x: forest.search(x, forest.visits), ["vector", "search"]), f"leaf long, vector {kind}, search {SEARCH}")
    sent = sent.withColumn("b", F.expr(f"pmod(xxhash64(search), {asked_parts})")).withColumn("a", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"search": left.column("search").slice(0, 0), "found": pa.array([], pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())])))})
        return _best(left, right, near + 1)

    met = sent.groupBy("leaf", "a", "b").cogroup(placed.groupBy("leaf", "a", "b")).applyInArrow(meet, f"search {SEARCH}, found array<struct<away:double,id:long>>")
    found = met.groupBy("search").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, near + 1).alias("found"))
    members = queries.join(searches, "vector").select(F.col("id").alias("query_id"), "search")
    others = members.join(found, "search").select("query_id", F.slice(F.filter("found", lambda x: x.id != F.col("query_id")), 1, near).alias("found"))
    ranked = others.select("query_id", F.posexplode("found").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias(id_col), (-F.col("one.away")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(read_documents(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
