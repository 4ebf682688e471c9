"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts; every part position has a
codebook, fitted in rounds like k-means.  Nearest entries are found in a tree over the
codebook (GNAT): some entries split the others among them, and each split knows how near
to it and how far from it the entries of every branch lie.  A branch is left out if by
the triangle inequality all of it is farther away than the best entry so far.  Distances
to splits are roots, so their bounds are rounded outwards, and a branch that could hold
an equally near entry is searched: integers then decide, and of equal ones the lowest number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.storage import read_documents, stored
from wayfarer.llm.vectors import is_finite, matrix

#: Steps of the integer scale in 1.0; components beyond LARGEST would overflow the sums of squares.
SCALE, LARGEST = 256, 1 << 17
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Entries that split a branch, and entries up to which a branch isn't split.
SPLITS, LEAF = 5, 6
#: Relative error of a root and a difference of distances, with room to spare.
_ERROR = 1e-12


def _squares(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each entry, in integers."""
    out = np.zeros((len(vectors), len(entries)), np.int64)
    for k in range(vectors.shape[1]):
        apart = vectors[:, k, None] - entries[None, :, k]
        out += apart * apart
    return out


@dataclass
class Branch:
    """Part of a codebook: its own `entries` (numbers), the branches beside them, and how far those lie from each entry."""

    entries: np.ndarray
    branches: list[Branch | None] = field(default_factory=list)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def plant(book: np.ndarray, members: np.ndarray) -> Branch:
    """A tree over the entries `members` of a codebook; splits are chosen far apart from one another."""
    if len(members) <= LEAF:
        return Branch(members)
    chosen, reach = [0], _squares(book[members], book[members[:1]])[:, 0]
    while len(chosen) < SPLITS and reach.max() > 0:
        chosen.append(int(reach.argmax()))
        reach = np.minimum(reach, _squares(book[members], book[members[chosen[-1:]]])[:, 0])
    splits, rest = members[chosen], np.delete(members, chosen)
    apart = _squares(book[rest], book[splits])
    own = apart.argmin(axis=1)
    distance = np.sqrt(apart.astype(np.float64))
    tree = Branch(splits, [], np.zeros((len(splits), len(splits))), np.zeros((len(splits), len(splits))))
    for j in range(len(splits)):
        mine = own == j
        if mine.any() and len(splits) > 1:
            tree.nearest[:, j], tree.farthest[:, j] = distance[mine].min(axis=0), distance[mine].max(axis=0)
        tree.branches.append(None if not mine.any() else Branch(rest[mine]) if len(splits) == 1 else plant(book, rest[mine]))
    return tree


def nearest_entries(book: np.ndarray, tree: Branch, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry for each vector, the lowest of equally near ones, and its squared distance."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(book))

    def visit(branch: Branch, rows: np.ndarray) -> None:
        squares = _squares(vectors[rows], book[branch.entries])
        for k, entry in enumerate(branch.entries.tolist()):
            better = (squares[:, k] < best[rows]) | ((squares[:, k] == best[rows]) & (entry < number[rows]))
            best[rows[better]], number[rows[better]] = squares[better, k], entry
        if not branch.branches:
            return
        distance, home = np.sqrt(squares.astype(np.float64)), squares.argmin(axis=1)
        for near in (True, False):  # the branch of the nearest split first, as it is likely to shrink the search
            for j, below in enumerate(branch.branches):
                mine = np.flatnonzero((home == j) == near)
                if below is None or not len(mine):
                    continue
                if not near:
                    d = distance[mine]
                    gap = np.maximum(branch.nearest[:, j] - d, d - branch.farthest[:, j]).max(axis=1)
                    slack = _ERROR * (d.max(axis=1) + branch.farthest[:, j].max())
                    mine = mine[np.maximum(gap - slack, 0) ** 2 * (1 - _ERROR) <= best[rows[mine]]]
                visit(below, rows[mine])

    if len(vectors):
        visit(tree, np.arange(len(vectors)))
    return number, best


def _integers(column: pa.Array) -> np.ndarray:
    """Vectors as rows of parts of integers."""
    numbers = matrix(column)
    if len(numbers) and (np.abs(numbers).max() > LARGEST or numbers.shape[1] % PARTS):
        raise ValueError(f"vectors need components up to {LARGEST} and a length that {PARTS} divides")
    return np.floor(numbers * SCALE).astype(np.int64).reshape(len(numbers), PARTS, numbers.shape[1] // PARTS)


def _refined(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means of the parts nearest to them, rounded down; unused ones stay."""
    width = books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [plant(book, np.arange(len(book))) for book in books]
        total = np.zeros((PARTS, len(books[0]), width + 1), np.int64)
        for batch in batches:
            parts = _integers(batch.column("vector"))
            for p, (book, tree) in enumerate(zip(books, trees)):
                number, _ = nearest_entries(book, tree, parts[:, p])
                np.add.at(total[p], number, np.column_stack([parts[:, p], np.ones(len(parts), np.int64)]))
        p, e = np.nonzero(total[:, :, -1])
        columns = [p, e, *total[p, e].T]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["part", "entry", *(f"s{k}" for k in range(width)), "n"])

    names = [f"s{k}" for k in range(width)]
    partial = rows.select("vector").mapInArrow(sums, f"part long, entry long, {', '.join(f'{s} long' for s in names)}, n long")
    out = [book.copy() for book in books]
    for r in partial.groupBy("part", "entry").agg(*(F.sum(s).alias(s) for s in names), F.sum("n").alias("n")).collect():  # PARTS x ENTRIES rows at most
        out[r.part][r.entry] = [r[s] // r.n for s in names]
    return out


def fit_codebooks(rows: DataFrame) -> list[np.ndarray]:
    """A codebook for each part position, from `rows` (id, vector); it starts from the smallest ids."""
    first = rows.orderBy("id", "vector").limit(ENTRIES).toArrow().column("vector").combine_chunks()
    start = _integers(first)
    books = [start[:, p].copy() for p in range(PARTS)]
    for _ in range(ROUNDS if len(start) else 0):
        books = _refined(rows, books)
    return books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, in decimal and separated by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """For each vector its `code`, two hex digits a part, and `error`, the squared distance to what the code stands for; and the codebooks.

    Rows whose vector is null, empty, or holds a null, NaN or infinite component are
    left out.  Columns named in `keep` stay.  Repeated rows count each time; an empty
    table gives empty codebooks.
    """
    clean = vectors.where(is_finite(vector_col))
    rows = clean.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.struct(*(F.col(k) for k in keep), F.lit(0).alias("_")).alias("others"))
    books = fit_codebooks(rows)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [plant(book, np.arange(len(book))) for book in books]
        for batch in batches:
            parts = _integers(batch.column("vector"))
            codes, error = np.zeros((len(parts), PARTS), np.uint8), np.zeros(len(parts), np.int64)
            for p, (book, tree) in enumerate(zip(books, trees)):
                codes[:, p], far = nearest_entries(book, tree, parts[:, p])
                error += far
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string()), pa.array(error), batch.column("others")],
                names=["id", "code", "error", "others"])

    kinds = dict(rows.dtypes)
    out = rows.mapInArrow(coded, f"id {kinds['id']}, code string, error long, others {kinds['others']}")
    return out.select(F.col("id").alias(id_col), "code", "error", *(F.col(f"others.`{k}`").alias(k) for k in keep)), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of each one's label and a digest of the codebooks."""
    coded, books = compress(read_documents(spark, data_dir, "embeddings"), keep=("label",))
    coded = stored(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
