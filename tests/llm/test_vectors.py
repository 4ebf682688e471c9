"""Neighbour search and vector codes against plain numpy, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from wayfarer.llm import neighbours
from wayfarer.llm.neighbours import nearest_vectors
from wayfarer.llm.vector_codes import LEAF, compress, digest, nearest_entries, plant

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, found int, others int"
DIMS = 16


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    around = draw.normal(size=(6, DIMS))
    vectors = {i: (around[i % 6] + draw.normal(size=DIMS) * 0.7).astype(np.float32).tolist() for i in range(1500)}
    for i in range(40):
        vectors[2000 + i] = vectors[7]  # more copies of one vector than neighbours are asked for
    vectors |= {3000: None, 3010: [0.0] * DIMS, 3020: [math.nan] * DIMS, 3030: [None] + [1.0] * (DIMS - 1), 3040: [math.inf] * DIMS, 3050: []}
    return [(i, v, None if i % 5 == 0 else i % 3, "x", "y", 1, 2) for i, v in vectors.items()]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def true_neighbours(rows, query, near):
    query_vector = np.array(next(r[1] for r in rows if r[0] == query), float)
    score = lambda v: float(np.dot(v, query_vector) / np.linalg.norm(v) / np.linalg.norm(query_vector))
    others = sorted((-round(score(np.array(r[1], float)), 12), r[0]) for r in usable(rows) if r[0] != query and any(r[1]))
    return [(i, -s) for s, i in others[:near]]


@pytest.mark.parametrize("block", [neighbours.BLOCK, 50])
def test_most_nearest_vectors_are_found(table, rows, monkeypatch, block):
    monkeypatch.setattr(neighbours, "LEAF", 40)
    monkeypatch.setattr(neighbours, "BLOCK", block)
    got = {}
    for r in nearest_vectors(table, "vec_id % 10 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [r[0] for r in usable(rows) if r[0] % 10 == 0 and any(r[1])]
    assert sorted(got) == sorted(queries) and all(len(x) == 5 for x in got.values())
    hits = 0
    for q in queries:
        want = dict(true_neighbours(rows, q, 5))
        hits += sum(i in want for i, _ in got[q])
        assert all(abs(s - want[i]) < 1e-9 for i, s in got[q] if i in want)
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 5 * len(queries)
    assert [i for i, _ in got[2010]] == [7, 2000, 2001, 2002, 2003]  # of equal vectors the smallest ids


def test_few_vectors_have_few_neighbours(spark, table):
    assert nearest_vectors(table.where("false"), "true").count() == 0
    assert nearest_vectors(table.where("vec_id = 3"), "true").count() == 0
    few = table.where("vec_id IN (1, 2, 3) OR vec_id >= 3000")
    few = few.union(few)  # repeated rows count once
    assert [tuple(r)[:2] for r in nearest_vectors(few, "vec_id = 2").collect()] == [(2, 1), (2, 2)]


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = sorted(usable(rows))
    whole = np.array([[math.floor(256 * x) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    near = lambda: ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        number = near().argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]):
            if (number[:, p] == e).any():
                books[p, e] = whole[number[:, p] == e, p].sum(axis=0) // (number[:, p] == e).sum()
    return {r[0]: (bytes(n.tolist()).hex(), int(d)) for r, n, d in zip(kept, near().argmin(axis=2), near().min(axis=2).sum(axis=1))}, books


def test_codes_match_a_plain_search(table, rows):
    coded, books = compress(table, keep=("label", "id"))
    want, plain = plain_codes(rows)
    got = coded.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.vec_id: r.label for r in got} == {r[0]: r[2] for r in rows if r[0] in want}
    assert digest(books) == digest(list(plain))
    none, books = compress(table.where("embedding IS NULL"))
    assert none.count() == 0 and digest(books) == digest([])


def test_tree_finds_the_lowest_of_equally_near_entries():
    draw = np.random.default_rng(8)
    for spread, size in ((2, 64), (5, 64), (300, 64), (1, 9), (10**7, 200), (3, LEAF), (4, 1)):
        book, vectors = draw.integers(-spread, spread, (size, 3)), draw.integers(-spread, spread, (500, 3))
        squares = ((vectors[:, None] - book[None]) ** 2).sum(axis=2)
        number, best = nearest_entries(book, plant(book, np.arange(size)), vectors)
        assert (number == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()
