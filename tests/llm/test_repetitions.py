"""Repeated stretches against a plain search of all periods, on word loops made up for the tests."""

import random
import re

import numpy as np
import pytest

from wayfarer.llm.repetitions import find_runs, repeated_stretches
from wayfarer.llm.textarrays import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """(first word, period, end) of every run."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, q, end) for (start, end), q in found.items())


def collapsed(words, runs):
    gone = {i for start, q, end in runs for i in range(start + q, end)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_random_loops(seed):
    draw = random.Random(seed)
    texts = []
    for _ in range(draw.randint(1, 8)):
        text = []
        while draw.random() < 0.85 and len(text) < 300:
            unit = [draw.randint(0, draw.choice([1, 2, 5, 30])) for _ in range(draw.randint(1, 9))]
            text += (unit * draw.randint(1, 12))[: draw.randint(1, 80)]
        texts.append(text)
    firsts = np.cumsum([0, *map(len, texts)])
    text, start, end, q = find_runs(mix(np.array([w + 7 for t in texts for w in t], np.uint64)), firsts)
    for i, words in enumerate(texts):
        mine = text == i
        assert list(zip((start - firsts[i])[mine].tolist(), q[mine].tolist(), (end - firsts[i])[mine].tolist())) == plain_runs(words)


def test_rows_keep_their_runs_and_collapsed_text(spark, docs, no_docs, texts):
    odd = {1000: "la " * 5, 1001: "la " * 6, 1002: "a\tb\n" * 4 + " a b", 1003: "x é 日 " * 2000 + "end", 1004: " " * 50}
    more = spark.createDataFrame([(i, t, None, "x", 1, "y") for i, t in odd.items()], docs.schema)
    got = repeated_stretches(docs.union(more).union(more)).collect()  # repeated rows
    assert len(got) == len(texts) + 2 * len(odd)
    for r in got:
        text = {**texts, **odd}[r.doc_id]
        words = WORD.findall(text or "")
        if len(words) < 7000:
            runs = plain_runs(words)
            assert [(x.start, x.period, x.start + x.length) for x in r.runs] == runs and r.collapsed == collapsed(words, runs)
    assert repeated_stretches(no_docs).count() == 0
    assert next(r for r in got if r.doc_id == 1003).collapsed == "x é 日 end"
    assert repeated_stretches(docs, "id").select("id").distinct().count() == 1
