"""Copies, lines, long strings and benchmark items against plain comparisons of everything with everything."""

import random
import re

from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.decontamination import drop_contaminated, find_items
from wayfarer.llm.line_dedup import SeenTwice, _suspects, drop_repeated_lines
from wayfarer.llm.near_copies import bits_apart, near_copies, one_of_each, sketch
from wayfarer.llm.quality_rules import keep_good
from wayfarer.llm.repeats import LENGTH, drop_repeated_strings

SPACE = " \t\n\v\f\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_of(sets):
    """The smallest id that each set reaches, by comparing all with all."""
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_copies_are_those_of_a_full_comparison(docs, no_docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = groups_of(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_copies(no_docs).count() == 0


def test_no_link_is_lost_in_large_families_around_the_limit(spark):
    draw, made = random.Random(1), []
    notice = [f"notice{k}" for k in range(60)]  # a passage that half of the families share
    for family, (n, changed) in enumerate([(30, 0.03), (80, 0.03), (200, 0.025), (200, 0.03), (600, 0.025), (600, 0.03)]):
        for _ in range(50):
            own = [f"f{family}w{k}" if draw.random() > changed else f"x{draw.random()}" for k in range(n)]
            made.append(" ".join((notice if family % 2 else []) + own))
    draw.shuffle(made)
    got = {r.id: r.component_id for r in near_copies(spark.createDataFrame(list(enumerate(made)), "id long, text string"), "id").collect()}
    want = groups_of({i: shingles(t) for i, t in enumerate(made)})
    assert got == want and 6 < len(set(want.values())) < 290


def test_sketches_never_differ_in_more_bits_than_the_sets_in_members():
    import numpy as np

    draw = np.random.default_rng(1)
    for n, m in ((40, 50), (60, 70), (500, 620), (3000, 2500)):
        base = draw.integers(0, 1 << 62, max(n, m) + 50, dtype=np.uint64)
        a, b = np.sort(base[:n]), np.sort(base[50 : 50 + m])
        bits, _, _ = sketch(np.concatenate([a, b]), np.array([0, n, n + m]))
        assert 0 < bits_apart(*bits) <= len(set(a.tolist()) ^ set(b.tolist()))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 120)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 120)}, 300: 300, 301: 300}


def test_lines_stay_with_their_first_document(docs, no_docs, texts):
    key = lambda line: lower(line.strip(SPACE))
    held = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(held[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert len(got) == len(texts) and sum(r.n_dropped for r in got.values()) > 20
    assert drop_repeated_lines(no_docs).count() == 0


def test_few_single_lines_are_suspected_in_a_large_corpus(spark):
    import numpy as np

    lines = spark.range(120_000).selectExpr("id", "transform(sequence(id * 100, id * 100 + 99), x -> xxhash64(x)) AS keys")
    some = np.array([r["keys"] for r in lines.where("id % 100 = 0").collect()]).ravel().view(np.uint64)
    assert SeenTwice.holds(_suspects(lines), some).mean() < 0.1


def test_long_strings_stay_where_they_start_first(docs, no_docs, texts):
    seen, got = set(), {r.doc_id: r for r in drop_repeated_strings(docs).collect()}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if data[at : at + LENGTH] in seen:
                gone[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(data[at : at + LENGTH])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (kept, len(data), sum(gone), runs)
    assert len(got) == len(texts) and drop_repeated_strings(no_docs).count() == 0


def test_repeated_rows_lose_nothing(spark, docs):
    passage = "some words that two documents have in common and that go on for more than a hundred bytes, so that they count as repeated"
    rows = [(1, f"first {passage}"), (1, f"first {passage}"), (2, f"{passage} second"), (3, f"third {passage}"), (None, passage)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, bytes(r.kept).decode()) for r in drop_repeated_strings(frame).collect())
    assert got == [(0, 0, passage), (1, 0, rows[0][1]), (1, 0, rows[0][1]), (2, 0, rows[2][1]), (3, len(passage), "third ")]
    lines = {(r.doc_id, r.n_dropped) for r in drop_repeated_lines(frame.union(frame.selectExpr("doc_id + 10", "text"))).collect()}
    assert lines == {(1, 0), (2, 0), (3, 0), (None, 0), (11, 1), (12, 1), (13, 1)}
    groups = {(r.doc_id, r.component_id) for r in near_copies(docs.union(docs)).collect()}
    assert groups == {(r.doc_id, r.component_id) for r in near_copies(docs).collect()}


def test_columns_with_names_of_the_operators_own_stay(docs):
    named = docs.selectExpr("*", "doc_id + 1 AS _id", "'a' AS _repeated", "'b' AS repeated", "'c' AS owner", "'d' AS _statistics")
    for changed in (drop_repeated_lines(named).drop("n_dropped"), keep_good(named)):
        assert set(changed.columns) == set(named.columns)
        assert {(r._id - r.doc_id, r._repeated, r.repeated, r.owner, r._statistics, r.statistics) for r in changed.collect()} <= {(1, "a", "b", "c", "d", "y")}


def test_items_are_found_wherever_they_hide(spark, docs, no_docs, texts):
    words = texts[400].split(" ")
    items = [(1, " ".join(words[20_000:20_040])), (2, " ".join(words[50:62])), (3, "TWO words"), (4, None), (5, ""), (6, "not there at all, not anywhere"),
             (7, " ".join([*words[100:130], "something", "else"]))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_shared for r in find_items(docs, frame).collect()}
    want = {}
    for item, text in items:
        own = shingles(text)
        for i, t in texts.items():
            n = len(own & shingles(t))
            if own and len(lower(text).split()) >= 5 and n >= 0.75 * len(own):
                want[i, item] = n
    assert got == want | {(4, 3): 1, (5, 3): 1} and (400, 1) in want and (400, 7) in want
    clean = drop_contaminated(docs, frame)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {i for i, _ in got} and clean.columns == docs.columns
    assert find_items(no_docs, frame).count() == 0 and find_items(docs, frame.where(F.lit(False))).count() == 0
