"""Counts against plain Python, and the verdicts on labelled documents."""

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from wayfarer.llm.page_text import extract_text, main_text, read_page, shared_lines
from wayfarer.llm.quality_classifier import quality_scores
from wayfarer.llm.quality_rules import document_quality, keep_good
from wayfarer.llm.statistics import with_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count(text):
    words = WORD.findall(text)
    windows = collections.defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    again = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), len(text), len(set(words))


def test_counts_match_a_plain_count(docs, no_docs, texts):
    got = {r.doc_id: r.statistics for r in with_statistics(docs).collect()}
    for i, text in texts.items():
        s = got[i]
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words, s.n_chars, s.n_distinct_words) == count(text or "")
    assert with_statistics(no_docs).count() == 0


def test_rules_agree_with_labels(spark, sf01, no_docs):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    seen = document_quality(spark, sf01).where("NOT base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in seen) >= 0.98 * len(seen)
    assert sum(r.quality and not r.kept for r in seen) == 0
    assert keep_good(no_docs).count() == 0


def test_scores_agree_with_labels_that_the_model_never_saw(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    seen = quality_scores(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert len(seen) > 50 and sum(r.predicted == r.quality for r in seen) >= 0.95 * len(seen)
    assert all(0 <= r.score <= 1 for r in seen)


def test_pages_lose_what_their_neighbours_share(spark):
    page = "<html><body><div>Site name</div><h1>Title {0}</h1><p>Body {0}: a &lt; b<br>and &amp; so on<p>Next<script>var x='</p>'</script><form>Mail</form>" \
           "<div class='comments'><p>first!</p></div><p>All rights reserved"
    article = "<nav>Menu</nav><article><h1>T</h1><p>One\n  two</p><p>One\n two</p><aside>ad</aside></article><div>Other</div>"
    rows = [(i, f"http://host/a/{i}", page.format(i)) for i in range(4)] + [(8, "http://host/b", article), (9, None, None), (10, "::", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_text(pages.withColumn("host", F.lit(1))).collect()}
    assert got[8] == "T\nOne two\nOne two" and got[9] == got[10] == ""
    assert [got[i] for i in range(4)] == [f"Title {i}\nBody {i}: a < b and & so on" for i in range(4)]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Site name</div><p>Body {0}<p>All rights reserved"
    urls = ["http://host/a", "http://host/a", "http://host/a?from=mail", "http://host/b", "http://host/b", "http://other/a", "http://other/a"]
    rows = [(i, url, page.format(url[:13])) for i, url in enumerate(urls)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)).collect()}
    assert [got[i] for i in range(5)] == ["Body http://host/a"] * 3 + ["Body http://host/b"] * 2
    assert got[5] == got[6] == "Site name\nBody http://other/\nAll rights reserved"  # nothing to compare with


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="layout has-sidebar"><article><p>Text</article></div>', "Text"),
    ('<div class="sidebar"><article><header><h1>Title</h1></header><p>Text</article><p>Menu</div>', "Title\nText"),
    ('<div id="search"><p>Menu<main><p>Text</main></div>', "Text"),
    ('<body><form id="page"><p>Menu</p><article><p>Text</article><div class="related-posts"><article>Other</article></div></form>', "Text"),
    ('<article><p>Text<section id="related-work"><h2 id="comments">Work</h2></section><section id="discussion">End</section></article>', "Text\nWork\nEnd"),
    ('<article><p>Text<form>Mail</form><div class="comment-list"><article>First</article></div><article class="comment">Second</article></article>', "Text"),
    ('<div class="sidebar"><article>Other</article></div><article>Text</article>', "Text"),
    ('<div>Text</div><section class="comments"><article>First</article></section><div class="site-footer">Imprint</div>', "Text"),
])
def test_articles_count_whatever_their_wrapper_is_called(html, text):
    assert main_text(read_page(html), []) == text


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines(list("abcxd"), list("zabdcd")) in ({0, 1, 2, 4}, {0, 1, 4})
    assert len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4 and shared_lines([], ["a"]) == set()
