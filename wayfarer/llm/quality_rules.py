"""Quality rules that vote, weighed by weak supervision.

Each rule looks at one property of a document and votes good, votes bad or
abstains.  No rule is trusted outright: expectation-maximisation estimates from
the votes of all documents how often each rule votes each way on good and on bad
documents, and every document gets the posterior probability that it is good.

The votes of the whole corpus are summarised as counts of vote patterns.  Their
number depends on the number of rules, not on the corpus, so the estimation
itself is a small calculation on exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.statistics import with_statistics
from wayfarer.llm.storage import read_documents, stored, unused_name

GOOD, BAD, ABSTAIN = 1, -1, 0
#: Texts with fewer words tell a rule about shares too little; they fail outright in `base_failed`.
MIN_WORDS = 20
#: Percentage of words in repeated passages above which a document fails outright.
MAX_REPEATED = 30


def _bad(shown: Column) -> Column:
    """A vote against the document where a defect shows; its absence alone is no vote for it."""
    return F.when(shown, BAD).otherwise(ABSTAIN)


def rules(s: str = "statistics") -> dict[str, Column]:
    """The vote of each rule, from the struct column `s` of document statistics."""
    c = lambda name: F.col(f"{s}.{name}")
    words = F.greatest(c("n_words"), F.lit(1))
    share = lambda name: c(name) / words
    length = share("word_chars")
    return {
        "symbols": _bad(share("n_symbols") >= 0.2),
        "capitals": _bad(share("n_capital_words") >= 0.4),
        "wordless_tokens": _bad(share("n_bare_words") >= 0.2),
        "marks": _bad(share("n_marks") >= 0.6),
        "word_length": _bad(~length.between(2, 15)),
        # Different words grow about as the root of the length, in short and long texts alike.
        "vocabulary": _bad(c("n_distinct_words") / F.sqrt(words) < 2),
        "repeated_passages": _bad(share("n_repeat_words") >= 0.25),
        "repeated_lines": _bad(c("n_dup_lines") / c("n_lines") >= 0.4),
        "plain_prose": F.when(
            (share("n_symbols") < 0.05) & (share("n_capital_words") < 0.1) & (share("n_bare_words") < 0.08)
            & (share("n_marks") < 0.2) & length.between(3, 10), GOOD).otherwise(ABSTAIN),
        "rich_vocabulary": F.when(
            (c("n_distinct_words") / F.sqrt(words) >= 3.5) & (share("n_repeat_words") < 0.05)
            & (share("n_symbols") < 0.05) & (share("n_capital_words") < 0.1), GOOD).otherwise(ABSTAIN),
    }


@dataclass
class VoteModel:
    """How often the votes of each rule are right."""

    accuracy: np.ndarray

    def weights(self) -> np.ndarray:
        """What a vote of each rule adds to, or takes from, the log odds of a good document."""
        return np.log(self.accuracy / (1 - self.accuracy))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> VoteModel:
    """Estimate how reliable each rule is from vote patterns (rows of -1, 0, 1) and their counts.

    Before any vote a document is as likely good as bad; an estimated share would
    let the many good documents outvote the rules.  Rules start as right 19 times
    in 20 and never count as worse than chance, so that a vote keeps its meaning;
    ten notional votes smooth each estimate.
    """
    model = VoteModel(np.full(patterns.shape[1], 0.95))
    cast = np.abs(patterns).T @ counts
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-patterns @ model.weights()))
        right = np.where(patterns == GOOD, good[:, None], 0) + np.where(patterns == BAD, 1 - good[:, None], 0)
        accuracy = np.clip((right.T @ counts + 9.5) / (cast + 10), 0.5, 0.9999)
        moved = np.abs(accuracy - model.accuracy).max()
        model = VoteModel(accuracy)
        if moved < 1e-9:
            break
    return model


def learn_rules(docs: DataFrame, statistics: str = "statistics") -> VoteModel:
    """Fit the vote model on the votes of all rows of `docs`."""
    votes = docs.select(*(v.alias(f"v{i}") for i, v in enumerate(rules(statistics).values())))
    found = votes.groupBy(*votes.columns).count().collect()  # at most 3 to the number of rules
    table = np.array([tuple(r) for r in found], float).reshape(len(found), len(votes.columns) + 1)
    return fit_votes(table[:, :-1], table[:, -1])


def quality_verdict(model: VoteModel, statistics: str = "statistics") -> dict[str, Column]:
    """Columns `base_failed`, `p_good` (posterior that the document is good) and `kept`."""
    c = lambda name: F.col(f"{statistics}.{name}")
    odds = F.lit(0.0)
    for vote, weight in zip(rules(statistics).values(), model.weights()):
        odds = odds + vote * float(weight)
    failed = (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > MAX_REPEATED * c("n_words"))
    p_good = 1 / (1 + F.exp(-odds))
    return {"base_failed": failed, "p_good": p_good, "kept": ~failed & (p_good >= 0.5)}


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of `docs` whose text passes, with their own columns only.

    Nothing is shuffled but vote counts: the texts are read twice instead, once to
    learn the rules and once to apply them.  Null, empty and very short texts fail.
    """
    into = unused_name(docs, "statistics")
    measured = with_statistics(docs, text_col, into)
    model = learn_rules(measured, into)
    return measured.where(quality_verdict(model, into)["kept"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, with the counts it rests on."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    measured = stored(with_statistics(docs).drop("text"), "document-statistics")
    verdict = quality_verdict(learn_rules(measured))
    return measured.select(
        "doc_id", *(f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        *(v.alias(name) for name, v in verdict.items()))
