"""A quality score learned from labelled documents.

Shares and lengths that describe a document pass through random Fourier
features, which approximate a Gaussian kernel, into a ridge regression.  Each
partition sums its part of the normal equations; only the sums, whose size is
fixed by the number of features, meet.  Isotonic regression on labelled
documents kept out of the fit then turns the output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.statistics import with_statistics
from wayfarer.llm.storage import read_documents, stored

#: Random features, and steps of the score between which calibration doesn't tell scores apart.
N_FEATURES, SCORE_STEPS = 192, 2000
RIDGE = 1.0
#: Score from which a document is taken as good.
GOOD_FROM = 0.3


def describe(s: str = "statistics") -> Column:
    """The inputs of the score as an array of doubles, from the struct column of document statistics."""
    c = lambda name: F.col(f"{s}.{name}")
    words, chars = F.greatest(c("n_words"), F.lit(1)), F.greatest(c("n_chars"), F.lit(1))
    share = lambda name: F.least(c(name) / words, F.lit(3.0))
    return F.array(
        F.log1p(c("n_words")) / 2, F.least(c("word_chars") / words, F.lit(20.0)) / 2, 3 * share("n_symbols"), 4 * share("n_capital_words"),
        6 * share("n_bare_words"), 3 * share("n_marks"), F.log1p(c("n_distinct_words") / F.sqrt(words)) * 2, 3 * share("n_repeat_words"),
        3 * c("n_dup_lines") / c("n_lines"), 3 * c("n_upper") / chars, share("n_digits"), 3 * share("n_long_words"),
        F.log1p(words / c("n_lines")) / 2,
    ).cast("array<double>")


@dataclass
class QualityModel:
    turn: np.ndarray  # input, feature
    shift: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw output
    levels: np.ndarray  # probability there

    def features(self, inputs: np.ndarray) -> np.ndarray:
        """Random Fourier features of input rows, and a constant."""
        waves = np.cos(inputs @ self.turn + self.shift) * np.sqrt(2 / len(self.shift))
        return np.hstack([waves, np.ones((len(inputs), 1))])

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        return self.features(inputs) @ self.weights

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(inputs), self.steps, self.levels)


def _inputs(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(x: np.ndarray, total: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing probabilities at ascending `x` by pooling neighbours that are out of order.

    `total` and `good` count the labelled rows at each x.  One notional row of
    each label in every pool keeps probabilities off 0 and 1; between the pools'
    centres the caller interpolates, so that scores keep their order.
    """
    pools: list[list[float]] = []  # rows, good rows, sum of x
    for at, n, g in zip(x, total, good):
        pools.append([n, g, at * n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    table = np.array(pools)
    levels = np.maximum.accumulate((table[:, 1] + 0.5) / (table[:, 0] + 1))
    centres = table[:, 2] / table[:, 0]
    return np.array([centres[0] - 1, *centres, centres[-1] + 1]), np.array([levels[0] / 2, *levels, (1 + levels[-1]) / 2])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on `labelled`: `inputs array<double>`, `good int` (0 or 1) and `calibrate boolean`.

    Rows to calibrate on take no part in the fit.  Without any rows the score is
    the raw output, 0.
    """
    labelled = labelled.where(F.col("good").isNotNull())
    width = len(labelled.select("inputs").first()[0]) if not labelled.isEmpty() else 1
    draw = np.random.default_rng(seed)
    model = QualityModel(draw.normal(0, 0.6, (width, N_FEATURES)), draw.uniform(0, 2 * np.pi, N_FEATURES), np.zeros(N_FEATURES + 1),
                         np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_inputs(batch.column("inputs")))
                total += x.T @ np.column_stack([x, batch.column("good").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "terms"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "terms": [np.sum(np.stack(rows["terms"].to_numpy()), axis=0)]})

    parts = labelled.where(~F.col("calibrate")).select("inputs", "good").mapInArrow(sums, "row int, terms array<double>")
    rows = parts.groupBy("row").applyInPandas(add, "row int, terms array<double>").collect()  # fixed by N_FEATURES
    if rows:
        normal = np.array([r.terms for r in sorted(rows, key=lambda r: r.row)])
        model.weights = np.linalg.solve(normal[:, :-1] + RIDGE * np.eye(len(normal)), normal[:, -1])

    @F.pandas_udf("double")
    def raw(inputs: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(inputs.to_numpy()))) if len(inputs) else pd.Series([], dtype=float)

    step = F.round(F.least(F.greatest(raw("inputs"), F.lit(-1.0)), F.lit(2.0)) * SCORE_STEPS) / SCORE_STEPS
    held = labelled.where("calibrate").select(step.alias("x"), "good").groupBy("x").agg(F.count("*"), F.sum("good"))
    table = np.array([tuple(r) for r in held.collect()], float).reshape(-1, 3)  # at most 3 * SCORE_STEPS rows
    table = table[np.argsort(table[:, 0])]
    model.steps, model.levels = isotonic(table[:, 0], table[:, 1], table[:, 2])
    return model


def score_quality(docs: DataFrame, model: QualityModel, inputs: str = "inputs") -> Column:
    """The score, 0 to 1, of the input arrays in column `inputs` of `docs`."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy()))) if len(rows) else pd.Series([], dtype=float)

    return score(docs[inputs])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids, told by checksum, never teaches the model."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    measured = stored(with_statistics(docs).select("doc_id", describe().alias("inputs")), "document-inputs")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_documents(spark, data_dir, "labels").where(fold != 0).select("doc_id", F.col("quality").cast("int").alias("good"))
    labelled = stored(measured.join(labels, "doc_id").select("inputs", "good", (fold == 4).alias("calibrate")), "labelled-inputs")
    score = score_quality(measured, fit_quality(labelled))
    return measured.select("doc_id", (fold == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
