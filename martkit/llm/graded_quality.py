"""A quality classifier for graded ratings: ordinal regression on hashed text.

One set of weights gives each text a score; ordered thresholds cut the scores into
grades.  The probability of a grade above k is the logistic function of the score
less threshold k, which yields an expected grade and the chance of a good one.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
#: The model is fitted on this many rated documents at most; it scores all of them.
MAX_RATED = 10_000

_tokens = re.compile(r"\w+|[^\w\s]+").findall


def _shape(text: str) -> list[str]:
    """How many words are repeated, in capitals, marks alone or followed by marks, in steps of a sixteenth.

    A feature says "at least so many", so a text has all steps up to its own.
    """
    words = text.split()
    if not words:
        return []
    counts = {"repeated": sum(map(eq, words, words[1:])), "used before": len(words) - len({*words}),
              "capitals": sum(w.isupper() and len(w) > 1 for w in words),
              "marked": sum(not w[-1].isalnum() for w in words),
              "marks": sum(not w[0].isalnum() and not w[-1].isalnum() for w in words)}
    return [f" {name} {step}" for name, n in counts.items() for step in range(1, 16 * n // len(words) + 1)]


def features(text: str | None) -> np.ndarray:
    """The buckets of the distinct words and runs of marks in the whole text, and of its shape."""
    digest, text = xxhash.xxh3_64_intdigest, text or ""
    found = {*_tokens(text.lower()), *_shape(text)}
    return np.unique(np.array([digest(t) % BUCKETS for t in found], np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel:
    """Cumulative-link regression; ``thresholds`` has one value fewer than there are grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.15,
            penalty: float = 1e-4) -> OrdinalModel:
        """Fits grades 0, 1, ... by Adam on all rows at once; texts without features are left out."""
        used = [i for i, row in enumerate(rows) if len(row)]
        rows, grades = [rows[i] for i in used], np.asarray(grades)[used]
        top = int(grades.max(initial=1))
        shares = np.clip([(grades <= k).mean() if used else 0.5 for k in range(top)], 0.01, 0.99)
        thresholds = np.log(shares / (1 - shares))
        # The gaps between thresholds are fitted as logarithms, which keeps them in order.
        free = np.concatenate([np.zeros(BUCKETS), thresholds[:1], np.log(np.maximum(np.diff(thresholds), 0.01))])
        if not used:
            return cls(free[:BUCKETS], thresholds)
        sizes = np.array([len(r) for r in rows])
        columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
        # A bucket seen in one text only would explain that text's grade and no other's.
        shared = np.bincount(columns, minlength=BUCKETS)[columns] > 1
        columns, owner = columns[shared], owner[shared]
        scale = 1 / np.sqrt(sizes)
        mean, square = np.zeros_like(free), np.zeros_like(free)
        for step in range(1, steps + 1):
            weights, gaps = free[:BUCKETS], np.exp(free[BUCKETS + 1:])
            thresholds = free[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)])
            score = np.bincount(owner, weights[columns], len(rows)) * scale
            bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
            upper, lower = _sigmoid(bounds[grades + 1] - score), _sigmoid(bounds[grades] - score)
            chance = np.maximum(upper - lower, 1e-9)
            by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            slope = (by_upper - by_lower) / len(rows)  # of the loss by the score
            by_threshold = (np.bincount(grades, by_lower, top + 1)[1:]
                            - np.bincount(grades, by_upper, top + 1)[:-1]) / len(rows)
            tail = np.cumsum(by_threshold[::-1])[::-1]
            gradient = np.concatenate([
                np.bincount(columns, (slope * scale)[owner], BUCKETS) + penalty * weights,
                tail[:1], tail[1:] * gaps])
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient ** 2
            free = free - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        gaps = np.exp(free[BUCKETS + 1:])
        return cls(free[:BUCKETS], free[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)]))

    def above(self, row: np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, above 1, and so on."""
        score = self.weights[row].sum() / np.sqrt(max(1, len(row)))
        return _sigmoid(score - self.thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """A model of ``grade`` (0, 1, ...) in ``ratings`` from the ``text`` that ``docs`` has for its doc_id.

    At most ``max_rated`` ratings are used.  They are chosen by a hash of the id before any text
    is read, so the sample is the same in every run.  Null ids, grades and texts are left out.
    """
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    sample = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated))
    rated = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = rated.select("doc_id", "grade", F.arrow_udf(hashed, "array<int>")("text").alias("row")).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    return OrdinalModel.fit([np.array(r, np.int32) for r in rows["row"].to_pylist()],
                            np.array(rows["grade"].to_pylist(), int))


def grade_of(text: Column, model: OrdinalModel) -> Column:
    """A struct of ``expected`` (the mean grade) and ``top`` (the chance of the best grade)."""
    def grade(texts: pa.Array) -> pa.Array:
        chances = np.array([model.above(features(t.as_py())) for t in texts]).reshape(len(texts), -1)
        return pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(chances[:, -1])],
                                          ["expected", "top"])

    return F.arrow_udf(grade, "expected double, top double")(text)
