"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products, found by threshold joins in the manner of L2AP.  Each batch of
rows gets an inverted index: for every dimension, the components of the rows that index it.
By the Cauchy-Schwarz inequality the trailing dimensions of a row add at most the product of
the remaining norms, so a row omits those that can't reach the threshold by themselves.
Partial scores are added up from the index, pairs whose remaining norms can't lift them to the
threshold are pruned, and only the others get exact scores.

A join fills *windows*: the best few rows of an anchor within a range of scores.  It starts
with a high threshold, under which few pairs are left, and lowers it for those windows alone
that aren't full.  The last threshold is the window's lower end, so every window is exact.

Rows stay where they are.  Anchors meet them in blocks of a fixed size, and each task hands on
no more rows for a window than it needs, however many copies of a vector there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.sources.storage import saved

#: Thresholds, as shares of the highest score expected in a window; None is the window's lower end.
SHARES = (0.8, 0.4, None)
#: Windows sent to the workers at once; with their vectors, about 32 MB at 64 dimensions.
WINDOWS_AT_ONCE = 1 << 16
#: Dimensions that are added up between two looks at the remaining norms.
STRIDE = 8
#: Scores held at once while a batch is joined.
PAIRS_AT_ONCE = 1 << 18
#: Larger components would make scores inexact.
LARGEST = 1 << 22
UNBOUNDED = 1 << 62


def _left(vectors: np.ndarray) -> np.ndarray:
    """For each vector and dimension, the norm of what follows from there; 0 at the end."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, 1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


class InvertedIndex:
    """The components of ``rows`` by dimension, for finding pairs that score ``threshold`` or more.

    ``left`` has the largest remaining norm of any query from each dimension on.
    """

    def __init__(self, rows: np.ndarray, left: np.ndarray, threshold: float):
        steps = np.append(np.arange(0, rows.shape[1], STRIDE), rows.shape[1])
        rows_left = _left(rows)
        omitted = rows_left[:, steps] * left[steps] * (1 + 1e-9) < threshold
        indexed = np.where(omitted.any(1), steps[omitted.argmax(1)], rows.shape[1])
        self.order = np.argsort(-indexed, kind="stable")
        self.rows, self.indexed = rows[self.order], indexed[self.order]
        self.rows_left = rows_left[self.order, self.indexed]
        self.postings = [(d, np.ascontiguousarray(self.rows[:np.count_nonzero(indexed > d), d:d + STRIDE].T))
                         for d in steps[:-1]]

    def pairs(self, queries: np.ndarray, left: np.ndarray, thresholds: np.ndarray):
        """Query, row and exact score of each pair that reaches the query's threshold."""
        scores = np.zeros((len(queries), len(self.rows)))
        for d, posting in self.postings:
            scores[:, :posting.shape[1]] += queries[:, d:d + STRIDE] @ posting
        most = scores + left[:, self.indexed] * self.rows_left * (1 + 1e-9) + 1e-6
        query, row = np.nonzero(most >= thresholds[:, None])
        score = scores[query, row]
        partial = np.flatnonzero(self.indexed[row] < self.rows.shape[1])
        for at in np.array_split(partial, len(partial) // 32768 + 1):
            score[at] = np.einsum("ij,ij->i", queries[query[at]], self.rows[row[at]])
        reached = score >= thresholds[query]
        return query[reached], self.order[row[reached]], score[reached]


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST} either way")
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


class _Windows:
    """Open windows by anchor: windows of one anchor share its scores."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("anchor_id").combine_chunks()
        names = ("anchor_id", "window", "label", "low", "high", "threshold")
        self.anchor, self.window, self.label, self.low, self.high, self.threshold = (
            table[n].to_numpy() for n in names)
        _, self.first, self.count = np.unique(self.anchor, return_index=True, return_counts=True)
        self.vectors = _matrix(table["vector"].combine_chunks().take(pa.array(self.first)))
        self.left = _left(self.vectors)
        self.lowest = np.minimum.reduceat(self.threshold, self.first).astype(np.float64)

    def fill(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, same: bool, size: int):
        """The best ``size`` of these rows for each window: window's position, row, score."""
        index = InvertedIndex(rows, self.left.max(0), self.lowest.min())
        at_once = max(1, PAIRS_AT_ONCE // len(rows))
        for a in range(0, len(self.first), at_once):
            part = slice(a, a + at_once)
            query, row, score = index.pairs(self.vectors[part], self.left[part], self.lowest[part])
            query += a
            first = self.first[query]
            fits = (ids[row] != self.anchor[first]) & ((labels[row] == self.label[first]) == same)
            query, row, score = query[fits], row[fits], score[fits].astype(np.int64)
            count = self.count[query]
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            window = np.repeat(self.first[query], count) + turn
            row, score = np.repeat(row, count), np.repeat(score, count)
            inside = (score >= self.threshold[window]) & (score <= self.high[window])
            window, row, score = window[inside], row[inside], score[inside]
            order = np.lexsort((ids[row], -score, window))
            window, row, score = window[order], row[order], score[order]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            yield window[rank < size], row[rank < size], score[rank < size]


def _join(rows: DataFrame, windows: DataFrame, same: bool, size: int) -> DataFrame:
    """The best rows of each partition for a block of windows."""
    block = rows.sparkSession.sparkContext.broadcast(windows.toArrow())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None
        for batch in batches:
            if not batch.num_rows or not block.value.num_rows:
                continue
            wanted = wanted or _Windows(block.value)
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for window, row, score in wanted.fill(ids, labels, _matrix(batch.column(2)), same, size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted.anchor[window]), pa.array(wanted.window[window]),
                     pa.array(ids[row]), pa.array(score)], ["anchor_id", "window", "vec_id", "score"])

    return rows.select("vec_id", "label", "vector").mapInArrow(
        fill, "anchor_id long, window long, vec_id long, score long")


def fill_windows(rows: DataFrame, windows: DataFrame, same: bool, size: int) -> DataFrame:
    """The ``size`` best rows of each window: anchor_id, window, vec_id, score, rank (from 1).

    ``rows`` has vec_id, label and ``vector array<int>``, none of them null.  ``windows`` has
    anchor_id, window (which tells an anchor's windows apart), the anchor's label and vector,
    and the lowest and highest score wanted, ``low`` and ``high``.  Rows of the anchor's label
    count if ``same``, else all others do; its own vec_id never does.  Higher scores come first,
    then smaller ids.
    """
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    windows, found = saved(windows.where("low <= high").withColumn("norm", norm), "windows"), []
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    for share in SHARES:
        expected = F.floor(F.least("high", "norm") * F.lit(share or 0.0))
        tried = windows.withColumn("threshold", F.greatest("low", expected) if share else F.col("low"))
        number = tried.count()
        if not number and found:
            break
        blocks = number // WINDOWS_AT_ONCE + 1
        block = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks))
        parts = [saved(_join(rows, tried.where(block == b).drop("norm"), same, size), "window_rows")
                 for b in range(blocks)]
        hits = parts[0]
        for part in parts[1:]:
            hits = hits.union(part)
        hits = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
        if share is None:
            found.append(hits)
            break
        full = hits.where(F.col("rank") == size).select("anchor_id", "window")
        done = full.union(tried.where("threshold = low").select("anchor_id", "window")).distinct()
        found.append(hits.join(done, ["anchor_id", "window"], "left_semi"))
        windows = saved(windows.join(done, ["anchor_id", "window"], "left_anti"), "windows")
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives near the positive's score.

    ``rows`` and ``anchors`` have vec_id, label and ``vector array<int>``; rows with a null in
    any of the three take no part.  An anchor's positives are its ``positives`` best other rows of
    the same label.  A negative has another label and scores between ``least_percent`` and
    ``most_percent`` of the positive's score; a positive below 0 has none.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.  Vectors must be equally long.
    """
    rows, anchors = (df.select("vec_id", "label", "vector").dropna() for df in (rows, anchors))
    anchors = anchors.withColumnRenamed("vec_id", "anchor_id")
    everything = anchors.select("*", F.lit(0).cast("long").alias("window"),
                                F.lit(-UNBOUNDED).alias("low"), F.lit(UNBOUNDED).alias("high"))
    best = saved(fill_windows(rows, everything, True, positives), "positives").select(
        "anchor_id", F.col("vec_id").alias("window"), F.col("score").alias("positive_score"))
    least, most = F.col("positive_score") * least_percent, F.col("positive_score") * most_percent
    near = best.join(anchors, "anchor_id").select(
        "anchor_id", "window", "label", "vector",
        ((least + F.pmod(-least, F.lit(100))) / 100).cast("long").alias("low"),
        ((most - F.pmod(most, F.lit(100))) / 100).cast("long").alias("high"))
    found = fill_windows(rows, near, False, negatives)
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
