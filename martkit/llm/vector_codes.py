"""Vector codes: each part of a vector replaced by the index of the nearest codebook entry.

Codebooks are refined in rounds.  Every task finds the nearest entries of its own rows
and hands on one sum for each entry, so what is shuffled and what the driver keeps has the
size of the codebooks.

The nearest entry is found in a geometric near-neighbour access tree (GNAT) over the entries.
A node has split points and, for each pair of split point and child, the range of distances
between the two.  By the triangle inequality a query's distances to the split points rule
out whole children.  Bounds are rounded outwards and only strictly farther children are left
out; distances are compared as exact integers, so ties go to the lowest index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components would make squared distances inexact.
LARGEST = 1 << 22
DEGREE = 8
LEAF = 24


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """All pairs; exact, since whole numbers of this size have exact sums and products."""
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)


class Gnat:
    """A tree over ``entries`` (one row each), of which ``members`` lie below this node."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.children: list[tuple[Gnat, np.ndarray, np.ndarray]] = []
        if len(members) <= LEAF:
            self.splits, self.points = members, entries[members]
            return
        chosen = [0]  # split points far from one another
        nearest = squared_distances(entries[members], entries[members[:1]])[:, 0]
        while len(chosen) < DEGREE:
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries[members], entries[members[chosen[-1:]]])[:, 0])
        self.splits, self.points = members[chosen], entries[members[chosen]]
        below = np.delete(members, chosen)
        distances = np.sqrt(squared_distances(entries[below], self.points))
        owner = distances.argmin(1)
        for j in np.unique(owner):
            own = distances[owner == j]
            self.children.append((Gnat(entries, below[owner == j]), own.min(0), own.max(0)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry to each point, and the squared distance."""
        index = np.full(len(points), np.iinfo(np.int64).max)
        best = np.full(len(points), np.inf)
        self._search(points, np.arange(len(points)), index, best)
        return index, best

    def _search(self, points: np.ndarray, rows: np.ndarray, index: np.ndarray, best: np.ndarray) -> None:
        squared = squared_distances(points[rows], self.points)
        least = squared.min(1)
        found = np.where(squared == least[:, None], self.splits, np.iinfo(np.int64).max).min(1)
        better = (least < best[rows]) | (least == best[rows]) & (found < index[rows])
        index[rows[better]], best[rows[better]] = found[better], least[better]
        distances = np.sqrt(squared)
        for child, low, high in self.children:
            apart = np.maximum(low - distances, distances - high).max(1)
            reach = np.sqrt(best[rows])
            near = rows[apart <= reach + 1e-9 * (1 + distances.max(1))]
            if len(near):
                child._search(points, near, index, best)


def _points(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) != len(vectors) * dimensions:
        raise ValueError(f"all vectors must have {dimensions} components")
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST} either way")
    return values.reshape(len(vectors), dimensions)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the ``entries`` rows with the smallest ids: parts x entries x components."""
    rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    first = np.array([r.vector for r in rows], np.float64)
    if not len(rows):
        return np.zeros((parts, 0, 0))
    if first.shape[1] % parts:
        raise ValueError(f"{first.shape[1]} components can't be cut into {parts} equal parts")
    return first.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (parts x entries x components) for ``vectors`` (``vec_id``, ``vector array<long>``).

    They start as ``first_codebooks``.  Each round moves an entry to the mean of the parts
    nearest to it, rounded down; an entry without any stays.  With fewer rows than
    ``entries`` there are as many entries as rows, and none for an empty table.
    """
    books = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if books.size else 0):
        for r in _sums(vectors, books).collect():  # one row for each entry in use
            books[r.part, r.entry] = [total // r.n for total in r.totals]
    return books


def _sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """How many parts are nearest to each entry, and their sum."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in books]
        n, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            points = _points(batch.column(0), parts * width).reshape(-1, parts, width)
            for p, tree in enumerate(trees if len(points) else []):
                nearest, _ = tree.nearest(points[:, p])
                order = np.argsort(nearest, kind="stable")
                used, starts, counts = np.unique(nearest[order], return_index=True, return_counts=True)
                n[p, used] += counts
                totals[p, used] += np.add.reduceat(points[order, p].astype(np.int64), starts)
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(n[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "totals"])

    sums = vectors.select("vector").mapInArrow(add, "part int, entry int, n long, totals array<long>")
    return sums.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("totals")[i]) for i in range(width)]).alias("totals"))


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``codes array<int>``, the nearest entry for each part, and ``error long``,
    the sum of the squared distances to them; columns of these names are replaced."""
    parts, entries, width = books.shape

    def encode(vectors: pa.Array) -> pa.Array:
        points = _points(vectors, parts * width).reshape(-1, parts, width)
        found = [Gnat(book).nearest(points[:, p]) for p, book in enumerate(books)]
        codes = np.stack([index for index, _ in found], 1).astype(np.int32)
        offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, codes.ravel()),
             pa.array(sum(squared for _, squared in found).astype(np.int64))], ["codes", "error"])

    found = F.arrow_udf(encode, "codes array<int>, error long")(F.col("vector"))
    return vectors.drop("codes", "error").withColumn("_found", found).select(
        *[F.col(c) for c in vectors.columns if c not in ("codes", "error")], "_found.codes", "_found.error")
