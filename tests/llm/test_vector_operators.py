"""Hard negatives and vector codes against comparing everything with everything."""

import numpy as np
import pytest

from martkit.llm import hard_negatives as H
from martkit.llm.vector_codes import Gnat, encode_vectors, learn_codebooks

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def rows(seed, n=300, width=16, spread=40):
    """Made-up vectors: two thirds around three centres, many of them equal."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-spread, spread + 1, (n, width))
    vectors[: n // 3] = vectors[0]
    vectors[n // 3: n // 2] = vectors[1] + rng.integers(0, 2, (n // 2 - n // 3, width))
    return [(k, int(rng.integers(0, 3)), v.tolist(), "kept") for k, v in enumerate(vectors)]


def expected_negatives(table, anchors, positives=5, negatives=3):
    found = set()
    for a, label, vector, _ in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v, _ in table if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -p_score <= 100 * -s[0] <= 95 * -p_score]
            found |= {(a, p, k + 1, s[1], -p_score, -s[0]) for k, s in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_equal_a_comparison_of_all_rows(spark, seed, monkeypatch):
    monkeypatch.setattr(H, "WINDOWS_AT_ONCE", 40)  # several blocks
    table = rows(seed)
    odd = [(900, None, table[0][2], None), (901, 1, None, None), (None, 1, table[0][2], None)]
    df = spark.createDataFrame(table + odd, SCHEMA)
    found = H.hard_negatives(df, df.where("vec_id % 10 = 0"))
    assert {tuple(r) for r in found.collect()} == expected_negatives(table, table[::10])
    assert found.count() == len(found.distinct().collect())


def test_no_negatives_without_anchors_or_other_labels(spark):
    df = spark.createDataFrame([(k, 1, [k, 1], None) for k in range(5)], SCHEMA)
    assert H.hard_negatives(df, df).count() == 0
    assert H.hard_negatives(df, df.limit(0)).count() == 0
    assert H.hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_index_omits_dimensions_and_finds_every_pair():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(500, 64)) * [100] * 64 / np.arange(1, 65))
    left = H._left(vectors)
    threshold = 0.7 * (vectors ** 2).sum(1).max()
    index = H.InvertedIndex(vectors, left.max(0), threshold)
    assert index.indexed.max() < 64
    query, row, score = index.pairs(vectors, left, np.full(500, threshold))
    scores = vectors @ vectors.T
    assert set(zip(query, row)) == set(zip(*np.nonzero(scores >= threshold)))
    assert (score == scores[query, row]).all()


def test_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(4)
    entries = rng.integers(-3, 4, (256, 4)).astype(float)  # many ties and equal entries
    points = rng.integers(-5, 6, (2000, 4)).astype(float)
    index, squared = Gnat(entries).nearest(points)
    distances = ((points[:, None] - entries) ** 2).sum(2)
    assert (index == distances.argmin(1)).all()
    assert (squared == distances.min(1)).all()


def test_codes_equal_plain_rounds(spark):
    table = rows(5, n=400)
    df = spark.createDataFrame(table, SCHEMA)
    books = learn_codebooks(df, parts=4, entries=32, rounds=3)
    vectors = np.array([r[2] for r in table]).reshape(-1, 4, 4)
    plain = vectors[:32].transpose(1, 0, 2).copy()
    for last in (False, False, False, True):
        distances = [((vectors[:, p, None] - plain[p]) ** 2).sum(2) for p in range(4)]
        codes = np.stack([d.argmin(1) for d in distances], 1)
        for p in range(0 if last else 4):
            for entry in np.unique(codes[:, p]):
                own = vectors[codes[:, p] == entry, p]
                plain[p, entry] = own.sum(0) // len(own)
    assert (books == plain).all()
    coded = {r.vec_id: r for r in encode_vectors(df, books).collect()}
    assert [coded[k].codes for k in range(400)] == codes.tolist()
    assert [coded[k].error for k in range(400)] == sum(d.min(1) for d in distances).tolist()
    assert coded[0].score == "kept"


def test_codebooks_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(2, 1, [1, 2, 3, 4], None), (None, 1, [0, 0, 0, 0], None)], SCHEMA)
    books = learn_codebooks(df)
    assert books.shape == (4, 2, 1)
    assert [r.error for r in encode_vectors(df, books).collect()] == [0, 0]
    none = learn_codebooks(df.limit(0))
    assert none.size == 0 and encode_vectors(df.limit(0), none).count() == 0
