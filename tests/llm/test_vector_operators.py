"""Clusters and whitened components of small made-up vectors against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from ridepulse.llm import centroids, vectors, whitening

SIZE = 6


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Vectors with copies, ties, rows without an id, unusable ones and columns named as operators name theirs."""
    rng = np.random.default_rng(1)
    coarse = np.round(rng.normal(size=(300, SIZE)) * 4) / 4
    rows = [(i, x.tolist()) for i, x in enumerate(coarse)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)] + [rows[3], rows[3], (None, rows[5][1])]
    rows += [
        (2000, None), (2001, []), (2002, [1.0] * (SIZE - 1)), (2003, [None] + [1.0] * (SIZE - 1)),
        (2004, [float("nan")] * SIZE), (2005, [float("inf")] * SIZE), (2006, [0.0] * SIZE), (2007, [1e30] * SIZE),
    ]
    schema = "vec_id long, embedding array<float>, cluster string, n string, component string"
    return spark.createDataFrame([(i, x, "a", "b", "c") for i, x in rows], schema)


def usable_rows(df):
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    return [
        (i, [int(np.floor(1024 * c)) for c in x]) for i, x in rows
        if x is not None and len(x) == SIZE and all(c is not None and abs(c) < vectors.BOUND for c in x)
    ]


def plain_clusters(rows, k, rounds):
    def apart(x, c):
        return sum((a - b) ** 2 for a, b in zip(x, c))

    named = [(hashlib.sha256(f"3:{i}".encode()).hexdigest(), x) for i, x in rows if i is not None]
    middles = [x for _, x in sorted(named)[:k]]
    nearest = lambda x: min(range(len(middles)), key=lambda c: (apart(x, middles[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in middles]
        for _, x in rows:
            groups[nearest(x)].append(x)
        middles = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, middles)]
    found = [(i, nearest(x), apart(x, middles[nearest(x)])) for i, x in rows]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    names = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    return Counter((i, c, d, inertia[c], sum(inertia.values()), names[c]) for i, c, d in found)


@pytest.mark.parametrize("k, rounds", [(5, 0), (5, 1), (5, 4), (400, 2)])
def test_clusters_equal_plain_ones(odd_vectors, k, rounds):
    found = centroids.cluster_vectors(odd_vectors, k, rounds, SIZE)
    assert Counter(map(tuple, found.collect())) == plain_clusters(usable_rows(odd_vectors), k, rounds)


def test_blocks_hold_the_vectors_without_loss():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(0, 3, (500, 4)), rng.integers(0, 10**6, (500, 2))])
    blocks = centroids.subvector_blocks(x)
    assert (np.hstack([subvectors[codes] for subvectors, codes in blocks]) == x).all()
    assert [len(subvectors[0]) for subvectors, _ in blocks] == [3, 1, 1, 1]


def test_chunks_are_cut_by_rows(odd_vectors):
    usable = odd_vectors.where(vectors.usable(odd_vectors.embedding, SIZE))
    chunks = centroids.encoded(usable.coalesce(1), SIZE, 64).collect()
    assert max(len(c.vec_id) for c in chunks) == 64
    assert sum(len(c.vec_id) for c in chunks) == usable.count()


def test_components_are_white_and_follow_numpy(odd_vectors):
    rows = usable_rows(odd_vectors)
    x = np.array([v for _, v in rows], np.int64) + whitening.SHIFT
    n = len(x)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    found = whitening.whiten(odd_vectors, 4).toPandas()
    assert len(found) == 4 * n and (found.n == n).all() and found.identity_error.max() < 1e-9
    expected = Counter((i, int(((n * v.astype(object) - x.sum(axis=0)) ** 2).sum())) for (i, _), v in zip(rows, x))
    first = found[found.component == 1]
    assert Counter((None if np.isnan(i) else int(i), int(d)) for i, d in zip(first.vec_id, first.deviation)) == expected
    for c in range(1, 5):
        own = found[(found.component == c) & (found.vec_id < 300)].drop_duplicates("vec_id").sort_values("vec_id")
        plain = ((x[:300] - x.mean(axis=0)) @ directions[:, -c]) / np.sqrt(values[-c])
        assert min(np.abs(own.whitened - plain).max(), np.abs(own.whitened + plain).max()) < 1e-9
        assert own.explained.iloc[0] == pytest.approx(values[-c] / values.sum())


def test_covariance_is_exact_for_large_values():
    y = np.array([[2**26, -(2**26)], [2**26 - 1, 3], [-5, 2**26], [1, 1]], np.int64)
    sums = y.sum(axis=0)
    y = y - sums // 4
    plain = [[int((4 * a.astype(object) - a.sum()) @ (4 * b.astype(object) - b.sum())) / 64 for b in y.T] for a in y.T]
    assert whitening.covariance(4, (sums % 4).tolist(), list(whitening.sums_of_squares(y))).tolist() == plain


def test_vectors_without_variance_have_no_components(spark, odd_vectors):
    assert whitening.whiten(odd_vectors.limit(0)).count() == 0
    assert centroids.cluster_vectors(odd_vectors.limit(0)).count() == 0
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(equal).count() == 0
    assert [r.distance for r in centroids.cluster_vectors(equal, size=2).collect()] == [0, 0]
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {(r.component, round(r.explained, 9)) for r in whitening.whiten(line).collect()} == {(1, 1.0)}
