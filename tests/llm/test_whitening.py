"""Whitening against a plain eigendecomposition of the covariance."""

import math

import numpy as np

from ledgerlens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _codes(rows):
    kept = [r for r in rows if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    return [(r[0], [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in r[1]]) for r in kept]


def _check(spark, rows, count, expected_components):
    coded = _codes(rows)
    x = np.array(sorted({tuple(codes) for _, codes in coded}), dtype=np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors.T[::-1]
    table = whitening.encode(spark.createDataFrame(rows, SCHEMA), 64, 1_000_000)
    found = whitening.whiten(table, count).collect()
    assert len(found) == len(coded) * expected_components
    by_row = {}
    for row in found:
        by_row.setdefault((row.vec_id, row.deviation), {})[row.component] = row
    signs = {}
    for vec_id, codes in coded:
        exact = sum((n * c - int(s)) ** 2 for c, s in zip(codes, sums))
        own = by_row[vec_id, exact]
        assert sorted(own) == list(range(1, expected_components + 1))
        for k, row in own.items():
            want = (np.array(codes) - sums / n) @ vectors[k - 1] / math.sqrt(values[k - 1])
            if abs(want) > 1e-3:
                signs.setdefault(k, set()).add(np.sign(want * row.whitened))
            assert math.isclose(abs(row.whitened), abs(want), rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(row.explained, values[k - 1] / values.sum(), rel_tol=1e-9)
            assert row.n == n and row.identity_error < 1e-9
    assert all(len(found) == 1 for found in signs.values())


def test_components_of_correlated_vectors(spark):
    rng = np.random.RandomState(1)
    mixed = rng.randn(300, 6) @ rng.randn(6, 6) * [9, 5, 3, 2, 1, 0.5]
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[0][1], None) for i in range(50)]
    rows += [(2000, None, 1), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (2002, [math.nan] * 6, 1),
             (2003, [math.inf] + [0.0] * 5, 1), (None, rows[3][1], 1), (5, rows[5][1], 1)]
    _check(spark, rows, 4, 4)


def test_dependent_columns_give_fewer_components(spark):
    rng = np.random.RandomState(2)
    base = rng.randint(-40, 40, (60, 2))
    rows = [(i, [float(a), float(b), float(a + b), 7.0], 0) for i, (a, b) in enumerate(base)]
    _check(spark, rows, 16, 2)


def test_whitening_of_odd_tables(spark):
    def run(rows):
        return whitening.whiten(whitening.encode(spark.createDataFrame(rows, SCHEMA), 64, 0), 3).collect()

    assert run([]) == []
    assert run([(1, None, 1), (2, [], 1)]) == []
    assert run([(1, [2.0, 3.0], 1), (2, [2.0, 3.0], 1)]) == []
    # The two short vectors are outnumbered.
    found = run([(1, [1.0], 1), (2, [2.0], 1), (3, [1.0, 2.0], 1), (4, [2.0, 5.0], 1), (5, [0.0, 1.0], 1)])
    assert {row.vec_id for row in found} == {3, 4, 5}
    # Too far apart for an exact deviation.
    assert {row.deviation for row in run([(1, [1e9], 1), (2, [-1e9], 1)])} == {None}
