"""Whitening against exact fractions and a plain eigenvalue solver."""

from fractions import Fraction

import numpy as np

from gatewatch.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def polynomial_by_traces(a):
    """Faddeev and LeVerrier's recurrence in whole numbers, constant first."""
    n, m, c = len(a), np.zeros_like(a), [1]
    for k in range(1, n + 1):
        m = a.dot(m) + c[-1] * np.eye(n, dtype=int).astype(object)
        c.append(-int(np.trace(a.dot(m))) // k)
    return c[::-1]


def test_characteristic_polynomials_are_exact(spark):
    rng = np.random.default_rng(2)
    for x in (rng.integers(-10**6, 10**6, (9, 7)), np.ones((3, 4), int), np.diag([3, 3, 0, 5]), np.zeros((2, 3), int)):
        a = x.astype(object).T.dot(x.astype(object))
        assert whitening.characteristic_polynomial(spark, a) == polynomial_by_traces(a)


def test_roots_are_counted_and_ordered_with_their_multiplicity():
    polynomial = polynomial_by_traces(np.diag([7, 7, 2, 0, 9]).astype(object))
    assert [whitening.roots_above(polynomial, v) for v in (0, 1, 2, 6, 7, 8, 9)] == [4, 4, 3, 3, 1, 1, 0]
    roots = [root / 2**shift for root, shift in whitening.largest_roots(polynomial, 25, 8)]
    assert np.allclose(roots, [9, 7, 7, 2], rtol=1e-15)


def test_sums_of_products_are_exact_for_numbers_of_any_size():
    x = np.random.default_rng(3).integers(-(2**60), 2**60, (50, 3))
    x[:, 0] >>= 50
    assert (whitening.exact_products(x) == x.astype(object).T.dot(x.astype(object))).all()


def check(spark, rows, components=8):
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], SCHEMA)
    got = whitening.whiten(table, components).toPandas()
    kept = [i for i, v in enumerate(rows) if v and all(c is not None and np.isfinite(c) for c in v)]
    x = [[Fraction(int(np.floor(1024 * c))) for c in rows[i]] for i in kept]
    n, size = len(x), len(x[0])
    sums = [sum(r[k] for r in x) for k in range(size)]
    centred = np.array([[float(v - s / n) for v, s in zip(r, sums)] for r in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = min(components, int((values > values[0] * 1e-12).sum()))
    assert len(got) == n * used and (got.n == n).all() and got.identity_error.max() < 1e-9
    for k in range(used):
        mine = got[got.component == k + 1].sort_values("vec_id")
        assert mine.vec_id.tolist() == kept
        assert np.allclose(mine.explained, values[k] / values.sum(), rtol=1e-10)
        want = centred @ vectors[:, k] / np.sqrt(values[k])
        assert min(abs(mine.whitened - want).max(), abs(mine.whitened + want).max()) < 1e-7
    exact = [int(sum((n * v - s) ** 2 for v, s in zip(r, sums))) for r in x]
    assert [int(v) for v in got[got.component == 1].sort_values("vec_id").deviation] == exact


def test_whitened_vectors_match_a_plain_solver(spark):
    rng = np.random.default_rng(4)
    plain = (rng.standard_normal((300, 12)) * np.arange(1, 13)).tolist()
    check(spark, [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], *plain, plain[0]])
    check(spark, (rng.standard_normal((40, 3)) * 1e9).tolist())
    check(spark, [[float(i), 2.0 * i, 5.0] for i in range(9)])  # one direction holds all variance


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], SCHEMA)
        assert whitening.whiten(table).collect() == []


def test_equal_variances_still_give_separate_components(spark):
    table = spark.createDataFrame([(i, [float(s * (k == d)) for d in range(4)], "x") for i, (k, s) in enumerate((k, s) for k in range(4) for s in (-1, 1))], SCHEMA)
    got = whitening.whiten(table).toPandas()
    assert len(got) == 32 and got.identity_error.max() < 1e-9 and np.allclose(got.explained, 0.25)
