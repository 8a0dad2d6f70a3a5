"""Whitening of embeddings with exact statistics.

Components of vectors become whole numbers, so sums over the whole table are exact. The scatter matrix is then a matrix of
integers, and its characteristic polynomial is known to the last digit: it is computed modulo many primes, each in a task of its
own, by reduction to Hessenberg form, and put together by Chinese remaindering. All its roots are real, so the number of
roots above a value is the number of sign changes of the shifted polynomial. Halving isolates the largest roots as closely as
wanted. Each component is the null space of the matrix less its root, found by inverse iteration with exact remainders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.session import written

STEPS = 1024  # whole numbers to a component's unit
COMPONENTS = 8
LIMB = 20
ROWS = 4096  # products of two limbs, added over so many rows, are exact in doubles
PRECISION = 128  # bits of the trace down to which roots are told apart


def usable(vector: Column) -> Column:
    """Whether a vector has components that are all finite."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """Components in steps, rounded down. Those beyond 64 bits stay exact as Python numbers."""
    x = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * STEPS)
    return x.astype(np.int64) if np.abs(x).max() < 2.0**62 else np.vectorize(int, otypes=[object])(x)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for at most ``ROWS`` rows of whole numbers, as Python numbers."""
    limbs = []
    while x.any():
        low = x % (1 << LIMB)
        low = low - (low >> (LIMB - 1) << LIMB)  # from -2**19, so that small numbers need one limb
        limbs.append(low.astype(np.float64))
        x = (x - low) >> LIMB
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i, a in enumerate(limbs):
        for k, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + k)
    return total


def moments(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector: the exact sums of all products of two components, with a constant 1 before the first.

    The driver gets one number for each pair of components, however many vectors there are.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(group), ROWS):
                    x = whole_numbers(group["vector"].iloc[at : at + ROWS])
                    sums[size] = sums.get(size, 0) + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        for size, total in sums.items():
            i, k = np.triu_indices(size + 1)
            # Parts of 2**96 keep the sums of all tasks within a decimal.
            high, low = np.array([divmod(v, 1 << 96) for v in total[i, k]], object).T
            yield pd.DataFrame({"size": size, "i": i, "k": k, "high": [Decimal(v) for v in high], "low": [Decimal(v) for v in low]})

    parts = vectors.select("vector").mapInPandas(add, "size int, i int, k int, high decimal(38,0), low decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for r in parts.groupBy("size", "i", "k").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).toLocalIterator():
        m = found.setdefault(r["size"], np.zeros((r["size"] + 1, r["size"] + 1), object))
        m[r.i, r.k] = m[r.k, r.i] = (int(r.high) << 96) + int(r.low)
    return found


def hessenberg(a: np.ndarray, p: int) -> np.ndarray:
    """A matrix similar to ``a`` modulo the prime ``p``, with zeros below the first subdiagonal."""
    a = a.copy()
    for m in range(1, len(a) - 1):
        some = np.flatnonzero(a[m:, m - 1])
        if not len(some):
            continue
        i = m + some[0]
        a[[i, m]] = a[[m, i]]
        a[:, [i, m]] = a[:, [m, i]]
        factor = a[m + 1 :, m - 1] * pow(int(a[m, m - 1]), -1, p) % p
        a[m + 1 :] = (a[m + 1 :] - factor[:, None] * a[m] % p) % p
        a[:, m] = (a[:, m] + (a[:, m + 1 :] * factor % p).sum(1)) % p
    return a


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p`` < 2**31, constant first."""
    h = hessenberg((matrix % p).astype(np.int64), p)
    size = len(h)
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, size + 1):
        # Expand the leading k x k determinant by its last column.
        column, below = h[:k, k - 1].copy(), 1
        for i in range(k - 2, -1, -1):
            below = below * int(h[i + 1, i]) % p
            column[i] = int(column[i]) * below % p
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - (polynomials[:k] * column[:, None] % p).sum(0)) % p
    return polynomials[size]


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` whose product exceeds ``product``."""
    small = np.array([n for n in range(2, int(limit**0.5) + 1) if all(n % d for d in range(2, int(n**0.5) + 1))])
    found, n = [], limit
    while product > 0:
        n -= 1
        if (n % small).all():
            found.append(n)
            product //= n
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a positive semidefinite matrix of integers."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Coefficients are largest when all roots are equal; the factor 2 leaves room for their signs.
    primes = primes_below(1 << 31, 2 * (trace // size + 2) ** size)
    shared = spark.sparkContext.broadcast(matrix)  # its size depends on the length of the vectors alone

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rest=[polynomial_modulo(shared.value, int(p)) for p in batch["p"]])

    numbers = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 64))
    total, modulus = np.zeros(size + 1, object), 1
    for r in numbers.mapInPandas(reduce, "p long, rest array<long>").toLocalIterator():
        more = (np.array(r.rest, object) - total) * pow(modulus, -1, r.p) % r.p
        total, modulus = total + more * modulus, modulus * r.p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in total]


def roots_above(polynomial: list[int], value: int) -> int:
    """How many of the roots, which are all real, exceed ``value``."""
    c = np.array(polynomial, object)
    for i in range(len(c) - 1):  # coefficients of the polynomial shifted by value
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += value * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], trace: int, n: int) -> list[tuple[int, int]]:
    """The ``n`` largest roots above 0 by falling size, each as a numerator and the power of 2 that divides it.

    Multiple roots are repeated. Halving by sign changes isolates a root; a single one is then followed by the polynomial's sign.
    """
    shift = max(0, PRECISION - trace.bit_length())
    scaled = [c << shift * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]
    width = max(1, (trace << shift) >> PRECISION)

    def positive(value: int) -> bool:
        total = 0
        for c in reversed(scaled):
            total = total * value + c
        return total > 0

    found: list[tuple[int, int]] = []
    waiting = [(0, (trace << shift) + 1, roots_above(scaled, 0), 0)]
    while waiting and len(found) < n:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            sign = positive(high)
            while high - low > width:
                middle = (low + high) // 2
                low, high = (low, middle) if positive(middle) == sign else (middle, high)
        if high - low <= width:
            found += [(high, shift)] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:n]


def null_vectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors, as columns, for the given roots of a matrix of integers."""
    size, trace = len(matrix), int(np.trace(matrix))
    unit = 1 << 80
    a = np.array([[v / trace for v in row] for row in matrix])
    found = np.zeros((size, 0))
    start = np.random.default_rng(0).standard_normal((size, len(roots)))
    for k, (root, shift) in enumerate(roots):
        z = start[:, k]
        for turn in range(6):
            z = z - found @ (found.T @ z)
            z /= np.linalg.norm(z)
            # What the matrix less its root leaves of z would be 0; it is computed exactly, and z mended by it.
            whole = np.array([int(v * 2.0**60) for v in z], object)
            rest = (matrix.dot(whole) << shift) - root * whole
            left = np.array([int(v * unit // (trace << shift)) / unit / 2.0**60 for v in rest])
            border = np.column_stack([found, z])
            edge = np.zeros((k + 1, k + 1))
            bordered = np.block([[a - root / (trace << shift) * np.eye(size), border], [border.T, edge]])
            z = z - np.linalg.lstsq(bordered, np.concatenate([left, np.zeros(k + 1)]))[0][:size]
        found = np.column_stack([found, z / np.linalg.norm(z)])
    return found


@dataclass
class Whitening:
    """What turns vectors of one length into whitened ones."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one per column
    variance: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The leading principal components of all vectors of each length. Components without variance are left out."""
    models = {}
    for size, m in moments(vectors).items():
        n, sums = m[0, 0], m[0, 1:]
        scatter = n * m[1:, 1:] - np.outer(sums, sums)
        trace = int(np.trace(scatter))
        if not trace:
            continue
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), trace, components)
        share = np.array([root / (trace << shift) for root, shift in roots])
        models[size] = Whitening(n, sums, null_vectors(scatter, roots), share * (trace / n**2), share)
    return models


def whiten(table: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the principal components of all, each scaled to variance 1.

    Components count in whole steps of 1/1024, rounded down. Returns a row for each vector and component: the id, ``component`` from 1 by falling
    variance, ``n`` (vectors in all), ``deviation`` (the exact sum over dimensions of the square of n times the vector's steps less their
    sum over all vectors), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity, at most). Vectors that are null or empty or hold null or non-finite components are left out, and so
    are components without variance: equal vectors give no rows. Vectors of different lengths are whitened apart. Repeated rows count each time.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    models = fit(rows, components)
    shared = table.sparkSession.sparkContext.broadcast(models)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                model = shared.value.get(size)
                if model is None:
                    continue
                x = whole_numbers(group["vector"])
                bound = (model.n * int(np.abs(x).max()) + int(np.abs(model.sums).max())) ** 2 * size
                x = x if bound < 2**63 else x.astype(object)
                centred = x * model.n - (model.sums.astype(np.int64) if bound < 2**63 else model.sums)
                deviation = [Decimal(int(v)) for v in (centred * centred).sum(1)]
                spots = (centred / model.n).astype(np.float64) @ model.components / np.sqrt(model.variance)
                yield pd.DataFrame({"id": group["id"], "size": size, "n": model.n, "deviation": deviation, "spots": list(spots)})

    projected = written(rows.mapInPandas(project, "id long, size int, n long, deviation decimal(38,0), spots array<double>"), "whitened")
    at = lambda k: F.get("spots", F.lit(k))
    same = [(i, k) for k in range(components) for i in range(k + 1)]
    errors = [F.abs(F.covar_pop(at(i), at(k)) - float(i == k)) for i, k in same]
    error = projected.groupBy("size").agg(F.array_max(F.array(*errors)).alias("identity_error"))
    shares = [(size, [float(v) for v in m.explained]) for size, m in models.items()]
    shares = table.sparkSession.createDataFrame(shares, "size int, explained array<double>").join(error, "size")
    each = projected.join(shares, "size").select("*", F.posexplode("spots").alias("place", "whitened"))
    return each.select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
