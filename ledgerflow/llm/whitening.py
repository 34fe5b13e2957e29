"""Whitening of embeddings: uncorrelated components of unit variance, from exact sums.

Entries are counted in whole steps of 1 / ``scale``, so that sums, products
and the covariance of a table of any size are exact whole numbers. The
covariance's characteristic polynomial is found modulo many primes, each in a
task of its own (reduction to Hessenberg form), and put together by Chinese
remaindering. As all its roots are real, its sign changes count the roots above
any number, which encloses each variance as closely as wanted; the component
of a variance is what the shifted covariance takes to almost nothing, found by
inverse iteration in long decimals.

Spark sums the products over all rows; only matrices of one row and column for
each dimension reach the driver, whose work grows with the third power of the
dimensions.

Edge cases: vectors that are null, or hold null or non-finite entries, are left
out; vectors of another length are a population of their own; entries beyond
2**62 steps count as 2**62; directions without variance have no component, so
equal vectors, a single one and empty ones have none at all; repeated variances
get components at right angles to each other; an empty table stays empty.
"""

from __future__ import annotations

import decimal
import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMB_BITS = 20
BLOCK_ROWS = 1 << 13  # products of two limbs, summed over a block, are exact as doubles
MOST_STEPS = 1 << 62
SPLIT = 10**18
ROOT_BITS = 128  # binary places after the point of a root
CLOSE_BITS = 96
DIGITS = 80


@dataclass
class Whitening:
    """What whitens the vectors of one length."""

    n: int
    sums: list[int]
    variances: np.ndarray  # in square steps, falling
    components: np.ndarray  # one row for each variance
    explained: list[float]
    identity_error: float = 0.0

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        """Vectors, given as n times their distance from the mean, along the components."""
        return deviations.astype(float) / self.n @ self.components.T / np.sqrt(self.variances)


# ---------------------------------------------------------------- sums over all rows


def _finite(df: DataFrame, vector: str) -> DataFrame:
    entry_ok = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return df.filter(F.col(vector).isNotNull() & entry_ok)


def _steps(column: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length of vectors in a batch: their places, and their entries in whole steps."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            steps = np.clip(np.floor(scale * flat), -MOST_STEPS, MOST_STEPS).astype(np.int64)
        yield at, steps.reshape(len(at), length)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of any two columns, as Python numbers."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), BLOCK_ROWS):
        block = rows[start : start + BLOCK_ROWS]
        sign, size = np.sign(block), np.abs(block)
        limbs = []
        while size.any() or not limbs:
            limbs.append((sign * (size & ((1 << LIMB_BITS) - 1))).astype(float))
            size >>= LIMB_BITS
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB_BITS * (i + j)
    return total


def _column_products(df: DataFrame, vector: str, scale: float) -> dict[int, list[list[int]]]:
    """For every length of vectors: sums of products of any two entries, where a last entry of 1 is added to each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _steps(batch.column(0), scale):
                rows = np.column_stack([steps, np.ones(len(steps), np.int64)])
                totals[steps.shape[1]] = totals.get(steps.shape[1], 0) + _products(rows)
        for length, total in totals.items():
            i, j = np.triu_indices(length + 1)
            high, low = zip(*(divmod(v, SPLIT) for v in total[i, j].tolist()))
            parts = [pa.array(map(Decimal, p), pa.decimal128(38, 0)) for p in (high, low)]
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), *parts], names=["length", "i", "j", "high", "low"])

    parts = df.select(F.col(vector).cast("array<double>")).mapInArrow(run, "length int, i int, j int, high decimal(38,0), low decimal(38,0)")
    matrices: dict[int, list[list[int]]] = {}
    for r in parts.groupBy("length", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        matrix = matrices.setdefault(r.length, [[0] * (r.length + 1) for _ in range(r.length + 1)])
        matrix[r.i][r.j] = matrix[r.j][r.i] = int(r.high) * SPLIT + int(r.low)
    return matrices


# ---------------------------------------------------------------- characteristic polynomial


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients (constant term first) of det(x - matrix) modulo a prime below 2**31."""
    h = np.array([[v % p for v in row] for row in matrix], np.int64)
    n = len(h)
    for m in range(1, n - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        k = m + below[0]
        h[[m, k]] = h[[k, m]]
        h[:, [m, k]] = h[:, [k, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # polynomials of the leading square blocks
    leading[0, 0] = 1
    for k in range(n):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(0)) % p
    return leading[n].tolist()


def _primes(bits: float) -> list[int]:
    """Primes just below 2**31 whose product has more than this many bits."""
    found, candidate = [], 2**31 - 1
    while 30.9 * len(found) <= bits:
        odd, twos = candidate - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(a, odd, candidate) == 1 or any(pow(a, odd << t, candidate) == candidate - 1 for t in range(twos)) for a in (2, 3, 5, 7)):
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients (constant term first) for a symmetric matrix of whole numbers without negative variances."""
    n, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # no coefficient exceeds that of a matrix with equal variances
    primes = _primes(n * math.log2(2 + trace // n) + 8)

    def run(batches):
        for batch in batches:
            for p in batch["p"].tolist():
                yield batch[:1].assign(p=p, residues=[polynomial_modulo(matrix, p)])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    residues = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInPandas(run, "p long, residues array<long>").collect()
    product = math.prod(primes)
    total = [0] * (n + 1)
    for p, own in residues:
        rest = product // p
        unit = rest * pow(rest, -1, p)
        total = [t + unit * r for t, r in zip(total, own)]
    return [(t % product) - product * (t % product > product // 2) for t in total]


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The largest positive roots, in steps of 2**-ROOT_BITS, of a polynomial with real roots alone, none of them negative.

    A repeated root is returned as often as it occurs.
    """
    n = len(polynomial) - 1
    grid = [c << ROOT_BITS * (n - k) for k, c in enumerate(polynomial)]

    def above(x: int) -> int:
        """Number of roots above x: the sign changes of the polynomial shifted by x."""
        shifted = grid[:]
        for i in range(n):
            for k in range(n - 1, i - 1, -1):
                shifted[k] += x * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for c in reversed(grid):
            total = total * x + c
        return total

    positive = above(0)
    roots = []
    for k in range(1, min(most, positive) + 1):
        low, high, at_low, at_high = 0, 1 - grid[-2], positive, 0  # no root exceeds the sum of all
        while high - low > max(1, high >> CLOSE_BITS):
            middle = (low + high) // 2
            if at_low - at_high == 1:  # a single root is left, whose side the sign tells
                here = value(middle)
                over = k if here and (here > 0) == (at_high % 2 == 1) else k - 1
            else:
                over = above(middle)
            if over >= k:
                low, at_low = middle, over
            else:
                high, at_high = middle, over
        roots.append(high)
    return roots


# ---------------------------------------------------------------- components


def _solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves equations with a matrix of decimals, by elimination with row exchanges."""
    upper, n, steps = matrix.copy(), len(matrix), []
    least = Decimal(10) ** -DIGITS * max(abs(v) for v in matrix.ravel())
    for k in range(n):
        pivot = k + max(range(n - k), key=lambda i: abs(upper[k + i, k]))
        upper[[k, pivot]] = upper[[pivot, k]]
        if abs(upper[k, k]) < least:
            upper[k, k] = least
        factors = upper[k + 1 :, k] / upper[k, k]
        upper[k + 1 :, k:] -= factors[:, None] * upper[k, k:]
        steps.append((pivot, factors))

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.copy()
        for k, (pivot, factors) in enumerate(steps):
            x[[k, pivot]] = x[[pivot, k]]
            x[k + 1 :] -= factors * x[k]
        for k in range(n - 1, -1, -1):
            x[k] = (x[k] - (upper[k, k + 1 :] * x[k + 1 :]).sum()) / upper[k, k]
        return x

    return solve


def components(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """Unit vectors that the matrix only stretches, one for each root, at right angles to each other."""
    found: list[np.ndarray] = []
    with decimal.localcontext(prec=DIGITS):
        whole = np.array([[Decimal(v) for v in row] for row in matrix], object).reshape((len(matrix),) * 2)
        for k, root in enumerate(roots):
            shifted = whole.copy()
            shifted[np.diag_indices(len(whole))] -= Decimal(root) / 2**ROOT_BITS
            solve = _solver(shifted)
            alike = [v for v, r in zip(found, roots) if r - root <= root >> CLOSE_BITS // 2]
            start = random.Random(k)
            vector = np.array([Decimal(start.uniform(0.5, 1)) for _ in whole], object)
            for _ in range(3):
                vector = solve(vector)
                for other in alike * 2:
                    vector = vector - (vector * other).sum() * other
                vector = vector / (vector * vector).sum().sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(found), len(matrix))


# ---------------------------------------------------------------- whitening


def fit_whitening(df: DataFrame, vector: str, scale: float, most: int) -> dict[int, Whitening]:
    """For every length of vectors, what turns them into up to ``most`` uncorrelated components of unit variance."""
    models = {}
    for length, products in _column_products(_finite(df, vector), vector, scale).items():
        n, sums = products[length][length], products[length][:length]
        # n * n times the covariance
        scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(length)] for i in range(length)]
        trace = sum(scatter[i][i] for i in range(length))
        roots = largest_roots(characteristic_polynomial(df.sparkSession, scatter), most) if trace else []
        exact = [Decimal(r) / 2**ROOT_BITS for r in roots]
        models[length] = Whitening(n, sums, np.array([float(e / n / n) for e in exact]), components(scatter, roots), [float(e / trace) for e in exact])
    for length, error in _identity_errors(df, vector, scale, models).items():
        models[length].identity_error = error
    return models


def _deviations(steps: np.ndarray, model: Whitening) -> np.ndarray:
    """n times the distance of each entry from the mean, exact."""
    most = max([1, *map(abs, model.sums)]) + model.n * int(np.abs(steps).max(initial=0))
    kind = np.int64 if most < 1 << 62 else object
    return steps.astype(kind) * model.n - np.array(model.sums, kind)


def _identity_errors(df: DataFrame, vector: str, scale: float, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _steps(batch.column(0), scale):
                length = steps.shape[1]
                rows = models[length].whitened(_deviations(steps, models[length]))
                rows = np.column_stack([rows, np.ones(len(rows))])
                totals[length] = totals.get(length, 0) + rows.T @ rows
        for length, total in totals.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["length", "i", "j", "total"])

    parts = _finite(df, vector).select(F.col(vector).cast("array<double>")).mapInArrow(run, "length int, i int, j int, total double")
    sums = {length: np.zeros((len(m.variances) + 1,) * 2) for length, m in models.items()}
    for r in parts.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r.length][r.i, r.j] = r.total / models[r.length].n
    return {k: float(np.abs(s[:-1, :-1] - np.outer(s[-1, :-1], s[-1, :-1]) - np.eye(len(s) - 1)).max(initial=0)) for k, s in sums.items()}


ADDED = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    + [T.StructField("explained", T.ArrayType(T.DoubleType())), T.StructField("identity_error", T.DoubleType())]
)


def whiten(df: DataFrame, vector: str = "embedding", scale: float = 1024, most: int = 8) -> DataFrame:
    """Replaces the vectors by their whitened components, largest variance first.

    Adds n (vectors fitted), deviation (squared distance of n times the vector
    from the sum of all, in steps; null beyond 38 digits), whitened, explained
    (each component's share of the whole variance) and identity_error. Columns
    of the input named like these are replaced; the others stay.
    """
    models = fit_whitening(df, vector, scale, most)
    kept = [c for c in df.columns if c not in (vector, *ADDED.names)]
    source = _finite(df, vector).select(*kept, F.col(vector).cast("array<double>").alias("whitened"))
    schema = T.StructType([*source.select(*kept).schema.fields, *ADDED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, steps in _steps(batch.column(len(kept)), scale):
                model, n = models[steps.shape[1]], len(at)
                away = _deviations(steps, model)
                exact = away if steps.shape[1] * int(np.abs(away).max(initial=0)) ** 2 < 1 << 63 else away.astype(object)
                squares = [Decimal(int(v)) if v < 10**38 else None for v in (exact * exact).sum(1).tolist()]
                added = [[model.n] * n, squares, list(model.whitened(away)), [model.explained] * n, [model.identity_error] * n]
                kinds = [pa.int64(), pa.decimal128(38, 0), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
                rows = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *map(pa.array, added, kinds)], names=schema.names)

    return source.mapInArrow(run, schema)
