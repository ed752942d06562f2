"""Whitening of embeddings along principal components that are found from exact integers.

Components are scaled to integers, so the scatter matrix of any number of vectors is exact and
the same on every run. Its characteristic polynomial is computed modulo many primes, one by
one in Spark tasks, and put together by Chinese remaindering. All roots of the polynomial are
real, so the signs of its shifted coefficients tell exactly how many lie above a bound, which
isolates each eigenvalue to many more digits than a double has. The null space of the
matrix less an eigenvalue then gives its component, by inverse iteration with as many digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import partial
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.projection_forest import dense
from paymatch.sources.tables import write_and_reload

SCALE = 1024
COMPONENTS = 8
# Products of two limbs, summed over a block of rows, stay exact in a double.
LIMB, BLOCK = 2.0**20, 1 << 13
# Binary places of the eigenvalues of the scatter matrix, and decimal digits for their components.
PLACES, DIGITS = 64, 120
LARGEST = 10**38  # of a decimal(38, 0)


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with integer ``sums``, and per component the eigenvalue of their
    covariance, its share of the whole and the unit eigenvector (a column of ``axes``)."""

    count: int
    sums: list[int]
    eigenvalues: np.ndarray
    explained: np.ndarray
    axes: np.ndarray


def scaled(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    return np.floor(dense(vectors, width) * SCALE)


def _limbs(rows: np.ndarray) -> list[np.ndarray]:
    """Parts of whole numbers of any size, least first, each below LIMB in size."""
    parts = []
    while rows.any() or not parts:
        rest = np.trunc(rows / LIMB)
        parts.append(rows - rest * LIMB)
        rows = rest
    return parts


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over rows of the product of every two components, and of each with 1 (place -1)."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = scaled(batch.column("embedding").slice(at, BLOCK))
            parts = _limbs(np.column_stack([np.ones(len(rows)), rows]))
            for low, a in enumerate(parts):
                for high, b in enumerate(parts):
                    key = low + high, rows.shape[1]
                    sums[key] = sums.get(key, 0) + (a.T @ b).astype(np.int64).astype(object)
    for (power, width), table in sums.items():
        left, right = np.triu_indices(width + 1)
        values = [Decimal(v) for v in table[left, right]]
        columns = [pa.array(left - 1, pa.int32()), pa.array(right - 1, pa.int32()), pa.array([power] * len(left), pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(values, pa.decimal128(38, 0))], ["i", "j", "power", "value"])


def _primes(bound: int) -> list[int]:
    """Primes below 2**31, greatest first, whose product exceeds ``bound``."""
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, int(p**0.5) + 1))]
    divisors, found, product, candidate = np.array(small), [], 1, 2**31 - 1
    while product <= bound:
        if (candidate % divisors).all():
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p``, lowest first, of the determinant of x less the matrix."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        # Similar row and column steps clear each column below its second diagonal.
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)  # of the leading blocks
    minors[0, 0] = 1
    for k in range(size):
        weights = np.empty(k + 1, np.int64)
        chain = 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else chain
        grown = np.roll(minors[k], 1)
        minors[k + 1] = (grown - (weights[:, None] * minors[: k + 1] % p).sum(axis=0)) % p
    return minors[size]


def _polynomials(batches: Iterator[pa.RecordBatch], matrix: np.ndarray, primes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.column("id").to_pylist()
        found = [characteristic_modulo(matrix, primes[k]).tobytes() for k in at]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "coefficients"])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a matrix of Python integers without negative eigenvalues."""
    size = len(matrix)
    # Coefficients are sums of products of eigenvalues, at most those of equal ones.
    primes = _primes(2 * (2 + int(np.trace(matrix)) // size) ** size)
    tasks = spark.range(0, len(primes), 1, min(len(primes), spark.sparkContext.defaultParallelism))
    rows = tasks.mapInArrow(partial(_polynomials, matrix=matrix, primes=primes), "id long, coefficients binary").collect()
    modulus = prod(primes)
    total = np.zeros(size + 1, object)
    for row in rows:
        others = modulus // primes[row.id]
        total += np.frombuffer(row.coefficients, np.int64).astype(object) * (others * pow(others, -1, primes[row.id]))
    return [c - modulus if 2 * c > modulus else c for c in (int(t) % modulus for t in total)]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, if all are real: sign changes after a shift by it."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, k - 1, -1):
            shifted[i] += bound * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def kth_root(polynomial: list[int], k: int, above: int) -> int:
    """The k-th greatest root, rounded up; all roots are real and from 0 to ``above``."""
    low, high = -1, above
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if roots_above(polynomial, middle) >= k else (low, middle)
    return high


def null_vectors(matrix: np.ndarray, count: int) -> list[np.ndarray]:
    """Orthonormal vectors, in Decimals, that a nearly singular matrix of integers brings nearest to 0."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        upper = np.vectorize(Decimal, otypes=[object])(matrix)
        order, factors = np.arange(size), np.full((size, size), Decimal(0), object)
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(upper[k + i, k]))
            for table in (upper, factors):
                table[[k, pivot]] = table[[pivot, k]]
            order[[k, pivot]] = order[[pivot, k]]
            if not upper[k, k]:
                upper[k, k] = Decimal(1).scaleb(-DIGITS // 2)
            factors[k + 1 :, k] = upper[k + 1 :, k] / upper[k, k]
            upper[k + 1 :, k:] -= np.outer(factors[k + 1 :, k], upper[k, k:])
        found: list[np.ndarray] = []
        rng = np.random.default_rng(3)
        for _ in range(count):
            v = np.array([Decimal(int(x)) for x in rng.integers(1, 1000, size)], object)
            for _ in range(4):
                v = v[order]
                for k in range(size):
                    v[k + 1 :] -= factors[k + 1 :, k] * v[k]
                for k in range(size - 1, -1, -1):
                    v[k] = v[k] / upper[k, k]
                    v[:k] -= upper[:k, k] * v[k]
                for other in found:
                    v = v - other * (v @ other)
                v = v / (v @ v).sqrt()
            found.append(v)
        return found


def _components(batches: Iterator[pa.RecordBatch], matrix: np.ndarray, polynomial: list[int]) -> Iterator[pa.RecordBatch]:
    """Eigenvalue (times 2**PLACES) and component of each wanted rank."""
    size, above = len(matrix), int(np.trace(matrix)) << PLACES
    fine = [c << (PLACES * (size - k)) for k, c in enumerate(polynomial)]
    for batch in batches:
        for k in batch.column("id").to_pylist():
            root = kth_root(fine, k, above)
            shifted = matrix * (1 << PLACES) - np.diag(np.full(size, root, object))
            # Ranks of one eigenvalue take the vectors of its null space in turn.
            vector = null_vectors(shifted, k - roots_above(fine, root))[-1]
            vector = vector * (1 if max(vector, key=abs) > 0 else -1)
            columns = [pa.array([k]), pa.array([str(root)]), pa.array([vector.astype(np.float64).tolist()])]
            yield pa.RecordBatch.from_arrays(columns, ["component", "eigenvalue", "axis"])


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(whole)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Principal components of all usable vectors (column embedding), by falling eigenvalue.

    A component c of a vector counts as floor(1024 * c), a missing one as 0. Vectors that are
    null or hold null or non-finite components are left out. Directions in which the vectors
    do not differ are no components, so there may be fewer than asked for, or none.
    """
    spark = vectors.sparkSession
    sums = _usable(vectors).select("embedding").mapInArrow(_products, "i int, j int, power int, value decimal(38,0)")
    # As many rows as there are pairs of dimensions, however many vectors there are.
    cells = sums.groupBy("i", "j", "power").agg(F.sum("value").alias("value")).collect()
    width = 1 + max((r.j for r in cells), default=-1)
    gram = np.zeros((width + 1, width + 1), object)
    for r in cells:
        gram[r.i + 1, r.j + 1] += int(r.value) * int(LIMB) ** r.power
    count, total = int(gram[0, 0]), gram[0, 1:]
    products = np.triu(gram[1:, 1:]) + np.triu(gram[1:, 1:], 1).T
    scatter = count * products - np.outer(total, total)
    trace = int(np.trace(scatter)) if width else 0
    if not trace:
        return Whitening(count, list(total), np.zeros(0), np.zeros(0), np.zeros((width, 0)))
    polynomial = characteristic_polynomial(spark, scatter)
    rank = width - next(k for k, c in enumerate(polynomial) if c)
    wanted = min(components, rank)
    task = partial(_components, matrix=scatter, polynomial=polynomial)
    rows = spark.range(1, wanted + 1, 1, wanted).mapInArrow(task, "component long, eigenvalue string, axis array<double>").collect()
    rows = sorted(rows)
    shares = np.array([int(r.eigenvalue) / (trace << PLACES) for r in rows])
    return Whitening(count, list(total), shares * (trace / count**2), shares, np.array([r.axis for r in rows]).T)


def _project(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    width = len(model.sums)
    mean = np.array([s / model.count for s in model.sums])
    axes = model.axes / np.sqrt(model.eigenvalues)
    sums = np.array(model.sums, object)
    for batch in batches:
        rows = scaled(batch.column("embedding"), width)
        whole = np.vectorize(int, otypes=[object])(rows) if rows.size else rows.astype(object)
        exact = ((whole * model.count - sums) ** 2).sum(axis=1)
        deviation = pa.array([Decimal(int(d)) if d < LARGEST else None for d in exact], pa.decimal128(38, 0))
        columns = [batch.column("vec_id"), deviation, pa.array(((rows - mean) @ axes).tolist(), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of every usable vector.

    ``whitened`` is the vector less the mean on each component, in units of its standard
    deviation, so over the fitted vectors it has unit variance and no correlation.
    ``deviation`` is the exact squared distance from the mean times the squared number of
    fitted vectors (null above 38 digits). Unusable vectors are left out, as in the fit;
    repeated rows and null ids are kept.
    """
    rows = _usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.mapInArrow(partial(_project, model=model), "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry in size of the covariance of the column whitened less the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    at = lambda i: F.col("whitened")[i]
    entries = [F.abs(F.covar_pop(at(i), at(j)) - float(i == j)) for i, j in pairs]
    return max(whitened.select(F.array(*entries)).first()[0])


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: vec_id, component (from 1), n (the number of
    vectors), deviation, whitened, explained (the component's share of all variance) and the
    identity_error of the whole table."""
    model = fit_whitening(vectors, components)
    found = len(model.eigenvalues)
    rows = write_and_reload(whiten(vectors, model), "whitened-vectors")
    error = identity_error(rows, found)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
