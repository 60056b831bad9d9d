"""Whitening of vectors with exact arithmetic for everything but the last rounding.

The scatter matrix of whole-number vectors is a matrix of whole numbers, added up
exactly over all rows.  So is its characteristic polynomial: tasks compute it modulo
many primes, by reduction to Hessenberg form, and Chinese remaindering puts the
coefficients together.  A symmetric matrix has only real eigenvalues, so the signs of
the polynomial's derivatives at a point tell exactly how many lie above it.  That
isolates the largest ones, to any precision wanted, and a solution of the then
nearly singular system gives each of them its vector.

The driver holds a few matrices of the vectors' dimension, however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.common import stored

# Digits that numbers are split into, so that sums of their products over ROWS rows
# are exact as floating-point numbers, and digits of the sums sent between tasks.
DIGIT, ROWS, SENT = 20, 4096, 40
SENT_DIGITS = 5

PRECISION = 160  # binary places of the largest eigenvalues, relative to all of them together


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _digits(x: np.ndarray) -> list[np.ndarray]:
    """``x`` as a sum of d[k] * 2**(DIGIT * k), each d between -2**(DIGIT-1) and 2**(DIGIT-1)."""
    out, half = [], 1 << (DIGIT - 1)
    while x.any():
        low = (x + half & (1 << DIGIT) - 1) - half
        out.append(low.astype(float))
        x = x - low >> DIGIT
    return out


def products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns, as Python's whole numbers."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), ROWS):
        digits = _digits(x[at:at + ROWS])
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << DIGIT * (i + j)
    return total


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows of ``vectors`` (vector), their sums and their sums of products, all exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = matrix(batch["vector"], width)
            total += products(np.hstack([np.ones((len(x), 1), np.int64), x]))  # the first row holds number and sums
        at = np.triu_indices(width + 1)
        sums, parts = total[at], []
        for _ in range(SENT_DIGITS - 1):
            parts.append((sums & (1 << SENT) - 1).astype(np.int64))
            sums = sums >> SENT
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*at, *parts, sums.astype(np.int64))], names)

    names = ["i", "j", *(f"digit_{k}" for k in range(SENT_DIGITS))]
    parts = vectors.mapInArrow(run, ", ".join(f"{c} bigint" for c in names))
    out = np.zeros((width + 1, width + 1), object)
    for i, j, *digits in parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in names[2:]]).collect():
        out[i, j] = out[j, i] = sum(d << SENT * k for k, d in enumerate(digits))
    return out[0, 0], out[0, 1:].tolist(), out[1:, 1:]


def _is_prime(n: int) -> bool:
    """Exact for odd ``n`` below 2**31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: int) -> list[int]:
    """Primes below 2**31 whose product has more than ``bits`` bits."""
    found, candidate, reached = [], (1 << 31) - 1, 0.0
    while reached <= bits:
        if _is_prime(candidate):
            found.append(candidate)
            reached += math.log2(candidate)
        candidate -= 2
    return found


def polynomial_modulo(m: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - m) modulo ``p``, from the constant one up."""
    h, d = (m % p).astype(np.int64), len(m)
    for k in range(1, d - 1):  # similar matrices, until only one diagonal is left below the main one
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)  # of the leading parts of h
    polynomials[0, 0] = 1
    for k in range(d):
        weights, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (polynomials[k + 1] - (weights[:, None] * polynomials[:k + 1] % p).sum(0)) % p
    return polynomials[d].tolist()


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Coefficients of det(x - m), from the constant one up, for a symmetric ``m`` without negative eigenvalues."""
    # With such eigenvalues, no coefficient exceeds (1 + trace) ** dimension.
    primes = _primes(len(m) * (1 + int(np.trace(m))).bit_length() + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "rest": [polynomial_modulo(m, p) for p in batch["prime"].tolist()]})

    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(min(len(primes), 64), "prime")
    found, modulus = [0] * (len(m) + 1), 1
    for p, rest in rows.mapInPandas(run, "prime bigint, rest array<bigint>").collect():
        inverse = pow(modulus, -1, p)
        found = [c + modulus * ((r - c) * inverse % p) for c, r in zip(found, rest, strict=True)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in found]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots, repeated ones included, lie above ``x``, if all roots are real."""
    c = list(polynomial)
    for i in range(len(c) - 1):  # c becomes the coefficients around x
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += x * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], n: int) -> list[int]:
    """The ``n`` largest roots above zero in falling order, rounded down, if all roots are real and not negative."""
    top = 1 + abs(polynomial[-2])
    found: list[int] = []
    for rank in range(min(n, roots_above(polynomial, 0))):
        low, high = 0, found[-1] + 1 if found else top  # the root is above low and not above high
        above = [roots_above(polynomial, low), roots_above(polynomial, high)]
        while high - low > 1:
            middle = (low + high) // 2
            if above[0] - above[1] > 1:
                count = roots_above(polynomial, middle)
            else:  # alone, so the polynomial changes its sign there
                value = 0
                for c in reversed(polynomial):
                    value = value * middle + c
                count = above[1] if not value or (value > 0) == (above[1] % 2 == 0) else above[0]
            if count > rank:
                low, above[0] = middle, count
            else:
                high, above[1] = middle, count
        found.append(low)
    return found


def _solved(m: list[list[Decimal]], right: list[Decimal]) -> list[Decimal]:
    rows = [[*row, r] for row, r in zip(m, right, strict=True)]
    d = len(rows)
    for k in range(d):
        pivot = max(range(k, d), key=lambda i: abs(rows[i][k]))
        rows[k], rows[pivot] = rows[pivot], rows[k]
        for i in range(k + 1, d):
            factor = rows[i][k] / rows[k][k]
            if factor:
                rows[i][k:] = [a - factor * b for a, b in zip(rows[i][k:], rows[k][k:], strict=True)]
    out = [Decimal(0)] * d
    for k in range(d - 1, -1, -1):
        out[k] = (rows[k][d] - sum(a * b for a, b in zip(rows[k][k + 1:d], out[k + 1:], strict=True))) / rows[k][k]
    return out


def principal_axes(spark: SparkSession, m: np.ndarray, n: int) -> list[tuple[Fraction, np.ndarray]]:
    """Up to ``n`` largest eigenvalues above zero of a scatter matrix of whole numbers, and their unit vectors.

    A repeated eigenvalue has vectors at right angles.
    """
    trace = int(np.trace(m))
    if not trace:
        return []
    shift = max(PRECISION - trace.bit_length(), 0)
    scaled = [c << shift * (len(m) - k) for k, c in enumerate(characteristic_polynomial(spark, m))]
    out: list[tuple[Fraction, np.ndarray]] = []
    vectors: list[list[Decimal]] = []
    with localcontext() as context:
        context.prec = 40 + (trace.bit_length() + shift) // 3
        for root in largest_roots(scaled, n):
            # Half-way between whole numbers lies no eigenvalue of a matrix of whole numbers.
            middle = Decimal(2 * root + 1) / 2
            near = [[Decimal(int(v) << shift) - (middle if i == j else 0) for j, v in enumerate(row)] for i, row in enumerate(m)]
            v = [Decimal(1 + (i * i + len(vectors)) % 7) for i in range(len(m))]
            for _ in range(2):
                v = _solved(near, v)
                for other in vectors:
                    part = sum(a * b for a, b in zip(v, other, strict=True))
                    v = [a - part * b for a, b in zip(v, other, strict=True)]
                length = sum(a * a for a in v).sqrt()
                v = [a / length for a in v]
            vectors.append(v)
            out.append((Fraction(2 * root + 1, 2 << shift), np.array(v, float)))
    return out


def _deviations(x: np.ndarray, n: int, rest: np.ndarray) -> list[int]:
    """Sum over the components of (n * x - rest) ** 2 for every row, exact."""
    if n * (int(np.abs(x).max(initial=0)) + 1) < 1 << (62 - x.shape[1].bit_length()) // 2:
        return ((n * x - rest) ** 2).sum(1).tolist()
    return ((n * x.astype(object) - rest.astype(object)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Vectors of whole numbers, centred, turned to their principal axes and scaled to variance one.

    ``vectors`` has vec_id and vector (array<bigint>); all of its rows are fitted,
    repeated ones each.  Rows with a null vector or a null in it are left out, and so
    are other columns.  Shorter vectors count as filled up with zeros.  Returns per row and
    component (from 1, by falling variance): vec_id, component, n (rows fitted), deviation
    (squared distance to the mean, times n * n, exact, as decimal(38, 0); null if that
    can't hold it), whitened, explained (the component's share of all variance) and
    identity_error (the largest deviation of the results' covariance from the identity).
    Axes without variance are left out, so equal vectors, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.where("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").select("vec_id", "vector"), "whitening-vectors")
    kind = usable.schema["vec_id"].dataType.simpleString()
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    n, sums, squares = scatter(usable.select("vector"), width) if width else (0, [], np.zeros((0, 0), object))
    sums = np.array(sums, object)
    spread = n * squares - np.outer(sums, sums)  # n * n times the covariance
    axes = principal_axes(spark, spread, components) if n else []
    if not axes:
        return spark.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, "
                                         "explained double, identity_error double")
    # The mean is whole + rest / n.
    whole, rest = (np.array(v, np.int64) for v in (sums // n, sums % n))
    turn = np.stack([v * n / math.sqrt(value) for value, v in axes], 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], width) - whole
            found = (x - rest / n) @ turn
            deviations = [Decimal(d) if d < 10 ** 38 else None for d in _deviations(x, n, rest)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviations, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(axes), dtype=np.int32), found.ravel())],
                ["vec_id", "deviation", "whitened"])

    rows = stored(usable.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    places = range(len(axes))
    means = rows.agg(*[F.avg(F.get("whitened", F.lit(i))) for i in places]).first()
    centred = [F.get("whitened", F.lit(i)) - means[i] for i in places]
    covariance = rows.agg(*[F.avg(centred[i] * centred[j]) - int(i == j) for i in places for j in places if i <= j]).first()
    explained = F.array(*[F.lit(float(value / int(np.trace(spread)))) for value, _ in axes])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(max(map(abs, covariance))).alias("identity_error"))
