"""Whitening of embeddings with exact arithmetic up to the last rounding.

Entries are rounded down to whole steps, so that the scatter matrix of all vectors is one of
integers and has no rounding error, however far the vectors lie from zero. Its characteristic
polynomial is found modulo many primes, by reduction to Hessenberg form, and put together by
the Chinese remainder theorem. All its roots are real, so the sign changes of its coefficients,
moved to a point, count the roots above it; that isolates every eigenvalue to ``ROOT_BITS`` bits.
A component is the vector that inverse iteration at its eigenvalue leaves. Primes and components
are worked out side by side in tasks; what the driver holds grows with the dimensions only.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from math import comb, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps to a unit of an embedding.
STEPS = 64
#: Components to keep, at most.
COMPONENTS = 32
#: Bits of every eigenvalue, counted from the trace down. Eigenvalues that agree in all of them count as equal.
ROOT_BITS = 256
#: Decimal digits of inverse iteration; more than the bits above, so that dividing by almost nothing is safe.
DIGITS = 120
#: Entries are multiplied in parts of so many bits, and so many rows at a time: such sums are exact in doubles.
PART_BITS, BLOCK_ROWS = 20, 4096
#: Sums travel as two decimals, the lower one below this.
_LOW = 10**18


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def in_steps(vectors: np.ndarray) -> np.ndarray:
    """Entries in whole steps, rounded down; those beyond 2**60 steps count as 2**60."""
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -(2.0**60), 2.0**60).astype(np.int64)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact ``rows.T @ rows`` of int64 rows, as Python integers."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for first in range(0, len(rows), BLOCK_ROWS):
        rest, parts = rows[first : first + BLOCK_ROWS], []
        while np.abs(rest).max(initial=0) >= 1 << PART_BITS:
            parts.append((rest & ((1 << PART_BITS) - 1)).astype(np.float64))
            rest = rest >> PART_BITS
        parts.append(rest.astype(np.float64))
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << PART_BITS * (i + j)
    return total


@dataclass(frozen=True)
class Moments:
    """Number of vectors, sums of their entries, and sums of products of two entries, in steps."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    @property
    def scatter(self) -> np.ndarray:
        """The covariance matrix times ``n`` squared, exactly."""
        return self.n * self.products - np.outer(self.sums, self.sums)


def moments(vectors: DataFrame) -> Moments | None:
    """Exact moments of all usable vectors in the column ``vector``; None if there are none.

    Where vectors have different lengths, those of the most common length count, the longer one on a tie.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            column = batch["vector"]
            length = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
            entries, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(length) - length
            for d in np.unique(length):
                rows = in_steps(entries[starts[length == d][:, None] + np.arange(d)])
                rows = np.column_stack([np.ones(len(rows), np.int64), rows])  # the first row and column then hold count and sums
                sums[d] = sums.get(d, 0) + products(rows)
        for d, total in sums.items():
            i, j = np.triu_indices(d + 1)
            high, low = zip(*(divmod(v, _LOW) for v in total[i, j]))
            number = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), d), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, high), number), pa.array(map(Decimal, low), number)],
                ["d", "i", "j", "high", "low"])

    found = vectors.where(usable(F.col("vector"))).select("vector").mapInArrow(partial, "d int, i int, j int, high decimal(38,0), low decimal(38,0)")
    found = found.groupBy("d", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).persist()
    try:
        most = found.where("i = 0 AND j = 0").orderBy(F.desc("high"), F.desc("low"), F.desc("d")).first()
        if most is None:
            return None
        total = np.zeros((most["d"] + 1, most["d"] + 1), object)
        for r in found.where(F.col("d") == most["d"]).toLocalIterator():
            total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["high"]) * _LOW + int(r["low"])
    finally:
        found.unpersist()
    return Moments(total[0, 0], total[0, 1:], total[1:, 1:])


def polynomial_modulo(matrix: np.ndarray, p: int) -> list:
    """Coefficients of det(xI - matrix) modulo a prime below 2**31, the highest power first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        i = m + below[0]
        h[[m, i]] = h[[i, m]]
        h[:, [m, i]] = h[:, [i, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: polynomial of the first k rows and columns, the lowest power first
    leading[0, 0] = 1
    for k in range(1, d + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] -= h[k - 1, k - 1] * leading[k - 1] % p
        path = 1
        for i in range(k - 1, 0, -1):
            path = path * int(h[i, i - 1]) % p
            if not path:
                break
            leading[k] -= int(h[i - 1, k - 1]) * path % p * leading[i - 1] % p
        leading[k] %= p
    return leading[d, ::-1].tolist()


def _primes(least_product: int) -> list:
    """The largest primes below 2**31 whose product is above a number."""
    def is_prime(n: int) -> bool:
        odd = n - 1
        while odd % 2 == 0:
            odd //= 2
        for base in (2, 7, 61):  # these suffice below 4,759,123,141
            x, e = pow(base, odd, n), odd
            while e != n - 1 and x not in (1, n - 1):
                x, e = x * x % n, e * 2
            if x != n - 1 and e % 2 == 0:
                return False
        return True

    found, total, n = [], 1, 2**31 - 1
    while total <= least_product:
        if is_prime(n):
            found.append(n)
            total *= n
        n -= 2
    return found


def _side_by_side(spark: SparkSession, n: int) -> DataFrame:
    """Rows ``id`` from 0 to n - 1, spread over all cores."""
    return spark.range(0, n, 1, max(1, min(n, spark.sparkContext.defaultParallelism)))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list:
    """Exact coefficients of det(xI - matrix), the highest power first, for a symmetric positive semi-definite integer matrix."""
    d, trace = len(matrix), int(np.trace(matrix))
    # A coefficient is a sum of products of eigenvalues, greatest if all are equal; twice that leaves room for the sign.
    primes = _primes(2 * max(comb(d, k) * trace**k // d**k + 1 for k in range(d + 1)))

    def modulo(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "c": [polynomial_modulo(matrix, primes[i]) for i in frame["id"]]})

    rests = dict(map(tuple, _side_by_side(spark, len(primes)).mapInPandas(modulo, "id bigint, c array<bigint>").collect()))
    whole = prod(primes)
    units = [whole // p * pow(whole // p, -1, p) for p in primes]
    values = [sum(u * rests[i][k] for i, u in enumerate(units)) % whole for k in range(d + 1)]
    return [v - whole if 2 * v > whole else v for v in values]


def roots_above(polynomial: list, t: int) -> int:
    """How many roots are above ``t``, multiple ones counted so, if all roots are real."""
    rest, moved = polynomial, []
    while rest:
        *rest, value = accumulate(rest, lambda a, c: a * t + c)
        moved.append(value)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def isolated_root(polynomial: list, k: int, bits: int) -> tuple:
    """The whole number at or next above the k-th largest root, and how many roots are above and within that step.

    All roots are real, not negative and below ``2**bits``.
    """
    low, high, above_low, above_high = -1, 1 << bits, len(polynomial) - 1, 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low - above_high == 1:  # the sign tells on which side the only root is
            *_, value = accumulate(polynomial, lambda a, c: a * middle + c)
            above = above_high + (value != 0 and (value > 0) != (above_high % 2 == 0))
        else:
            above = roots_above(polynomial, middle)
        if above >= k:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high, above_high, above_low - above_high


def null_space(matrix: np.ndarray, eigenvalue: Decimal, size: int) -> list:
    """Orthonormal eigenvectors at an eigenvalue of multiplicity ``size``, by inverse iteration."""
    d = len(matrix)
    vectors = np.array([[Decimal((i + 1) * (i + 7 * r + 3) % 1009 + r + 1) for r in range(size)] for i in range(d)])
    shifted = np.array([[Decimal(int(v)) for v in row] for row in matrix]) - eigenvalue * np.eye(d, dtype=int).astype(object)
    least = max(np.abs(shifted).max(), Decimal(1)).scaleb(-DIGITS)
    for _ in range(2):
        rows = np.column_stack([shifted, vectors])
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or least
            rows[k + 1 :, k:] -= (rows[k + 1 :, k] / rows[k, k])[:, None] * rows[k, k:]
        for k in reversed(range(d)):
            vectors[k] = (rows[k, d:] - rows[k, k + 1 : d] @ vectors[k + 1 :]) / rows[k, k]
        for r in range(size):
            for _ in range(2):  # once more, for what rounding left over
                for q in range(r):
                    vectors[:, r] -= (vectors[:, r] @ vectors[:, q]) * vectors[:, q]
                vectors[:, r] /= (vectors[:, r] @ vectors[:, r]).sqrt()
    return list(vectors.T)


@dataclass(frozen=True)
class Whitening:
    """Turns vectors into components without correlation and with variance 1.

    ``weights`` has a column for each component, by falling eigenvalue; ``explained`` is each
    one's share of the whole variance.
    """

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: list

    def apply(self, vector: Column) -> Column:
        """A struct: ``whitened``, the components, and ``deviation``, n squared times the squared distance from the mean in steps.

        The deviation is exact, and null from 10**38 on. Vectors that aren't usable or have another length give null.
        """
        n, weights = self.n, self.weights
        middle = np.array([round(s / n) for s in self.sums.tolist()], object)
        left = self.sums - n * middle  # the mean is middle + left / n

        @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
        def whiten(vectors: pd.Series) -> pd.DataFrame:
            out = pd.DataFrame({"deviation": None, "whitened": None}, index=vectors.index, dtype=object)
            known = vectors[vectors.notna()]
            if len(known):
                rows = in_steps(np.stack(known.to_numpy())) - middle.astype(np.int64)
                if n * float(np.abs(rows).max() + 1) < 2**31 / len(weights) ** 0.5:
                    deviation = ((n * rows - left.astype(np.int64)) ** 2).sum(1).tolist()
                else:
                    deviation = ((n * rows.astype(object) - left) ** 2).sum(1).tolist()
                out.loc[known.index, "deviation"] = [Decimal(v) if v < 10**38 else None for v in deviation]
                out.loc[known.index, "whitened"] = pd.Series(list((rows - (left / n).astype(np.float64)) @ weights), known.index)
            return out

        return whiten(F.when(usable(vector) & (F.size(vector) == len(weights)), vector))


def learn(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening by the covariance of all usable vectors in the column ``vector``; None if there are none.

    Directions without any variance have no component, so equal vectors, or a single one, give none.
    """
    spark, found = vectors.sparkSession, moments(vectors)
    if found is None:
        return None
    scatter = found.scatter
    trace, polynomial = int(np.trace(scatter)), characteristic_polynomial(spark, scatter)
    rank = max(k for k, c in enumerate(polynomial) if c)
    shift = max(0, ROOT_BITS - trace.bit_length())
    finer = [c << shift * k for k, c in enumerate(polynomial)]  # its roots are 2**shift times as large

    def component(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for k in frame["id"] + 1:
                root, above, size = isolated_root(finer, k, trace.bit_length() + shift)
                with decimal.localcontext(prec=DIGITS, Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX):
                    eigenvalue = Decimal(root) / (1 << shift)
                    vector = null_space(scatter, eigenvalue, size)[k - 1 - above]
                    out.append((k, [float(v * found.n / eigenvalue.sqrt()) for v in vector], float(eigenvalue / trace)))
            yield pd.DataFrame(out, columns=["component", "weights", "explained"])

    rows = _side_by_side(spark, min(rank, components)).mapInPandas(component, "component int, weights array<double>, explained double").collect() if rank else []
    rows.sort(key=lambda r: r["component"])
    return Whitening(found.n, found.sums, np.array([r["weights"] for r in rows]).reshape(len(rows), len(scatter)).T, [r["explained"] for r in rows])


def identity_error(whitened: DataFrame) -> float:
    """Largest difference between the covariance of the array column ``whitened`` and the identity matrix."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                rows = np.stack(frame["whitened"].to_numpy())
                rows = np.column_stack([np.ones(len(rows)), rows])
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = whitened.where("whitened IS NOT NULL").select("whitened").mapInPandas(partial, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    if len(sums) < 2:
        return 0.0
    total = np.array([v for _, v in sorted(map(tuple, sums))]).reshape(int(len(sums) ** 0.5), -1)
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max())
