"""Whitening of embeddings by exact linear algebra.

Components are scaled to integers, so the scatter matrix n * sum(x x') - S S' of the
distinct vectors is an integer matrix without any rounding.  Its characteristic
polynomial is found modulo many primes, by Hessenberg reduction in Spark tasks, and put
together by Chinese remaindering.  All its roots are real, so the number of roots above a
point is the number of sign changes of the polynomial shifted to that point; bisection
with that count isolates every eigenvalue, repeated ones included.  The null space of
(matrix - eigenvalue) follows by inverse iteration in long decimals.

Only sums over the vectors leave the tasks: as many numbers as the matrix has.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table
from grossnet.llm.vectors import exact_product, integer_matrix, longest, pack, unpack

SCALE = 256
ROOT_BITS = 80


def scatter_sums(distinct: DataFrame, size: int) -> np.ndarray:
    """Sum of (1, x)(1, x)' over the packed vectors of column ``x``, as Python integers."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.hstack([np.ones((len(batch), 1), np.int64), unpack(batch["x"], size)])
            total += exact_product(x.T, x).astype(object)
        i, j = np.triu_indices(size + 1)
        yield pd.DataFrame({"i": i, "j": j, "value": [Decimal(int(v)) for v in total[i, j]]})

    summed = np.zeros((size + 1, size + 1), object)
    for i, j, value in distinct.mapInPandas(sums, "i int, j int, value decimal(38,0)") \
            .groupBy("i", "j").agg(F.sum("value")).collect():
        summed[i, j] = summed[j, i] = int(value)
    return summed


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit`` (up to 3.2 billion)."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all(pow(b, odd, n) == 1 or any(pow(b, odd << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7))

    found, n = [], limit - 1 - limit % 2
    while len(found) < count:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime ``p`` < 2**31, lowest power first."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    parts = np.zeros((n + 1, n + 1), np.int64)      # row k: polynomial of the leading k x k part
    parts[0, 0] = 1
    for k in range(n):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        parts[k + 1, 1:] = parts[k, :-1]
        parts[k + 1] = (parts[k + 1] - (weights[:, None] * parts[:k + 1] % p).sum(axis=0)) % p
    return parts[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix), lowest power first, of a symmetric integer
    matrix without negative eigenvalues.  The primes are shared out over Spark tasks."""
    size = len(matrix)
    mean = sum(matrix.diagonal()) // size + 2       # no coefficient exceeds mean ** size
    primes = primes_below(1 << 31, size * int(mean).bit_length() // 30 + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "rest": [polynomial_modulo(matrix, int(p)).tolist() for p in batch["p"]]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    shared = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks)
    found, product = [0] * (size + 1), 1
    for p, rest in shared.mapInPandas(reduce, "p bigint, rest array<bigint>").collect():
        inverse = pow(product, -1, p)
        found = [c + product * ((r - c) * inverse % p) for c, r in zip(found, rest)]
        product *= p
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], at: int) -> int:
    """Number of roots above ``at``, each as often as it occurs; all roots must be real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[int, list[int]]:
    """(bits, roots): the largest positive roots times 2**bits, rounded up to integers, with
    at least ``ROOT_BITS`` binary digits each."""
    size = len(polynomial) - 1
    count = min(count, roots_above(polynomial, 0))
    bits = ROOT_BITS
    while True:
        scaled = [c << bits * (size - i) for i, c in enumerate(polynomial)]
        roots, top = [], (-polynomial[-2] << bits) + 1      # the trace
        for nth in range(1, count + 1):
            low, high = 0, top
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if roots_above(scaled, middle) >= nth else (low, middle)
            roots.append(high)
            top = high
        if all(root >> ROOT_BITS for root in roots):
            return bits, roots
        bits *= 2


def solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of matrix * v = right by elimination with row exchanges, in decimals."""
    rows, n = np.column_stack([matrix, right]), len(right)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k + 1:, k:] -= np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    v = rows[:, n].copy()
    for k in range(n - 1, -1, -1):
        v[k] = (v[k] - (rows[k, k + 1:n] * v[k + 1:]).sum()) / rows[k, k]
    return v


def eigenvectors(matrix: np.ndarray, bits: int, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors, one row of decimals per root, at right angles to one another."""
    found = []
    decimals = np.frompyfunc(Decimal, 1, 1)
    for nth, root in enumerate(roots):
        # half a unit beside the root: never an eigenvalue itself, as those are integers or irrational
        shifted = decimals(matrix * (1 << bits)) - np.diag([Decimal(root) + Decimal("0.5")] * len(matrix))
        v = decimals(np.random.default_rng(nth).integers(1, 1000, len(matrix)).astype(object))
        for _ in range(3):
            v = solved(shifted, v)
            for other in found:
                v = v - other * (v * other).sum()
            v = v / (v * v).sum().sqrt()
        found.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    return np.array(found)


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector along the directions of largest variance.

    Returns one row (id, component, n, deviation, whitened, explained, identity_error) per
    usable vector and component.  Mean and covariance are those of the ``n`` distinct
    integer vectors floor(256 * component).  ``deviation`` is the sum of (n * x - sum)**2
    over the dimensions, null if no long holds it; ``explained`` is the component's share of
    the variance; ``identity_error`` is how far the covariance of the whitened coordinates
    is from the identity.  Only components with variance are returned: none for an empty
    table or if all vectors are equal.  Null vectors and those with null or non-finite
    components have no rows; shorter vectors count as filled up with zeros.  Repeated
    vectors weigh once in the fit, and each of their rows is returned.
    """
    spark, size = df.sparkSession, longest(df, vector_col)
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    @F.pandas_udf("binary")
    def packed(vector: pd.Series) -> pd.Series:
        usable, x = integer_matrix(vector, size, SCALE)
        out = np.full(len(vector), None, object)
        out[usable] = [pack(row) for row in x]
        return pd.Series(out)

    sums = scatter_sums(vectors.select(packed("vector").alias("x")).where("x is not null").distinct(), size)
    n, total = int(sums[0, 0]), sums[0, 1:]
    matrix = n * sums[1:, 1:] - np.outer(total, total)
    bits, roots = largest_roots(characteristic_polynomial(spark, matrix), components) if n > 1 and size else (0, [])
    with localcontext() as context:
        context.prec = 2 * ROOT_BITS + len(str(sum(matrix.diagonal()) << bits)) if roots else 28
        directions = eigenvectors(matrix, bits, roots)
        variances = [Decimal(root) / (1 << bits) / (n * n) for root in roots]
        shares = [float(Decimal(root) / (int(sum(matrix.diagonal())) << bits)) for root in roots]
        # x - mean is (n * x - total) / n
        weights = np.array([[float(c / e.sqrt() / n) for c in v] for v, e in zip(directions, variances)]).reshape(len(roots), size)
        exact = np.frompyfunc(Decimal, 1, 1)(weights)
        covariance = (exact @ np.frompyfunc(Decimal, 1, 1)(matrix) @ exact.T) if roots else np.zeros((0, 0))
        error = float(np.abs(covariance - np.eye(len(roots), dtype=int)).max(initial=0))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usable, x = integer_matrix(batch["vector"], size, SCALE)
            bound = n * float(np.abs(x).max(initial=0)) + float(max(map(abs, total), default=0))
            centred = x * n - total.astype(np.int64) if bound * bound * size < 2.0 ** 62 else x.astype(object) * n - total
            deviation = [int(d) if d < 1 << 63 else None for d in (centred * centred).sum(axis=1)]
            yield pd.DataFrame({"id": batch["id"][usable], "deviation": pd.array(deviation, "Int64"),
                                "whitened": list(centred.astype(float) @ weights.T)})

    schema = f"id {dict(vectors.dtypes)['id']}, deviation bigint, whitened array<double>"
    return vectors.mapInPandas(rows, schema).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*[F.lit(s) for s in shares] or [F.lit(0.0)]), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whiten(read_corpus_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
