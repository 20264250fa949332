"""Embedding whitening: uncorrelated coordinates of unit variance, by spectrum slicing.

Spark sums the vectors and then the products of their deviations from the mean, so that only
the covariance matrix, one row and column per dimension, reaches the driver. Its leading
eigenvalues are isolated there one by one: an LDL' factorisation of the matrix less a shift
has as many positive pivots as the matrix has eigenvalues above that shift, and halving the
range by such counts ends with one eigenvalue in it. Rayleigh quotient iteration then
converges to it within a few steps, and two last counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus, save
from mfgflow.llm.vectors import is_usable

#: With this ratio, factors grow least from pivots of one row and of two.
PIVOT_RATIO = (1 + 17 ** 0.5) / 8
EPSILON = float(np.finfo(float).eps)


@dataclass
class Whitening:
    """Sums, number and covariance of the fitted vectors, and the leading components."""
    n: int
    sums: np.ndarray
    covariance: np.ndarray
    values: np.ndarray  # eigenvalues, falling
    components: np.ndarray  # unit eigenvectors, one a row


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0
    for batch in batches:
        if len(batch):
            n, sums = n + len(batch), sums + _matrix(batch.column(0)).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums])], ["n", "sums"])


def _task_products(n: int, sums: np.ndarray):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = (n * _matrix(batch.column(0)) - sums) / n if len(batch) else total[:0]
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(list(total))], ["i", "products"])
    return products


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n) of vectors that all have one length.

    Every task adds up its own rows, and Spark adds the tasks' sums entry by entry. Sums of
    integers are exact; deviations are taken from the mean before they are multiplied.
    """
    only = vectors.select(column)
    number = "bigint" if "bigint" in only.dtypes[0][1] else "double"
    rows = (only.mapInArrow(_task_sums, f"n bigint, sums array<{number}>").select("n", F.posexplode("sums").alias("i", "x"))
            .groupBy("i").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).orderBy("i").collect())
    n, sums = (rows[0].n if rows else 0), np.array([r.x for r in rows])
    if not n:
        return 0, sums, np.zeros((0, 0))
    entries = (only.mapInArrow(_task_products(n, sums), "i int, products array<double>")
               .select("i", F.posexplode("products").alias("k", "x")).groupBy("i", "k").agg(F.sum("x").alias("x")).toPandas())
    matrix = np.zeros((len(sums), len(sums)))
    matrix[entries["i"], entries["k"]] = entries["x"] / n
    return n, sums, (matrix + matrix.T) / 2


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift: the positive pivots of LDL'."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        first = int(np.argmax(np.diag(sizes)))
        largest = sizes[first, first]
        np.fill_diagonal(sizes, 0)
        pair = np.unravel_index(np.argmax(sizes), sizes.shape)
        if largest == 0 == sizes[pair]:
            break
        # A pair of rows without a large diagonal has one positive and one negative eigenvalue.
        single = largest >= PIVOT_RATIO * sizes[pair]
        pivot = [first] if single else list(pair)
        positive += int(rest[first, first] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        link = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - link @ np.linalg.solve(rest[np.ix_(pivot, pivot)], link.T)
    return positive


def _refined(matrix: np.ndarray, start: float, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """The eigenvalue nearest to ``start`` and its vector, at right angles to those found."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value = start
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + slack) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= slack:
            return quotient, vector
        # The first steps keep the shift, so that the nearest eigenvalue prevails.
        value = quotient if step >= 3 else value
    return quotient, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above 0, falling, and their unit vectors as rows.

    Eigenvalues that double precision can't tell from 0 are left out. Equal ones get vectors
    at right angles.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    slack = 8 * size * EPSILON * top
    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(1, min(most, count_above(matrix, slack) if top else 0) + 1):
        low, high, above_low = slack, top + slack, size
        while True:
            # The wanted eigenvalue stays between low and high; it is alone there once only its number is above low.
            if above_low == number or high - low <= slack:
                value, vector = _refined(matrix, (low + high) / 2, vectors, slack / 4)
                if (low - slack <= value <= high + slack and count_above(matrix, value - slack) >= number
                        and count_above(matrix, value + slack) < number) or high - low <= slack:
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            low, high, above_low = (middle, high, above) if above >= number else (low, middle, above_low)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Fit on all rows; their vectors must be usable and of one length."""
    n, sums, matrix = covariance(vectors, column)
    return Whitening(n, sums, matrix, *leading_components(matrix, components))


def _whitener(fit: Whitening):
    scaled = fit.components.T / np.sqrt(fit.values)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = fit.n * _matrix(batch["vector"]) - fit.sums if len(batch) else np.zeros((0, len(fit.sums)))
            # In doubles first, as integers would wrap around unseen.
            too_far = np.square(centred.astype(float)).sum(axis=1) >= 2.0**63
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(np.square(centred).sum(axis=1).astype(np.int64), mask=too_far),
                 pa.array(list(centred / fit.n @ scaled), pa.list_(pa.float64()))], ["rest", "deviation", "whitened"])
    return whiten


def whiten(vectors: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """Every row with its ``whitened`` coordinates, one per component, and its ``deviation``.

    The deviation is the squared distance of n times an integer vector from the sum of all, an
    exact integer, or null where a long can't hold it. Both replace columns of these names.
    """
    others = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    packed = vectors.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"), F.col(f"`{column}`").alias("vector"))
    rest = packed.schema["rest"].dataType.simpleString()
    done = packed.mapInArrow(_whitener(fit), f"rest {rest}, deviation bigint, whitened array<double>")
    return done.select(*[F.col(f"rest.`{c}`") for c in others], "deviation", "whitened")


def fixed_point(embeddings: DataFrame, column: str = "embedding", unit: int = 1024, offset: int = 100_000) -> DataFrame:
    """Rows with usable vectors, these as integers: ``unit`` times each entry, rounded down, plus ``offset``.

    Integers have exact sums, in whatever order Spark adds them. Null and empty vectors and
    those that hold null, non-finite or too large entries go. If vectors differ in length, the
    length that most of them have counts (the greater, if two are as common).
    """
    whole = F.transform(F.col(f"`{column}`"), lambda x: F.try_add(F.floor(unit * x.cast("double")), F.lit(offset)))
    usable = embeddings.where(is_usable(column)).withColumn(column, whole).where(is_usable(column))
    length = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(column) == (length.size if length else 0))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's leading eight whitened coordinates, and how well the fit holds."""
    vectors = save(fixed_point(corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")))
    fit = fit_whitening(vectors, "embedding")
    rows = save(whiten(vectors, "embedding", fit).drop("embedding"))
    again = covariance(rows, "whitened")[2] if len(fit.values) else np.zeros((0, 0))
    error = float(np.abs(again - np.eye(len(again))).max(initial=0))
    explained = F.array(*[F.lit(float(x)) for x in fit.values / np.trace(fit.covariance)]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("k", "x")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
        "x.whitened", "x.explained", F.lit(error).alias("identity_error"))
