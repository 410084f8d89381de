"""Whitens vectors: rotates them to their main directions and gives each the same variance.

The covariance comes from variances alone. For two dimensions, the variance of their sum less the variances of
both is twice their covariance, so every task adds up squares of centred values, for each dimension and for
each sum of two. Values are whole numbers and are centred by the whole part of their mean; the part left
over is corrected afterwards, also in whole numbers. So the covariance is exact until it is divided once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.vectors import totals, usable, whole_numbers

COMPONENTS = 8
#: Added to every whole number.
SHIFT = 100_000
#: Directions with less than this share of the variance can't be told from none at all.
_NO_VARIANCE = 1e-12


class Moments(NamedTuple):
    """Number of vectors, the whole part of each dimension's mean, what its sum has beyond that, and the covariance."""

    n: int
    centre: np.ndarray
    rest: list[int]
    covariance: np.ndarray


def sums_of_squares(y: np.ndarray) -> np.ndarray:
    """Sum of squares of each column, then of the sum of each two columns, as whole numbers of any size."""
    largest = 2 * int(np.abs(y).max(initial=1))
    step = max(1, (1 << 62) // largest**2)
    total: np.ndarray | int = 0
    for start in range(0, len(y), step):
        part = y[start : start + step]
        sums = [np.einsum("ij,ij->j", part, part)]
        for i in range(part.shape[1] - 1):
            both = part[:, i : i + 1] + part[:, i + 1 :]
            sums.append(np.einsum("ij,ij->j", both, both))
        total = total + np.concatenate(sums).astype(object)
    return total


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariance of the columns behind ``sums_of_squares``, which add up to ``rest``."""
    size = len(rest)
    variance = [n * q - r * r for q, r in zip(squares, rest)]  # n * n times the variance, as all that follow
    found = np.diag([v / (n * n) for v in variance]).astype(np.float64)
    of_sums = iter(squares[size:])
    for i in range(size):
        for j in range(i + 1, size):
            of_sum = n * next(of_sums) - (rest[i] + rest[j]) ** 2
            found[i, j] = found[j, i] = (of_sum - variance[i] - variance[j]) / (2 * n * n)
    return found


def moments(vectors: DataFrame, size: int) -> Moments | None:
    """Moments of all ``vectors`` of ``size`` usable components; none without vectors."""
    def whole(batch: pa.RecordBatch) -> np.ndarray:
        return whole_numbers(batch.column("embedding"), size) + SHIFT

    rows = vectors.select("embedding")
    found = totals(rows, lambda batch: np.append(batch.num_rows, whole(batch).sum(axis=0)))
    if not found:
        return None
    n, sums = found[0], found[1:]
    centre, rest = np.array([s // n for s in sums]), [s % n for s in sums]
    return Moments(n, centre, rest, covariance(n, rest, totals(rows, lambda batch: sums_of_squares(whole(batch) - centre))))


def main_directions(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest variances and their unit directions as columns; each direction's largest part is positive."""
    values, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values)[:k] if values[i] > _NO_VARIANCE * np.trace(covariance)]
    values, directions = values[order], directions[:, order]
    largest = np.abs(directions).argmax(axis=0)
    return values, directions * np.sign(directions[largest, np.arange(len(order))])


def _usual_size(vectors: DataFrame) -> int:
    """The commonest length of a vector, the larger of equally common ones; 0 without vectors."""
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    first = sizes.where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return first.size if first else 0


def whiten(vectors: DataFrame, k: int = COMPONENTS, size: int | None = None) -> DataFrame:
    """Each usable row of ``vectors`` (``vec_id``, ``embedding``) in its ``k`` main components, a row for each.

    ``whitened`` is the component's value, with mean 0 and variance 1 over all rows, and ``explained`` its share of
    the total variance. ``deviation`` sums the squares of n times a vector's distance from the mean in every
    dimension, ``n`` being the number of vectors. ``identity_error`` is measured on the result: the most that its
    covariance differs from the identity.

    Vectors that are null, have broken components or another length than ``size`` (by default the commonest) are
    left out. Repeated rows count each time; a row without an id is whitened too. Directions without variance
    give no component, so equal vectors, a single one or an empty table give no rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    size = size or _usual_size(vectors)
    vectors = vectors.where(usable(F.col("embedding"), size)).select(F.col("vec_id").cast("long"), "embedding")
    fit = moments(vectors, size) if size else None
    variances, directions = main_directions(fit.covariance, k) if fit else ((), ())
    if not len(variances):
        return spark.createDataFrame([], schema)
    to_unit = directions / np.sqrt(variances)
    centre, rest = fit.centre, np.array(fit.rest, np.float64)
    found = len(variances)

    def components(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        y = whole_numbers(batch.column("embedding"), size) + SHIFT - centre
        return y, (y - rest / fit.n) @ to_unit

    def products(batch: pa.RecordBatch) -> np.ndarray:
        _, w = components(batch)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    measured = np.array(totals(vectors, products, exact=False)) / fit.n
    mean, second = measured[:found], measured[found:].reshape(found, found)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(found)).max())
    explained = variances / np.trace(fit.covariance)
    whole_rest = np.array(fit.rest, np.int64)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, w = components(batch)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(y)), found))),
                "component": np.tile(np.arange(1, found + 1, dtype=np.int32), len(y)),
                "squares": np.repeat((y * y).sum(axis=1), found), "crossed": np.repeat(y @ whole_rest, found),
                "whitened": w.ravel(), "explained": np.tile(explained, len(y)),
            })

    rows = vectors.mapInArrow(project, "vec_id long, component int, squares long, crossed long, whitened double, explained double")
    whole = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    # The sum of (n * y - rest)^2, multiplied out.
    deviation = F.col("squares") * whole(fit.n**2) - F.col("crossed") * whole(2 * fit.n) + whole(sum(r * r for r in fit.rest))
    return rows.select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened components of all ``embeddings``; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
