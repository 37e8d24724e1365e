"""Whitening of embeddings by the leading components of their covariance.

The covariance matrix is never built.  Its products with a few directions at a
time are summed over the vectors by Spark, and a Jacobi-Davidson search
(:mod:`reviewlens.llm.eigenpairs`) finds the components from these products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.eigenpairs import leading_eigenpairs
from reviewlens.session import keep

COMPONENTS = 16
#: A component with less than this share of the largest one's variance is rounding error.
LEAST_VARIANCE = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> np.ndarray:
    """The sum of ``part`` over batches of vectors; it has the shape and type of ``start``."""
    kind = "bigint" if start.dtype == np.int64 else "double"

    def add(batches: Iterable[pa.RecordBatch]):
        total, seen = start.copy(), False
        for batch in batches:
            if batch.num_rows:
                total, seen = total + part(_matrix(batch.column(0))), True
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    rows = vectors.select("vector").mapInArrow(add, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    out = np.zeros(start.size, start.dtype)
    for at, value in rows:
        out[at] = value
    return out.reshape(start.shape)


def whiten(vectors: DataFrame, row_id: str = "vec_id", vector: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """Projects vectors of whole numbers on the components of largest variance, each scaled to variance 1.

    The components are fitted on every different vector once.  Returns, for
    each row and component from 1: ``row_id`` under its own name,
    ``component``, ``n`` (vectors in the fit), ``deviation`` (squared distance
    from their mean, times n squared, exact while it fits 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened fit is from the
    identity at most).

    Rows with a null vector or one that holds a null are left out, and so are
    vectors of another length than most have.  Repeated rows and null ids are
    projected one by one.  Directions without variance give no component, so
    fewer than two different vectors give no rows.
    """
    rows = vectors.select(F.col(row_id).alias("id"), F.col(vector).cast("array<bigint>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()))
    id_type = vectors.schema[row_id].dataType.simpleString()
    schema = (f"`{row_id}` {id_type}, component int, n bigint, deviation bigint, "
              "whitened double, explained double, identity_error double")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = length.length if length else 0
    rows = rows.where(F.size("vector") == size)
    fit = keep(rows.select("vector").distinct(), "different-vectors")
    n = fit.count()
    if n < 2 or not size:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _summed(fit, lambda x: x.sum(axis=0), np.zeros(size, np.int64))
    # Whole numbers until the mean is gone: it may be far larger than the spread.
    centred = lambda x: (n * x - sums) / n
    variance = _summed(fit, lambda x: (centred(x) ** 2).sum(axis=0), np.zeros(size)).sum() / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x):
            z = centred(x)
            return z.T @ (z @ directions)
        return _summed(fit, part, np.zeros(directions.shape)) / n

    values, directions = leading_eigenpairs(product, size, components)
    real = values > LEAST_VARIANCE * values[0]
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max(initial=0.0))

    def project(batches: Iterable[pa.RecordBatch]):
        k = len(values)
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch.column(1))
                many = len(x) * k
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.repeat(n, many),
                    pa.array(np.repeat(((n * x - sums) ** 2).sum(axis=1), k)), pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, len(x))), pa.repeat(error, many)],
                    names=[row_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``embeddings`` on 16 whitened components.

    Entries become whole numbers, floor(64 * x) + 1,000,000.  Vectors that are
    null or hold null or non-finite entries take no part.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint") + 1_000_000)
    return whiten(rows.where(finite).select("vec_id", whole.alias("vector")))
