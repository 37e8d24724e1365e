"""Exact nearest vectors by the three-phase uniform threshold.

The inner product is a sum over slices of the dimensions, and each slice
ranks the vectors by its own part of the score.

1. Every block of vectors gathers the best entries of each slice's list and
   totals them.  The k-th best total is a safe cutoff: the true k-th best
   score is at least as high.
2. The cutoff is sent back.  An entry can only reach it if at least one of the
   m slices gives it the m-th part, so only those entries are collected.
3. Their scores are resolved exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import keep

SLICES = 4
#: Vectors in a block of the collection, and in a block of queries.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists as matrices of one width; null components and missing ends are zeros."""
    columns = [c.combine_chunks() for c in columns]
    lengths = [c.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for c in columns]
    width, filled = max(int(n.max()) for n in lengths), []
    for column, n in zip(columns, lengths):
        matrix = np.zeros((len(column), width))
        matrix[np.arange(width) < n[:, None]] = column.flatten().fill_null(0).to_numpy(zero_copy_only=False)
        filled.append(matrix)
    return filled


def _parts(vectors: np.ndarray, queries: np.ndarray):
    """Each slice's part of every score; whole numbers, exact below 2**53."""
    for own, asked in zip(np.array_split(vectors, SLICES, axis=1), np.array_split(queries, SLICES, axis=1)):
        yield asked @ own.T


def _first_totals(k: int):
    def best(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = rows["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "total": pa.array([], pa.int64())})
        parts = list(_parts(*_matrices(rows["vector"], asked["query"])))
        other = ids[None, :] != query_ids[:, None]
        chosen = np.zeros(other.shape, dtype=bool)
        for part in parts:
            part = np.where(other, part, -np.inf)
            top = np.argpartition(-part, min(k, len(ids)) - 1, axis=1)[:, :k]
            np.put_along_axis(chosen, top, True, axis=1)
        total = np.where(chosen & other, sum(parts), -np.inf)
        total = -np.sort(-total, axis=1)[:, :k]
        at, rank = np.nonzero(np.isfinite(total))
        return pa.table({"query_id": pa.array(query_ids[at]), "total": pa.array(total[at, rank].astype(np.int64))})
    return best


def _collect(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """A block's sufficient entries; of more than ``k`` for one query, the best ``k``, ties by id."""
    ids, query_ids = rows["vec_id"].to_numpy(), asked["query_id"].to_numpy()
    if not len(ids) or not len(query_ids):
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    cutoff = asked["cutoff"].to_numpy().astype(np.float64)[:, None]
    parts = list(_parts(*_matrices(rows["vector"], asked["query"])))
    sufficient = parts[0] * SLICES >= cutoff
    for part in parts[1:]:
        sufficient |= part * SLICES >= cutoff
    at, row = np.nonzero(sufficient & (ids[None, :] != query_ids[:, None]))
    score = sum(part[at, row] for part in parts)
    good = score >= cutoff[at, 0]
    at, found, score = at[good], ids[row[good]], score[good]
    order = np.lexsort((found, -score, at))
    at, found, score = at[order], found[order], score[order]
    best = np.arange(len(at)) - np.searchsorted(at, at) < k
    return pa.table({"query_id": pa.array(query_ids[at[best]]), "vec_id": pa.array(found[best]),
                     "score": pa.array(score[best].astype(np.int64))})


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query vector.

    Both tables have ``vec_id`` (unique whole numbers) and ``vector`` (arrays
    of whole numbers; a null component counts as zero, and so does what a
    shorter vector lacks).  A vector with the query's own id is
    no candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  A query with fewer than ``k``
    candidates gets all of them.  Rows with a null id or vector take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    asked = queries.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    n_rows, n_queries = rows.count(), asked.count()
    blocks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // BLOCK_ROWS))
    query_blocks = max(1, -(-n_queries // BLOCK_QUERIES))
    # Every block of queries meets every block of vectors once; both are small.
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    pair, asked_pair = ["block", "query_block"], ["asked_block", "asked_query_block"]
    asked = asked.withColumnRenamed("query_block", "asked_query_block")
    totals = rows.groupBy(*pair).cogroup(asked.withColumn("asked_block", everywhere).groupBy(*asked_pair)).applyInArrow(
        _first_totals(k), "query_id bigint, total bigint")
    place = Window.partitionBy("query_id").orderBy(F.desc("total"))
    cutoffs = keep(totals.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k)
                   .groupBy("query_id").agg(F.min("total").alias("low"), F.count("*").alias("n")), "cutoffs")
    # With fewer than k totals there is no cutoff: all entries are sufficient.
    known = F.when(F.col("n") == k, F.col("low")).otherwise(F.lit(-(1 << 62)))
    asked = asked.join(cutoffs.select("query_id", known.alias("cutoff")), "query_id")
    found = rows.groupBy(*pair).cogroup(asked.withColumn("asked_block", everywhere).groupBy(*asked_pair)).applyInArrow(
        lambda own, sent: _collect(own, sent, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for each row whose id is divisible by 50.

    Components become whole numbers, floor(256 * x).  Vectors that are null
    or hold null or non-finite components take no part.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    vectors = rows.where(finite).select("vec_id", whole.alias("vector"))
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"))
