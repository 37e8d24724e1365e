"""Repeatable sampling and splitting keyed on a row id.

Both choices depend only on a salted MD5 of the row id, so they are the same
on every run, partitioning and task order, and never look at text, reviewer
or vote.  The two salts differ: otherwise nearly every kept negative would
land in the training side.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 1227
# Number of leading hash bits used to cut the ordered sample: rows are
# counted per prefix, whole prefixes below the cut are kept, and only the
# rows of the one boundary prefix are ranked.
PREFIX_BITS = 20


def sample_key(row_id: str | Column = "review_id", seed: int = SEED) -> Column:
    """Hex MD5 of ``sample:<seed>:<id>``; rows are kept in this order."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.md5(F.concat(F.lit(f"sample:{seed}:"), rid.cast("string")))


def split_key(row_id: str | Column = "review_id", seed: int = SEED) -> Column:
    """Hex MD5 of ``split:<seed>:<id>``; its first 8 hex digits pick the side."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.md5(F.concat(F.lit(f"split:{seed}:"), rid.cast("string")))


def _with_prefix(df: DataFrame, seed: int, id_col: str) -> DataFrame:
    hex_digits = PREFIX_BITS // 4
    return (df.withColumn("_sample_key", sample_key(id_col, seed))
            .withColumn("_prefix", F.conv(F.substring("_sample_key", 1, hex_digits), 16, 10)
                        .cast("long")))


def _boundary(per_prefix: DataFrame, fraction: float):
    """(boundary prefix, rows to take from it) for a (_prefix, cnt) table, or None.

    The table has at most 2^PREFIX_BITS rows, so one partition holds the
    running total.
    """
    ordered = Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    cut = (per_prefix
           .withColumn("upto", F.sum("cnt").over(ordered))
           .withColumn("total", F.sum("cnt").over(everything))
           .withColumn("take", F.floor(F.col("total") * F.lit(fraction)).cast("long"))
           .where((F.col("upto") >= F.col("take")) & (F.col("upto") - F.col("cnt") < F.col("take")))
           .select("_prefix", (F.col("take") - (F.col("upto") - F.col("cnt"))).alias("rest"))
           .collect())
    return (cut[0]["_prefix"], cut[0]["rest"]) if cut else None


def _cutoff(keyed: DataFrame, boundary, id_col: str):
    """The last kept (sample key, id) inside the boundary prefix.

    Only the boundary prefix's rows (about n / 2^PREFIX_BITS) are ranked;
    Spark keeps at most ``rest`` rows per task before the shuffle.
    """
    prefix, rest = boundary
    order = Window.partitionBy("_prefix").orderBy("_sample_key", id_col)
    row = (keyed.where(F.col("_prefix") == prefix).select("_prefix", "_sample_key", id_col)
           .withColumn("_rank", F.row_number().over(order))
           .where(F.col("_rank") == rest).collect())
    return row[0]["_sample_key"], row[0][id_col]


def _kept(boundary, cutoff, id_col: str) -> Column:
    """Predicate selecting the rows below the cut: whole prefixes before the
    boundary and, inside it, keys up to the cut-off (keys are unique, since
    ties on the hash are broken by the id)."""
    if boundary is None:
        return F.lit(False)
    prefix, _ = boundary
    key, rid = cutoff
    return ((F.col("_prefix") < prefix)
            | ((F.col("_prefix") == prefix)
               & ((F.col("_sample_key") < key)
                  | ((F.col("_sample_key") == key) & (F.col(id_col) <= rid)))))


def downsample(df: DataFrame, fraction: float = 0.5, seed: int = SEED,
               id_col: str = "review_id") -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows: those with the smallest sample keys.

    Distributed: one small aggregate counts rows per hash prefix (at most
    2^PREFIX_BITS rows); a running total over that table finds the boundary
    prefix; only that prefix's rows (about n / 2^PREFIX_BITS) are ranked to
    find the last kept key; the result is then one filter over one scan.  No
    ``limit`` and no global row number, so nothing funnels through one task.
    """
    keyed = _with_prefix(df, seed, id_col)
    per_prefix = keyed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("cnt"))
    boundary = _boundary(per_prefix, fraction)
    cutoff = _cutoff(keyed, boundary, id_col) if boundary else None
    return keyed.where(_kept(boundary, cutoff, id_col)).select(*df.columns)


def rebalance_marked(labelled: DataFrame, fraction: float = 0.5, seed: int = SEED,
                     id_col: str = "review_id") -> tuple[DataFrame, dict]:
    """The labelled rows with a boolean ``kept`` column marking the rebalanced
    set, plus the labelled class counts.

    Rows are counted per (label, hash prefix) once; that small table gives
    both the class sizes and the negatives' cut.  ``kept`` is a plain
    predicate, so the marked rows come from one scan.
    """
    keyed = _with_prefix(labelled, seed, id_col)
    per = (keyed.groupBy("label", "_prefix").agg(F.count(F.lit(1)).alias("cnt"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        counts = {r["label"]: r["n"] for r in
                  per.groupBy("label").agg(F.sum("cnt").alias("n")).collect()}
        boundary = _boundary(per.where(F.col("label") == 0).select("_prefix", "cnt"), fraction)
    finally:
        per.unpersist()
    negative = F.col("label") == 0
    cutoff = _cutoff(keyed.where(negative), boundary, id_col) if boundary else None
    kept = (F.col("label") == 1) | (negative & _kept(boundary, cutoff, id_col))
    return keyed.withColumn("kept", kept).select(*labelled.columns, "kept"), counts


def rebalance_counted(labelled: DataFrame, fraction: float = 0.5, seed: int = SEED,
                      id_col: str = "review_id") -> tuple[DataFrame, dict]:
    """:func:`rebalance` plus the labelled class counts, from one pass."""
    marked, counts = rebalance_marked(labelled, fraction, seed, id_col)
    return marked.where(F.col("kept")).drop("kept"), counts


def expected_sample_size(n: int, fraction: float = 0.5) -> int:
    """How many rows :func:`downsample` keeps out of ``n``."""
    return int(math.floor(n * fraction))


def rebalance(labelled: DataFrame, fraction: float = 0.5, seed: int = SEED) -> DataFrame:
    """All positives plus ``floor(fraction * m)`` of the ``m`` negatives, as one
    filter over one scan.

    This halves the negatives; it does not equalise the classes.
    """
    return rebalance_counted(labelled, fraction, seed)[0]


def split_threshold(train_fraction: float) -> str:
    """8-digit lower-case hex bound: keys below it go to training."""
    return format(min(int(train_fraction * 2 ** 32), 2 ** 32 - 1), "08x")


def with_split(df: DataFrame, train_fraction: float = 0.9, seed: int = SEED,
               id_col: str = "review_id") -> DataFrame:
    """Adds ``split`` = ``train`` or ``test``; each row goes to train with
    probability ``train_fraction``, decided by its own hash alone."""
    bound = split_threshold(train_fraction)
    side = F.when(F.substring(split_key(id_col, seed), 1, 8) < F.lit(bound), "train").otherwise("test")
    return df.withColumn("split", side)


def with_fold(df: DataFrame, folds: int, seed: int = SEED, id_col: str = "review_id") -> DataFrame:
    """Adds ``fold``, 0 to ``folds`` - 1 with equal chances, decided by the row's own hash alone."""
    key = F.md5(F.concat(F.lit(f"fold:{seed}:"), F.col(id_col).cast("string")))
    return df.withColumn("fold", F.pmod(F.conv(F.substring(key, 1, 15), 16, 10).cast("bigint"), F.lit(folds)).cast("int"))


def train_test_split(df: DataFrame, train_fraction: float = 0.9,
                     seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint, together the whole input."""
    marked = with_split(df, train_fraction, seed)
    return (marked.where(F.col("split") == "train").drop("split"),
            marked.where(F.col("split") == "test").drop("split"))


REBALANCED_CTE_SQL = """rebalanced AS (
  SELECT review_id, reviewerID, vote, review, label FROM labelled WHERE label = 1
  UNION ALL
  SELECT review_id, reviewerID, vote, review, label FROM (
    SELECT *, row_number() OVER (ORDER BY md5('sample:1227:' || CAST(review_id AS VARCHAR)), review_id) AS rn,
           count(*) OVER () AS m
    FROM labelled WHERE label = 0)
  WHERE rn <= floor(m / 2))"""
