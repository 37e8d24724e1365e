"""Shards along a Hilbert curve through several metadata dimensions.

Each document is a point: its columns are quantised to a few bits each, and
the Hilbert curve turns the point into one number whose neighbours are near in
every dimension.  Sorted by that number and cut into equal runs, each shard
covers a small box of the space, so readers can skip shards by the minimum and
maximum of any of the columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import keep

BITS = 10
SHARDS = 40


def curve_index(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of whole numbers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    # Undo the rotations and mirrorings of each finer cube, from the coarsest bit down.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            mirrored = (x[i] >> bit) & 1 == 1
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= parity
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> bit) & 1
    return index


def hilbert_order(*dimensions: Column, bits: int = BITS) -> Column:
    """The curve index of a row from columns that hold whole numbers below 2**bits."""
    @F.pandas_udf("bigint")
    def index(points: pd.DataFrame) -> pd.Series:
        return pd.Series(curve_index(points.to_numpy(), bits))
    return index(F.struct(*[d.cast("bigint").alias(f"d{i}") for i, d in enumerate(dimensions)]))


def even_runs(points: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``: runs of the order whose row counts differ by one at most.

    Rows are sorted into ranges, counted by range, and numbered within it, so
    no task sees more than one range.
    """
    ranges = keep(points.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    # One row for each range, so this window is as small as the number of partitions.
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    starts = counts.withColumn("_before", before).crossJoin(
        F.broadcast(counts.agg(F.sum("_rows").alias("_total")))).drop("_rows")
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1 + F.col("_before")
    base, rest = F.expr(f"_total div {shards}"), F.col("_total") % shards
    # The first ``rest`` shards hold one row more.
    wide = rest * (base + 1)
    in_wide = F.col("_rank") < wide
    shard = F.when(in_wide, F.expr("_rank") / (base + 1)).otherwise(rest + (F.col("_rank") - wide) / base)
    slot = F.when(in_wide, F.col("_rank") % (base + 1)).otherwise((F.col("_rank") - wide) % base)
    return (ranges.join(F.broadcast(starts), "_range").withColumn("_rank", rank)
            .withColumn("shard", F.floor(shard).cast("int")).withColumn("slot", slot.cast("bigint"))
            .drop("_range", "_before", "_total", "_rank"))


def value_places(rows: DataFrame, column: str, cells: int) -> DataFrame:
    """(value, place): each distinct value's place from 0 to ``cells`` - 1 in sorted order.

    The place is the share of rows with smaller values, so neighbouring values
    stay neighbours and frequent ones get more room.  Null comes first.
    """
    counts = keep(rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("_rows"))
                  .repartitionByRange("value").withColumn("_range", F.spark_partition_id()), "values")
    # One row for each range, so these windows are as small as the number of partitions.
    ranges = counts.groupBy("_range").agg(F.sum("_rows").alias("_in_range"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = ranges.select("_range", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_in_range").over(everything).alias("_total"))
    within = Window.partitionBy("_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce(F.sum("_rows").over(within), F.lit(0)) + F.col("_before")
    return counts.join(F.broadcast(starts), "_range").select(
        "value", F.floor(smaller / F.col("_total") * cells).alias("place"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts documents (``doc_id``, ``text``, ``lang``, ``source``) into ``shards`` shards of equal row counts.

    Dimensions: source and language by their places in sorted order, text size
    on a logarithmic scale, and id.
    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``curve`` (the Hilbert index), ``shard`` from 0 and
    ``slot`` (gapless from 0 in each shard).  A null text has no bytes, a null
    source, language or id is a value like any other; equal rows take slots
    next to each other.  Other columns take no part.
    """
    cells = (1 << BITS) - 1
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col("source").alias("_source_name"), F.col("lang").alias("_lang_name"))
    for name in ("source", "lang"):
        places = value_places(docs, name, cells).withColumnRenamed("place", f"_{name}")
        rows = rows.join(places, F.col(f"_{name}_name").eqNullSafe(F.col("value"))).drop("value", f"_{name}_name")
    least, most = docs.agg(F.min(F.col("doc_id").cast("bigint")), F.max(F.col("doc_id").cast("bigint"))).first()
    span = max(1, (most or 0) - (least or 0))
    place = F.coalesce((F.col("doc_id").cast("double") - F.lit(float(least or 0))) / F.lit(float(span)), F.lit(0.0))
    curve = hilbert_order(F.col("_source"), F.col("_lang"),
                          F.least(F.floor(F.log2("size") * 25), F.lit(cells)), F.floor(place * cells))
    points = rows.withColumn("curve", curve).drop("_source", "_lang")
    return even_runs(points, ["curve", "doc_id", "text_crc32", "size"], shards)


def curve_sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards along the curve, with row counts at most one apart."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
