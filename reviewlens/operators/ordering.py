"""Global positions in a sorted table without one task that sees all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import keep


def with_position(rows: DataFrame, *order) -> DataFrame:
    """Adds ``position``, counting from 0 in the given order, which must leave no ties.

    Rows are sorted within value ranges; a range's rows move on by the number
    of rows in the ranges before it.  Only these counts, one for each range,
    meet in one task.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = keep(sorted_rows.withColumn("_range", F.spark_partition_id())
                  .withColumn("_place", F.monotonically_increasing_id()), "positions")
    ranges = placed.groupBy("_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (placed.join(ranges.select("_range", (before - F.col("_first")).alias("_move")), "_range")
            .select(*rows.columns, (F.col("_place") + F.col("_move")).alias("position")))
