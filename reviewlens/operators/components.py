"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import keep


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest of a node and its neighbours, to (node, other) rows.

    A hub's rows must be free to spread over tasks.  Joining on a second
    column that always agrees keeps the join from reusing the grouping's
    one-task-per-node layout, so a skewed join can be split.
    """
    side = F.pmod(F.hash("node"), F.lit(7))
    low = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low")).withColumn("side", side)
    return edges.withColumn("side", side).join(low, ["node", "side"])


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger node hangs on one other, which hangs on none."""
    ends = (edges.select(F.col("node").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionAll(edges.select("other", F.lit(0), F.lit(1))))
    return ends.groupBy("at").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, numbers or texts).

    ``component`` is the smallest node that can be reached, texts in code
    point order.  Alternates two steps that hang neighbours onto the smallest
    one: first the larger neighbours, then the smaller ones.  A chain of n links
    takes about log n rounds; each round is written to the checkpoint folder.
    Nulls link nothing.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                 .where("a is not null and b is not null and a != b").distinct(), "links")
    while not _are_stars(edges):
        # Larger neighbours of each node move to its smallest neighbour.
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_with_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        # Smaller neighbours of each node, and the node itself, do the same.
        small = _with_smallest(large)
        edges = keep(small.select("node", F.col("low").alias("other"))
                     .unionAll(small.select("other", "low"))
                     .where("node != other").distinct(), "links")
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.unionAll(roots.withColumn("other", F.col("node"))).withColumnRenamed("other", "component")
