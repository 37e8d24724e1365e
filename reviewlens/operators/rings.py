"""Groups of reviewers who keep reviewing the same products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.components import components
from reviewlens.session import keep

MIN_SHARED = 3
MIN_SHARE = 0.25
#: A product that more reviewers than this would be compared by is looked up together with a second one.
COMMON = 200
#: Reviewers of more products than this are compared by single products only.
ACTIVE = 100
#: Columns of 64 marks each, in which every product of a reviewer sets one.
MARKS = ("marks_1", "marks_2")


def _product_sets(reviewed: DataFrame) -> DataFrame:
    """(reviewerID, owner, n, weight): reviewers of exactly the same ``n`` products share an ``owner``.

    The owner is the first of these ``weight`` reviewers.  Sets are compared by
    their size and 128 bits of their products' hashes.
    """
    marks = reviewed.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("asin")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(1), F.col("asin"))).alias("h2"))
    marks = keep(marks, "product-sets")
    owners = marks.groupBy("n", "h1", "h2").agg(F.min("reviewerID").alias("owner"), F.count(F.lit(1)).alias("weight"))
    return marks.join(keep(owners, "product-sets"), ["n", "h1", "h2"]).select("reviewerID", "owner", "n", "weight")


def _enough(shared: Column, min_shared: int, min_share: float) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` products with so many in common are linked."""
    return (shared >= min_shared) & (shared >= (F.col("n_a") + F.col("n_b") - shared) * min_share)


def _missing(one: str, other: str) -> Column:
    """Products that one set surely has and the other lacks: each mark found on one side only stands for at least one."""
    return sum(F.bit_count(F.col(f"{marks}_{one}").bitwiseAND(F.bitwise_not(f"{marks}_{other}"))) for marks in MARKS)


def _pairs(larger: DataFrame, smaller: DataFrame, on: list[str], min_shared: int, min_share: float) -> DataFrame:
    """Owners that agree in ``on`` and may have enough products in common, the larger set first.

    ``on`` is taken as the first they share, so that only later products can
    follow.  This and the marks bound what two owners share before a pair is
    written, which leaves out nearly all that meet by chance.
    """
    columns = ["owner", "n", "place", *MARKS]
    a = larger.select(*on, *(F.col(c).alias(f"{c}_a") for c in columns))
    b = smaller.select(*on, *(F.col(c).alias(f"{c}_b") for c in columns))
    in_order = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("owner_a") < F.col("owner_b")))
    most = F.least(F.col("n_a") - F.greatest(F.col("place_a") - 1, _missing("a", "b")),
                   F.col("n_b") - F.greatest(F.col("place_b") - 1, _missing("b", "a")))
    return (a.join(b, on).where(in_order & _enough(most, min_shared, min_share))
            .select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b"), "n_a", "n_b"))


def similar_owners(items: DataFrame, min_shared: int = MIN_SHARED, min_share: float = MIN_SHARE,
                   common: int = COMMON, active: int = ACTIVE) -> DataFrame:
    """(a, b) for every two owners with enough products in common.

    ``items`` has each (owner, asin) once, with the owner's number of products
    ``n``.  Products are put in one order, rare ones first.  Two owners who
    share k of their products share one outside the last k - 1 of either, so
    the most popular products are hardly ever compared by.  Where a common
    product remains, the next shared one must agree as well.  Each owner's rows
    carry 128 marks of all its products, by which most pairs are ruled out where
    they meet.  Every other pair is then counted in full.  ``common`` and
    ``active`` change the work, not the result.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    holders = keep(items.groupBy("asin").agg(F.count(F.lit(1)).alias("holders")), "product-holders")
    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("n") * min_share - 1e-9))
    owned = Window.partitionBy("owner")
    place = F.row_number().over(owned.orderBy("holders", "asin"))
    mark = F.pmod(F.xxhash64("asin"), F.lit(64 * len(MARKS))).cast("int")
    bit, none = F.call_function("shiftleft", F.lit(1).cast("long"), mark % 64), F.lit(0).cast("long")
    marks = {name: F.bit_or(F.when(F.shiftright(mark, 6) == i, bit).otherwise(none)).over(owned) for i, name in enumerate(MARKS)}
    # ``spare`` is the last place where the first shared product can stand.
    early = keep(items.join(holders, "asin").withColumns({"place": place, "spare": F.col("n") - needed + 1, **marks})
                 .where("place <= spare + 1"), "early-products")
    rare, many = F.col("holders") <= common, F.col("n") > active
    first = early.where("place <= spare")
    by_rare = _pairs(first.where(rare), first.where(rare), ["asin"], min_shared, min_share)
    by_many = _pairs(first.where(~rare & many), first.where(~rare & (F.col("n") >= active * min_share)), ["asin"],
                     min_shared, min_share)
    # Products are in order, so what follows a common one is common too.
    following = early.where(~rare & ~many).select("owner", F.col("asin").alias("next"), F.col("place").alias("next_place"))
    twos = first.where(~rare & ~many).join(following, "owner").where("next_place > place")
    by_two = _pairs(twos, twos, ["asin", "next"], min_shared, min_share)
    pairs = keep(by_rare.unionAll(by_many).unionAll(by_two).distinct(), "reviewer-pairs")
    bought = items.select("owner", "asin")
    shared = (pairs.join(bought.withColumnRenamed("owner", "b"), "b")
              .join(bought.withColumnRenamed("owner", "a"), ["a", "asin"], "left_semi")
              .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared")))
    return shared.where(_enough(F.col("shared"), min_shared, min_share)).select("a", "b")


def reviewer_rings(reviews: DataFrame, min_shared: int = MIN_SHARED, min_share: float = MIN_SHARE) -> DataFrame:
    """Reviewers linked by common products: ``reviewerID``, ``ring``, ``n_members`` and ``n_links``.

    Two reviewers are linked when they share at least ``min_shared`` products
    and these are at least ``min_share`` of the products of both together.  A
    ring is everyone connected by links, named by its first id.  Reviewers
    without a link, missing ids and missing products are left out.

    Accounts with exactly the same products are compared once for all of them,
    so a large ring of copies costs no more than one reviewer.
    """
    reviewed = keep(reviews.select("reviewerID", "asin").dropna().distinct(), "reviewed")
    members = keep(_product_sets(reviewed).where(F.col("n") >= min_shared), "ring-members")
    owners = members.where("reviewerID = owner").select("owner", "n", "weight")
    items = keep(reviewed.withColumnRenamed("reviewerID", "owner").join(owners.select("owner", "n"), "owner"), "ring-products")
    links = keep(similar_owners(items, min_shared, min_share), "reviewer-links")
    both = links.unionAll(links.select("b", "a")).toDF("owner", "other")
    others = (both.join(owners.select(F.col("owner").alias("other"), "weight"), "other")
              .groupBy("owner").agg(F.sum("weight").alias("others")))
    linked = (owners.join(others, "owner", "left").join(components(links).toDF("owner", "ring"), "owner", "left")
              .select("owner", F.coalesce("ring", "owner").alias("ring"), "weight",
                      (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links")).where("n_links > 0"))
    linked = keep(linked, "linked-owners")
    sizes = linked.groupBy("ring").agg(F.sum("weight").alias("n_members"))
    return (members.select("reviewerID", "owner").join(linked.join(sizes, "ring"), "owner")
            .select("reviewerID", "ring", "n_members", "n_links"))
