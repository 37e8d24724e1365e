"""Sketched distinct counts for very large corpora.

The sketches are mergeable, so estimates do not depend on how rows are split
into files or tasks beyond the sketch error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_from_source_file
from reviewlens.session import keep

# log2 of the register count of the HLL sketches.  Small inputs stay in the
# sketch's exact list/set mode; large ones use the dense 2^14-register form
# (relative standard error about 0.8%, so a 5% bound holds at six standard
# errors).  The sketch is a compact binary buffer that merges map-side.
SKETCH_LG_K = 14
PRODUCT_SKETCH_LG_K = SKETCH_LG_K


def _distinct_estimate(col, lg_k: int):
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_corpus_summary(reviews: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact row count and sketched distinct reviewers, products and ratings.

    Ratings are sketched through their text form; adding 0.0 first folds
    -0.0 into 0.0, so equal numbers give equal text.
    """
    rating_text = (F.col("overall") + F.lit(0.0)).cast("string")
    return reviews.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_review"),
        _distinct_estimate(F.col("reviewerID"), lg_k).alias("n_reviewer"),
        _distinct_estimate(F.col("asin"), lg_k).alias("n_product"),
        _distinct_estimate(rating_text, lg_k).alias("n_rating"),
    )


def approx_reviewers_per_product(reviews: DataFrame,
                                 lg_k: int = PRODUCT_SKETCH_LG_K) -> DataFrame:
    """Exact reviews and estimated distinct reviewers of every product.

    One shuffle keyed by product; partial sketches merge map-side, so a hot
    product sends one sketch per task.  The estimate is capped by the exact
    row count.
    """
    per_product = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.hll_sketch_agg("reviewerID", lg_k).alias("sketch"),
    )
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint")
    return per_product.select(
        "asin", "n_reviews", F.least(estimate, F.col("n_reviews")).alias("n_reviewers"))


# log2 of the entries of the theta sketches (up to 1 MB each).  An overlap of I
# ids in a union of U is off by about sqrt(I * U / 2^17): four standard errors
# lie below 5% of I plus 0.1% of U for all I and U.
OVERLAP_LG_K = 17


def category_overlap(reviews: DataFrame, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """Estimated shared reviewers and products of every two categories, from one scan.

    Each category keeps one theta sketch of its reviewers and one of its
    products; unlike HLL sketches these can be intersected.  Missing ids count
    nowhere.  Returns ``category_a`` < ``category_b``, ``shared_reviewers``
    and ``shared_products``; two categories without common ids have 0.
    """
    sketches = keep(reviews.groupBy(category_from_source_file("source_file").alias("category")).agg(
        F.theta_sketch_agg("reviewerID", lg_k).alias("reviewers"), F.theta_sketch_agg("asin", lg_k).alias("products")),
        "category-sketches")
    # One name per corpus file; each category is matched with those after it by name.
    names = F.array(*[F.lit(r.category) for r in sketches.select("category").collect()]).cast("array<string>")
    first = sketches.select(F.col("category").alias("category_a"), F.col("reviewers").alias("own_reviewers"),
                            F.col("products").alias("own_products"),
                            F.explode(F.filter(names, lambda n: n > F.col("category"))).alias("category"))
    shared = lambda a, b: F.coalesce(F.theta_sketch_estimate(F.theta_intersection(a, b)), F.lit(0)).cast("bigint")
    return first.join(sketches, "category").select(
        "category_a", F.col("category").alias("category_b"), shared("own_reviewers", "reviewers").alias("shared_reviewers"),
        shared("own_products", "products").alias("shared_products"))
