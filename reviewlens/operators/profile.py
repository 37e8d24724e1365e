"""Corpus profile reports: counts and bucketed histograms.

Every report is an exact partial + final hash aggregate.  Per-key counts
(reviews per reviewer or product) collapse hot keys in the map-side partial
aggregate, so a product holding a third of all rows still moves one row per
task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import (
    activity_bucket,
    category_from_source_file,
    review_day,
    review_day_text,
    vote_bucket,
)
from reviewlens.functions.votes import NO_VOTE

STAR_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _n(c="*"):
    return F.count(c).cast("bigint").alias("n")


def corpus_summary(reviews: DataFrame) -> DataFrame:
    """Rows, and distinct non-NULL reviewers, products and rating values."""
    return reviews.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_review"),
        F.count_distinct("reviewerID").cast("bigint").alias("n_reviewer"),
        F.count_distinct("asin").cast("bigint").alias("n_product"),
        F.count_distinct("overall").cast("bigint").alias("n_rating"),
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating; NULL is its own row."""
    return reviews.groupBy("overall").agg(_n())


def _per_key_buckets(counts: DataFrame, count_col: str) -> DataFrame:
    return (counts.select(activity_bucket(count_col).alias("bucket"))
            .groupBy("bucket").agg(_n()))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Reviewers per bucket of reviews written (a NULL reviewer is one group)."""
    per_reviewer = reviews.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("k"))
    return _per_key_buckets(per_reviewer, "k")


def product_popularity(reviews: DataFrame) -> DataFrame:
    """Products per bucket of reviews received."""
    per_product = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("k"))
    return _per_key_buckets(per_product, "k")


def product_reach(reviews: DataFrame) -> DataFrame:
    """Products per bucket of distinct reviewers.

    Spark plans one distinct aggregate as two shuffles: first on
    (asin, reviewerID), then on asin, so a hot product is spread by reviewer
    before its per-product count.
    """
    per_product = reviews.groupBy("asin").agg(F.count_distinct("reviewerID").alias("k"))
    return _per_key_buckets(per_product, "k")


def vote_distribution(reviews: DataFrame, strip_commas: bool = True) -> DataFrame:
    """Reviews per vote bucket; bucket "0" is reported even when empty."""
    counts = reviews.groupBy(vote_bucket("vote", strip_commas).alias("bucket")).agg(_n())
    zero = reviews.sparkSession.range(1).select(
        F.lit(NO_VOTE).alias("bucket"), F.lit(0).cast("bigint").alias("n"))
    return (counts.unionByName(zero).groupBy("bucket")
            .agg(F.sum("n").cast("bigint").alias("n")))


def votes_by_rating(reviews: DataFrame, ratings: Sequence[float] = STAR_RATINGS,
                    strip_commas: bool = True) -> DataFrame:
    """Vote buckets per star rating; every requested rating has a "0" row."""
    ratings = [float(r) for r in ratings]
    counts = (reviews.where(F.col("overall").isin(ratings))
              .groupBy("overall", vote_bucket("vote", strip_commas).alias("bucket"))
              .agg(_n()))
    zeros = reviews.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(r) for r in ratings])).alias("overall"),
        F.lit(NO_VOTE).alias("bucket"), F.lit(0).cast("bigint").alias("n"))
    return (counts.unionByName(zeros).groupBy("overall", "bucket")
            .agg(F.sum("n").cast("bigint").alias("n")))


def verified_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per verified flag, NULL included."""
    return reviews.groupBy("verified").agg(_n())


def with_verified(reviews: DataFrame, flag: bool) -> DataFrame:
    """Verified (or unverified) reviews; a NULL flag is in neither."""
    return reviews.where(F.col("verified") == F.lit(flag))


def with_rating(reviews: DataFrame, stars: float) -> DataFrame:
    """Reviews of one star rating, by exact equality."""
    return reviews.where(F.col("overall") == F.lit(float(stars)))


def ratings_by_verified(reviews: DataFrame) -> DataFrame:
    """Star ratings for verified and for unverified reviews."""
    return (reviews.where(F.col("verified").isNotNull())
            .groupBy("verified", "overall").agg(_n()))


def reviews_per_day(reviews: DataFrame) -> DataFrame:
    """Reviews per UTC day of ``unixReviewTime``; the day is formatted after the
    aggregate, so only one row per day is formatted."""
    return (reviews.groupBy(review_day("unixReviewTime").alias("day")).agg(_n())
            .select(review_day_text("day").alias("review_day"), "n"))


def with_review_day(reviews: DataFrame) -> DataFrame:
    """Adds ``review_day`` (``yyyy MM dd``) to every review."""
    return reviews.withColumn("review_day", review_day_text(review_day("unixReviewTime")))


def with_category(reviews: DataFrame) -> DataFrame:
    """Adds ``category``, named by the corpus file the review came from."""
    return reviews.withColumn("category", category_from_source_file("source_file"))


def category_summary(reviews: DataFrame) -> DataFrame:
    """Rows, distinct reviewers and distinct products per category file."""
    return (with_category(reviews).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_review"),
        F.count_distinct("reviewerID").cast("bigint").alias("n_reviewer"),
        F.count_distinct("asin").cast("bigint").alias("n_product")))


def ratings_by_category(reviews: DataFrame) -> DataFrame:
    """Star ratings per category file."""
    return with_category(reviews).groupBy("category", "overall").agg(_n())


def votes_by_category(reviews: DataFrame, strip_commas: bool = True) -> DataFrame:
    """Vote buckets per category; each category present gets a "0" row.

    Each row contributes (its bucket, 1) and ("0", 0); the partial aggregate
    folds both in the same stage, so the zero rows cost no extra scan or join.
    """
    weighted = with_category(reviews).select(
        "category",
        F.explode(F.array(
            F.struct(vote_bucket("vote", strip_commas).alias("bucket"), F.lit(1).alias("w")),
            F.struct(F.lit(NO_VOTE).alias("bucket"), F.lit(0).alias("w")),
        )).alias("e"))
    return (weighted.groupBy("category", F.col("e.bucket").alias("bucket"))
            .agg(F.sum("e.w").cast("bigint").alias("n")))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each report returns, over a view ``review_corpus``;
# the tests compare the reports with it.

VOTE_BUCKET_SQL = r"""CASE WHEN vote IS NULL THEN '0'
  WHEN vc <= 5 THEN '5' WHEN vc <= 9 THEN '10' WHEN vc <= 19 THEN '20'
  WHEN vc <= 49 THEN '50' WHEN vc <= 99 THEN '100' WHEN vc <= 199 THEN '200'
  WHEN vc <= 499 THEN '500' WHEN vc <= 999 THEN '1000' ELSE '>1000' END"""

VOTE_COUNT_CTE_SQL = r"""votes AS (
  SELECT *, CASE WHEN regexp_full_match(vt, '[0-9]+') THEN TRY_CAST(vt AS BIGINT) END AS vc
  FROM (SELECT *, regexp_replace(regexp_replace(vote, ',', '', 'g'), '^\s+|\s+$', '', 'g') AS vt
        FROM review_corpus))"""

ACTIVITY_BUCKET_SQL = """CASE WHEN k <= 5 THEN '5' WHEN k <= 9 THEN '10' WHEN k <= 14 THEN '15'
  WHEN k <= 19 THEN '20' ELSE '>20' END"""

CORPUS_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_review,
       CAST(count(DISTINCT reviewerID) AS BIGINT) AS n_reviewer,
       CAST(count(DISTINCT asin) AS BIGINT) AS n_product,
       CAST(count(DISTINCT overall) AS BIGINT) AS n_rating
FROM review_corpus
"""

RATING_DISTRIBUTION_SQL = """
SELECT overall, CAST(count(*) AS BIGINT) AS n FROM review_corpus GROUP BY overall
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT {ACTIVITY_BUCKET_SQL} AS bucket, CAST(count(*) AS BIGINT) AS n
FROM (SELECT reviewerID, count(*) AS k FROM review_corpus GROUP BY reviewerID)
GROUP BY 1
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT {ACTIVITY_BUCKET_SQL} AS bucket, CAST(count(*) AS BIGINT) AS n
FROM (SELECT asin, count(*) AS k FROM review_corpus GROUP BY asin)
GROUP BY 1
"""

PRODUCT_REACH_SQL = f"""
SELECT {ACTIVITY_BUCKET_SQL} AS bucket, CAST(count(*) AS BIGINT) AS n
FROM (SELECT asin, count(DISTINCT reviewerID) AS k FROM review_corpus GROUP BY asin)
GROUP BY 1
"""

VOTE_DISTRIBUTION_SQL = f"""
WITH {VOTE_COUNT_CTE_SQL},
counted AS (SELECT {VOTE_BUCKET_SQL} AS bucket, count(*) AS n FROM votes GROUP BY 1
            UNION ALL SELECT '0', 0)
SELECT bucket, CAST(sum(n) AS BIGINT) AS n FROM counted GROUP BY bucket
"""

VOTES_BY_RATING_SQL = f"""
WITH {VOTE_COUNT_CTE_SQL},
counted AS (SELECT overall, {VOTE_BUCKET_SQL} AS bucket, count(*) AS n FROM votes
            WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0) GROUP BY 1, 2
            UNION ALL SELECT r, '0', 0 FROM (VALUES (1.0), (2.0), (3.0), (4.0), (5.0)) t(r))
SELECT CAST(overall AS DOUBLE) AS overall, bucket, CAST(sum(n) AS BIGINT) AS n
FROM counted GROUP BY 1, 2
"""

VERIFIED_DISTRIBUTION_SQL = """
SELECT verified, CAST(count(*) AS BIGINT) AS n FROM review_corpus GROUP BY verified
"""

RATINGS_BY_VERIFIED_SQL = """
SELECT verified, overall, CAST(count(*) AS BIGINT) AS n FROM review_corpus
WHERE verified IS NOT NULL GROUP BY verified, overall
"""

REVIEWS_PER_DAY_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER), '%Y %m %d') AS review_day,
       CAST(count(*) AS BIGINT) AS n
FROM review_corpus GROUP BY 1
"""

CATEGORY_SUMMARY_SQL = r"""
SELECT regexp_replace(source_file, '_5\.json$', '') AS category,
       CAST(count(*) AS BIGINT) AS n_review,
       CAST(count(DISTINCT reviewerID) AS BIGINT) AS n_reviewer,
       CAST(count(DISTINCT asin) AS BIGINT) AS n_product
FROM review_corpus GROUP BY 1
"""

RATINGS_BY_CATEGORY_SQL = r"""
SELECT regexp_replace(source_file, '_5\.json$', '') AS category, overall,
       CAST(count(*) AS BIGINT) AS n
FROM review_corpus GROUP BY 1, 2
"""

VOTES_BY_CATEGORY_SQL = rf"""
WITH {VOTE_COUNT_CTE_SQL},
counted AS (SELECT regexp_replace(source_file, '_5\.json$', '') AS category,
                   {VOTE_BUCKET_SQL} AS bucket, count(*) AS n FROM votes GROUP BY 1, 2
            UNION ALL
            SELECT DISTINCT regexp_replace(source_file, '_5\.json$', ''), '0', 0 FROM review_corpus)
SELECT category, bucket, CAST(sum(n) AS BIGINT) AS n FROM counted GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# All eleven reports from one scan.

# Report names as the profile job writes them.
BASIC_REPORT = "stat_basic"
RATING_REPORT = "rating"
REVIEWER_REPORT = "stat_review_by_user"
POPULARITY_REPORT = "stat_review_for_product"
REACH_REPORT = "stat_user_product"
VOTE_REPORT = "vote"
VOTE_RATING_PREFIX = "vote_rating_"  # followed by the rating, e.g. vote_rating_5.0
# Keys of the basic report; the last one keeps its historical spelling.
BASIC_KEYS = ("n_review", "n_reviewer", "n_product", "n_ratting")

# grouping_id() values of the grouping sets over (reviewerID, asin, overall,
# bucket): a set bit marks a column left out of the set.
_BY_REVIEWER = 0b0111
_BY_PRODUCT_REVIEWER = 0b0011
_BY_RATING_BUCKET = 0b1100
_BY_RATING = 0b1101


def _entry(report, key, w) -> Column:
    return F.struct(report.alias("report"), key.cast("string").alias("key"),
                    w.cast("bigint").alias("w"))


_COUNT_KEYS = ("gid", "reviewerID", "asin", "overall", "bucket")


def profile_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per reviewer, per (product, reviewer), per (rating, vote bucket) and per rating.

    All profile reports follow from these counts, and the counts of several
    sets of reviews add up to those of all (:func:`added_counts`).
    """
    return (reviews.select("reviewerID", "asin", "overall", vote_bucket("vote").alias("bucket"))
            .groupingSets([["reviewerID"], ["asin", "reviewerID"], ["overall", "bucket"], ["overall"]],
                          "reviewerID", "asin", "overall", "bucket")
            .agg(F.count(F.lit(1)).alias("k"), F.grouping_id().alias("gid")))


def added_counts(counts: DataFrame) -> DataFrame:
    """Sums the :func:`profile_counts` of several sets of reviews."""
    return counts.groupBy(*_COUNT_KEYS).agg(F.sum("k").alias("k"))


def profile_reports(reviews: DataFrame, ratings=STAR_RATINGS) -> DataFrame:
    """The eleven profile reports as (report, key, n) rows, from one scan."""
    return reports_of_counts(profile_counts(reviews), ratings)


def reports_of_counts(counts: DataFrame, ratings=STAR_RATINGS) -> DataFrame:
    """The eleven profile reports from :func:`profile_counts`.

    The plan is one chain with no branches, so the reviews are read once: an
    aggregate folds the (product, reviewer) rows into one row per product
    (reviews received, distinct reviewers) while other rows pass; then every
    row is exploded into the report entries it feeds and one final aggregate
    sums them per (report, key).

    Hot products and reviewers are folded by the map-side partial aggregates
    before each shuffle.
    """
    ratings = [float(r) for r in ratings]
    gid = F.col("gid")
    level2 = (counts.groupBy(
        "gid",
        F.when(gid == _BY_PRODUCT_REVIEWER, F.lit(None)).otherwise(F.col("reviewerID")).alias("rid"),
        "asin", "overall", "bucket")
        .agg(F.sum("k").alias("k"), F.count("reviewerID").alias("reviewers")))

    k, one = F.col("k"), F.lit(1)
    null_report = F.lit(None).cast("string")
    entries = (
        F.when(gid == _BY_REVIEWER, F.array(
            _entry(F.lit(REVIEWER_REPORT), activity_bucket(k), one),
            _entry(F.lit(BASIC_REPORT), F.lit("n_reviewer"),
                   F.col("rid").isNotNull().cast("int")),
        ))
        .when(gid == _BY_PRODUCT_REVIEWER, F.array(
            _entry(F.lit(POPULARITY_REPORT), activity_bucket(k), one),
            _entry(F.lit(REACH_REPORT), activity_bucket(F.col("reviewers")), one),
            _entry(F.lit(BASIC_REPORT), F.lit("n_product"), F.col("asin").isNotNull().cast("int")),
        ))
        .when(gid == _BY_RATING_BUCKET, F.array(
            _entry(F.lit(VOTE_REPORT), F.col("bucket"), k),
            _entry(F.when(F.col("overall").isin(ratings),
                          F.concat(F.lit(VOTE_RATING_PREFIX), F.col("overall").cast("string")))
                   .otherwise(null_report), F.col("bucket"), k),
        ))
        .when(gid == _BY_RATING, F.array(
            _entry(F.lit(RATING_REPORT), F.col("overall"), k),
            _entry(F.lit(BASIC_REPORT), F.lit("n_ratting"), F.col("overall").isNotNull().cast("int")),
            _entry(F.lit(BASIC_REPORT), F.lit("n_review"), k),
        )))
    exploded = level2.select(F.explode(entries).alias("e")).select("e.*")

    # Entries that every report shows even when no row feeds them.
    spark = counts.sparkSession
    always = [(BASIC_REPORT, key) for key in BASIC_KEYS] + [(VOTE_REPORT, NO_VOTE)] + [
        (f"{VOTE_RATING_PREFIX}{r}", NO_VOTE) for r in ratings]
    zeros = spark.range(1).select(F.explode(F.array(*[
        _entry(F.lit(rep), F.lit(key), F.lit(0)) for rep, key in always])).alias("e")).select("e.*")

    return (exploded.where(F.col("report").isNotNull()).unionByName(zeros)
            .groupBy("report", "key").agg(F.sum("w").cast("bigint").alias("n")))
