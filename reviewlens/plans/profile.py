"""Profile jobs over the review corpus table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import approx, profile, rings
from reviewlens.sources import read_review_corpus


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct reviewers, products and ratings of the whole corpus."""
    return profile.corpus_summary(read_review_corpus(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per star rating."""
    return profile.rating_distribution(read_review_corpus(spark, tables_dir))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers per bucket of reviews written."""
    return profile.reviewer_activity(read_review_corpus(spark, tables_dir))


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per bucket of reviews received."""
    return profile.product_popularity(read_review_corpus(spark, tables_dir))


def product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per bucket of distinct reviewers."""
    return profile.product_reach(read_review_corpus(spark, tables_dir))


def vote_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per vote bucket."""
    return profile.vote_distribution(read_review_corpus(spark, tables_dir))


def votes_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote buckets for each of the five star ratings."""
    return profile.votes_by_rating(read_review_corpus(spark, tables_dir))


def verified_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per verified-purchase flag."""
    return profile.verified_distribution(read_review_corpus(spark, tables_dir))


def ratings_by_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star ratings for verified and unverified purchases."""
    return profile.ratings_by_verified(read_review_corpus(spark, tables_dir))


def reviews_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC review day."""
    return profile.reviews_per_day(read_review_corpus(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, reviewers and products per category file."""
    return profile.category_summary(read_review_corpus(spark, tables_dir))


def votes_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote buckets per category file."""
    return profile.votes_by_category(read_review_corpus(spark, tables_dir))


def ratings_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star ratings per category file."""
    return profile.ratings_by_category(read_review_corpus(spark, tables_dir))


def approx_corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus summary with sketched distinct counts."""
    return approx.approx_corpus_summary(read_review_corpus(spark, tables_dir))


def approx_reviewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact reviews and sketched distinct reviewers per product."""
    return approx.approx_reviewers_per_product(read_review_corpus(spark, tables_dir))


def category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated shared reviewers and products of every two categories."""
    return approx.category_overlap(read_review_corpus(spark, tables_dir))


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reviewers who keep reviewing the same products, a sign of fake reviews."""
    return rings.reviewer_rings(read_review_corpus(spark, tables_dir))
