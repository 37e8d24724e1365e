"""Loading jobs: the typed corpus table, seed lists, page frontier, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import category_from_source_file, review_day, vote_count
from reviewlens.operators import catalog, profile
from reviewlens.operators.inventory import field_inventory
from reviewlens.operators.messages import distinct_messages
from reviewlens.session import dataset_key, fresh_work_path
from reviewlens.sources import read_line_table, read_messages, read_review_corpus, read_seed_table
from reviewlens.sources.files import (
    is_json_object, parse_review_lines, read_review_lines, read_written_seeds, with_load_ids, write_product_seeds)
from reviewlens.sources.reports import read_reports, write_reports

LOADED_COLUMNS = ("review_id", "reviewerID", "asin", "overall", "vote", "vote_count",
                  "verified", "reviewText", "summary", "reviewerName", "reviewTime",
                  "unixReviewTime", "review_day", "category")


# SQL (DuckDB) stating what the loading jobs return, over a view
# ``review_corpus``; the tests compare the jobs with it.
LOAD_REVIEW_CORPUS_SQL = r"""
SELECT review_id, reviewerID, asin, overall, vote,
       CASE WHEN regexp_full_match(vt, '[0-9]+') THEN TRY_CAST(vt AS BIGINT) END AS vote_count,
       verified, reviewText, summary, reviewerName, reviewTime, unixReviewTime,
       DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS review_day,
       regexp_replace(source_file, '_5\.json$', '') AS category
FROM (SELECT *, regexp_replace(regexp_replace(vote, ',', '', 'g'), '^\s+|\s+$', '', 'g') AS vt
      FROM review_corpus)
"""

PROFILE_CORPUS_REPORTS_SQL = f"""
SELECT 'stat_basic' AS report, key, n FROM (
  {profile.CORPUS_SUMMARY_SQL}) UNPIVOT (n FOR key IN (n_review, n_reviewer, n_product,
                                                       n_rating AS 'n_ratting'))
UNION ALL
SELECT 'rating', coalesce(CAST(overall AS VARCHAR), 'null'), n FROM ({profile.RATING_DISTRIBUTION_SQL})
UNION ALL SELECT 'stat_review_by_user', bucket, n FROM ({profile.REVIEWER_ACTIVITY_SQL})
UNION ALL SELECT 'stat_review_for_product', bucket, n FROM ({profile.PRODUCT_POPULARITY_SQL})
UNION ALL SELECT 'stat_user_product', bucket, n FROM ({profile.PRODUCT_REACH_SQL})
UNION ALL SELECT 'vote', bucket, n FROM ({profile.VOTE_DISTRIBUTION_SQL})
UNION ALL
SELECT 'vote_rating_' || CAST(overall AS VARCHAR), bucket, n FROM ({profile.VOTES_BY_RATING_SQL})
"""


def typed_corpus(reviews: DataFrame) -> DataFrame:
    """Adds ``category``, numeric ``vote_count`` and the UTC ``review_day``.

    Nothing is filtered, trimmed or deduplicated; source columns pass as they are.
    """
    return (reviews
            .withColumn("vote_count", vote_count("vote"))
            .withColumn("review_day", review_day("unixReviewTime"))
            .withColumn("category", category_from_source_file("source_file")))


def write_corpus_table(typed: DataFrame, path: str) -> None:
    """Writes the typed corpus partitioned by category, overwriting.

    Rows are gathered by category first, so that few files are written;
    adaptive execution splits a large category over several writers.
    """
    typed.hint("rebalance", "category").write.mode("overwrite").partitionBy("category").parquet(path)


def load_review_corpus_into(reviews: DataFrame, path: str) -> DataFrame:
    """Loads reviews into a category-partitioned table at ``path`` and reads it back."""
    typed = typed_corpus(reviews).drop("source_file")
    write_corpus_table(typed, path)
    return reviews.sparkSession.read.schema(typed.schema).parquet(path).select(*LOADED_COLUMNS)


def load_review_files(spark: SparkSession, files: str | list[str], path: str) -> DataFrame:
    """Loads raw JSON-lines review files, one per category, into a typed table.

    The table goes to ``<path>/reviews``, partitioned by category; lines that
    are no JSON object go to ``<path>/rejects`` as (source_file, line).  Every
    review gets an id that stays the same when the same files are loaded again.
    """
    lines = read_review_lines(spark, files)
    (lines.where(~is_json_object("line")).write.mode("overwrite").parquet(f"{path}/rejects"))
    reviews = parse_review_lines(with_load_ids(lines).where(is_json_object("line")))
    typed = typed_corpus(reviews).drop("source_file")
    write_corpus_table(typed, f"{path}/reviews")
    columns = [c for c in LOADED_COLUMNS if c not in ("review_day", "category")]
    return (spark.read.schema(typed.schema).parquet(f"{path}/reviews")
            .select(*columns, "style", "review_day", "category"))


def load_review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as a typed, category-partitioned table under the checkpoint folder."""
    path = fresh_work_path(spark, "corpus", dataset_key(tables_dir))
    return load_review_corpus_into(read_review_corpus(spark, tables_dir), path)


def extract_product_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products per category, written as one headed CSV list per category
    and read back as text."""
    path = fresh_work_path(spark, "seeds", dataset_key(tables_dir))
    write_product_seeds(catalog.product_catalog(read_review_corpus(spark, tables_dir)), path)
    return read_written_seeds(spark, path)


def seed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed lists as one (category, asin) table."""
    return catalog.seed_products(read_seed_table(spark, tables_dir))


def page_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-page URLs, pages one to four of every seeded product."""
    return catalog.page_frontier(read_seed_table(spark, tables_dir))


def profile_corpus_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computes the eleven profile reports in one pass, writes each as
    ``<report>.json`` and returns what was written as (report, key, n)."""
    path = fresh_work_path(spark, "reports", dataset_key(tables_dir))
    write_reports(profile.profile_reports(read_review_corpus(spark, tables_dir)), path)
    return read_reports(spark, path).select("report", "key", F.col("n").cast("bigint"))


def profile_delivery(reviews: DataFrame, store: str, delivery: str) -> DataFrame:
    """Adds a delivery of reviews to a profiled collection and brings its reports up to date.

    Beside the reports, ``store`` keeps the counts of each delivery: small rows
    without text.  Only the new reviews are read, and the eleven files
    ``<store>/reports/<report>.json`` are overwritten.  A delivery that comes
    again under its name replaces itself.
    """
    spark = reviews.sparkSession
    profile.profile_counts(reviews).write.mode("overwrite").parquet(f"{store}/counts/delivery={delivery}")
    write_reports(profile.reports_of_counts(profile.added_counts(spark.read.parquet(f"{store}/counts"))), f"{store}/reports")
    return read_reports(spark, f"{store}/reports").select("report", "key", F.col("n").cast("bigint"))


def refresh_corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven reports of the corpus after a delivery of raw review lines.

    Lines that are no JSON object count nowhere.
    """
    store = fresh_work_path(spark, "profile", dataset_key(tables_dir))
    profile_delivery(read_review_corpus(spark, tables_dir), store, "corpus")
    lines = read_line_table(spark, tables_dir).where(is_json_object("line"))
    return profile_delivery(parse_review_lines(lines), store, "lines")


def json_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key and value type in the raw review lines and the landed messages."""
    landed = distinct_messages(read_messages(spark, tables_dir))
    return field_inventory(read_line_table(spark, tables_dir).select(F.lit("lines").alias("source"), F.col("line").alias("value"))
                           .unionByName(landed.select(F.lit("messages").alias("source"), "value")))
