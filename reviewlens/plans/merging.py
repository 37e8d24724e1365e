"""One table of reviews from several sources, every review once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import review_day, vote_count
from reviewlens.operators.messages import decode_messages
from reviewlens.session import dataset_key, fresh_work_path
from reviewlens.sources import read_line_table, read_messages, read_review_corpus
from reviewlens.sources.files import is_json_object, parse_review_lines
from reviewlens.sources.reports import write_text_file

REVIEW_KEY = ("reviewerID", "asin", "review_day", "reviewText")
MERGED_SCHEMA = ("reviewerID string, asin string, review_day date, reviewText string, vote_count bigint, "
                 "overall double, verified boolean, summary string")
#: Holds a small file for each merge; table readers pass over folders with a leading underscore.
MERGES = "_merges"


def review_copies(reviews: DataFrame, day: Column) -> DataFrame:
    """Reviews of any source in the merged table's columns.

    A tracking suffix of the reviewer id, from its first ``/`` on, goes.  A vote
    that is missing or no whole number counts as 0.
    """
    return reviews.select(
        F.substring_index("reviewerID", "/", 1).alias("reviewerID"), "asin", day.alias("review_day"), "reviewText",
        F.coalesce(vote_count("vote"), F.lit(0)).alias("vote_count"), "overall", "verified", "summary")


def message_copies(messages: DataFrame) -> DataFrame:
    """The reviews in collected messages; payloads that are no JSON object are left out."""
    decoded = decode_messages(messages, keep=("value",)).where(~F.col("corrupt"))
    # Decoded votes are plain digits only; files also write "1,234".
    written = decoded.withColumn("vote", F.from_json("value", "vote string")["vote"])
    return review_copies(written, F.try_to_timestamp("reviewTime", F.lit("MMMM d, yyyy")).cast("date"))


def each_review_once(copies: DataFrame) -> DataFrame:
    """One row per review: its highest vote count, with the other values of a copy that has it."""
    best = F.max(F.struct("vote_count", "overall", "verified", "summary")).alias("best")
    return copies.groupBy(*REVIEW_KEY).agg(best).select(*REVIEW_KEY, "best.*")


def _month() -> Column:
    return F.coalesce(F.date_format("review_day", "yyyy-MM"), F.lit("none")).alias("month")


def _merges(spark: SparkSession, table: str) -> DataFrame:
    """(merge, attempt, month): the months that each merge wrote."""
    part = F.split("value", " ")
    return spark.read.text(f"{table}/{MERGES}").select(
        F.col("_metadata.file_name").cast("int").alias("merge"), part[0].alias("attempt"), part[1].alias("month"))


def read_merged_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The merged table as its last finished merge left it, with the ``month`` of each review."""
    current = _merges(spark, table).groupBy("month").agg(F.max_by("attempt", "merge").alias("attempt"))
    rows = spark.read.schema(f"{MERGED_SCHEMA}, attempt string, month string").parquet(table)
    return rows.join(current, ["attempt", "month"], "left_semi").drop("attempt")


def merge_reviews(copies: DataFrame, table: str) -> None:
    """Merges a delivery into the table at ``table``, which is made if missing.

    Copies of a review always fall in one month, so only the months of the
    delivery are read and written again.  They go to a new folder, and a small
    file then makes them current: a merge that fails leaves the table as it was,
    and one that is repeated adds nothing.  One merge runs at a time.
    """
    spark = copies.sparkSession
    write_text_file(spark, f"{table}/{MERGES}/0", "")
    months = sorted(r.month for r in copies.select(_month()).distinct().collect())
    if not months:
        return
    before = read_merged_reviews(spark, table).where(F.col("month").isin(months)).drop("month")
    attempt = uuid.uuid4().hex
    (each_review_once(copies.unionByName(before)).withColumn("month", _month()).hint("rebalance", "month")
     .write.partitionBy("month").parquet(f"{table}/attempt={attempt}"))
    last = _merges(spark, table).agg(F.max("merge").alias("merge")).first().merge or 0
    write_text_file(spark, f"{table}/{MERGES}/{last + 1}", "\n".join(f"{attempt} {month}" for month in months))


def merge_review_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus, a delivery of raw review lines and the collected messages as one table."""
    table = fresh_work_path(spark, "merged-reviews", dataset_key(tables_dir))
    lines = read_line_table(spark, tables_dir).where(is_json_object("line"))
    day = review_day("unixReviewTime")
    merge_reviews(review_copies(read_review_corpus(spark, tables_dir), day), table)
    merge_reviews(review_copies(parse_review_lines(lines), day), table)
    merge_reviews(message_copies(read_messages(spark, tables_dir)), table)
    return read_merged_reviews(spark, table).drop("month")
