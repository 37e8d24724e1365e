"""Fetched review pages -> raw review fields -> typed reviews -> recent reviews.

Only the HTML walk (:mod:`reviewlens.operators.html_reviews`) runs as Python,
batched through Arrow with ``mapInPandas``; everything after it is Spark SQL.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions import strip_whitespace
from reviewlens.operators import html_reviews

# Ship the extractor with the task closure, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[html_reviews.__name__])

EXTRACT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
] + [T.StructField(f, T.StringType()) for f in html_reviews.OUTPUT_FIELDS])

EXTRACTED_COLUMNS = ("page_id", "pos", "asin", "profile_href", "reviewer_name", "rating_text",
                     "title", "date_text", "body", "vote_text", "badge")
REVIEW_COLUMNS = ("page_id", "pos", "asin", "reviewerID", "reviewerName", "overall", "summary",
                  "reviewTime", "verified", "reviewText", "vote")
VERIFIED_BADGE = "Verified Purchase"
MIN_YEAR = 2019

# A usable date: the first whole word "on", one space, then some text.
_DATE_PATTERN = r"(?s)^.*?(?<![\p{L}\p{N}_])on (.+)$"
_PROFILE_MARK = "/profile/"


def asin_from_url(url: str | Column = "url") -> Column:
    """The path segment after ``/product-reviews/``."""
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(c, r"/product-reviews/([^/?#]*)", 1)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Runs the HTML walk over pages with markup: review rows plus a marker row
    (``pos`` NULL) per page without reviews.  Pages are parsed in their scan
    partitions and never shuffled.
    """
    with_html = pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", F.col("status").cast("int").alias("status"), "html")
    return with_html.mapInPandas(html_reviews.extract_batches, EXTRACT_SCHEMA)


def extracted_from_parsed(parsed: DataFrame) -> DataFrame:
    """Review rows of :func:`parse_pages`, with the product id from the URL."""
    return (parsed.where(F.col("pos").isNotNull())
            .withColumn("asin", asin_from_url("url"))
            .select(*EXTRACTED_COLUMNS))


def pages_without_reviews_from_parsed(parsed: DataFrame) -> DataFrame:
    """Marker rows of :func:`parse_pages`: pages with markup but no reviews."""
    return parsed.where(F.col("pos").isNull()).select("page_id", "url", "status")


def extract_reviews(pages: DataFrame) -> DataFrame:
    """One row of raw fields per review element of each page's review list."""
    return extracted_from_parsed(parse_pages(pages))


def pages_without_reviews(pages: DataFrame) -> DataFrame:
    """Pages with markup that yielded no review (robot checks, empty or missing lists)."""
    return pages_without_reviews_from_parsed(parse_pages(pages))


def reject_reason() -> Column:
    """Why a review element cannot become a review, or NULL when it can."""
    date_ok = F.col("date_text").isNotNull() & F.col("date_text").rlike(_DATE_PATTERN)
    profile_ok = F.col("profile_href").isNotNull() & F.col("profile_href").contains(_PROFILE_MARK)
    return (F.when(~date_ok, F.lit("no_date"))
            .when(~profile_ok, F.lit("no_profile"))
            .when(F.col("rating_text").isNull(), F.lit("no_rating")))


def review_rejects(extracted: DataFrame) -> DataFrame:
    """(page_id, pos, reason) of review elements lacking a date, profile or rating."""
    return (extracted.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull()).select("page_id", "pos", "reason"))


def vote_from_text(vote_text: str | Column = "vote_text") -> Column:
    """0 when absent, 1 for "One person...", else the leading number without commas."""
    c = F.col(vote_text) if isinstance(vote_text, str) else vote_text
    number = F.regexp_replace(F.regexp_extract(c, r"([0-9][0-9,]*)", 1), ",", "")
    return (F.when(c.isNull(), F.lit(0).cast("bigint"))
            .when(c.startswith("One"), F.lit(1).cast("bigint"))
            .otherwise(number.try_cast("bigint")))


def normalize_reviews(extracted: DataFrame, zero_as_null: bool = False) -> DataFrame:
    """Typed nine-field reviews from the raw fields of accepted elements.

    ``zero_as_null`` turns a vote of 0 ("no votes" on collected pages) into
    NULL, which is what labelling treats as "no votes".
    """
    accepted = extracted.where(reject_reason().isNull())
    vote = vote_from_text("vote_text")
    if zero_as_null:
        vote = F.when(vote != 0, vote)
    return accepted.select(
        "page_id", "pos", "asin",
        F.regexp_extract("profile_href", r"(?s)^.*?/profile/(.*)$", 1).alias("reviewerID"),
        F.col("reviewer_name").alias("reviewerName"),
        F.substring("rating_text", 1, 3).try_cast("double").alias("overall"),
        strip_whitespace("title").alias("summary"),
        F.regexp_extract("date_text", _DATE_PATTERN, 1).alias("reviewTime"),
        F.coalesce(F.col("badge") == F.lit(VERIFIED_BADGE), F.lit(False)).alias("verified"),
        strip_whitespace("body").alias("reviewText"),
        vote.alias("vote"),
    )


def review_year(review_time: str | Column = "reviewTime") -> Column:
    """The year: the last four characters of the review date text."""
    c = F.col(review_time) if isinstance(review_time, str) else review_time
    return F.substring(c, -4, 4).try_cast("int")


def recent_reviews(reviews: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Each page's leading run of reviews dated ``min_year`` or later.

    A take-while, not a filter: the first older review (or one without a
    readable year) stops its page.  A running minimum over the page's rows in
    position order finds the cut; pages hold a handful of rows, so no window
    partition is large.
    """
    running = (Window.partitionBy("page_id").orderBy("pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    recent_flag = F.coalesce((review_year() >= min_year).cast("int"), F.lit(0))
    return (reviews.withColumn("_still", F.min(recent_flag).over(running))
            .where(F.col("_still") == 1).drop("_still"))


def review_messages(reviews: DataFrame) -> DataFrame:
    """Adds ``value``: the review as one JSON object, NULL fields omitted."""
    fields = ("asin", "reviewerID", "reviewerName", "overall", "summary", "reviewTime",
              "verified", "reviewText", "vote")
    return reviews.withColumn("value", F.to_json(F.struct(*fields)))


def collect_parsed(parsed: DataFrame, min_year: int = MIN_YEAR) -> dict[str, DataFrame]:
    """The three outputs of page collection from parsed pages.

    ``accepted``: recent reviews with their JSON ``value``; ``rejects``:
    elements that cannot become reviews; ``empty_pages``: pages without
    reviews.
    """
    extracted = extracted_from_parsed(parsed)
    accepted = review_messages(recent_reviews(normalize_reviews(extracted), min_year))
    return {
        "accepted": accepted.select(*REVIEW_COLUMNS, "value"),
        "rejects": review_rejects(extracted),
        "empty_pages": pages_without_reviews_from_parsed(parsed),
    }
