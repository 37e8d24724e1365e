"""Page-collection jobs over the fetched pages of a folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import catalog, model, pages
from reviewlens.plans.training import ensure_model
from reviewlens.session import dataset_key, fresh_work_path
from reviewlens.sources import read_pages
from reviewlens.sources.sinks import publish

COLLECTED_COLUMNS = pages.REVIEW_COLUMNS + ("value",)


def extracted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw review fields of every page's review list, in page order."""
    return pages.extract_reviews(read_pages(spark, tables_dir))


def page_review_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review elements lacking a date, profile link or rating, with the reason."""
    return pages.review_rejects(extracted_reviews(spark, tables_dir))


def pages_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with markup that yielded no reviews."""
    return pages.pages_without_reviews(read_pages(spark, tables_dir))


def normalized_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews of every accepted review element."""
    return pages.normalize_reviews(extracted_reviews(spark, tables_dir))


def recent_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's leading run of reviews from 2019 on."""
    return pages.recent_reviews(normalized_reviews(spark, tables_dir))


def collect_pages(page_rows: DataFrame, out_dir: str, message_format: str = "text",
                  message_options: dict | None = None) -> DataFrame:
    """Pages -> accepted recent reviews, with rejects and review-less pages written
    beside them, and every accepted review published as one JSON message.

    Writes ``<out_dir>/accepted``, ``<out_dir>/rejects`` and
    ``<out_dir>/empty_pages`` (Parquet) and publishes the messages with
    :func:`~reviewlens.sources.sinks.publish` (``<out_dir>/messages`` for file
    formats).  The HTML is parsed once; the parsed rows are kept for the
    three outputs.  Returns the accepted rows as written.
    """
    spark = page_rows.sparkSession
    parsed = pages.parse_pages(page_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, frame in pages.collect_parsed(parsed).items():
            frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    finally:
        parsed.unpersist()
    written = spark.read.parquet(f"{out_dir}/accepted")
    publish(written.select("value"), message_format, message_options or {},
            path=f"{out_dir}/messages", mode="overwrite")
    return written


def collect_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collects the folder's fetched pages into accepted review messages."""
    out_dir = fresh_work_path(spark, "collect", dataset_key(tables_dir))
    return collect_pages(read_pages(spark, tables_dir), out_dir).select(*COLLECTED_COLUMNS)


def score_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the recent page reviews with the saved helpfulness model, in batch."""
    fitted = ensure_model(spark, tables_dir)
    recent = recent_reviews(spark, tables_dir)
    return model.score(recent, fitted).select("page_id", "pos", "asin", "reviewerID",
                                              "prediction", "p_helpful")


def plan_page_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all fetched addresses where most new reviews are expected."""
    return catalog.planned_refetches(read_pages(spark, tables_dir))
