"""Product catalogs: distinct products per category, seed lists, page URLs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_from_seed_file, category_from_source_file
from reviewlens.operators.ordering import with_position
from reviewlens.operators.pages import asin_from_url, extract_reviews, normalize_reviews

# Address of a product's review page; the product id and the 1-based page
# number fill the two slots.  Pages are requested newest first.
REVIEW_PAGE_URL = ("https://shop.example/product-reviews/%s/"
                   "?ie=UTF8&reviewerType=all_reviews&pageNumber=%d&sortBy=recent")
PAGES_PER_PRODUCT = 4


def product_catalog(reviews: DataFrame) -> DataFrame:
    """Distinct (category, asin) pairs; a product may sit in several categories.

    The map-side partial aggregate folds repeats of a hot product before the
    shuffle.
    """
    return (reviews.select(category_from_source_file("source_file").alias("category"), "asin")
            .distinct())


def seed_products(seed_table: DataFrame) -> DataFrame:
    """Every seed-list row as (category, asin); lists are concatenated, repeats kept."""
    return seed_table.select(category_from_seed_file("seed_file").alias("category"), "asin")


def combine_seeds(*lists: DataFrame) -> DataFrame:
    """Concatenates seed lists (UNION ALL)."""
    out = lists[0]
    for other in lists[1:]:
        out = out.unionByName(other)
    return out


def page_frontier(seeds: DataFrame, pages: int = PAGES_PER_PRODUCT,
                  url_template: str = REVIEW_PAGE_URL) -> DataFrame:
    """One URL per distinct product and page number 1..pages.

    The distinct runs on the product id alone; the pages are generated after
    it, so the shuffle carries one row per product per task.
    """
    products = seeds.select("asin").distinct()
    return (products.select("asin", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))
            .select("asin", F.col("page").cast("int").alias("page"),
                    F.format_string(url_template, F.col("asin"), F.col("page")).alias("url")))


def pages_to_fetch(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Frontier rows whose address has no successful fetch yet.

    A fetch succeeded when its status is 200 and it brought a page, even one
    without reviews; addresses that only failed stay listed.
    """
    fetched = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url").distinct()
    return frontier.join(fetched, "url", "left_anti").select("asin", "page", "url")


REVIEWS_PER_PAGE = 10


def planned_refetches(pages: DataFrame, share: float = 0.1, pages_per_product: int = PAGES_PER_PRODUCT,
                      url_template: str = REVIEW_PAGE_URL) -> DataFrame:
    """The review pages most worth fetching again, within a budget.

    The dates on a product's latest first page tell how fast reviews come in;
    ``expected`` is how many came since that fetch, up to the latest fetch of
    all.  New reviews fill the pages in order, so each page has its own
    ``gain``.  The budget is ``share`` of the different addresses in ``pages``,
    rounded up, and goes to the highest gains; equal ones go by ``expected``,
    product and page.  Pages without a gain are never chosen.

    Gains are quotients of whole numbers, divided once: equal ones are equal
    as doubles too.
    """
    day = lambda time: F.floor(F.unix_seconds(time) / 86400)
    now, urls = pages.agg(F.max(day("fetched_at")), F.count_distinct("url")).first()
    number = F.regexp_extract("url", r"[?&]pageNumber=([0-9]+)", 1)
    latest = (pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (number == "1"))
              .groupBy(asin_from_url("url").alias("asin"))
              .agg(F.max_by(F.struct("page_id", day("fetched_at").alias("fetched")), F.struct("fetched_at", "page_id")).alias("l"))
              .select("l.page_id", "l.fetched"))
    reviews = normalize_reviews(extract_reviews(pages.join(latest, "page_id", "left_semi")))
    written = F.unix_date(F.try_to_date("reviewTime", "MMMM d, yyyy"))
    rates = (reviews.groupBy("page_id", "asin").agg(F.count(written).alias("n"), F.min(written).alias("earliest"))
             .where("n > 0").join(latest, "page_id")
             .select("asin", (F.col("n") * (F.lit(now) - F.col("fetched"))).alias("due"),
                     F.greatest(F.lit(1), F.col("fetched") - F.col("earliest")).alias("span")))
    page = F.explode(F.sequence(F.lit(1), F.lit(pages_per_product))).alias("page")
    left = F.col("due") - REVIEWS_PER_PAGE * (F.col("page") - 1) * F.col("span")
    gains = (rates.select("*", page).where(left > 0)
             .select("asin", "page", F.format_string(url_template, "asin", "page").alias("url"),
                     (F.col("due") / F.col("span")).alias("expected"),
                     F.least(F.lit(float(REVIEWS_PER_PAGE)), left / F.col("span")).alias("gain")))
    ranked = with_position(gains, F.desc("gain"), F.desc("expected"), "asin", "page")
    return ranked.where(F.col("position") < math.ceil(urls * share)).drop("position")


PRODUCT_CATALOG_SQL = r"""
SELECT DISTINCT regexp_replace(source_file, '_5\.json$', '') AS category, asin FROM review_corpus
"""

SEED_PRODUCTS_SQL = r"""
SELECT regexp_replace(seed_file, '_5\.json\.csv$', '') AS category, asin FROM product_seeds
"""

PAGE_FRONTIER_SQL = """
SELECT asin, CAST(page AS INTEGER) AS page,
       'https://shop.example/product-reviews/' || asin
         || '/?ie=UTF8&reviewerType=all_reviews&pageNumber=' || CAST(page AS VARCHAR)
         || '&sortBy=recent' AS url
FROM (SELECT DISTINCT asin FROM product_seeds), range(1, 5) t(page)
"""
