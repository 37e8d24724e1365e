"""Helpfulness labels derived from votes, and class tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import helpful_label, normalize_text

HELPFUL_THRESHOLD = 10


def with_text(reviews: DataFrame, *extra: str) -> DataFrame:
    """Reviews that have text (empty text stays), with id, reviewer and vote."""
    return (reviews.where(F.col("reviewText").isNotNull())
            .select("review_id", "reviewerID", "vote", "reviewText", *extra))


def label_reviews(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD,
                  strip_commas: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled training rows: 1 when votes exceed ``threshold``, 0 when there is
    no vote; other rows are dropped.  ``review`` is the lower-cased text.

    ``keep`` carries further corpus columns along (for example ``overall``),
    which saves a join back to the corpus.
    """
    return (with_text(reviews, *keep)
            .select("review_id", "reviewerID", "vote",
                    normalize_text("reviewText").alias("review"),
                    helpful_label("vote", threshold, strip_commas).alias("label"), *keep)
            .where(F.col("label").isNotNull()))


def of_class(labelled: DataFrame, label: int) -> DataFrame:
    """The rows of one class."""
    return labelled.where(F.col("label") == F.lit(label))


def labels_by_rating(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Labelled rows per (star rating, label)."""
    return (label_reviews(reviews, threshold, keep=("overall",))
            .groupBy("overall", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def class_counts(labelled: DataFrame, rebalanced: DataFrame) -> DataFrame:
    """Rows per label before and after the negatives are halved; all four
    (stage, label) rows are present, also when a count is 0."""
    spark = labelled.sparkSession
    zeros = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(label).alias("label"), F.lit(0).alias("n"))
        for stage in ("labelled", "rebalanced") for label in (0, 1)])).alias("z")).select("z.*")
    tally = (labelled.select(F.lit("labelled").alias("stage"), "label")
             .unionByName(rebalanced.select(F.lit("rebalanced").alias("stage"), "label"))
             .groupBy("stage", "label").agg(F.count(F.lit(1)).alias("n")))
    return (tally.unionByName(zeros).groupBy("stage", "label")
            .agg(F.sum("n").cast("bigint").alias("n"))
            .select("stage", F.col("label").cast("int").alias("label"), "n"))


def class_counts_marked(marked: DataFrame, kept_col: str = "kept") -> DataFrame:
    """:func:`class_counts` from labelled rows flagged as kept by rebalancing,
    in one aggregate over one scan."""
    spark = marked.sparkSession
    per_label = marked.groupBy("label").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum(F.col(kept_col).cast("int")).alias("rebalanced"))
    stages = per_label.select("label", F.explode(F.array(
        F.struct(F.lit("labelled").alias("stage"), F.col("labelled").alias("n")),
        F.struct(F.lit("rebalanced").alias("stage"), F.col("rebalanced").alias("n")))).alias("e"))
    zeros = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(label).alias("label"), F.lit(0).alias("n"))
        for stage in ("labelled", "rebalanced") for label in (0, 1)])).alias("z")).select("z.*")
    return (stages.select(F.col("e.stage").alias("stage"), "label", F.col("e.n").alias("n"))
            .unionByName(zeros).groupBy("stage", "label")
            .agg(F.sum("n").cast("bigint").alias("n"))
            .select("stage", F.col("label").cast("int").alias("label"), "n"))


LABELLED_CTE_SQL = r"""labelled AS (
  SELECT review_id, reviewerID, vote, lower(reviewText) AS review, overall,
         CASE WHEN vote IS NULL THEN 0 WHEN vc > 10 THEN 1 END AS label
  FROM (SELECT *, CASE WHEN regexp_full_match(vt, '[0-9]+') THEN TRY_CAST(vt AS BIGINT) END AS vc
        FROM (SELECT *, regexp_replace(regexp_replace(vote, ',', '', 'g'), '^\s+|\s+$', '', 'g') AS vt
              FROM review_corpus WHERE reviewText IS NOT NULL))
  WHERE vote IS NULL OR vc > 10)"""

LABELLED_REVIEWS_SQL = f"""
WITH {LABELLED_CTE_SQL}
SELECT review_id, reviewerID, vote, review, CAST(label AS INTEGER) AS label FROM labelled
"""

LABELS_BY_RATING_SQL = f"""
WITH {LABELLED_CTE_SQL}
SELECT overall, CAST(label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS n
FROM labelled GROUP BY 1, 2
"""
