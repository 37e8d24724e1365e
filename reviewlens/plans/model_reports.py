"""Reports on the helpfulness model: the words behind it and the quality of its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import category_from_source_file
from reviewlens.operators import features, labels, model, sampling
from reviewlens.operators.naive_bayes import naive_bayes_from_stats
from reviewlens.plans.training import ensure_model
from reviewlens.session import keep
from reviewlens.sources import read_review_corpus

WORDS_SHOWN = 5
SCORE_BANDS = 10


def words_by_feature(tokens: DataFrame, num_features: int = features.NUM_FEATURES, shown: int = WORDS_SHOWN) -> DataFrame:
    """``feature``, ``n_words`` and ``words``: the ``shown`` commonest words hashed to it.

    ``tokens`` has lists of words in ``filtered``.  Equal counts go in code
    point order.  Occurrences are summed before a word is hashed, once.
    """
    counts = tokens.select(F.explode("filtered").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    hashed = features.hashed_counts(counts.withColumn("filtered", F.array("word")), num_features=num_features)
    hashed = hashed.select(F.unwrap_udt("tf")["indices"][0].alias("feature"), "word", "n")
    own = Window.partitionBy("feature")
    ranked = (hashed.withColumn("rank", F.row_number().over(own.orderBy(F.desc("n"), "word")))
              .withColumn("n_words", F.count(F.lit(1)).over(own)).where(F.col("rank") <= shown))
    in_order = F.array_sort(F.collect_list(F.struct("rank", "word")))
    return ranked.groupBy("feature").agg(F.first("n_words").alias("n_words"), in_order["word"].alias("words"))


def model_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words behind each feature, and how strongly it speaks for a helpful review (``ratio`` above 1)."""
    tokens = features.remove_stop_words(features.tokenize(labels.label_reviews(read_review_corpus(spark, tables_dir))))
    stats = keep(features.class_feature_stats(tokens), "class-feature-stats")
    idf = features.idf_from_stats(stats)
    side = lambda label: F.max(F.when(F.col("label") == label, F.col("log_prob")))
    ratios = (naive_bayes_from_stats(stats, idf).where("feature is not null").groupBy("feature")
              .agg(F.exp(side(1) - side(0)).alias("ratio")))
    return (idf.select("feature", "doc_freq").join(ratios, "feature").join(words_by_feature(tokens), "feature")
            .select("feature", "doc_freq", "ratio", "n_words", "words"))


def score_quality(scored: DataFrame, by: str) -> DataFrame:
    """How well scores rank and how far they are probabilities, for each value of ``by``.

    ``scored`` has ``label`` (0 or 1) and ``p_helpful``.  ``auc`` is the exact
    area under the curve, equal scores counting half; NULL where a label is
    missing.  ``calibration_error`` is the mean distance between score and
    share of label 1 over ten bands.

    Rows fold into counts of equal scores.  Scores are then added up within
    narrow bins of their log odds and from bin to bin, so no task holds all
    scores of a group.
    """
    positive, p = F.col("label") == 1, F.col("p_helpful")
    bands = (scored.groupBy(by, F.least(F.floor(p * SCORE_BANDS), F.lit(SCORE_BANDS - 1)).alias("band"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("positive"), F.sum(p).alias("p"))
             .groupBy(by).agg(F.sum("n").cast("bigint").alias("n_test"), F.sum("positive").cast("bigint").alias("n_positive"),
                              (F.sum(F.abs(F.col("p") - F.col("positive"))) / F.sum("n")).alias("calibration_error")))
    odds = F.when(p >= 1, F.lit(1e3)).when(p <= 0, F.lit(-1e3)).otherwise(F.log(p / (1 - p)))
    counts = keep(scored.groupBy(by, "p_helpful").agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
                  .withColumn("bin", F.floor(odds * 8)), "score-counts")
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda keys, order: F.coalesce(F.sum("neg").over(earlier(keys, order)), F.lit(0))
    bins = (counts.groupBy(by, "bin").agg(F.sum("neg").alias("neg")).select(by, "bin", sum_before([by], "bin").alias("lower")))
    below = F.col("lower") + sum_before([by, "bin"], "p_helpful") + F.col("neg") / 2
    won = counts.join(bins, [by, "bin"]).select(by, "pos", "neg", (F.col("pos") * below).alias("won"))
    area = won.groupBy(by).agg(F.try_divide(F.sum("won"), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))
    return bands.join(area, by).select(by, "n_test", "n_positive", "auc", "calibration_error")


def score_quality_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of the saved model's scores on its test rows, by category."""
    fitted = ensure_model(spark, tables_dir)
    labelled = labels.label_reviews(read_review_corpus(spark, tables_dir), keep=("source_file",))
    _, test = sampling.train_test_split(sampling.rebalance(labelled))
    scored = model.score(test, fitted, "review").select(
        category_from_source_file("source_file").alias("category"), "label", "p_helpful")
    return score_quality(scored, "category")


def helpful_ratings(scored: DataFrame) -> DataFrame:
    """Each product's mean stars, plain and weighted by how helpful its reviews are.

    ``scored`` has ``asin``, ``overall`` and ``p_helpful``; reviews without stars
    do not count.  The weighted mean is NULL where all weights are 0.
    """
    stars, weight = F.col("overall"), F.col("p_helpful")
    sums = scored.where(stars.isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(stars).alias("mean"), F.min(stars).alias("low"), F.max(stars).alias("high"),
        F.try_divide(F.sum(stars * weight), F.sum(weight)).alias("weighted"))
    # Rounding must not carry a mean beyond the stars given.
    within = lambda mean: F.when(F.col(mean).isNotNull(), F.greatest("low", F.least("high", mean)))
    return sums.select("asin", "n_reviews", within("mean").alias("mean_overall"), within("weighted").alias("helpful_overall"))


def helpful_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product rated by the stars of its helpful reviews, next to its plain mean rating."""
    fitted = ensure_model(spark, tables_dir)
    rated = read_review_corpus(spark, tables_dir).select("asin", "overall", "reviewText").dropna(subset=["overall", "reviewText"])
    return helpful_ratings(model.score(rated, fitted))
