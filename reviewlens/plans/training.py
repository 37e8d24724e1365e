"""Training-set, feature and model jobs over the review corpus of a folder.

The training job labels reviews by votes, halves the negatives exactly,
splits 90/10 by hash, fits the TF-IDF + naive Bayes pipeline on the train
rows, saves it (overwriting) and reports held-out metrics computed with the
saved model.  Scoring jobs load that model; when none has been saved for the
folder yet they train it first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import category_from_source_file, helpful_label, vote_count
from reviewlens.operators import features, labels, metrics, model, naive_bayes, sampling
from reviewlens.operators.class_counts import load_counts, save_counts
from reviewlens.session import WORK_LOCK, dataset_key, keep, work_path
from reviewlens.sources import read_review_corpus

# SQL (DuckDB) stating what the training-set jobs return, over a view ``review_corpus``;
# the tests compare the jobs with it.
REBALANCED_REVIEWS_SQL = f"""
WITH {labels.LABELLED_CTE_SQL}, {sampling.REBALANCED_CTE_SQL}
SELECT review_id, reviewerID, vote, review, CAST(label AS INTEGER) AS label FROM rebalanced
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {labels.LABELLED_CTE_SQL}, {sampling.REBALANCED_CTE_SQL}
SELECT review_id, CAST(label AS INTEGER) AS label,
       CASE WHEN substr(md5('split:1227:' || CAST(review_id AS VARCHAR)), 1, 8) < 'e6666666'
            THEN 'train' ELSE 'test' END AS split
FROM rebalanced
"""

CLASS_COUNTS_SQL = f"""
WITH {labels.LABELLED_CTE_SQL}, {sampling.REBALANCED_CTE_SQL},
tally AS (SELECT 'labelled' AS stage, label FROM labelled
          UNION ALL SELECT 'rebalanced', label FROM rebalanced),
zeros AS (SELECT s AS stage, l AS label FROM (VALUES ('labelled'), ('rebalanced')) a(s),
          (VALUES (0), (1)) b(l))
SELECT z.stage, CAST(z.label AS INTEGER) AS label, CAST(count(t.label) AS BIGINT) AS n
FROM zeros z LEFT JOIN tally t ON t.stage = z.stage AND t.label = z.label
GROUP BY 1, 2
"""

_LABELLED_FEATURES_SQL = f"""{labels.LABELLED_CTE_SQL},
docs AS (SELECT review_id, label, review AS t FROM labelled),
{features.TOKENS_CTE_SQL},
terms AS (SELECT DISTINCT unnest(filtered) AS term FROM filtered),
{features.FEATURE_HASH_CTE_SQL},
tf AS (SELECT review_id, label, feature, count(*) AS tf
       FROM (SELECT review_id, label, unnest(filtered) AS term FROM filtered) JOIN hashed USING (term)
       GROUP BY review_id, label, feature),
idf AS (SELECT feature, count(*) AS doc_freq,
               CASE WHEN count(*) >= 10
                    THEN ln(((SELECT count(*) FROM docs) + 1.0) / (count(*) + 1.0))
                    ELSE 0.0 END AS idf
        FROM tf GROUP BY feature)"""

IDF_WEIGHTS_SQL = f"""
WITH {_LABELLED_FEATURES_SQL}
SELECT CAST(feature AS INTEGER) AS feature, CAST(doc_freq AS BIGINT) AS doc_freq, idf FROM idf
"""

MODEL_PARAMETERS_SQL = f"""
WITH {_LABELLED_FEATURES_SQL},
w AS (SELECT label, feature, sum(tf * idf) AS w FROM tf JOIN idf USING (feature)
      GROUP BY label, feature),
classes AS (SELECT label, count(*) AS n_c FROM docs GROUP BY label),
totals AS (SELECT c.label, c.n_c, coalesce(sum(w.w), 0.0) AS s_c
           FROM classes c LEFT JOIN w ON w.label = c.label GROUP BY c.label, c.n_c)
SELECT CAST(label AS INTEGER) AS label, NULL::INTEGER AS feature,
       ln((n_c + 1.0) / ((SELECT sum(n_c) FROM classes) + (SELECT count(*) FROM classes))) AS log_prob
FROM totals
UNION ALL
SELECT CAST(t.label AS INTEGER), CAST(f.feature AS INTEGER),
       ln((coalesce(w.w, 0.0) + 1.0) / (t.s_c + 10000.0))
FROM totals t CROSS JOIN range(0, 10000) f(feature)
LEFT JOIN w ON w.label = t.label AND w.feature = f.feature
"""

# The rebalanced rows with their side, and the train rows as documents for
# the naive Bayes statement.
SPLIT_CTE_SQL = f"""{labels.LABELLED_CTE_SQL}, {sampling.REBALANCED_CTE_SQL},
split AS (
  SELECT *, CASE WHEN substr(md5('split:1227:' || CAST(review_id AS VARCHAR)), 1, 8) < 'e6666666'
                 THEN 'train' ELSE 'test' END AS split
  FROM rebalanced),
train_docs AS (SELECT CAST(review_id AS VARCHAR) AS doc_key, label, review AS t
               FROM split WHERE split = 'train')"""

SCORE_CORPUS_BATCH_SQL = f"""
WITH {SPLIT_CTE_SQL},
score_docs AS (SELECT CAST(review_id AS VARCHAR) AS doc_key, lower(reviewText) AS t
               FROM review_corpus WHERE reviewText IS NOT NULL),
{features.NAIVE_BAYES_SCORES_CTE_SQL}
SELECT CAST(doc_key AS BIGINT) AS review_id, prediction, p_helpful FROM scores
"""

_TEST_METRICS_SQL = f"""{SPLIT_CTE_SQL},
score_docs AS (SELECT CAST(review_id AS VARCHAR) AS doc_key, review AS t
               FROM split WHERE split = 'test'),
{features.NAIVE_BAYES_SCORES_CTE_SQL},
cells AS (
  SELECT CAST(count(*) FILTER (WHERE s.label = 0 AND c.prediction = 0.0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE s.label = 0 AND c.prediction = 1.0) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.label = 1 AND c.prediction = 0.0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE s.label = 1 AND c.prediction = 1.0) AS BIGINT) AS tp
  FROM split s JOIN scores c ON c.doc_key = CAST(s.review_id AS VARCHAR)
  WHERE s.split = 'test'),
f1 AS (
  SELECT *, tn + fp + fn + tp AS n,
         CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN 0.0
              ELSE 2.0 * tp / (2.0 * tp + fp + fn) END AS f1_pos,
         CASE WHEN tn + fn = 0 OR tn + fp = 0 OR tn = 0 THEN 0.0
              ELSE 2.0 * tn / (2.0 * tn + fn + fp) END AS f1_neg
  FROM cells),
metrics AS (
  SELECT tn, fp, fn, tp, (tn + tp) / n AS accuracy,
         ((tp + fn) / n) * f1_pos + ((tn + fp) / n) * f1_neg AS weighted_f1
  FROM f1)"""

MODEL_METRICS_SQL = f"""
WITH {_TEST_METRICS_SQL}
SELECT tn, fp, fn, tp, accuracy, weighted_f1 FROM metrics
"""

TRAIN_HELPFULNESS_MODEL_SQL = f"""
WITH {_TEST_METRICS_SQL}
SELECT CAST((SELECT count(*) FROM labelled) AS BIGINT) AS n_labelled,
       CAST((SELECT count(*) FROM labelled WHERE label = 1) AS BIGINT) AS n_positive,
       CAST((SELECT count(*) FROM labelled WHERE label = 0) AS BIGINT) AS n_negative,
       CAST((SELECT count(*) FROM rebalanced WHERE label = 0) AS BIGINT) AS n_negative_kept,
       CAST((SELECT count(*) FROM split WHERE split = 'train') AS BIGINT) AS n_train,
       CAST((SELECT count(*) FROM split WHERE split = 'test') AS BIGINT) AS n_test,
       accuracy, weighted_f1
FROM metrics
"""

SUMMARY_COLUMNS = ("n_labelled", "n_positive", "n_negative", "n_negative_kept",
                   "n_train", "n_test", "accuracy", "weighted_f1")


def model_path(spark: SparkSession, tables_dir: str, name: str = "helpfulness") -> str:
    """Where the model trained from a folder's corpus is saved."""
    return work_path(spark, "models", dataset_key(tables_dir), name)


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with text, labelled 1 (more than ten votes) or 0 (no vote)."""
    return labels.label_reviews(read_review_corpus(spark, tables_dir))


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with text as (review_id, reviewerID, vote, review)."""
    return labels.with_text(read_review_corpus(spark, tables_dir)).withColumnRenamed(
        "reviewText", "review")


def labels_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows per star rating and label."""
    return labels.labels_by_rating(read_review_corpus(spark, tables_dir))


def rebalanced_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All positives plus exactly half (rounded down) of the negatives."""
    return sampling.rebalance(labelled_reviews(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and rebalanced rows per class."""
    marked, _ = sampling.rebalance_marked(labelled_reviews(spark, tables_dir))
    return labels.class_counts_marked(marked)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebalanced rows marked train or test."""
    return (sampling.with_split(rebalanced_reviews(spark, tables_dir))
            .select("review_id", "label", "split"))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased review texts cut at single white-space characters."""
    return features.tokenize(_texts(spark, tables_dir)).select("review_id", "words")


def _filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.remove_stop_words(features.tokenize(_texts(spark, tables_dir)))


def filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review tokens without English stop words."""
    return _filtered(spark, tables_dir).select("review_id", "filtered")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts per review, one row per non-zero feature."""
    return features.term_frequencies(_filtered(spark, tables_dir))


def _labelled_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = labelled_reviews(spark, tables_dir)
    return features.remove_stop_words(features.tokenize(labelled))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF per feature over the labelled reviews (one pass)."""
    return features.idf_from_stats(features.class_feature_stats(_labelled_tokens(spark, tables_dir)))


def model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes log priors and log weights fitted on all labelled reviews.

    One pass over the text gives per-class statistics (at most
    ``2 * 10,001`` rows); they are written to the shared checkpoint folder
    and read back, and the IDF, class totals and weights are derived from
    that small table without touching the text again.
    """
    stats = keep(features.class_feature_stats(_labelled_tokens(spark, tables_dir)), "class-feature-stats")
    return naive_bayes.naive_bayes_from_stats(stats, features.idf_from_stats(stats))


def save_fitted(fitted: PipelineModel, path: str) -> None:
    """Saves a model and forgets the one loaded from the same path before."""
    model.save_model(fitted, path)
    for key in [k for k in _LOADED_MODELS if k[1] == path]:
        _LOADED_MODELS.pop(key)


def train_model(reviews: DataFrame, path: str, estimator=None,
                threshold: int = labels.HELPFUL_THRESHOLD, fraction: float = 0.5,
                train_fraction: float = 0.9, seed: int = sampling.SEED) -> dict:
    """Runs the whole training job and returns its summary values.

    Raises :class:`~reviewlens.operators.model.MissingClassError` when the
    train rows lack a class.
    """
    # The text is read, tokenized and hashed once; sampling, both fits and the
    # held-out scoring use the cached sparse counts.
    featurize = model.featurizer()
    cached = (featurize.transform(labels.label_reviews(reviews, threshold)).select("review_id", "label", "tf")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rebalanced, counts = sampling.rebalance_counted(cached, fraction, seed)
        n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
        hashed = sampling.with_split(rebalanced, train_fraction, seed).withColumn("label", F.col("label").cast("double"))
        sides = {(r["split"], int(r["label"])): r["n"] for r in
                 hashed.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
        model.check_classes({c: sides.get(("train", c), 0) for c in (0, 1)})
        train = hashed.where(F.col("split") == "train")
        save_counts(train, path)
        fitted = (model.fit_on_counts(train, featurize, estimator=estimator) if estimator is not None
                  else load_counts(train.sparkSession, path).fit(train.sparkSession))
        save_fitted(fitted, path)
        saved = model.load_model(path)
        # The saved model's fitted stages (IDF, classifier) over the cached
        # counts of the test rows; its first three stages are stateless.
        scorer = PipelineModel(stages=saved.stages[3:])
        m = metrics.model_metrics(scorer.transform(hashed.where(F.col("split") == "test"))
                                  ).collect()[0]
    finally:
        cached.unpersist()
    n_train = sum(v for (side, _), v in sides.items() if side == "train")
    n_test = sum(v for (side, _), v in sides.items() if side == "test")
    return {"n_labelled": n_pos + n_neg, "n_positive": n_pos, "n_negative": n_neg,
            "n_negative_kept": sides.get(("train", 0), 0) + sides.get(("test", 0), 0),
            "n_train": n_train, "n_test": n_test,
            "accuracy": m["accuracy"], "weighted_f1": m["weighted_f1"]}


def _summary_frame(spark: SparkSession, values: dict, extra: dict | None = None) -> DataFrame:
    cols = list(SUMMARY_COLUMNS)
    types = ["bigint"] * 6 + ["double", "double"]
    row = [values[c] for c in cols]
    if extra:
        for k, v in extra.items():
            cols.append(k)
            types.append("string")
            row.append(v)
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, types))
    return spark.createDataFrame([tuple(row)], schema)


def train_helpfulness_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves the naive Bayes helpfulness model; one summary row."""
    with WORK_LOCK:
        values = train_model(read_review_corpus(spark, tables_dir), model_path(spark, tables_dir))
    return _summary_frame(spark, values)


def helpfulness_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains logistic regression (L-BFGS) on the same TF-IDF features instead of
    naive Bayes; same summary row plus the classifier name."""
    estimator = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                   regParam=0.01)
    values = train_model(read_review_corpus(spark, tables_dir),
                         model_path(spark, tables_dir, "helpfulness-logistic"),
                         estimator=estimator)
    return _summary_frame(spark, values, {"classifier": "logistic_regression"})


# Models loaded in this process, by (application, saved path); training a
# path drops its entries, so later calls load the new model.
_LOADED_MODELS: dict = {}


def ensure_model(spark: SparkSession, tables_dir: str):
    """The folder's saved model, training and saving it first if needed.

    A model already loaded by this process from the same path is reused
    instead of being read from storage again.
    """
    path = model_path(spark, tables_dir)
    key = (spark.sparkContext.applicationId, path)
    with WORK_LOCK:
        if key in _LOADED_MODELS:
            return _LOADED_MODELS[key]
        if not model.is_saved(spark, path):
            train_model(read_review_corpus(spark, tables_dir), path)
        fitted = model.load_model(path)
        _LOADED_MODELS[key] = fitted
        return fitted


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out rows of the training job."""
    marked = sampling.with_split(rebalanced_reviews(spark, tables_dir))
    return marked.where(F.col("split") == "test").drop("split")


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy and weighted F1 of the saved model on the test rows."""
    fitted = ensure_model(spark, tables_dir)
    return metrics.model_metrics(model.score(test_rows(spark, tables_dir), fitted,
                                             text_col="review"))


def score_corpus_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every corpus review that has text with the saved model."""
    fitted = ensure_model(spark, tables_dir)
    texts = labels.with_text(read_review_corpus(spark, tables_dir))
    return model.score(texts, fitted).select("review_id", "prediction", "p_helpful")


def prediction_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: the share of reviews predicted helpful beside the share labelled helpful.

    Every category of the corpus has a row; a rate without reviews is NULL.
    """
    fitted = ensure_model(spark, tables_dir)
    reviews = read_review_corpus(spark, tables_dir).select(
        category_from_source_file("source_file").alias("category"), "reviewText",
        helpful_label("vote").alias("label"))
    scored = model.score(reviews.where(F.col("reviewText").isNotNull()), fitted).select(
        "category", "prediction", "label")
    textless = reviews.where(F.col("reviewText").isNull()).select(
        "category", F.lit(None).cast("double").alias("prediction"), F.lit(None).cast("int").alias("label"))
    counts = scored.unionByName(textless).groupBy("category").agg(
        F.count("prediction").alias("n_scored"), F.count_if(F.col("prediction") == 1.0).alias("n_predicted"),
        F.count("label").alias("n_labelled"), F.count_if(F.col("label") == 1).alias("n_helpful"))
    return counts.select(
        "category", "n_scored", "n_predicted", F.try_divide("n_predicted", "n_scored").alias("predicted_rate"),
        "n_labelled", "n_helpful", F.try_divide("n_helpful", "n_labelled").alias("labelled_rate"))


def top_helpful_of(scored: DataFrame, k: int = 10) -> DataFrame:
    """Each product's ``k`` most helpful reviews, every text once.

    Equal scores go by vote count, then by the lower id.  Repeated texts fold
    before the shuffle, and each task passes on at most ``k`` rows a product.
    """
    order = F.struct((-F.col("p_helpful")).alias("a"), (-F.coalesce(vote_count("vote"), F.lit(-1))).alias("b"),
                     "review_id", "vote", "p_helpful")
    texts = scored.groupBy("asin", "reviewText").agg(F.min(order).alias("_o"))
    place = F.row_number().over(Window.partitionBy("asin").orderBy("_o.a", "_o.b", "_o.review_id"))
    return (texts.withColumn("rank", place).where(F.col("rank") <= k)
            .select("asin", "rank", "_o.review_id", "_o.p_helpful", "_o.vote", "reviewText"))


def top_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's ten reviews that the saved model finds most helpful."""
    fitted = ensure_model(spark, tables_dir)
    texts = read_review_corpus(spark, tables_dir).where(F.col("reviewText").isNotNull()).select(
        "asin", "review_id", "vote", "reviewText")
    return top_helpful_of(model.score(texts, fitted))
