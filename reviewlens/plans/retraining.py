"""Tuning and retraining of the helpfulness model from counts that add up.

Neither job reads a text more than once: models for other sets of rows come
from adding and subtracting per-class counts (:class:`ClassCounts`).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import normalize_text
from reviewlens.operators import features, labels, messages, metrics, model, sampling
from reviewlens.operators.class_counts import counts_by_fold, load_counts, save_counts
from reviewlens.plans.training import ensure_model, model_path, save_fitted
from reviewlens.session import WORK_LOCK, keep
from reviewlens.sources import read_messages, read_review_corpus

FEATURE_SIZES, FOLDS = (1000, 10000, 100000), 3


def measured(rows: DataFrame, fitted: PipelineModel) -> DataFrame:
    """The metrics of a model on (tf, label) rows; its first three stages made ``tf``."""
    return metrics.model_metrics(PipelineModel(stages=fitted.stages[3:]).transform(rows))


def tune_model(reviews: DataFrame, path: str, sizes: tuple[int, ...] = FEATURE_SIZES, folds: int = FOLDS) -> DataFrame:
    """Cross-validates the number of hashed features and saves the best model at ``path``.

    Returns ``num_features``, ``accuracy`` and ``weighted_f1`` (means over the
    folds) and ``best``: the highest weighted F1, of equals the fewest features.
    The rows are the train rows of the training job.  All sizes are hashed in
    one pass over the texts.  A fold's training counts are those of all folds
    less its own, so nothing is learned from the rows it is measured on.

    The counts on the driver take some 32 bytes for each feature and fold.
    """
    spark = reviews.sparkSession
    hashed = features.remove_stop_words(features.tokenize(labels.label_reviews(reviews)))
    for size in sizes:
        hashed = features.hashed_counts(hashed, output_col=f"tf_{size}", num_features=size)
    hashed = keep(hashed.select("review_id", "label", *[f"tf_{size}" for size in sizes]), "hashed-reviews")
    train = sampling.with_fold(sampling.with_split(sampling.rebalance(hashed)).where(F.col("split") == "train"), folds)

    results, totals = [], {}
    for size in sizes:
        own = counts_by_fold(train, f"tf_{size}", size, folds)
        totals[size] = reduce(add, own)
        for fold, counts in enumerate(own):
            rows = train.where(F.col("fold") == fold).select("label", F.col(f"tf_{size}").alias("tf"))
            results.append(measured(rows, (totals[size] - counts).fit(spark)).select(
                F.lit(size).alias("num_features"), "accuracy", "weighted_f1"))
    means = {r.num_features: r for r in reduce(DataFrame.unionByName, results).groupBy("num_features").agg(
        F.avg("accuracy").alias("accuracy"), F.avg("weighted_f1").alias("weighted_f1")).collect()}
    best = min(sizes, key=lambda size: (-means[size].weighted_f1, size))
    save_counts(train.select("label", F.col(f"tf_{best}").alias("tf")), path)
    save_fitted(totals[best].fit(spark), path)
    return spark.createDataFrame([(size, means[size].accuracy, means[size].weighted_f1, size == best) for size in sizes],
                                 "num_features int, accuracy double, weighted_f1 double, best boolean")


def tune_helpfulness_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chooses among 1,000, 10,000 and 100,000 hashed features by three-fold cross-validation.

    The best model is saved as ``helpfulness-tuned``, beside the one in use.
    """
    with WORK_LOCK:
        return tune_model(read_review_corpus(spark, tables_dir), model_path(spark, tables_dir, "helpfulness-tuned"))


def collected_reviews(landed: DataFrame) -> DataFrame:
    """Labelled reviews from landed messages, equal payloads once.

    More than ten votes is helpful; no votes, also written as 0, is not.  The
    payload's hash serves as ``review_id``.
    """
    scorable, _ = messages.split_scorable(messages.decode_messages(landed, keep=("value",)))
    vote = F.coalesce("vote", F.lit(0))
    label = F.when(vote > labels.HELPFUL_THRESHOLD, 1).when(vote == 0, 0)
    return (scorable.select(F.md5("value").alias("review_id"), label.alias("label"), normalize_text("reviewText").alias("review"))
            .where(F.col("label").isNotNull()).dropDuplicates(["review_id"]))


def retrain_model(collected: DataFrame, saved_path: str, path: str) -> dict:
    """Fits a model on the rows behind a saved one plus nine tenths of the ``collected`` reviews.

    Half of the unhelpful reviews take part.  The rest of the collected
    reviews measures both models.  The saved model's counts are read, not its
    rows, and it stays unchanged.
    """
    spark = collected.sparkSession
    hashed = model.featurizer().transform(collected).select("review_id", "label", "tf").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rebalanced, sizes = sampling.rebalance_counted(hashed)
        train, test = (side.select("label", "tf") for side in sampling.train_test_split(rebalanced))
        save_counts(train, path, grown_from=saved_path)
        save_fitted(load_counts(spark, path).fit(spark), path)
        out = {"n_positive": sizes.get(1, 0), "n_negative": sizes.get(0, 0), "n_train": train.count(), "n_test": test.count()}
        for name, at in (("saved", saved_path), ("new", path)):
            found = measured(test, model.load_model(at)).first()
            out |= {f"{name}_accuracy": found.accuracy, f"{name}_weighted_f1": found.weighted_f1}
        return out
    finally:
        hashed.unpersist()


def retrain_with_collected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the collected reviews to the training rows and compares the new model with the saved one.

    The new model is saved as ``helpfulness-retrained``, with counts from which it can grow further.
    """
    with WORK_LOCK:
        ensure_model(spark, tables_dir)
        out = retrain_model(collected_reviews(read_messages(spark, tables_dir)), model_path(spark, tables_dir),
                            model_path(spark, tables_dir, "helpfulness-retrained"))
    return spark.createDataFrame([tuple(out.values())], ", ".join(
        f"{name} {'bigint' if name.startswith('n_') else 'double'}" for name in out))
