"""Multinomial naive Bayes statistics as aggregates over (doc, feature) rows.

With ``x[j] = tf[j] * idf[j]``, ``W[c, j] = sum of x[j] over class c`` and
``S[c] = sum_j W[c, j]``:

* log prior ``ln((N_c + a) / (N + L * a))``
* log weight ``ln((W[c, j] + a) / (S[c] + F * a))``

for smoothing ``a``, ``L`` classes and ``F`` hashed features.  These are the
quantities MLlib's multinomial ``NaiveBayes`` fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.features import DOC_MARKER, NUM_FEATURES


def naive_bayes_parameters(tf_rows: DataFrame, idf: DataFrame, docs: DataFrame,
                           num_features: int = NUM_FEATURES,
                           smoothing: float = 1.0) -> DataFrame:
    """(label, feature, log_prob) rows: a NULL-feature prior per label, then a
    log weight for every label and feature index.

    ``tf_rows``: (review_id, label, feature, tf); ``idf``: (feature, idf);
    ``docs``: one (review_id, label) row per document.  The IDF table has at
    most ``num_features`` rows, a bound that makes it safe to broadcast; the
    per-class tables hold at most ``classes * num_features`` rows.
    """
    weights = (tf_rows.join(F.broadcast(idf.select("feature", "idf")), "feature")
               .groupBy("label", "feature")
               .agg(F.sum(F.col("tf") * F.col("idf")).alias("w")))
    per_class = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    totals = weights.groupBy("label").agg(F.sum("w").alias("s_c"))
    classes = per_class.join(totals, "label", "left")
    n_classes = F.count(F.lit(1)).over(_all())
    n_docs = F.sum("n_c").over(_all())
    priors = classes.select(
        F.col("label").cast("int").alias("label"), F.lit(None).cast("int").alias("feature"),
        F.log((F.col("n_c") + smoothing) / (n_docs + n_classes * smoothing)).alias("log_prob"))
    grid = classes.select("label", F.coalesce("s_c", F.lit(0.0)).alias("s_c"),
                          F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("feature"))
    likelihood = (grid.join(weights, ["label", "feature"], "left")
                  .select(F.col("label").cast("int").alias("label"),
                          F.col("feature").cast("int").alias("feature"),
                          F.log((F.coalesce("w", F.lit(0.0)) + smoothing)
                                / (F.col("s_c") + num_features * smoothing)).alias("log_prob")))
    return priors.unionByName(likelihood)


def _all() -> Window:
    # The per-class table has one row per label, so one partition holds it.
    return Window.partitionBy(F.lit(0))


def naive_bayes_from_stats(stats: DataFrame, idf: DataFrame, num_features: int = NUM_FEATURES,
                           smoothing: float = 1.0) -> DataFrame:
    """The same parameters from per-class statistics (one pass over the text).

    ``stats``: (label, feature, tf_sum, doc_freq) with a marker row per label
    (feature -1) whose ``doc_freq`` counts the label's documents.  As IDF
    depends only on the feature, ``W[c, j] = idf[j] * sum of tf[c, j]``.
    Both inputs hold at most ``labels * (num_features + 1)`` rows.
    """
    marker = F.col("feature") == DOC_MARKER
    weights = (stats.where(~marker)
               .join(F.broadcast(idf.select("feature", "idf")), "feature")
               .select("label", "feature", (F.col("tf_sum") * F.col("idf")).alias("w")))
    totals = weights.groupBy("label").agg(F.sum("w").alias("s_c"))
    classes = (stats.where(marker).select("label", F.col("doc_freq").alias("n_c"))
               .join(totals, "label", "left"))
    n_classes = F.count(F.lit(1)).over(_all())
    n_docs = F.sum("n_c").over(_all())
    priors = classes.select(
        F.col("label").cast("int").alias("label"), F.lit(None).cast("int").alias("feature"),
        F.log((F.col("n_c") + smoothing) / (n_docs + n_classes * smoothing)).alias("log_prob"))
    grid = classes.select("label", F.coalesce("s_c", F.lit(0.0)).alias("s_c"),
                          F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("feature"))
    likelihood = (grid.join(weights, ["label", "feature"], "left")
                  .select(F.col("label").cast("int").alias("label"),
                          F.col("feature").cast("int").alias("feature"),
                          F.log((F.coalesce("w", F.lit(0.0)) + smoothing)
                                / (F.col("s_c") + num_features * smoothing)).alias("log_prob")))
    return priors.unionByName(likelihood)
