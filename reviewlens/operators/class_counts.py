"""Per-class feature counts: a state of the classifier that can be added up.

TF-IDF and multinomial naive Bayes depend on the training rows only through
sums: documents per class, and per class and feature the documents and
occurrences.  Counts of disjoint sets of rows add up to those of their union
and can be taken off again, so a model for more, fewer or other rows needs no
second look at the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.features import DOC_MARKER, MIN_DOC_FREQ, NUM_FEATURES, class_vector_stats
from reviewlens.operators.model import check_classes, featurizer, naive_bayes


@dataclass(frozen=True)
class ClassCounts:
    """Documents by class (``docs``), and by class and feature (``doc_freq``), with occurrences (``tf``)."""

    docs: np.ndarray
    doc_freq: np.ndarray
    tf: np.ndarray

    @classmethod
    def of(cls, stats: DataFrame, num_features: int) -> ClassCounts:
        """From (label, feature, tf_sum, doc_freq) rows, at most ``2 * (num_features + 1)``."""
        rows = stats.select("label", "feature", "tf_sum", "doc_freq").toArrow()
        label, feature, tf_sum, doc_freq = (c.to_numpy() for c in rows.columns)
        label = label.astype(int)
        marker = feature == DOC_MARKER
        counts = cls(np.zeros(2), np.zeros((2, num_features)), np.zeros((2, num_features)))
        np.add.at(counts.docs, label[marker], doc_freq[marker])
        at = label[~marker], feature[~marker]
        np.add.at(counts.doc_freq, at, doc_freq[~marker])
        np.add.at(counts.tf, at, tf_sum[~marker])
        return counts

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.docs + other.docs, self.doc_freq + other.doc_freq, self.tf + other.tf)

    def __sub__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.docs - other.docs, self.doc_freq - other.doc_freq, self.tf - other.tf)

    def fit(self, spark: SparkSession, min_doc_freq: int = MIN_DOC_FREQ) -> PipelineModel:
        """The model that fitting on the counted rows would give.

        The IDF weights scale the term counts; naive Bayes is fitted on one row
        for each class, its mean vector weighted by its documents.
        """
        check_classes(dict(enumerate(self.docs)))
        seen = self.doc_freq.sum(axis=0)
        idf = np.where(seen >= min_doc_freq, np.log((self.docs.sum() + 1) / (seen + 1)), 0.0)
        scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features")
        means = spark.createDataFrame(
            [(float(label), float(n), Vectors.dense(self.tf[label] * idf / n)) for label, n in enumerate(self.docs)],
            ["label", "n_docs", "features"])
        classifier = naive_bayes().setWeightCol("n_docs").fit(means)
        return PipelineModel(stages=[*featurizer(len(idf)).stages, scale, classifier])


def counts_path(model_path: str) -> str:
    """Where the counts behind a saved model lie."""
    return f"{model_path}-counts"


def save_counts(hashed: DataFrame, model_path: str, grown_from: str | None = None) -> None:
    """Counts (tf, label) rows and saves the result beside the model.

    With ``grown_from``, the path of an earlier model, that model's counts are
    added; its own rows are not read again and it stays as it is.
    """
    stats = class_vector_stats(hashed.withColumn("label", F.col("label").cast("double")))
    if grown_from:
        stats = (stats.unionByName(hashed.sparkSession.read.parquet(counts_path(grown_from))).groupBy("label", "feature")
                 .agg(F.sum("tf_sum").alias("tf_sum"), F.sum("doc_freq").alias("doc_freq")))
    stats.write.mode("overwrite").parquet(counts_path(model_path))


def load_counts(spark: SparkSession, model_path: str, num_features: int = NUM_FEATURES) -> ClassCounts:
    """The counts of the rows that a saved model was fitted on."""
    return ClassCounts.of(spark.read.parquet(counts_path(model_path)), num_features)


def counts_by_fold(hashed: DataFrame, vector_col: str, num_features: int, folds: int) -> list[ClassCounts]:
    """The counts of each fold of (fold, label, ...) rows, from one pass."""
    stats = class_vector_stats(hashed, vector_col, ("fold",)).persist()
    try:
        return [ClassCounts.of(stats.where(F.col("fold") == fold), num_features) for fold in range(folds)]
    finally:
        stats.unpersist()
