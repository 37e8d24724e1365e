"""The helpfulness classifier: a five-stage MLlib pipeline.

lower-cased text -> tokens -> tokens without stop words -> hashed term
counts -> TF-IDF -> multinomial naive Bayes (or any configured classifier).
Fitting, saving, loading and scoring are plain MLlib calls, so the work runs
in the JVM on executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import normalize_text
from reviewlens.operators.features import (
    MIN_DOC_FREQ,
    NUM_FEATURES,
    hashing_tf,
    stop_word_remover,
    tokenizer,
)


class MissingClassError(ValueError):
    """Raised when the training rows lack one of the two classes."""


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes over the TF-IDF weights."""
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                      modelType="multinomial")


def build_pipeline(num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ,
                   estimator=None) -> Pipeline:
    """The unfitted pipeline over a lower-cased ``review`` column."""
    return Pipeline(stages=[
        tokenizer("review", "words"),
        stop_word_remover("words", "filtered"),
        hashing_tf("filtered", "tf", num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        estimator if estimator is not None else naive_bayes(),
    ])


def check_classes(label_counts: dict) -> None:
    """Refuses to fit unless both classes have rows."""
    missing = [c for c in (0, 1) if not label_counts.get(c)]
    if missing:
        raise MissingClassError(
            f"training rows lack class {missing}: a classifier fitted on one class "
            "predicts that class for every review")


def featurizer(num_features: int = NUM_FEATURES) -> PipelineModel:
    """The stateless first three stages: tokens, stop-word removal, hashed counts."""
    return PipelineModel(stages=[tokenizer("review", "words"),
                                 stop_word_remover("words", "filtered"),
                                 hashing_tf("filtered", "tf", num_features)])


def fit_on_counts(counts: DataFrame, featurize: PipelineModel,
                  min_doc_freq: int = MIN_DOC_FREQ, estimator=None) -> PipelineModel:
    """Fits IDF and the classifier on hashed counts (``tf``, ``label``) and
    returns the full five-stage pipeline.  ``counts`` should be cached: both
    fits read it."""
    idf_model = IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq).fit(counts)
    classifier = (estimator if estimator is not None else naive_bayes()).fit(
        idf_model.transform(counts))
    return PipelineModel(stages=list(featurize.stages) + [idf_model, classifier])


def fit_classifier(train: DataFrame, num_features: int = NUM_FEATURES,
                   min_doc_freq: int = MIN_DOC_FREQ, estimator=None,
                   label_counts: dict | None = None) -> PipelineModel:
    """Fits the pipeline on (review, label) rows; both classes must be present.

    The text is tokenized and hashed once; only the sparse counts are cached
    for the IDF and classifier fits.
    """
    if label_counts is None:
        label_counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    check_classes(label_counts)
    featurize = featurizer(num_features)
    counts = (featurize.transform(train.select("review", F.col("label").cast("double").alias("label")))
              .select("tf", "label").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return fit_on_counts(counts, featurize, min_doc_freq, estimator)
    finally:
        counts.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    """Saves the fitted pipeline, overwriting what is there."""
    model.write().overwrite().save(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a pipeline was saved at ``path``; storage errors are raised."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def load_model(path: str) -> PipelineModel:
    """Loads a saved pipeline from any Hadoop-readable path."""
    return PipelineModel.load(path)


def score(reviews: DataFrame, model: PipelineModel, text_col: str = "reviewText",
          keep_features: bool = False) -> DataFrame:
    """Adds ``prediction`` and ``p_helpful`` (probability of class 1).

    Rows must have non-NULL text.  Input columns are kept; the pipeline's
    token and vector columns are dropped unless ``keep_features``.
    """
    scored = model.transform(reviews.withColumn("review", normalize_text(text_col)))
    if "probability" in scored.columns:
        scored = scored.withColumn("p_helpful", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("p_helpful", F.lit(None).cast("double"))
    if not keep_features:
        scored = scored.drop("review", "words", "filtered", "tf", "features",
                             "rawPrediction", "probability")
    return scored
