"""Text features: tokens, stop-word removal, hashed term counts and IDF.

Tokens and hashed counts come from MLlib's feature transformers, so the
tables below use exactly the indexes a fitted pipeline uses (HashingTF's
MurmurHash3 differs from SQL ``hash``).  Sparse vectors are turned into
(feature, value) rows JVM-side through their JSON form.
"""

from __future__ import annotations

from importlib import resources

from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 10000
MIN_DOC_FREQ = 10
STOP_WORD_LOCALE = "en_US"



def tokenizer(input_col: str = "review", output_col: str = "words") -> Tokenizer:
    """Lower-cases and cuts at every single white-space character."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "words", output_col: str = "filtered") -> StopWordsRemover:
    """Drops the default English stop words, ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            caseSensitive=False, locale=STOP_WORD_LOCALE)


def hashing_tf(input_col: str = "filtered", output_col: str = "tf",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw counts of hashed terms (MurmurHash3 x86-32, seed 42, UTF-8)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features,
                     binary=False)


def tokenize(df: DataFrame, input_col: str = "review", output_col: str = "words") -> DataFrame:
    """Adds the token list of a (non-NULL) text column."""
    return tokenizer(input_col, output_col).transform(df)


def remove_stop_words(df: DataFrame, input_col: str = "words",
                      output_col: str = "filtered") -> DataFrame:
    """Adds the tokens without stop words; order and repeats are kept."""
    return stop_word_remover(input_col, output_col).transform(df)


def hashed_counts(df: DataFrame, input_col: str = "filtered", output_col: str = "tf",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds the sparse vector of hashed term counts."""
    return hashing_tf(input_col, output_col, num_features).transform(df)


def tf_idf(df: DataFrame, input_col: str = "tf", output_col: str = "features",
           min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Fits IDF weights on ``df`` and adds the TF-IDF vectors; features seen in
    fewer than ``min_doc_freq`` documents get weight 0."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq).fit(df).transform(df)


def sparse_entries(df: DataFrame, vector_col: str, keep: tuple[str, ...],
                   index_col: str = "feature", value_col: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector column, with ``keep`` columns."""
    return (df.select(*keep, F.unwrap_udt(vector_col).alias("_v"))
            .select(*keep, F.explode(F.arrays_zip(F.col("_v.indices").alias("i"),
                                                  F.col("_v.values").alias("x"))).alias("_e"))
            .select(*keep, F.col("_e.i").cast("int").alias(index_col),
                    F.col("_e.x").alias(value_col)))


def term_frequencies(filtered: DataFrame, keep: tuple[str, ...] = ("review_id",),
                     input_col: str = "filtered",
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """(keep..., feature, tf) rows with a positive count; empty lists give none."""
    counted = hashed_counts(filtered, input_col, "_tf", num_features)
    return sparse_entries(counted, "_tf", keep, "feature", "tf")


def idf_of(doc_freq: Column, n_docs: Column, min_doc_freq: int = MIN_DOC_FREQ) -> Column:
    """``ln((N + 1) / (df + 1))`` when ``df >= min_doc_freq``, else 0."""
    return F.when(doc_freq >= min_doc_freq,
                  F.log((n_docs + 1.0) / (doc_freq + 1.0))).otherwise(F.lit(0.0))


def idf_weights(tf_rows: DataFrame, n_docs: int, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Document frequency and IDF per feature index from (doc, feature) rows.

    ``n_docs`` counts every document, token-less ones included.
    """
    per_feature = tf_rows.groupBy("feature").agg(F.count(F.lit(1)).cast("bigint").alias("doc_freq"))
    return per_feature.select(F.col("feature").cast("int").alias("feature"), "doc_freq",
                              idf_of(F.col("doc_freq"), F.lit(n_docs), min_doc_freq).alias("idf"))


# Feature index of the per-document marker entry in :func:`class_feature_stats`.
DOC_MARKER = -1


def class_feature_stats(docs: DataFrame, input_col: str = "filtered", label_col: str = "label",
                        num_features: int = NUM_FEATURES) -> DataFrame:
    """(label, feature, tf_sum, doc_freq) from one pass over token lists.

    Each document adds its hashed counts plus one marker entry (feature -1),
    so the marker row of a label counts that label's documents, token-less
    ones included.  After the map-side partial aggregate the shuffle carries
    at most ``labels * (num_features + 1)`` keys per task.
    """
    counted = hashed_counts(docs.select(label_col, input_col), input_col, "_tf", num_features)
    return class_vector_stats(counted.withColumnRenamed(label_col, "label"), "_tf")


def class_vector_stats(counted: DataFrame, vector_col: str = "tf", by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`class_feature_stats` from sparse counts, with further grouping columns ``by``."""
    vectors = counted.select(*by, "label", F.unwrap_udt(vector_col).alias("_v"))
    entries = F.concat(
        F.arrays_zip(F.col("_v.indices").alias("i"), F.col("_v.values").alias("x")),
        F.array(F.struct(F.lit(DOC_MARKER).alias("i"), F.lit(0.0).alias("x"))))
    return (vectors.select(*by, "label", F.explode(entries).alias("e"))
            .groupBy(*by, "label", F.col("e.i").cast("int").alias("feature"))
            .agg(F.sum("e.x").alias("tf_sum"), F.count(F.lit(1)).cast("bigint").alias("doc_freq")))


def idf_from_stats(stats: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(feature, doc_freq, idf) over all labels of :func:`class_feature_stats`."""
    per_feature = stats.groupBy("feature").agg(F.sum("doc_freq").cast("bigint").alias("doc_freq"))
    n_docs = F.max(F.when(F.col("feature") == DOC_MARKER, F.col("doc_freq"))).over(
        Window.partitionBy(F.lit(0)))
    return (per_feature.withColumn("_n", n_docs).where(F.col("feature") != DOC_MARKER)
            .select("feature", "doc_freq",
                    idf_of(F.col("doc_freq"), F.col("_n"), min_doc_freq).alias("idf")))


# SQL (DuckDB) stating what the token and feature jobs return, over a view
# ``review_corpus``; the tests compare the jobs with it.
_SQL_DIR = resources.files("reviewlens.operators") / "sql"
TOKENS_CTE_SQL = (_SQL_DIR / "tokens_cte.sql").read_text()
FEATURE_HASH_CTE_SQL = (_SQL_DIR / "feature_hash_cte.sql").read_text()

NAIVE_BAYES_SCORES_CTE_SQL = (_SQL_DIR / "naive_bayes_scores_cte.sql").read_text().replace(
    "{tokens}", TOKENS_CTE_SQL).replace("{hash}", FEATURE_HASH_CTE_SQL)

_ALL_TEXTS_SQL = """docs AS (
  SELECT review_id, NULL::INTEGER AS label, lower(reviewText) AS t
  FROM review_corpus WHERE reviewText IS NOT NULL)"""

FILTERED_TOKENS_SQL = f"""
WITH {_ALL_TEXTS_SQL},
{TOKENS_CTE_SQL}
SELECT review_id, filtered FROM filtered
"""

TERM_FREQUENCIES_SQL = f"""
WITH {_ALL_TEXTS_SQL},
{TOKENS_CTE_SQL},
terms AS (SELECT DISTINCT unnest(filtered) AS term FROM filtered),
{FEATURE_HASH_CTE_SQL}
SELECT review_id, feature, CAST(count(*) AS DOUBLE) AS tf
FROM (SELECT review_id, unnest(filtered) AS term FROM filtered) JOIN hashed USING (term)
GROUP BY review_id, feature
"""

REVIEW_TOKENS_SQL = r"""
SELECT review_id,
       CASE WHEN t = '' THEN ['']
            WHEN regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(t, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
       END AS words
FROM (SELECT review_id, lower(reviewText) AS t FROM review_corpus WHERE reviewText IS NOT NULL)
"""
