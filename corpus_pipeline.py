"""Turns a table of documents into token ids for training.

Each stage takes the rows that the one before it kept and writes its own as
Parquet: quality rules, removal of near duplicates, masking of personal data,
mixing to target weights, and encoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.byte_pairs import RANKS_FILE, encode_texts
from reviewlens.llm.line_quality import judge_quality
from reviewlens.llm.minmax_dedup import near_duplicate_groups
from reviewlens.llm.private_data import mask_private_data
from reviewlens.llm.source_mixing import mixed_documents
from reviewlens.session import fresh_work_path


#: Names a row from stage to stage; document ids may be missing or repeated.
ROW = "pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row; files give their rows in the same order in every read."""
    return docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())


def passing_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their boilerplate lines; n_chars follows the new text."""
    docs = _numbered(docs)
    kept = judge_quality(docs, row=ROW, whole=True).where("kept").select("document.*", "text")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = _numbered(docs)
    kept = near_duplicate_groups(docs, doc_id=ROW).where("kept").select(F.col("doc_id").alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def with_masked_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a placeholder for each piece of personal data; n_chars follows the new text."""
    docs = _numbered(docs)
    return mask_private_data(docs, ROW).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Clean documents once or more often, to make up for the junk and toxic ones that go.

    The copies of a row would share its number, so the number ends here.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mixed_documents(_numbered(docs), labels, {"clean": 1.0}, ROW).drop(ROW)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, packed as little-endian unsigned 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(docs, path).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", passing_quality),
    ("near duplicates", without_near_duplicates),
    ("personal data", with_masked_private_data),
    ("mixing", mixed_to_weights),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_work_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
