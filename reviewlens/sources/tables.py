"""Readers for a folder of Parquet tables, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.schemas import (
    MESSAGE_SCHEMA,
    PAGE_SCHEMA,
    REVIEW_CORPUS_SCHEMA,
    SEED_TABLE_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review corpus with its declared schema (column pruning reaches the scan)."""
    return spark.read.schema(REVIEW_CORPUS_SCHEMA).parquet(table_path(tables_dir, "review_corpus"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review messages as a bounded table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "review_messages"))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched review pages as a bounded table."""
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(tables_dir, "review_pages"))


def read_seed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product seed lists, gathered into one table."""
    return spark.read.schema(SEED_TABLE_SCHEMA).parquet(table_path(tables_dir, "product_seeds"))


def read_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A delivery of raw JSON-lines files, one row per line, as (source_file, line)."""
    return spark.read.parquet(table_path(tables_dir, "review_lines")).select("source_file", "line")
