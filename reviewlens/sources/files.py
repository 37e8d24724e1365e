"""File sources and sinks: JSON-lines reviews, CSV seed lists, JSON reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions import category_from_source_file
from reviewlens.session import keep
from reviewlens.sources.schemas import REVIEW_JSON_SCHEMA

SEED_CSV_SCHEMA = T.StructType([
    T.StructField("row_index", T.StringType()),
    T.StructField("asin", T.StringType()),
])


def read_reviews(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reviews from JSON-lines files with the declared schema (no inference).

    Missing keys become NULL.  ``source_file`` names the file a row came from,
    which names its category.
    """
    return (spark.read.schema(REVIEW_JSON_SCHEMA).json(path)
            .withColumn("source_file", F.col("_metadata.file_name")))


def read_categories(spark: SparkSession, directory: str) -> DataFrame:
    """Every review file of a directory in one scan, with ``category`` named by
    the file (``Camping_Gear_5.json`` -> ``Camping_Gear``)."""
    return read_reviews(spark, directory).withColumn(
        "category", category_from_source_file("source_file"))


def read_review_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of JSON-lines files as text, as (source_file, line); blank lines are left out."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
            .where(~F.col("line").rlike(r"^\s*$")))


# The number of a repeated line is one of 2^16 hash buckets followed by its place in the bucket.
_ID_BUCKETS = 1 << 16
_PLACE_BITS = 47
# Copies of one line are written out in runs of this length, so no array holds them all.
_COPY_RUN = 100_000


def _numbered_copies(lines: DataFrame) -> DataFrame:
    """(review_id, source_file, line) with ids below zero that depend on the given lines alone.

    Equal lines of one file are counted before the shuffle and take
    consecutive ids, so a line repeated very often is never gathered into one
    group.
    """
    bucket = F.pmod(F.xxhash64("source_file", "line"), F.lit(_ID_BUCKETS))
    earlier = (Window.partitionBy("_bucket").orderBy("source_file", "line")
               .rowsBetween(Window.unboundedPreceding, -1))
    first = F.shiftleft(F.col("_bucket"), _PLACE_BITS) + F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    run_end = F.least(F.col("_run") + _COPY_RUN, F.col("_copies")) - 1
    return (lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_bucket", bucket).withColumn("_first", first)
            .withColumn("_run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1,
                                                     F.lit(_COPY_RUN).cast("bigint"))))
            .withColumn("_copy", F.explode(F.sequence(F.col("_run"), run_end)))
            .select((-1 - F.col("_first") - F.col("_copy")).alias("review_id"), "source_file", "line"))


def with_load_ids(lines: DataFrame) -> DataFrame:
    """Adds ``review_id`` to (source_file, line) rows: unique, and the same on every load.

    The id depends only on the files' lines, not on how they are read.  A line
    whose hash occurs once takes the hash as its id.  Lines that share a hash,
    nearly always copies, are numbered below zero.  Only hashes are shuffled to
    tell the two apart; texts are shuffled where lines are repeated.
    """
    hashed = lines.select("source_file", "line", F.xxhash64("source_file", "line")
                          .bitwiseAND(F.lit((1 << 63) - 1)).alias("_hash"))
    shared = keep(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "shared_hashes")
    single = hashed.join(shared, "_hash", "left_anti").select(F.col("_hash").alias("review_id"), "source_file", "line")
    return single.unionAll(_numbered_copies(hashed.join(shared, "_hash", "left_semi")))


def is_json_object(text: str) -> Column:
    """True when the text column holds exactly one JSON object."""
    value = F.col(text)
    # The parser stops after the first value; inside [...] it must reach the end.
    values = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    return F.coalesce((F.size(values) == 1) & value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$"), F.lit(False))


# Scalars are read as text first, so one value of an unexpected type leaves the others whole.
_LINE_SCHEMA = T.StructType([
    T.StructField(f.name, f.dataType if f.name == "style" else T.StringType())
    for f in REVIEW_JSON_SCHEMA.fields])


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Replaces ``line`` by the review's typed fields; other columns stay."""
    fields = [F.col(f"_review.{f.name}").try_cast(f.dataType).alias(f.name) for f in REVIEW_JSON_SCHEMA.fields]
    others = [c for c in lines.columns if c != "line"]
    return (lines.withColumn("_review", F.from_json("line", _LINE_SCHEMA))
            .select(*others, *fields))


def read_product_seeds(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Seed lists from headed CSV files (``,asin``) as (seed_file, asin).

    Everything is read as text, so product ids keep leading zeros and outer
    blanks; an empty id stays an empty text.
    """
    return (spark.read.schema(SEED_CSV_SCHEMA).option("header", True).csv(path)
            .select(F.col("_metadata.file_name").alias("seed_file"),
                    F.coalesce("asin", F.lit("")).alias("asin")))


def write_product_seeds(catalog: DataFrame, path: str) -> None:
    """One headed CSV list (column ``asin``) per category folder, overwriting."""
    (catalog.select("asin", "category").hint("rebalance", "category").write.mode("overwrite")
     .partitionBy("category").option("header", True).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_written_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Reads back lists written by :func:`write_product_seeds`, ids as text."""
    schema = T.StructType([T.StructField("asin", T.StringType()),
                           T.StructField("category", T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("nullValue", "\\N").csv(path)
            .select("category", "asin"))
