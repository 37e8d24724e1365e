"""One declared schema per source; nothing is inferred at read time."""

from pyspark.sql import types as T

# The corpus table's style has these three entries; raw files may hold any.
STYLE_TYPE = T.StructType([
    T.StructField("Size:", T.StringType()),
    T.StructField("Color:", T.StringType()),
    T.StructField("Format:", T.StringType()),
])

# A review as stored in the per-category JSON-lines files.  ``vote`` stays
# text: both ``"vote": 3`` and ``"vote": "1,234"`` decode into it.
REVIEW_JSON_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("vote", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("style", T.MapType(T.StringType(), T.StringType())),
])

# The loaded corpus: the JSON fields plus a row id and the source file name.
REVIEW_CORPUS_SCHEMA = T.StructType(
    [T.StructField("review_id", T.LongType())]
    + list(REVIEW_JSON_SCHEMA.fields[:-1])
    + [T.StructField("style", STYLE_TYPE)]
    + [T.StructField("source_file", T.StringType())]
)

# Landed messages of the review topic (Kafka's columns, value as text).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Fetched product-review pages.
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# Product seed lists gathered into one table.
SEED_TABLE_SCHEMA = T.StructType([
    T.StructField("seed_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("asin", T.StringType()),
])

# Fields of a collected review message, all read as text first so that a
# value of an unexpected JSON type never turns the whole record corrupt.
MESSAGE_FIELDS = ("overall", "vote", "verified", "reviewTime", "reviewerID",
                  "asin", "reviewerName", "reviewText", "summary")
