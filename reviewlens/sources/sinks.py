"""Sinks for review and prediction messages, prediction stores and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_FORMATS = ("text", "json", "parquet", "csv", "orc")


def encode_messages(df: DataFrame, columns=None) -> DataFrame:
    """Each row as one JSON object in ``value``; NULL fields are omitted."""
    cols = list(columns) if columns else df.columns
    return df.select(F.to_json(F.struct(*cols)).alias("value"))


def publish(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
            path: str | None = None, mode: str = "append") -> None:
    """Publishes a ``value`` column as keyless messages.

    ``kafka`` needs ``kafka.bootstrap.servers`` and ``topic`` in ``options``
    (and the Kafka connector on the classpath; its sink is at-least-once).
    File formats write under ``path`` with ``mode`` (a batch job that is
    re-run as a whole passes ``"overwrite"``).
    """
    writer = messages.select("value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    elif fmt in FILE_FORMATS:
        if path is None:
            raise ValueError(f"format {fmt!r} needs a path")
        writer.mode(mode).format(fmt).save(path)
    elif path:
        writer.format(fmt).mode(mode).save(path)
    else:
        writer.format(fmt).save()


REVIEW_MESSAGE_FIELDS = ("asin", "reviewerID", "reviewerName", "overall", "summary",
                         "reviewTime", "verified", "reviewText", "vote")


def publish_reviews(reviews: DataFrame, fmt: str = "kafka", options: dict | None = None,
                    path: str | None = None) -> None:
    """Sends each collected review as one keyless UTF-8 JSON message."""
    publish(encode_messages(reviews, REVIEW_MESSAGE_FIELDS), fmt, options, path)


def append_predictions(df: DataFrame, fmt: str = "parquet", options: dict | None = None,
                       path: str | None = None) -> None:
    """Appends scored rows to a store (Parquet by default, or any batch connector)."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if path:
        writer.save(path)
    else:
        writer.save()


def preview(df: DataFrame, n: int = 20) -> None:
    """Prints the first rows (a debugging aid; returns nothing)."""
    df.show(n, truncate=False)
