"""Continuous page collection: fetched pages -> accepted review messages.

Each micro-batch parses its pages once and writes accepted reviews (with
their JSON message), rejects and review-less pages to append-only stores.  A page never spans micro-batches and the
take-while runs within a page, so batching cannot change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.operators import pages
from reviewlens.sources.sinks import publish
from reviewlens.streaming.io import ensure_table, read_batches, write_batch

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("vote", T.LongType()),
    T.StructField("value", T.StringType()),
])
PAGE_REJECT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
EMPTY_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
])


@dataclass(frozen=True)
class CollectOutputs:
    """Where a collection query writes."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def read_accepted(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path("accepted"), ACCEPTED_SCHEMA, ("page_id", "pos")).drop("batch_id")


def collect_batch(batch: DataFrame, batch_id: int, outputs: CollectOutputs,
                  publish_format: str | None = None, publish_options: dict | None = None) -> None:
    """Collects one micro-batch of pages; a batch run again counts once."""
    parsed = pages.parse_pages(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = pages.collect_parsed(parsed)
        for name, frame in frames.items():
            write_batch(frame, outputs.path(name), batch_id)
        if publish_format == "kafka":
            publish(frames["accepted"].select("value"), "kafka", publish_options)
        elif publish_format:
            write_batch(frames["accepted"].select("value"),
                        outputs.path("messages"), batch_id)
    finally:
        parsed.unpersist()


def start_collecting(page_stream: DataFrame, outputs: CollectOutputs,
                     publish_format: str | None = None, publish_options: dict | None = None):
    """Returns the configured stream writer over a page stream.

    The accepted table carries each review's message in ``value``; pass
    ``publish_format="kafka"`` (with options) to also send the messages to a
    topic (at-least-once, as Spark's Kafka sink is), or any other value to
    also write them, one ``value`` for each review, under ``messages``.
    """
    spark = page_stream.sparkSession
    for name in ("accepted", "rejects", "empty_pages"):
        ensure_table(spark, outputs.path(name))

    def run(batch: DataFrame, batch_id: int) -> None:
        collect_batch(batch, batch_id, outputs, publish_format, publish_options)

    return page_stream.writeStream.foreachBatch(run).option("checkpointLocation",
                                                            outputs.checkpoint)
