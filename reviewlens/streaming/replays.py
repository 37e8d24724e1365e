"""Replay removal whose state does not grow with every message.

A topic numbers the messages of a partition without gaps, so the offsets seen
so far form few runs.  The state of a block of offsets is the list of its runs:
one entry once the block is complete, however many messages it had.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Offsets in a block.  Blocks of one partition are worked on side by side.
BLOCK = 1 << 16
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def seen_places(starts: list[int], ends: list[int]) -> np.ndarray:
    """Which places of a block lie in one of the runs start:end."""
    steps = np.zeros(BLOCK + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1]).astype(bool)


def runs_of(seen: np.ndarray) -> tuple[list[int], list[int]]:
    """The starts and ends of the runs of seen places."""
    edges = np.diff(np.concatenate([[False], seen, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()


class FirstDeliveries(StatefulProcessor):
    """Passes on each offset of a block the first time that it comes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getValueState("runs", "starts array<int>, ends array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.runs.get()
        seen = seen_places(*map(list, known)) if known else np.zeros(BLOCK, bool)
        for some in rows:
            some = some.drop_duplicates("offset")
            place = some["offset"].to_numpy() % BLOCK
            fresh = ~seen[place]
            seen[place] = True
            yield some[fresh].drop(columns="block")
        self.runs.update(runs_of(seen))

    def close(self) -> None:
        pass


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset) of a stream, replays removed.

    No row is too late: what counts is whether its offset was seen.  The
    stream's session must keep its state in RocksDB (:func:`rocksdb_state`).
    """
    return (messages.withColumn("block", F.floor(F.col("offset") / BLOCK)).groupBy("partition", "block")
            .transformWithStateInPandas(FirstDeliveries(), messages.schema, "append", "None"))


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own setting comes back after."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)
