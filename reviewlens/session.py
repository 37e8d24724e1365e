"""Where jobs keep what they write: the session's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens import __version__

# Settings a deployment should carry for these jobs at scale; they are
# suggestions for a session you create, never applied to one you pass in.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Fetched pages are tens of kilobytes each; smaller Arrow batches keep the
    # HTML walk's memory per Python worker modest.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds everything jobs keep.

    This is the folder named by ``spark.checkpoint.dir`` itself, not the
    per-application subfolder Spark adds to it, so models, stores and stream
    checkpoints are found again by the next process.  Sessions without that
    setting use a folder under ``spark.sql.warehouse.dir`` named for the
    application; what they keep lasts as long as the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_work/{spark.conf.get('spark.app.id')}"
    return root.rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """A short, stable name for one input folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint dir>/reviewlens/<version>``.

    The library version is part of the path, so a newer release never
    resumes stream checkpoints or reads models written by an older one.
    """
    return "/".join([checkpoint_root(spark), "reviewlens", __version__, *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint folder (for one run's output)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def keep(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the checkpoint folder and read back.

    Cuts lineage: later steps reread the written rows instead of recomputing
    them, also after executors are lost.
    """
    path = fresh_work_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Held while a job trains a shared model or advances a stream checkpoint, so
# two calls in one process never write the same model or checkpoint at once.
WORK_LOCK = threading.RLock()
