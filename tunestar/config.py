"""Session-level settings: where scratch data goes and which knobs matter at scale."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs of this package on a large cluster.  Adaptive
# execution re-plans joins from runtime sizes (it turns a small side into a
# broadcast only when its measured size is below the threshold), coalesces
# small shuffle partitions and splits skewed ones (a single user owns about a
# tenth of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (seen events, windows, users) on local disk in RocksDB
    # instead of the executor heap, versioned into the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime options on a session (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    All intermediate tables, versioned table folders and stream checkpoints of
    this package live below it, so they survive the loss of any executor.  The
    setting must point at storage every node can reach (HDFS, S3, ...).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/tunestar) before running these jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tunestar/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read back, for rows that are used several times."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` on whatever storage it lies.  Only for folders that this process made."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)


class Scratch:
    """Rows stored below the checkpoint root while one piece of work runs, and deleted at its end.

    Use it as a context manager.  What is read from it must be written to its
    final place before the context ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            delete_folder(self.spark, path)

    def path(self, label: str) -> str:
        self._made.append(scratch_path(self.spark, label))
        return self._made[-1]

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written once and read back, so later steps and retries see the same rows."""
        path = self.path(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
