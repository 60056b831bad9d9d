"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.config import scratch_path

# A word: white space is space, tab, line feed, vertical tab, form feed and
# carriage return.  Other Unicode spaces are part of a word.
WORD = r"[^\x20\x09-\x0D]+"

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts lineage and fixes the rows: later stages, and retries after a
    lost executor, see the same values instead of computing them again.  The
    shuffle files of the write are deleted at its end.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, label), spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like :func:`stored`, and joins on ``key`` leave the rows where they are.

    The files are bucketed.  Spark shuffles them for a join all the same if the
    buckets are fewer than its shuffle partitions.  The catalog entry that this
    takes is dropped at once; the files stay.
    """
    spark, name = df.sparkSession, f"clustered_{uuid.uuid4().hex}"
    buckets = min(max(df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 100_000)
    df.write.bucketBy(buckets, key).option("path", scratch_path(spark, label)).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
