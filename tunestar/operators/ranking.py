"""Top-k per group and ranks of chosen rows, without one task per whole group.

A window over a whole group (all songs of a week, all songs of a location)
puts the group in one task.  Here each group is first split into salt
buckets by a hash of the row's tie-break key; the top k of every bucket are
kept (a window over the bucket), and only those k per bucket are ranked per
group.  The result equals a rank over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: str, order: list[Column], tie_key: str, k: int,
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order`` (which must end in a unique tie-break), with ``rank``."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets)))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def rank_among(chosen: DataFrame, population: DataFrame, group: str, key: str, score: str) -> DataFrame:
    """For chosen (group, key) rows, the rank of key within ``population`` of the same group.

    Rank is 1 + the number of population rows with a higher score, or an
    equal score and a smaller key; null when the key is absent from the
    population.  Each chosen row is compared with its group's population, so
    the work is (chosen rows per group) x (group size), not all pairs of the
    group; chosen is expected to hold few rows per group (a top-k).
    """
    own = chosen.select(group, key).join(population.select(group, key, F.col(score).alias("_mine")), [group, key])
    better = (
        own.join(population.select(group, F.col(key).alias("_other"), F.col(score).alias("_theirs")), group)
        .where((F.col("_theirs") > F.col("_mine")) | ((F.col("_theirs") == F.col("_mine")) & (F.col("_other") < F.col(key))))
        .groupBy(group, key)
        .agg(F.count("*").alias("_better"))
    )
    return (
        chosen.select(group, key)
        .join(own.select(group, key), [group, key], "left_semi")
        .join(better, [group, key], "left")
        .select(group, key, (F.coalesce(F.col("_better"), F.lit(0)) + 1).cast("int").alias("rank"))
    )
