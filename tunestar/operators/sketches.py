"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters and set similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries): exact up to 4096 distinct
# values per group, about 1.6 % relative standard error beyond, and never more
# than 4096 retained hashes per group.
THETA_LG_ENTRIES = 12

# HyperLogLog sketch size (log2 of buckets): about 0.8 % relative standard
# error with 16 Ki registers per group; sketches of days or sources merge.
HLL_LG_K = 14


def distinct_estimate_theta(column: str) -> Column:
    """Aggregate: estimated number of distinct values (theta sketch)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), THETA_LG_ENTRIES)).cast("double")


def hll_sketch(column: str) -> Column:
    """Aggregate: a mergeable HyperLogLog sketch (binary) of a column."""
    return F.hll_sketch_agg(F.col(column), HLL_LG_K)


def hll_estimate(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.col(sketch)).cast("double")


def merge_hll(sketches: DataFrame, by: list[str], sketch: str = "sketch", sums: tuple[str, ...] = ()) -> DataFrame:
    """Union stored HLL sketches per group (for example days into weeks, or two sources), and add up the columns ``sums``."""
    return sketches.groupBy(*by).agg(F.hll_union_agg(F.col(sketch), True).alias(sketch), *[F.sum(c).alias(c) for c in sums])


# Relative rank accuracy of the quantile summaries: 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def quantiles(column: str, probabilities: list[float]) -> Column:
    """Aggregate: array of approximate quantiles; each is a value of the column."""
    return F.percentile_approx(F.col(column), probabilities, QUANTILE_ACCURACY)


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all non-null rows, with their counts, in one pass.

    The per-key counters are exact: each is one long combined map-side, so
    memory is one counter per distinct key present in a partition.  The
    counters are stored once in the checkpoint folder; the total is summed
    from them, not from the input, which is read once.
    """
    from tunestar.config import scratch_path

    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_c"))
    path = scratch_path(df.sparkSession, "key-counts")
    counts.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    total = stored.agg(F.sum("_c")).first()[0] or 0
    return stored.where(F.col("_c") >= F.lit(share * total)).select(
        key, F.col("_c").cast("double").alias("estimate")
    )


# MinHash signature length and LSH banding: 64 bands of 3 rows.  Two sets of
# Jaccard similarity s become candidates with probability 1 - (1 - s^3)^64:
# above 0.9999998 for s >= 0.6, about 0.06 for s = 0.1.
MINHASH_BANDS = 64
MINHASH_ROWS = 3


def minhash_signatures(members: DataFrame, item: str, element: str,
                       bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS) -> DataFrame:
    """Per item, ``bands * rows`` minimum hash values of its elements (one aggregation)."""
    k = bands * rows
    hashes = [F.min(F.xxhash64(F.lit(i), F.col(element))).alias(f"_h{i}") for i in range(k)]
    sig = members.groupBy(item).agg(*hashes)
    return sig.select(item, F.array(*[F.col(f"_h{i}") for i in range(k)]).alias("signature"))


def lsh_candidate_pairs(signatures: DataFrame, item: str,
                        bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS) -> DataFrame:
    """Distinct (a, b) item pairs, a < b, that agree on all rows of at least one band."""
    keyed = signatures.select(
        item,
        F.posexplode(
            F.array(*[F.xxhash64(F.slice("signature", b * rows + 1, rows)) for b in range(bands)])
        ).alias("band", "bucket"),
    )
    left = keyed.select(F.col(item).alias("a"), "band", "bucket")
    right = keyed.select(F.col(item).alias("b"), "band", "bucket")
    return left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, members: DataFrame, item: str, element: str) -> DataFrame:
    """Exact Jaccard similarity of candidate pairs from (item, element) membership rows.

    The intersection is counted by joining each pair to the elements of its
    first item and keeping those the second item also has; the work is the
    candidates' member lists, never all pairs of items.
    """
    sizes = members.groupBy(item).agg(F.count("*").alias("_n"))
    m = members.select(F.col(item).alias("_i"), F.col(element).alias("_e"))
    both = (
        pairs.join(m.withColumnRenamed("_i", "a"), "a")
        .join(m.withColumnRenamed("_i", "b"), ["b", "_e"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count("*").alias("_inter"))
    )
    return (
        pairs.join(both, ["a", "b"], "left")
        .join(sizes.select(F.col(item).alias("a"), F.col("_n").alias("_na")), "a")
        .join(sizes.select(F.col(item).alias("b"), F.col("_n").alias("_nb")), "b")
        .select(
            "a",
            "b",
            (F.coalesce("_inter", F.lit(0)) / (F.col("_na") + F.col("_nb") - F.coalesce("_inter", F.lit(0))))
            .alias("jaccard"),
        )
    )
