"""Mixing sources to target weights by capped water-filling.

Every source should take a share of the mix in proportion to its weight, but no
more than a set number of epochs of its own text.  Sources that would exceed
that are clamped there, and what they leave is dealt out again by weight until
none exceeds it.  Documents then repeat a whole number of times, and a seeded
draw adds one more repetition for the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import WORD, free_name, stored

# Slices of a source's documents by hash; the seeded draw ends at the edge of one.
SLICES = 65536


def n_words(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: float = 3.0) -> DataFrame:
    """Target size of each source of ``sizes`` (source, source_size).

    The sources, by code point with null last, weigh ``weights`` in turn.  All
    sizes together are shared out.  The filling level (size per unit of weight)
    has a closed form: with the sources in order of the level at which each
    hits its cap, it is the largest of what remains per remaining weight after
    clamping all earlier ones, as that rises while sources hit their caps and
    falls after the last one that does.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("w"),
        (max_epochs * F.col("source_size")).alias("cap"),
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("w").over(whole) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", F.least("cap", F.col("w") * F.col("level")).alias("target")))


def slice_of(doc_id: Column, text: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(SLICES)).cast("int")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: float = 3.0) -> DataFrame:
    """How often the documents of each source repeat.

    ``docs`` has source, size (words) and slice.  Returns source, source_size,
    target, ``whole`` (repetitions of every document) and ``extra_below``:
    documents of a smaller slice repeat once more.  The edge is the one that
    brings the source nearest to its target.
    """
    slices = stored(docs.groupBy("source", "slice").agg(F.sum("size").alias("size")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    filled = Window.partitionBy("source").orderBy("slice")
    edges = slices.select("source", "slice", F.sum("size").over(filled).alias("upto"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rounding may leave a clamped source a hair under its whole number of epochs.
    plan = stored(targets.withColumn("whole", F.floor(ratio + 1e-9).cast("int")), "mix-targets")
    left = plan.select(F.col("source").alias("_source"),
                       (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"))
    best = (edges.join(left, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source")
            .agg(F.min(F.struct(F.abs(F.col("upto") - F.col("left")).alias("off"), (F.col("slice") + 1).alias("edge"))).alias("best"),
                 F.first("left").alias("left")))
    edge = F.when(F.col("best.off") < F.col("left"), F.col("best.edge")).otherwise(0)
    return stored(plan.join(best, F.col("source").eqNullSafe(F.col("_source")))
                  .select("source", "source_size", "target", "whole", edge.alias("extra_below")), "mix-plan")


def sized(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source) as column ``doc``, with source, size (words) and slice."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("source"),
                       n_words(F.col("text")).alias("size"), slice_of(F.col("doc_id"), F.col("text"), seed).alias("slice"))


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (source, size, slice and more) with ``mixed``: their part in the mix by ``plan``.

    A struct of size (words), source_size, target and ``repetitions``.  Null or
    blank texts have size 0 and no repetition.
    """
    named = plan.withColumnRenamed("source", "_source")
    times = F.when(F.col("size") > 0, F.col("whole") + (F.col("slice") < F.col("extra_below")).cast("int")).otherwise(0)
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "mixed", F.struct("size", "source_size", "target", times.alias("repetitions")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source) with its part in the mix, as in ``mixed``.

    It becomes the last column, and ends in an underscore where the name is taken.

    Equal rows are drawn alike, and so are reruns with one seed.
    """
    rows = sized(docs, seed)
    return mixed(rows, mix_plan(rows.drop("doc"), weights, max_epochs)).select("doc.*", F.col("mixed").alias(free_name(docs, "mixed")))
