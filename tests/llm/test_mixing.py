"""Targets against step-by-step redistribution, and the draw against its promises."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunestar.llm import mixing


def filled_step_by_step(sizes, weights=(1, 2, 3), most=3.0):
    w = {i: weights[i % len(weights)] for i in range(len(sizes))}
    target, open_, left = {}, set(w), float(sum(sizes))
    while open_:
        share = {i: left * w[i] / sum(w[j] for j in open_) for i in open_}
        over = {i for i in open_ if share[i] > most * sizes[i]}
        if not over:
            target |= share
            break
        target |= {i: most * sizes[i] for i in over}
        left -= sum(most * sizes[i] for i in over)
        open_ -= over
    return [target.get(i, 0.0) for i in range(len(sizes))]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=9))
def test_targets_equal_redistribution(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = [r["target"] for r in mixing.source_targets(rows).orderBy("source").collect()]
    assert all(abs(a - b) < 1e-6 * (1 + b) for a, b in zip(got, filled_step_by_step(sizes), strict=True))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", None]), "clash") for i in range(3000)]
    rows += [(None, None, "a", "clash"), (7, "\t ", "c", "clash"), (8, "one", "é", "clash"), (8, "one", "é", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.mix(docs)
    assert out.columns == ["doc_id", "text", "source", "size", "mixed"]
    taken = out.groupBy("source").agg(F.sum(F.col("mixed.size") * F.col("mixed.repetitions")).alias("taken"),
                                      F.first("mixed.target").alias("target"), F.max("mixed.repetitions").alias("most")).collect()
    for r in taken:
        assert abs(r["taken"] - r["target"]) <= 60 and r["most"] <= 3
    assert sorted(map(str, out.collect())) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_no_rows(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
