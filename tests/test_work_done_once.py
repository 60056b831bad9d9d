"""Shared steps run once, and only the columns that are used are moved.  All rows are made up for the tests."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tunestar.operators.graph import connected_components, random_surfer_rank
from tunestar.operators.plays import dedupe_exact


def counted(df):
    """``df``, and how many of its rows were worked out so far."""
    n = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            n.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), n


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_repeats_are_found_without_moving_unused_columns(spark):
    rows = [(1, "x", None), (1, None, "x"), (1, "x", None), (2, None, None), (2, None, None), (3, "", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    assert_same_rows(dedupe_exact(df).collect(), set(rows))
    ids = dedupe_exact(df).select("id")
    assert_same_rows(ids.collect(), [(1,), (1,), (2,), (3,)])
    keys = [line for line in plan(ids).splitlines() if "Aggregate [" in line]
    assert keys and not any(f" {c}#" in line or f"[{c}#" in line for line in keys for c in "ab")


def test_zeros_of_either_sign_are_equal(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,)], "x double")
    assert dedupe_exact(df).count() == 3


def test_edges_are_worked_out_once(spark):
    df = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("d", "a", 1), ("x", "y", 3)], "s string, t string, w int")
    edges, n = counted(df)
    scores = {r["id"]: r["score"] for r in random_surfer_rank(edges, "s", "t", "w").collect()}
    assert scores.keys() == set("abcdxy") and abs(sum(scores.values()) - 1) < 1e-6 and n.value == 5
    edges, n = counted(df)
    labels = connected_components(edges, "s", "t").collect()
    assert_same_rows(labels, [(v, "a") for v in "abcd"] + [("x", "x"), ("y", "x")])
    assert n.value == 5
