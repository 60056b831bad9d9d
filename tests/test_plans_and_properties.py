"""Plan shapes, surrogate-key properties and matching laws on built rows."""

from __future__ import annotations

import contextlib
import io
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tunestar.config import scratch_path
from tunestar.operators.sessions import level_runs
from tunestar.plans import star
from tunestar.sources.catalog import Warehouse


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "plans"), f"plans_{uuid.uuid4().hex[:10]}")


def test_fact_plan_has_no_product_and_pushes_the_page_filter(spark, sf001):
    from tunestar.plans.common import fact_rows

    plan = plan_of(fact_rows(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(page,NextSong)" in plan


def test_session_range_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(star.session_sorted_fact(spark, sf001))
    assert "GreaterThanOrEqual(session_id,100)" in plan and "LessThanOrEqual(session_id,199)" in plan


def test_level_runs_across_days_and_repeats(spark):
    day = 86_400_000
    # Made-up events of one user over three days, with a repeated row.
    rows = [
        (1, 0, 1, 0, "free"), (1, 10, 1, 1, "free"), (1, 10, 1, 1, "free"),
        (1, day + 5, 2, 0, "paid"), (1, 2 * day + 5, 3, 0, "paid"), (1, 2 * day + 9, 3, 1, "free"),
        (2, 3, 9, 0, "paid"),
    ]
    events = spark.createDataFrame(rows, "user_id bigint, ts bigint, session_id int, item_in_session int, user_level string")
    runs = sorted((r["user_id"], r["level"], r["is_current"]) for r in level_runs(events).collect())
    assert runs == [(1, "free", False), (1, "free", True), (1, "paid", False), (2, "paid", True)]


def test_components_on_a_long_chain(spark):
    from tunestar.operators.graph import connected_components

    # A made-up chain of 200 vertices plus a separate pair.
    names = [f"v{i:03d}" for i in range(200)]
    edges = [(names[i + 1], names[i]) for i in range(199)] + [("x2", "x1")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["id"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert all(got[n] == "v000" for n in names)
    assert got["x1"] == got["x2"] == "x1"


def test_transitions_cross_midnight_inside_a_session(spark):
    from tunestar.operators.graph import session_transitions

    day = 86_400_000
    # Made-up plays: session 1 runs over midnight; a null song breaks a pair;
    # equal times are ordered by item, then song with nulls last.
    rows = [
        (1, day - 10, 0, "A"), (1, day + 5, 1, "B"), (1, day + 9, 2, None), (1, day + 20, 3, "C"),
        (1, day + 20, 3, "A"), (2, 7, 0, "A"), (2, 7, 0, None), (2, 8, 1, "B"),
    ]
    plays = spark.createDataFrame(rows, "session_id int, ts bigint, item_in_session int, song_id string")
    got = sorted(tuple(r) for r in session_transitions(plays).collect())
    assert got == [("A", "B", 1), ("A", "C", 1)]


def test_session_filter_reaches_the_event_scan(spark, sf001):
    plan = plan_of(star.session_plays(spark, sf001, session_id=1046))
    assert "EqualTo(session_id,1046)" in plan


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60), st.integers(1, 9)), min_size=0, max_size=120,
                     unique_by=lambda r: (r[0], r[1])))
def test_two_phase_top_k_equals_a_full_window(spark, rows):
    from pyspark.sql import Window

    from tunestar.operators.ranking import rank_among, top_k_per_group

    df = spark.createDataFrame([(g, f"s{i:03d}", n) for g, i, n in rows], "g int, key string, n int")
    order = [F.col("n").desc(), F.col("key").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, "g", order, "key", 3, buckets=4)
                 .select("g", "rank", "key").collect())
    full = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got == sorted(tuple(r) for r in full.where("rank <= 3").select("g", "rank", "key").collect())
    asked = df.select("g", "key").limit(5).union(spark.createDataFrame([(0, "missing")], "g int, key string"))
    ranks = {(r["g"], r["key"]): r["rank"] for r in rank_among(asked, df, "g", "key", "n").collect()}
    expected = {(r["g"], r["key"]): r["rank"] for r in full.join(asked, ["g", "key"]).collect()}
    assert ranks == expected
