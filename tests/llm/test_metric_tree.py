"""Top-k search against a comparison with every vector."""

from __future__ import annotations

import random

from tunestar.llm import metric_tree
from tunestar.llm.common import table
from tunestar.llm.queries import nearest_vectors


def by_hand(rows, queries, k):
    out = []
    for query_id, q in queries:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query_id)[:k]
        out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 16)
    monkeypatch.setattr(metric_tree, "CELLS", 5)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) + 20 * (i % 4 == 0) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, [1] * 6) for i in range(60)] + [(2000, [0] * 6)]
    odd = [(None, [1] * 6), (3000, None), (3001, []), (3002, [1, None, 1, 1, 1, 1])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, vector array<int>, rank int").repartition(4)
    got = metric_tree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, [r for r in rows if r[0] % 20 == 0], 7)


def test_embeddings(spark, sf0001):
    rows = [(r["vec_id"], [int(64 * x // 1) for x in r["embedding"]]) for r in table(spark, sf0001, "embeddings").collect()]
    assert sorted(map(tuple, nearest_vectors(spark, sf0001).collect())) == by_hand(rows, [r for r in rows if r[0] % 20 == 0], 20)


def test_large_components_give_exact_scores(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-3, 3) + rng.choice((0, 10 ** 9, -(10 ** 8), 3 * 10 ** 4)) for _ in range(4)]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = metric_tree.top_k(vectors, vectors.where("vec_id % 5 = 0"), 9)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, [r for r in rows if r[0] % 5 == 0], 9)
    huge = spark.createDataFrame([(0, [1 << 60]), (1, [1 << 60]), (2, [-(1 << 60)])], "vec_id long, vector array<long>")
    assert [tuple(r)[2:] for r in metric_tree.top_k(huge, huge.where("vec_id = 0"), 2).orderBy("rank").collect()] == [(1, (1 << 63) - 1), (2, -(1 << 63))]


def test_blocks_of_queries_do_not_pass_through_the_driver(spark):
    vectors = spark.createDataFrame([(i, [i % 7, i % 5]) for i in range(100)], "vec_id long, vector array<int>")
    found = metric_tree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 3)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fewer_rows_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, vector array<int>")
    assert [tuple(r) for r in metric_tree.top_k(vectors, vectors.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 3)]
    assert metric_tree.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
