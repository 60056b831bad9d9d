"""Estimates and graph jobs checked against brute-force exact answers."""

from __future__ import annotations

import math

import numpy as np

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tunestar.plans import graphs
from tunestar.plans.common import FACT_ROWS_CTE


def test_song_transitions_sql(spark, sf001):
    assert_same_rows(graphs.song_transitions(spark, sf001).collect(), duckdb_rows(sf001, graphs.SONG_TRANSITIONS_SQL))


def test_transition_rank_solves_the_linear_system(spark, sf001):
    edges = duckdb_rows(sf001, graphs.SONG_TRANSITIONS_SQL)
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
        out[index[a]] += w
    d = 0.85
    dangling = out == 0
    p = np.where(dangling, 0.0, 1.0 / np.where(out == 0, 1, out))
    system = np.eye(n) - d * (m * p) - d * np.outer(np.ones(n), dangling.astype(float)) / n
    exact = np.linalg.solve(system, np.full(n, (1 - d) / n))
    got = {r[0]: r[1] for r in graphs.song_transition_rank(spark, sf001).collect()}
    assert set(got) == set(ids)
    assert max(abs(got[s] - exact[index[s]]) for s in ids) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_artist_components_match_union_find(spark, sf001):
    pairs = duckdb_rows(sf001, FACT_ROWS_CTE.split("fact AS")[0].rstrip().rstrip(",") + """,
        songs AS (SELECT song_id, first(artist_id ORDER BY
                 (song_title IS NULL)::INT + (artist_id IS NULL)::INT + (song_year IS NULL)::INT
                 + (song_duration IS NULL)::INT, song_title ASC NULLS LAST, artist_id ASC NULLS LAST,
                 song_year ASC NULLS LAST, song_duration ASC NULLS LAST) AS artist_id
                 FROM song_catalog GROUP BY song_id),
        t AS (""" + graphs.SONG_TRANSITIONS_SQL.replace("WITH song_match AS", "WITH sm0 AS", 1) + """)
        SELECT DISTINCT sa.artist_id, sb.artist_id FROM t
        JOIN songs sa ON sa.song_id = t.from_song_id JOIN songs sb ON sb.song_id = t.to_song_id""")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r[0]: (r[1], r[2]) for r in graphs.artist_transition_components(spark, sf001).collect()}
    assert got == expected
