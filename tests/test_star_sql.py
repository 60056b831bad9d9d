"""Star-schema jobs compared with their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tunestar.plans import star

CASES = [
    ("dim_users_latest", star.dim_users_latest, star.DIM_USERS_LATEST_SQL),
    ("dim_users_as_written", star.dim_users_as_written, star.DIM_USERS_AS_WRITTEN_SQL),
    ("dim_songs_unique", star.dim_songs_unique, star.DIM_SONGS_UNIQUE_SQL),
    ("dim_songs_as_written", star.dim_songs_as_written, star.DIM_SONGS_AS_WRITTEN_SQL),
    ("dim_artists_unique", star.dim_artists_unique, star.DIM_ARTISTS_UNIQUE_SQL),
    ("dim_artists_as_written", star.dim_artists_as_written, star.DIM_ARTISTS_AS_WRITTEN_SQL),
    ("dim_time_unique", star.dim_time_unique, star.DIM_TIME_UNIQUE_SQL),
    ("plays_with_start_time", star.plays_with_start_time, star.PLAYS_WITH_START_TIME_SQL),
    ("dedupe_exact_events", star.dedupe_exact_events, star.DEDUPE_EXACT_EVENTS_SQL),
    ("top_songs", star.top_songs, star.TOP_SONGS_SQL),
    ("top_artists", star.top_artists, star.TOP_ARTISTS_SQL),
    ("session_plays", star.session_plays, star.SESSION_PLAYS_SQL),
    ("bucketed_song_join", star.bucketed_song_join, star.BUCKETED_SONG_JOIN_SQL),
    ("session_sorted_fact", star.session_sorted_fact, star.SESSION_SORTED_FACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql))


def test_fact_rows_and_ids(spark, sf001):
    fact = star.fact_songplays_matched(spark, sf001)
    rows = fact.drop("songplay_id").collect()
    assert_same_rows(rows, duckdb_rows(sf001, star.FACT_ROWS_SQL))
    ids = fact.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).first()
    assert (ids[0], ids[1], ids[2]) == (0, len(rows) - 1, len(rows))


def test_normalized_match_rows(spark, sf001):
    fact = star.normalized_song_match(spark, sf001)
    assert_same_rows(fact.drop("songplay_id").collect(), duckdb_rows(sf001, star.NORMALIZED_FACT_ROWS_SQL))
