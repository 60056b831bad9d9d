"""Listening-flow graphs: song transitions, their random-surfer rank, artist clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import dims
from tunestar.operators.graph import connected_components, random_surfer_rank, session_transitions
from tunestar.operators.matching import match_exact
from tunestar.operators.plays import dedupe_exact, filter_plays
from tunestar.plans.common import staged


def transitions(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = match_exact(dedupe_exact(filter_plays(events)), songs)
    return session_transitions(plays.select("session_id", "ts", "item_in_session", "song_id"))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song directly follows another within a session."""
    events, songs = staged(spark, data_dir)
    return transitions(events, songs)


SONG_TRANSITIONS_SQL = """
WITH song_match AS (
    SELECT artist_name, song_title, song_duration, song_id FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_name, song_title, song_duration
                                     ORDER BY song_id, artist_id) AS rn
        FROM song_catalog
        WHERE artist_name IS NOT NULL AND song_title IS NOT NULL AND song_duration IS NOT NULL) WHERE rn = 1),
plays AS (
    SELECT e.session_id, e.ts, e.item_in_session, m.song_id
    FROM (SELECT DISTINCT * FROM app_events) e
    LEFT JOIN song_match m ON e.artist_name = m.artist_name AND e.song_title = m.song_title
                          AND e.song_length = m.song_duration
    WHERE e.page = 'NextSong'),
seq AS (
    SELECT song_id AS from_song_id,
           lead(song_id) OVER (PARTITION BY session_id ORDER BY ts, item_in_session, song_id NULLS LAST) AS to_song_id
    FROM plays)
SELECT from_song_id, to_song_id, count(*) AS transitions FROM seq
WHERE from_song_id IS NOT NULL AND to_song_id IS NOT NULL GROUP BY 1, 2
"""


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-surfer score of every song in the transition graph (damping 0.85)."""
    events, songs = staged(spark, data_dir)
    edges = transitions(events, songs)
    return random_surfer_rank(edges, "from_song_id", "to_song_id", "transitions").select(
        F.col("id").alias("song_id"), "score"
    )


def artist_transition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of artists linked by listeners moving from one artist's song to another's."""
    events, songs = staged(spark, data_dir)
    song_artist = dims.dim_songs_unique(songs, guard=False).select("song_id", "artist_id")
    edges = (
        transitions(events, songs)
        .join(song_artist.select(F.col("song_id").alias("from_song_id"), F.col("artist_id").alias("a")), "from_song_id")
        .join(song_artist.select(F.col("song_id").alias("to_song_id"), F.col("artist_id").alias("b")), "to_song_id")
        .select("a", "b")
        .distinct()
    )
    labels = connected_components(edges, "a", "b")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("artist_id"), "component", "component_size")
