"""Match plays to catalogue songs.

The catalogue is first reduced to one row per match key, holding the winning
(song_id, artist_id): the smallest song_id, then artist_id.  That reduction is
an aggregation with map-side combine, and the join of plays to it is a plain
equi-join, so adaptive execution can broadcast the reduced catalogue when its
measured size allows and split skewed (very popular) keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.text import normalize_name

EXACT_KEYS = ("artist_name", "song_title", "song_duration")


def exact_match_table(songs: DataFrame) -> DataFrame:
    """(artist_name, song_title, song_duration) -> winning song_id, artist_id."""
    return (
        songs.where(
            F.col("artist_name").isNotNull()
            & F.col("song_title").isNotNull()
            & F.col("song_duration").isNotNull()
        )
        .groupBy(*EXACT_KEYS)
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select(*EXACT_KEYS, F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id"))
    )


def match_exact(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Events with song_id and artist_id of the exactly matching song (or nulls).

    A catalogue row matches when artist name, title and duration equal the
    event's artist_name, song_title and song_length; nulls match nothing.
    """
    table = exact_match_table(songs).withColumnRenamed("song_duration", "song_length")
    return events.join(table, ["artist_name", "song_title", "song_length"], "left")


# Largest length difference, in seconds, that still counts as the same song.
LENGTH_TOLERANCE_S = 0.01


def match_normalized(events: DataFrame, songs: DataFrame, tolerance: float = LENGTH_TOLERANCE_S) -> DataFrame:
    """Events matched ignoring case and outer white space, with a length tolerance.

    Join on the normalised (artist, title) pair, then keep catalogue rows whose
    duration is within ``tolerance`` of the play's length; the winner per event
    is chosen by a grouped min over the candidate rows.  Candidates per play are
    the catalogue versions of one (artist, title) pair, a handful in practice.
    Events are first reduced to their distinct (artist, title, length) triples,
    so a hot song costs one candidate search, not one per play.
    """
    triples = (
        events.select("artist_name", "song_title", "song_length")
        .where(F.col("artist_name").isNotNull() & F.col("song_title").isNotNull() & F.col("song_length").isNotNull())
        .distinct()
        .select("*", normalize_name("artist_name").alias("_na"), normalize_name("song_title").alias("_nt"))
    )
    cat = songs.where(F.col("song_duration").isNotNull()).select(
        normalize_name("artist_name").alias("_na"),
        normalize_name("song_title").alias("_nt"),
        "song_duration",
        "song_id",
        "artist_id",
    ).where(F.col("_na").isNotNull() & F.col("_nt").isNotNull()).distinct()
    winners = (
        triples.join(cat, ["_na", "_nt"])
        .where(F.abs(F.col("song_duration") - F.col("song_length")) <= F.lit(tolerance))
        .groupBy("artist_name", "song_title", "song_length")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select("artist_name", "song_title", "song_length",
                F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id"))
    )
    return events.join(winners, ["artist_name", "song_title", "song_length"], "left")
