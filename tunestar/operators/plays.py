"""Song plays taken from staged events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_ms_to_timestamp

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """A play is an event whose page is exactly 'NextSong' (null pages are not plays)."""
    return F.coalesce(F.col("page") == F.lit(PLAY_PAGE), F.lit(False))


def filter_plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


DIGEST = ("_digest_1", "_digest_2")


def with_digest(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``df`` with 128 bits, the columns :data:`DIGEST`, that are the same for rows equal in ``columns`` (all of them)."""
    row = [F.col(c) for c in columns or df.columns]
    # A hash passes over nulls, so it is told where they stand.
    nulls = [c.isNull() for c in row]
    return df.withColumns({name: F.xxhash64(F.lit(name), *nulls, *row) for name in DIGEST})


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) kept once.

    Rows are compared by their digests.  So only the columns that are used
    afterwards are shuffled and held in memory, not the whole rows.
    """
    return first_by_digest(with_digest(df), DIGEST)


def first_by_digest(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row for each value of ``keys``, which contain the digest; the digest is dropped.

    Most rows are different, so looking for repeats before the shuffle would only
    fill a task's memory with its whole input.  Rows are dealt first, and each
    task looks for repeats among its own.
    """
    return df.repartition(*DIGEST).dropDuplicates([*keys]).drop(*DIGEST)


def required(column: str, message: str) -> Column:
    """``column`` itself, or a runtime error when it is null."""
    return F.coalesce(F.col(column), F.raise_error(F.lit(message)))


def plays_with_start_time(events: DataFrame) -> DataFrame:
    """Plays with star-schema names and start_time from epoch milliseconds."""
    return filter_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id",
        F.col("user_level").alias("level"),
        "session_id",
        "item_in_session",
        F.col("artist_name").alias("artist"),
        F.col("song_title").alias("title"),
        F.col("song_length").alias("length"),
        F.col("user_location").alias("location"),
        "user_agent",
    )
