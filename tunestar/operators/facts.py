"""Builders of the songplays fact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.config import Scratch
from tunestar.functions.ids import with_sequential_ids
from tunestar.functions.timeparts import epoch_ms_to_timestamp
from tunestar.operators.matching import match_exact, match_normalized
from tunestar.operators.plays import DIGEST, filter_plays, first_by_digest, required, with_digest

# What a fact row keeps of a play besides its song.
PLAY = ("ts", "user_id", "user_level", "session_id", "user_location", "user_agent")


def fact_rows(matched_plays: DataFrame, guard: bool = True) -> DataFrame:
    """Distinct fact rows (without ids) from plays carrying song_id/artist_id.

    With ``guard``, a play with null ts or user_id fails the job, as the fact
    declares both required.  Reports over the fact's rows pass
    ``guard=False``: they describe the same rows without refusing them.
    """
    ts = required("ts", "songplays.start_time would be null: play without ts") if guard else F.col("ts")
    user = required("user_id", "songplays.user_id would be null: play without user_id") if guard else F.col("user_id")
    if not set(DIGEST) <= set(matched_plays.columns):
        matched_plays = with_digest(matched_plays, PLAY)
    return first_by_digest(matched_plays.select(
        epoch_ms_to_timestamp(ts).alias("start_time"),
        user.alias("user_id"),
        F.col("user_level").alias("level"),
        "song_id",
        "artist_id",
        "session_id",
        F.col("user_location").alias("location"),
        "user_agent",
        *DIGEST,
    ), [*DIGEST, "song_id", "artist_id"])


def matched_fact_rows(events: DataFrame, songs: DataFrame, rule: str = "exact", guard: bool = True) -> DataFrame:
    """Distinct fact rows of the plays in ``events``, matched to ``songs`` by ``rule``.

    ``rule`` is "exact" (equal artist, title and length) or "normalized"
    (case and outer white space ignored, lengths within 0.01 s).
    """
    # Digests are taken before the join, which then moves only the columns that are used.
    plays = with_digest(filter_plays(events), PLAY)
    if rule == "exact":
        matched = match_exact(plays, songs)
    elif rule == "normalized":
        matched = match_normalized(plays, songs)
    else:
        raise ValueError(f"unknown match rule {rule!r}")
    return fact_rows(matched, guard)


def fact_songplays(events: DataFrame, songs: DataFrame, rule: str = "exact", first_id: int = 0) -> DataFrame:
    """The songplays fact: distinct matched plays with ids first_id .. first_id+n-1."""
    return with_sequential_ids(matched_fact_rows(events, songs, rule), "songplay_id", first_id, "songplays")


def same_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose start_time lies on a UTC day of ``rows``.

    Only they can equal one of ``rows``.  The days become a few ranges that
    are pushed into the scan, so files of other days are skipped.
    """
    days = sorted(r[0] for r in rows.select(F.col("start_time").cast("date")).distinct().collect() if r[0])
    wanted, begin = F.lit(False), None
    for day, following in zip(days, [*days[1:], None]):
        begin = begin or day
        if following is None or (following - day).days > 1:
            after = F.lit(day + timedelta(1)).cast("timestamp_ntz")
            wanted |= (F.col("start_time") >= F.lit(begin).cast("timestamp_ntz")) & (F.col("start_time") < after)
            begin = None
    return stored.where(wanted)


def missing_rows(rows: DataFrame, stored: DataFrame, scratch: Scratch | None = None) -> tuple[DataFrame, int]:
    """Distinct fact ``rows`` that the ``stored`` fact lacks, numbered from 0 as songplay_id, and how many they are."""
    fresh = rows.subtract(same_days(stored, rows).drop("songplay_id"))
    numbered = with_sequential_ids(fresh, "songplay_id", 0, "songplays", scratch)
    return numbered, numbered.count()
