"""The whole star, kept current while log files arrive.

Every micro-batch adds to the stored tables only what they lack: fact rows and
start times by comparison with the stored ones of the same days, users by their
latest play, quarantined lines by file and line number.  So a batch that runs
again after a crash, partly stored or not, adds nothing twice, and the tables
end up the same whatever the order of the files and the size of the batches.

Users and times are stored before the plays that refer to them: a reader never
finds a play without its user or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunestar import specs
from tunestar.config import Scratch
from tunestar.operators import dims, facts
from tunestar.operators.matching import exact_match_table
from tunestar.operators.plays import filter_plays, is_play
from tunestar.plans.star import has_user_keys, merge_users, store_users
from tunestar.sources.catalog import Warehouse
from tunestar.sources.events_json import bad_event_lines, classify_event_lines, staged_events
from tunestar.streaming.common import run

# What a play needs to enter the fact and the users.
NEEDED = ("ts", "user_id", "user_firstname", "user_lastname", "user_level")

MATCH = specs.TableSpec("song_keys", specs._schema(
    "artist_name string, song_title string, song_duration double, song_id string, artist_id string"))


def incomplete_plays(classified: DataFrame) -> DataFrame:
    """``classified`` log lines with plays that lack a needed value marked as ``incomplete_play``."""
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NEEDED])
    incomplete = (F.col("_status") == "ok") & is_play() & missing.isNotNull()
    return classified.withColumns({
        "_status": F.when(incomplete, F.lit("incomplete_play")).otherwise(F.col("_status")),
        "_bad_column": F.when(incomplete, missing).otherwise(F.col("_bad_column")),
    })


def prepare_star(wh: Warehouse, songs: DataFrame) -> None:
    """Store what doesn't change while files arrive: songs, artists and the keys that plays are matched by."""
    for spec in (*specs.STAR_TABLES, specs.USER_LATEST_PLAYS, specs.QUARANTINE_EVENTS):
        wh.create(spec)
    if not has_user_keys(wh):
        if not wh.read("users").isEmpty():
            raise ValueError("the stored users have no latest-play keys; build the star first")
        store_users(wh, wh.read("user_latest_plays").limit(0))
    wh.replace(specs.SONGS, dims.dim_songs_unique(songs))
    wh.replace(specs.ARTISTS, dims.dim_artists_unique(songs))
    wh.replace(MATCH, exact_match_table(songs))


def add_lines(wh: Warehouse, lines: DataFrame, paths: list[str]) -> None:
    """Add log ``lines`` (file_path, line_no, line) to the stored star; lines already added change nothing."""
    with Scratch(wh.spark) as scratch:
        classified = scratch.store(incomplete_plays(classify_event_lines(lines, paths)), "star-lines")
        known = wh.read("quarantine_events").select("file_path", "line_no")
        bad = scratch.store(bad_event_lines(classified).join(known, ["file_path", "line_no"], "left_anti"), "star-bad-lines")
        if not bad.isEmpty():
            wh.append(specs.QUARANTINE_EVENTS, bad)

        plays = filter_plays(staged_events(classified))
        match = wh.read(MATCH.name).withColumnRenamed("song_duration", "song_length")
        rows = scratch.store(facts.fact_rows(plays.join(match, ["artist_name", "song_title", "song_length"], "left")), "star-plays")
        if rows.isEmpty():
            return
        merge_users(wh, dims.latest_play_keys(plays))
        times = facts.same_days(wh.read("time"), rows).select("start_time")
        new_times = dims.dim_time_from_starts(rows).join(times, "start_time", "left_anti")
        wh.append(specs.TIME, scratch.store(new_times, "star-times"))
        fresh, added = facts.missing_rows(rows, wh.read("songplays"), scratch)
        if added:
            first = wh.reserve_ids("songplays", "songplay_id", added)
            wh.append(specs.SONGPLAYS, fresh.withColumn("songplay_id", F.col("songplay_id") + first))


def start_build_star(lines: DataFrame, paths: list[str], songs: DataFrame, wh: Warehouse, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Keep the star in ``wh`` current with a stream of log ``lines`` and a static catalogue of ``songs``.

    Bad lines and plays without time, user, name or level go to
    ``quarantine_events`` with a reason.  ``checkpoint`` keeps the progress;
    started again with it, the query goes on where it stopped.  One query at a
    time may write to ``wh``.
    """
    prepare_star(wh, songs)
    return run(lines, checkpoint, lambda batch, _: add_lines(wh, batch, paths), **trigger)
