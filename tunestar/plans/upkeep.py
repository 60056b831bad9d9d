"""Changes to a stored star that leave the rest of it as it is: erasures, song deliveries, resets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.config import Scratch
from tunestar.functions.timeparts import epoch_ms_to_timestamp
from tunestar.operators import dims, facts
from tunestar.operators.matching import match_exact
from tunestar.operators.plays import filter_plays
from tunestar.plans.common import FACT_ROWS_CTE, new_warehouse, staged
from tunestar.plans.star import (
    DIM_ARTISTS_UNIQUE_SQL,
    DIM_SONGS_UNIQUE_SQL,
    STAR_ORDER,
    table_counts,
    write_star,
)
from tunestar.sources.catalog import Warehouse

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Erasing listeners
# ---------------------------------------------------------------------------

CANCELLED_PAGE = "Cancellation Confirmation"

# Whom an erasure is about, until it is complete.
ERASURES = specs.TableSpec("pending_erasures", specs._schema("user_id bigint"))


def cancelled_users(events: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation."""
    return events.where((F.col("page") == CANCELLED_PAGE) & F.col("user_id").isNotNull()).select("user_id").distinct()


def erase_users(wh: Warehouse, user_ids: DataFrame) -> dict[str, int]:
    """Erase the users in ``user_ids`` (user_id) from staged events and star; returns the rows each table lost.

    The list is stored first and dropped last, so a run after a failure, with
    any list, also completes the earlier one.  Each table is rewritten in one commit,
    plays before their users and times, and its earlier version is deleted.
    Remaining plays keep their ids.  Version folders that other processes left
    behind are not touched but logged: delete them to complete the erasure.
    """
    asked = user_ids.select("user_id")
    if wh.exists(ERASURES.name):
        asked = asked.unionByName(wh.read(ERASURES.name))
    wh.replace(ERASURES, asked.where("user_id IS NOT NULL").distinct())
    gone, lost = wh.read(ERASURES.name), {}
    for spec in (specs.SONGPLAYS, specs.USERS, specs.USER_LATEST_PLAYS, specs.STAGING_EVENTS):
        if wh.exists(spec.name):
            lost[spec.name] = _keep_only(wh, spec, wh.read(spec.name).join(gone, "user_id", "left_anti"))
    starts = wh.read("songplays").select("start_time").distinct()
    lost["time"] = _keep_only(wh, specs.TIME, wh.read("time").join(starts, "start_time", "left_semi"))
    for folder in wh.remove_unused():
        log.warning("written by another process and in no table, may hold erased users: %s", folder)
    wh.drop(ERASURES.name)
    return lost


def _keep_only(wh: Warehouse, spec: specs.TableSpec, kept: DataFrame) -> int:
    """Replace a table by ``kept``, some of its rows, unless these are all; returns how many it loses."""
    lost = wh.read(spec.name).count() - kept.count()
    if lost:
        wh.replace(spec, kept.select(*spec.columns))
    return lost


def erase_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events and star, then erase everyone who cancelled; rows lost and left per table."""
    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "erase")
    wh.replace(specs.STAGING_EVENTS, events)
    write_star(wh, events, songs)
    lost = erase_users(wh, cancelled_users(wh.read("staging_events")))
    tables = ("staging_events", *STAR_ORDER)
    erased = spark.createDataFrame([(t, lost.get(t, 0)) for t in tables], "table_name string, rows_erased bigint")
    return erased.join(table_counts(wh, tables), "table_name").withColumnRenamed("row_count", "rows_left")


ERASE_LISTENERS_SQL = FACT_ROWS_CTE + """,
gone AS (SELECT DISTINCT user_id FROM app_events WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL),
kept AS (SELECT * FROM fact WHERE user_id NOT IN (SELECT user_id FROM gone)),
counts AS (
    SELECT 'staging_events' AS table_name, (SELECT count(*) FROM app_events) AS before,
           (SELECT count(*) FROM app_events WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone)) AS rows_left
    UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM fact), (SELECT count(DISTINCT user_id) FROM kept)
    UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM fact), (SELECT count(DISTINCT start_time) FROM kept)
    UNION ALL SELECT 'songs', (SELECT count(DISTINCT song_id) FROM song_catalog), (SELECT count(DISTINCT song_id) FROM song_catalog)
    UNION ALL SELECT 'artists', (SELECT count(DISTINCT artist_id) FROM song_catalog), (SELECT count(DISTINCT artist_id) FROM song_catalog))
SELECT table_name, before - rows_left AS rows_erased, rows_left FROM counts
"""

# ---------------------------------------------------------------------------
# Song deliveries
# ---------------------------------------------------------------------------

# What the fact keeps of a play besides its song.
PLAY = ("start_time", "user_id", "level", "session_id", "location", "user_agent")


def _change(wh: Warehouse, spec: specs.TableSpec, old: DataFrame, new: DataFrame, scratch: Scratch) -> tuple[int, int]:
    """Let ``new`` take the place of ``old``, both rows of a dimension, in one commit; returns rows added and removed."""
    key = spec.primary_key[0]
    added = scratch.store(new.select(*spec.columns).subtract(old), f"{spec.name}-added")
    removed = scratch.store(old.subtract(new.select(*spec.columns)).select(key), f"{spec.name}-removed")
    counts = added.count(), removed.count()
    if any(counts):
        wh.replace(spec, wh.read(spec.name).join(removed, key, "left_anti").select(*spec.columns).unionByName(added))
    return counts


def _rematch(wh: Warehouse, delivered: DataFrame, scratch: Scratch) -> tuple[int, int]:
    """Match anew the plays that ``delivered`` songs may concern; returns fact rows added and removed.

    Different plays may share one fact row.  So all plays that look like a
    concerned one are matched, and their rows replace the stored ones that look so.
    """
    # Inside a struct, nulls are equal.
    staged_as = (epoch_ms_to_timestamp("ts"), "user_id", "user_level", "session_id", "user_location", "user_agent")
    look = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in zip(PLAY, staged_as)])
    plays = filter_plays(wh.read("staging_events")).withColumn("_play", look)
    keys = delivered.select("artist_name", "song_title", F.col("song_duration").alias("song_length")).distinct()
    concerned = plays.join(keys, keys.columns, "left_semi").select("_play").distinct()
    concerned = scratch.store(concerned, "concerned-plays")
    alike = plays.join(concerned, "_play", "left_semi")
    new = scratch.store(facts.fact_rows(match_exact(alike, wh.read("staging_songs"))), "new-plays")
    stored = wh.read("songplays")
    old = facts.same_days(stored, new).withColumn("_play", F.struct(*PLAY)).join(concerned, "_play", "left_semi")
    old = scratch.store(old.select(*stored.columns), "old-plays")
    row = F.struct(*new.columns).alias("_row")
    removed = old.select("songplay_id", row).join(new.select(row), "_row", "left_anti").select("songplay_id")
    removed = scratch.store(removed, "removed-plays")
    added, n = facts.missing_rows(new, old, scratch)
    counts = n, removed.count()
    if any(counts):
        first = wh.reserve_ids("songplays", "songplay_id", n)
        added = added.withColumn("songplay_id", F.col("songplay_id") + first)
        wh.replace(specs.SONGPLAYS, stored.join(removed, "songplay_id", "left_anti").select(*stored.columns).unionByName(added))
    return counts


def add_songs(wh: Warehouse, delivered: DataFrame) -> dict[str, tuple[int, int]]:
    """Add ``delivered`` song records to the stored star; returns rows added and removed per changed table.

    Songs, artists and plays end up as a build from all songs would make them;
    only those that the delivery concerns are worked out again.  Plays whose
    row stays the same keep their id.  Applied again, also after a failure part way,
    a delivery changes only what is still missing.  The star is left alone where
    nothing changes.
    """
    with Scratch(wh.spark) as scratch:
        delivered = scratch.store(delivered.select(*specs.STAGING_SONGS.columns).distinct(), "delivered-songs")
        fresh = scratch.store(delivered.subtract(wh.read("staging_songs")), "fresh-songs")
        if not fresh.isEmpty():
            wh.append(specs.STAGING_SONGS, fresh)
        songs, out = wh.read("staging_songs"), {}
        for spec, build in ((specs.ARTISTS, dims.dim_artists_unique), (specs.SONGS, dims.dim_songs_unique)):
            key = spec.primary_key[0]
            ids = delivered.select(key).distinct()
            out[spec.name] = _change(wh, spec, wh.read(spec.name).join(ids, key, "left_semi").select(*spec.columns),
                                     build(songs.join(ids, key, "left_semi")), scratch)
        out["songplays"] = _rematch(wh, delivered, scratch)
        return out


def apply_catalog_delivery(spark: SparkSession, data_dir: str, first_year: int = 2000) -> DataFrame:
    """Store a star without the songs released since ``first_year``, then deliver these; changes per table."""
    events, songs = staged(spark, data_dir)
    later = F.coalesce(F.col("song_year") >= first_year, F.lit(False))
    wh = new_warehouse(spark, "delivery")
    wh.replace(specs.STAGING_EVENTS, events)
    wh.replace(specs.STAGING_SONGS, songs.where(~later))
    write_star(wh, events, songs.where(~later))
    changes = add_songs(wh, songs.where(later))
    rows = spark.createDataFrame([(t, *changes.get(t, (0, 0))) for t in STAR_ORDER],
                                 "table_name string, rows_added bigint, rows_removed bigint")
    return table_counts(wh, STAR_ORDER).join(rows, "table_name")


def _before_and_after() -> str:
    tables = {"songplays": FACT_ROWS_CTE + " SELECT * FROM fact", "songs": DIM_SONGS_UNIQUE_SQL, "artists": DIM_ARTISTS_UNIQUE_SQL}
    named = [f"{t}_after AS ({sql}),\n{t}_before AS ({sql.replace('FROM song_catalog', 'FROM earlier')})" for t, sql in tables.items()]
    counts = [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}_after) AS row_count,\n"
              f"    (SELECT count(*) FROM (SELECT * FROM {t}_after EXCEPT SELECT * FROM {t}_before)) AS rows_added,\n"
              f"    (SELECT count(*) FROM (SELECT * FROM {t}_before EXCEPT SELECT * FROM {t}_after)) AS rows_removed" for t in tables]
    counts += [f"SELECT '{t}', count(DISTINCT {c}), 0, 0 FROM songplays_after" for t, c in (("users", "user_id"), ("time", "start_time"))]
    return ("WITH earlier AS (SELECT * FROM song_catalog WHERE song_year < 2000 OR song_year IS NULL),\n"
            + ",\n".join(named) + "\n" + "\nUNION ALL ".join(counts))


APPLY_CATALOG_DELIVERY_SQL = _before_and_after()

# ---------------------------------------------------------------------------
# Reset
# ---------------------------------------------------------------------------


def describe_tables(wh: Warehouse, tables) -> DataFrame:
    """Columns of stored tables as the catalog knows them, one row each, with the table's number of rows."""
    columns = []
    for table in tables:
        required = wh.required_columns(table)
        columns += [(table, i, f.name, f.dataType.simpleString(), f.name in required)
                    for i, f in enumerate(wh.read(table).schema.fields, 1)]
    described = wh.spark.createDataFrame(
        columns, "table_name string, position int, column_name string, data_type string, required boolean")
    return described.join(table_counts(wh, tables), "table_name")


def reset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both staging tables and the songs, then drop all seven tables and create them empty."""
    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "reset")
    wh.replace(specs.STAGING_EVENTS, events)
    wh.replace(specs.STAGING_SONGS, songs)
    wh.replace(specs.SONGS, dims.dim_songs_unique(songs))
    wh.reset(specs.CREATE_ORDER)
    return describe_tables(wh, [s.name for s in specs.CREATE_ORDER])
