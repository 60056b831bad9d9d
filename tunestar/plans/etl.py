"""The whole job, from raw JSON to the star, with restart and incremental batches."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.config import Scratch
from tunestar.operators import dims, facts
from tunestar.operators.dims import dim_time_from_starts
from tunestar.operators.facts import matched_fact_rows
from tunestar.plans.common import FACT_ROWS_CTE, new_warehouse, staged
from tunestar.plans.loading import (
    LOAD_STAGING_EVENTS_SQL,
    LOAD_STAGING_SONGS_SQL,
    load_staging_events_into,
    load_staging_songs_into,
)
from tunestar.plans.star import DIM_USERS_LATEST_SQL, STAR_ORDER, USER_KEYS, has_user_keys, store_users, table_counts, write_fact, write_users
from tunestar.sources import inputs
from tunestar.sources.catalog import Warehouse
from tunestar.sources.events_json import event_path_list, load_events

ETL_TABLES = ("staging_events", "staging_songs") + STAR_ORDER


class Interrupted(RuntimeError):
    """Raised on purpose to stop a run after a given table (used to rehearse restarts)."""


def input_stamp(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A fingerprint of all files below ``paths``: their names, sizes and times of change.

    A file that grows or is delivered again under its old name gives another
    stamp.  Spark lists and digests the files; no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    digest = F.xxhash64("path", "length", "modificationTime")
    found = files.select(digest.alias("d")).agg(
        F.count("*"), F.bit_xor("d"), F.sum(F.pmod("d", F.lit(1 << 31)))).first()
    return hashlib.sha1(f"{tuple(found)}|{extra}".encode()).hexdigest()[:20]


def run_etl(wh: Warehouse, lines: DataFrame, paths: list[str], docs: DataFrame, stamp: str,
            stop_after: str | None = None) -> None:
    """Load both staging tables, then build the star from them.

    Every table write is one commit stamped with ``stamp``.  A table already
    carrying the stamp is complete from an earlier attempt and is skipped, so
    a run restarted after a failure finishes the remaining tables without
    doubling any.  Writes that do not depend on each other run as concurrent
    Spark jobs, in three waves: the two staging loads; the fact, users, songs
    and artists; then time, built from the stored fact.  A failing staging
    load stops the run before the star.
    """

    def wave(steps) -> None:
        pending = [(tables, work) for tables, work in steps if not all(wh.stamp(t) == stamp for t in tables)]
        with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
            for done in [pool.submit(work) for _, work in pending]:
                done.result()
        if any(stop_after in tables for tables, _ in pending):
            raise Interrupted(f"stopped after {stop_after}")

    wave([
        (("quarantine_events", "staging_events"), lambda: load_staging_events_into(wh, lines, paths, stamp=stamp)),
        (("quarantine_songs", "staging_songs"), lambda: load_staging_songs_into(wh, docs, "mapped", stamp)),
    ])
    events, songs = wh.read("staging_events"), wh.read("staging_songs")
    wave([
        (("songplays",), lambda: write_fact(wh, events, songs, stamp)),
        (("user_latest_plays", "users"), lambda: write_users(wh, events, stamp)),
        (("songs",), lambda: wh.replace(specs.SONGS, dims.dim_songs_unique(songs), stamp)),
        (("artists",), lambda: wh.replace(specs.ARTISTS, dims.dim_artists_unique(songs), stamp)),
    ])
    wave([(("time",), lambda: wh.replace(specs.TIME, dim_time_from_starts(wh.read("songplays")), stamp))])


def _raw_inputs(spark: SparkSession, data_dir: str):
    lines = inputs.log_lines(spark, data_dir)
    docs = inputs.song_docs(spark, data_dir)
    paths_df = inputs.event_paths(spark, data_dir)
    stamp = input_stamp(spark, *[inputs.table_path(data_dir, t) for t in ("log_lines", "song_docs", "event_paths")])
    return lines, event_path_list(paths_df), docs, stamp


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines and song documents to staging, then to the star; row count per table."""
    lines, paths, docs, stamp = _raw_inputs(spark, data_dir)
    wh = new_warehouse(spark, "etl")
    run_etl(wh, lines, paths, docs, stamp)
    return table_counts(wh, ETL_TABLES)


def etl_rerun_after_failure(spark: SparkSession, data_dir: str, stop_after: str = "songs") -> DataFrame:
    """Stop the job after one table, start it again, and report the final counts."""
    lines, paths, docs, stamp = _raw_inputs(spark, data_dir)
    wh = new_warehouse(spark, "rerun")
    try:
        run_etl(wh, lines, paths, docs, stamp, stop_after=stop_after)
    except Interrupted:
        pass
    run_etl(wh, lines, paths, docs, stamp)
    return table_counts(wh, ETL_TABLES)


_PARSED_INPUTS = (
    "WITH app_events AS (" + LOAD_STAGING_EVENTS_SQL + "),\nsong_catalog AS (" + LOAD_STAGING_SONGS_SQL + "),\n"
)

ETL_RUN_SQL = (
    FACT_ROWS_CTE.replace("WITH song_match AS", _PARSED_INPUTS + "song_match AS", 1)
    + """,
users AS (""" + DIM_USERS_LATEST_SQL + """)
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM app_events
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM fact
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM song_catalog
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM fact
"""
)

ETL_RERUN_AFTER_FAILURE_SQL = ETL_RUN_SQL

# ---------------------------------------------------------------------------
# Incremental batches and users
# ---------------------------------------------------------------------------


def upsert_users(wh: Warehouse, events: DataFrame) -> None:
    """Merge the latest play of each user into the stored users table (one commit).

    Users with plays take the attributes of their latest play; every other
    stored user is kept unchanged.
    """
    latest = dims.dim_users_latest(events)
    kept = wh.read("users").join(latest.select("user_id"), "user_id", "left_anti")
    wh.set_property("users", USER_KEYS, "")
    wh.replace(specs.USERS, latest.unionByName(kept))


def upsert_users_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "users")
    wh.replace(specs.USERS, inputs.listener_snapshot(spark, data_dir))
    upsert_users(wh, inputs.app_events(spark, data_dir))
    return wh.read("users")


UPSERT_USERS_SNAPSHOT_SQL = (
    "WITH latest AS (" + DIM_USERS_LATEST_SQL + ")\n"
    "SELECT * FROM latest UNION ALL "
    "SELECT * FROM listener_snapshot s WHERE s.user_id NOT IN (SELECT user_id FROM latest)"
)


def append_log_batch(wh: Warehouse, old_events: DataFrame, new_lines: DataFrame, paths: list[str],
                     songs: DataFrame) -> dict[str, tuple[int, int]]:
    """Add a delivered batch of log lines to a stored star.

    New fact rows are the batch's matched plays that no stored row (ignoring
    the id) equals, each once; their ids continue after the stored maximum.
    users become the latest play per user over both sources; time gains the
    start times of the batch's plays that it lacks, so it covers the whole fact.  Running the same batch again adds nothing.  Returns, per star
    table, (row count afterwards, rows added or changed).
    """
    with Scratch(wh.spark) as scratch:
        return _append_log_batch(wh, old_events, load_events(new_lines, paths)[0], songs, scratch)


def _append_log_batch(wh: Warehouse, old_events: DataFrame, new_events: DataFrame, songs: DataFrame,
                      scratch: Scratch) -> dict[str, tuple[int, int]]:
    stored = wh.read("songplays")
    batch_rows = scratch.store(matched_fact_rows(new_events, songs), "batch-fact")
    with_ids, added = facts.missing_rows(batch_rows, stored, scratch)
    if added:
        first = wh.reserve_ids("songplays", "songplay_id", added)
        wh.append(specs.SONGPLAYS, with_ids.withColumn("songplay_id", F.col("songplay_id") + first))
    # Users: merge the batch's latest-play keys into the stored keys when the
    # star keeps them; otherwise recompute over both event sources.
    if has_user_keys(wh):
        keys = scratch.store(
            dims.merge_latest_play_keys(wh.read("user_latest_plays"), dims.latest_play_keys(new_events)),
            "batch-user-keys",
        )
        new_users = dims.users_from_keys(keys)
    else:
        keys = None
        new_users = dims.dim_users_latest(old_events.unionByName(new_events))
    changed_users = new_users.subtract(wh.read("users")).count()
    if keys is not None:
        store_users(wh, keys)
    else:
        wh.replace(specs.USERS, new_users)

    # Start times of the whole batch, not only of the rows just added: a run
    # that stopped after adding the rows left their times to this one.
    new_times = scratch.store(
        dim_time_from_starts(batch_rows.select("start_time")).join(
            wh.read("time").select("start_time"), "start_time", "left_anti"
        ),
        "batch-times",
    )
    added_times = new_times.count()
    if added_times:
        wh.append(specs.TIME, new_times)

    result = {}
    for table, new in (("songplays", added), ("users", changed_users), ("songs", 0), ("artists", 0),
                       ("time", added_times)):
        result[table] = (wh.read(table).count(), new)
    return result


def append_new_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from staged events and songs, then add the raw log batch to it."""
    from tunestar.plans.star import write_star

    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "batch")
    write_star(wh, events, songs)
    paths = event_path_list(inputs.event_paths(spark, data_dir))
    counts = append_log_batch(wh, events, inputs.log_lines(spark, data_dir), paths, songs)
    return spark.createDataFrame(
        [(t, rc, new) for t, (rc, new) in counts.items()], "table_name string, row_count bigint, new_rows bigint"
    )


def _fact_rows_over(events_table: str) -> str:
    """The fact-rows SQL with another events relation in place of app_events."""
    return FACT_ROWS_CTE.replace("FROM app_events e", f"FROM {events_table} e")


APPEND_NEW_LOG_BATCH_SQL = (
    "WITH batch_events AS (" + LOAD_STAGING_EVENTS_SQL + "),\n"
    "both_events AS (SELECT * FROM app_events UNION ALL SELECT * FROM batch_events),\n"
    "fact_a AS (" + _fact_rows_over("app_events") + " SELECT * FROM fact),\n"
    "fact_all AS (" + _fact_rows_over("both_events") + " SELECT * FROM fact),\n"
    "users_a AS (" + DIM_USERS_LATEST_SQL + "),\n"
    "users_all AS (" + DIM_USERS_LATEST_SQL.replace("FROM app_events", "FROM both_events") + ")\n"
    "SELECT 'songplays' AS table_name, (SELECT count(*) FROM fact_all) AS row_count,\n"
    "       (SELECT count(*) FROM (SELECT * FROM fact_all EXCEPT SELECT * FROM fact_a)) AS new_rows\n"
    "UNION ALL SELECT 'users', (SELECT count(*) FROM users_all),\n"
    "       (SELECT count(*) FROM (SELECT * FROM users_all EXCEPT SELECT * FROM users_a))\n"
    "UNION ALL SELECT 'songs', (SELECT count(DISTINCT song_id) FROM song_catalog), 0\n"
    "UNION ALL SELECT 'artists', (SELECT count(DISTINCT artist_id) FROM song_catalog), 0\n"
    "UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM fact_all),\n"
    "       (SELECT count(*) FROM (SELECT DISTINCT start_time FROM fact_all\n"
    "                              EXCEPT SELECT DISTINCT start_time FROM fact_a))\n"
)


def etl_from_files(spark: SparkSession, log_folder: str, song_folder: str, paths: list[str],
                   wh: Warehouse) -> DataFrame:
    """The whole job over folders of raw JSON files (nested folders included).

    ``log_folder`` holds JSON Lines event logs, ``song_folder`` one JSON
    document per song file, and ``paths`` the ordered JSON path list of the
    event columns.  The input stamp comes from the files' names, sizes and times,
    so a rerun over unchanged files skips the tables already complete.  Returns the row
    count of every table.
    """
    from tunestar.sources.files import read_log_files, read_song_files

    lines = read_log_files(spark, log_folder)
    docs = read_song_files(spark, song_folder)
    run_etl(wh, lines, paths, docs, input_stamp(spark, log_folder, song_folder, extra="|".join(paths)))
    return table_counts(wh, ETL_TABLES)
