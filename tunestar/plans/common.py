"""Inputs shared by the jobs: staged tables, the matched fact and a scratch warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tunestar.config import scratch_path
from tunestar.operators.facts import matched_fact_rows
from tunestar.sources import inputs
from tunestar.sources.catalog import Warehouse


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(staged events, staged songs) of a data folder."""
    return inputs.app_events(spark, data_dir), inputs.song_catalog(spark, data_dir)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the matched songplays fact without songplay_id.

    Reports that only count or group fact rows use these, which saves writing
    the fact to assign ids.  They are not guarded: a play without user or
    time fails the fact's write, but a report still describes it.
    """
    events, songs = staged(spark, data_dir)
    return matched_fact_rows(events, songs, guard=False)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh database below the checkpoint root, for one run of a job."""
    suffix = uuid.uuid4().hex[:12]
    return Warehouse(spark, scratch_path(spark, f"wh-{label}"), f"tunestar_{label}_{suffix}")


# DuckDB reference SQL for the matched fact rows (without ids), shared by the
# reference SQL of the reports over the fact.
FACT_ROWS_CTE = """
WITH song_match AS (
    SELECT artist_name, song_title, song_duration, song_id, artist_id
    FROM (
        SELECT artist_name, song_title, song_duration, song_id, artist_id,
               row_number() OVER (PARTITION BY artist_name, song_title, song_duration
                                  ORDER BY song_id, artist_id) AS rn
        FROM song_catalog
        WHERE artist_name IS NOT NULL AND song_title IS NOT NULL AND song_duration IS NOT NULL
    ) WHERE rn = 1
),
fact AS (
    SELECT DISTINCT epoch_ms(e.ts) AS start_time, e.user_id, e.user_level AS level,
           m.song_id, m.artist_id, e.session_id, e.user_location AS location, e.user_agent
    FROM app_events e
    LEFT JOIN song_match m
      ON e.artist_name = m.artist_name AND e.song_title = m.song_title AND e.song_length = m.song_duration
    WHERE e.page = 'NextSong'
)"""
