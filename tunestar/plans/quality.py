"""Data-quality reports: constraint checks, catalogue conflicts, unmatched plays, late files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.text import normalize_name
from tunestar.functions.timeparts import utc_date
from tunestar.operators import dims
from tunestar.operators.checks import null_counts, orphans, repeated_or_null_keys
from tunestar.operators.matching import exact_match_table
from tunestar.operators.plays import dedupe_exact, filter_plays
from tunestar.plans.common import FACT_ROWS_CTE, fact_rows, staged
from tunestar.sources import inputs


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every not-null star column, counted over the staged rows that fill it."""
    events, songs = staged(spark, data_dir)
    plays = filter_plays(events)
    return _union(
        [
            null_counts(plays, "songplays", [("start_time", "ts"), ("user_id", "user_id")]),
            null_counts(
                plays,
                "users",
                [("user_id", "user_id"), ("first_name", "user_firstname"),
                 ("last_name", "user_lastname"), ("level", "user_level")],
            ),
            null_counts(songs, "songs", [("song_id", "song_id"), ("artist_id", "artist_id")]),
            null_counts(songs, "artists", [("artist_id", "artist_id"), ("name", "artist_name")]),
        ]
    )


CHECK_REQUIRED_COLUMNS_SQL = """
WITH p AS (SELECT * FROM app_events WHERE page = 'NextSong')
SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) AS rows_checked, count(*) - count(ts) AS null_rows FROM p
UNION ALL SELECT 'songplays', 'user_id', count(*), count(*) - count(user_id) FROM p
UNION ALL SELECT 'users', 'user_id', count(*), count(*) - count(user_id) FROM p
UNION ALL SELECT 'users', 'first_name', count(*), count(*) - count(user_firstname) FROM p
UNION ALL SELECT 'users', 'last_name', count(*), count(*) - count(user_lastname) FROM p
UNION ALL SELECT 'users', 'level', count(*), count(*) - count(user_level) FROM p
UNION ALL SELECT 'songs', 'song_id', count(*), count(*) - count(song_id) FROM song_catalog
UNION ALL SELECT 'songs', 'artist_id', count(*), count(*) - count(artist_id) FROM song_catalog
UNION ALL SELECT 'artists', 'artist_id', count(*), count(*) - count(artist_id) FROM song_catalog
UNION ALL SELECT 'artists', 'name', count(*), count(*) - count(artist_name) FROM song_catalog
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null keys in the distinct-only (as-written) dimensions; a report that never blocks."""
    events, songs = staged(spark, data_dir)
    users = filter_plays(events).select(
        "user_id", "user_firstname", "user_lastname", "user_gender", "user_level"
    ).distinct()
    song_rows = songs.select("song_id", "song_title", "artist_id", "song_year", "song_duration").distinct()
    artist_rows = songs.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()
    return _union(
        [
            repeated_or_null_keys(users, "users", "user_id"),
            repeated_or_null_keys(song_rows, "songs", "song_id"),
            repeated_or_null_keys(artist_rows, "artists", "artist_id"),
        ]
    )


CHECK_PRIMARY_KEYS_SQL = """
WITH u AS (SELECT DISTINCT user_id, user_firstname, user_lastname, user_gender, user_level
           FROM app_events WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id, song_title, artist_id, song_year, song_duration FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM u
GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL SELECT 'songs', song_id, count(*) FROM s GROUP BY song_id HAVING count(*) > 1 OR song_id IS NULL
UNION ALL SELECT 'artists', artist_id, count(*) FROM a GROUP BY artist_id HAVING count(*) > 1 OR artist_id IS NULL
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of the fact and of songs without a parent row, per reference."""
    from tunestar.plans.loading import materialize

    events, songs = staged(spark, data_dir)
    # The fact's rows feed four checks: computed and stored once.
    fact = materialize(fact_rows(spark, data_dir), "fk-fact")
    users = inputs.listener_snapshot(spark, data_dir)
    song_dim = dims.dim_songs_unique(songs, guard=False)
    artist_dim = dims.dim_artists_unique(songs, guard=False)
    time_dim = dims.dim_time_unique(events)
    return _union(
        [
            orphans(fact, "user_id", users, "user_id", "songplays.user_id>users.user_id"),
            orphans(fact, "song_id", song_dim, "song_id", "songplays.song_id>songs.song_id"),
            orphans(fact, "artist_id", artist_dim, "artist_id", "songplays.artist_id>artists.artist_id"),
            orphans(fact, "start_time", time_dim, "start_time", "songplays.start_time>time.start_time"),
            orphans(song_dim, "artist_id", artist_dim, "artist_id", "songs.artist_id>artists.artist_id"),
        ]
    )


CHECK_FOREIGN_KEYS_SQL = FACT_ROWS_CTE + """,
songs AS (SELECT DISTINCT song_id, first(artist_id ORDER BY
             (song_title IS NULL)::INT + (artist_id IS NULL)::INT + (song_year IS NULL)::INT
             + (song_duration IS NULL)::INT, song_title ASC NULLS LAST, artist_id ASC NULLS LAST,
             song_year ASC NULLS LAST, song_duration ASC NULLS LAST) AS artist_id
          FROM song_catalog GROUP BY song_id),
artists AS (SELECT DISTINCT artist_id FROM song_catalog),
times AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM app_events WHERE page = 'NextSong'),
refs AS (
    SELECT 'songplays.user_id>users.user_id' AS reference, CAST(user_id AS VARCHAR) AS v,
           user_id IN (SELECT user_id FROM listener_snapshot) AS ok FROM fact
    UNION ALL SELECT 'songplays.song_id>songs.song_id', song_id, song_id IN (SELECT song_id FROM songs) FROM fact
    UNION ALL SELECT 'songplays.artist_id>artists.artist_id', artist_id,
                     artist_id IN (SELECT artist_id FROM artists) FROM fact
    UNION ALL SELECT 'songplays.start_time>time.start_time', CAST(start_time AS VARCHAR),
                     start_time IN (SELECT start_time FROM times) FROM fact
    UNION ALL SELECT 'songs.artist_id>artists.artist_id', artist_id,
                     artist_id IN (SELECT artist_id FROM artists) FROM songs)
SELECT reference, count(*) AS checked, count(*) FILTER (WHERE NOT ok) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS distinct_orphans
FROM refs WHERE v IS NOT NULL GROUP BY reference
"""


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids described in more than one way: records, distinct versions, their titles."""
    _, songs = staged(spark, data_dir)
    versions = songs.groupBy(*songs.columns).agg(F.count("*").alias("_n"))
    return (
        versions.groupBy("song_id")
        .agg(
            F.sum("_n").alias("records"),
            F.count("*").alias("versions"),
            F.array_sort(F.collect_set("song_title")).alias("titles"),
        )
        .where(F.col("versions") >= 2)
    )


CATALOG_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM song_catalog GROUP BY ALL)
SELECT song_id, sum(n)::BIGINT AS records, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(song_title) FILTER (WHERE song_title IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS titles
FROM v GROUP BY song_id HAVING count(*) >= 2
"""


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, songs = staged(spark, data_dir)
    attrs = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    variants = songs.select("artist_id", *attrs).distinct().groupBy("artist_id").agg(
        F.count("*").alias("variants")
    )
    per_artist = songs.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.count_if(F.col("artist_location").isNull() | (F.col("artist_location") == "")).alias("null_location_rows"),
    )
    return variants.where(F.col("variants") >= 2).join(per_artist, "artist_id").select(
        "artist_id", "variants", "songs", "null_location_rows"
    )


ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
WITH v AS (SELECT artist_id, count(*) AS variants FROM (
              SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
              FROM song_catalog) GROUP BY 1),
a AS (SELECT artist_id, count(DISTINCT song_id) AS songs,
             count(*) FILTER (WHERE artist_location IS NULL OR artist_location = '') AS null_location_rows
      FROM song_catalog GROUP BY 1)
SELECT v.artist_id, v.variants, a.songs, a.null_location_rows FROM v JOIN a USING (artist_id) WHERE v.variants >= 2
"""


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(artist, title) pairs of plays no catalogue song matches exactly, with a near-miss flag."""
    events, songs = staged(spark, data_dir)
    plays = dedupe_exact(filter_plays(events))
    keys = exact_match_table(songs).select(
        "artist_name", "song_title", F.col("song_duration").alias("song_length")
    )
    unmatched = plays.join(keys, ["artist_name", "song_title", "song_length"], "left_anti")
    stats = unmatched.groupBy("artist_name", "song_title").agg(
        F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    near = (
        songs.select(normalize_name("artist_name").alias("_na"), normalize_name("song_title").alias("_nt"))
        .where(F.col("_na").isNotNull() & F.col("_nt").isNotNull())
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    return (
        stats.withColumn("_na", normalize_name("artist_name"))
        .withColumn("_nt", normalize_name("song_title"))
        .join(near, ["_na", "_nt"], "left")
        .select("artist_name", "song_title", "plays", "listeners",
                F.coalesce(F.col("_near"), F.lit(False)).alias("near_miss"))
    )


UNMATCHED_PLAYS_REPORT_SQL = """
WITH plays AS (SELECT DISTINCT * FROM app_events WHERE page = 'NextSong'),
un AS (SELECT * FROM plays p WHERE NOT EXISTS (
          SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist_name AND s.song_title = p.song_title
          AND s.song_duration = p.song_length)),
near AS (SELECT DISTINCT lower(regexp_replace(artist_name, '^\\s+|\\s+$', '', 'g')) AS na,
                lower(regexp_replace(song_title, '^\\s+|\\s+$', '', 'g')) AS nt FROM song_catalog
         WHERE artist_name IS NOT NULL AND song_title IS NOT NULL)
SELECT u.artist_name, u.song_title, count(*) AS plays, count(DISTINCT u.user_id) AS listeners,
       bool_or(n.na IS NOT NULL) AS near_miss
FROM un u LEFT JOIN near n
  ON n.na = lower(regexp_replace(u.artist_name, '^\\s+|\\s+$', '', 'g'))
 AND n.nt = lower(regexp_replace(u.song_title, '^\\s+|\\s+$', '', 'g'))
GROUP BY 1, 2
"""


def length_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose artist and title exist in the catalogue but whose length matches none.

    The catalogue is reduced to one row per (artist, title) with its distinct
    durations (the versions of one title, a handful), so each play is tested
    against a short array instead of being joined to every version.
    """
    events, songs = staged(spark, data_dir)
    plays = dedupe_exact(filter_plays(events)).where(F.col("song_length").isNotNull())
    versions = (
        songs.where(F.col("artist_name").isNotNull() & F.col("song_title").isNotNull())
        .groupBy("artist_name", "song_title")
        .agg(F.collect_set("song_duration").alias("_durations"))
    )
    gaps = F.transform("_durations", lambda d: F.abs(d - F.col("song_length")))
    counted = (
        plays.join(versions, ["artist_name", "song_title"])
        .where(~F.array_contains("_durations", F.col("song_length")))
        .select("artist_name", "song_title", F.array_min(gaps).alias("_gap"))
    )
    return counted.groupBy("artist_name", "song_title").agg(
        F.count("*").alias("plays"), F.min("_gap").alias("min_gap_s")
    )


LENGTH_MISMATCH_REPORT_SQL = """
WITH plays AS (SELECT DISTINCT * FROM app_events WHERE page = 'NextSong' AND song_length IS NOT NULL),
counted AS (
    SELECT p.artist_name, p.song_title,
           (SELECT min(abs(s.song_duration - p.song_length)) FROM song_catalog s
            WHERE s.artist_name = p.artist_name AND s.song_title = p.song_title) AS gap
    FROM plays p
    WHERE EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist_name AND s.song_title = p.song_title)
      AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist_name
                      AND s.song_title = p.song_title AND s.song_duration = p.song_length))
SELECT artist_name, song_title, count(*) AS plays, min(gap) AS min_gap_s FROM counted GROUP BY 1, 2
"""


def file_date(path_col) -> Column:
    """The YYYY-MM-DD date in the last part of a log file path."""
    last = F.substring_index(path_col, "/", -1)
    return F.to_date(F.regexp_extract(last, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = staged(spark, data_dir)
    day = file_date(F.col("log_file"))
    late = utc_date("ts") < day
    # Midnight UTC of the file date in epoch ms, from days since the epoch, so
    # the session time zone plays no part.
    lateness_h = (F.unix_date(day).cast("long") * 86400000 - F.col("ts")) / 3600000.0
    return events.groupBy("log_file").agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lateness_h)).alias("max_late_hours"),
    )


LATE_ARRIVALS_REPORT_SQL = """
WITH e AS (SELECT log_file, ts,
                  CAST(regexp_extract(regexp_extract(log_file, '[^/]*$'), '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd
           FROM app_events)
SELECT log_file, count(*) AS rows, count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < fd) AS late_rows,
       max((epoch_ms(CAST(fd AS TIMESTAMP)) - ts) / 3600000.0) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < fd)
           AS max_late_hours
FROM e GROUP BY log_file
"""


def song_docs_distinct_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct document text: the kept (smallest) path and the other paths."""
    docs = inputs.song_docs(spark, data_dir)
    grouped = docs.groupBy("doc").agg(
        F.min("file_path").alias("kept_path"),
        F.count("*").alias("copies"),
        F.array_sort(F.collect_list("file_path")).alias("_paths"),
    )
    return grouped.select("kept_path", "copies", F.slice("_paths", 2, F.size("_paths")).alias("other_paths"))


SONG_DOCS_DISTINCT_CONTENT_SQL = """
SELECT min(file_path) AS kept_path, count(*) AS copies,
       list_sort(list(file_path))[2:] AS other_paths
FROM song_docs GROUP BY doc
"""
