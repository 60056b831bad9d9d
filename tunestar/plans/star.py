"""The star schema: fact and dimension jobs, the star build and analyst joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.config import Scratch
from tunestar.functions.ids import with_sequential_ids
from tunestar.operators import dims, facts
from tunestar.operators.dims import dim_time_from_starts
from tunestar.operators.facts import matched_fact_rows
from tunestar.operators.layout import replicated
from tunestar.operators.plays import dedupe_exact, plays_with_start_time as _plays_with_start_time
from tunestar.plans.common import FACT_ROWS_CTE, fact_rows, new_warehouse, staged
from tunestar.sources.catalog import Warehouse

# ---------------------------------------------------------------------------
# Fact and dimensions
# ---------------------------------------------------------------------------


def fact_songplays_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct play, matched exactly to a catalogue song, with dense ids."""
    events, songs = staged(spark, data_dir)
    return facts.fact_songplays(events, songs, rule="exact")


def normalized_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with a forgiving match: case, outer white space and 0.01 s of length ignored."""
    events, songs = staged(spark, data_dir)
    return facts.fact_songplays(events, songs, rule="normalized")


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_users_latest(staged(spark, data_dir)[0])


def dim_users_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_users_as_written(staged(spark, data_dir)[0])


def dim_songs_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_songs_unique(staged(spark, data_dir)[1])


def dim_songs_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_songs_as_written(staged(spark, data_dir)[1])


def dim_artists_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_artists_unique(staged(spark, data_dir)[1])


def dim_artists_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_artists_as_written(staged(spark, data_dir)[1])


def dim_time_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_time_unique(staged(spark, data_dir)[0])


def plays_with_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plays_with_start_time(staged(spark, data_dir)[0])


def dedupe_exact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_exact(staged(spark, data_dir)[0])


DIM_USERS_LATEST_SQL = """
SELECT user_id, user_firstname AS first_name, user_lastname AS last_name, user_gender AS gender, user_level AS level
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST, item_in_session DESC NULLS LAST,
                 user_firstname DESC NULLS LAST, user_lastname DESC NULLS LAST,
                 user_gender DESC NULLS LAST, user_level DESC NULLS LAST) AS rn
    FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL
) WHERE rn = 1
"""

DIM_USERS_AS_WRITTEN_SQL = """
SELECT DISTINCT user_id, user_firstname AS first_name, user_lastname AS last_name,
       user_gender AS gender, user_level AS level
FROM app_events WHERE page = 'NextSong'
"""

DIM_SONGS_UNIQUE_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, song_title AS title, artist_id, song_year AS year, song_duration AS duration,
           row_number() OVER (
               PARTITION BY song_id
               ORDER BY (song_title IS NULL)::INT + (artist_id IS NULL)::INT + (song_year IS NULL)::INT
                        + (song_duration IS NULL)::INT,
                        song_title ASC NULLS LAST, artist_id ASC NULLS LAST,
                        song_year ASC NULLS LAST, song_duration ASC NULLS LAST) AS rn
    FROM song_catalog
) WHERE rn = 1
"""

DIM_SONGS_AS_WRITTEN_SQL = """
SELECT DISTINCT song_id, song_title AS title, artist_id, song_year AS year, song_duration AS duration
FROM song_catalog
"""

DIM_ARTISTS_UNIQUE_SQL = """
SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           row_number() OVER (
               PARTITION BY artist_id
               ORDER BY (artist_name IS NULL)::INT + (artist_location IS NULL)::INT
                        + (artist_latitude IS NULL)::INT + (artist_longitude IS NULL)::INT,
                        artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
                        artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
    FROM song_catalog
) WHERE rn = 1
"""

DIM_ARTISTS_AS_WRITTEN_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_TIME_UNIQUE_SQL = """
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM app_events WHERE page = 'NextSong')
"""

PLAYS_WITH_START_TIME_SQL = """
SELECT epoch_ms(ts) AS start_time, user_id, user_level AS level, session_id, item_in_session,
       artist_name AS artist, song_title AS title, song_length AS length,
       user_location AS location, user_agent
FROM app_events WHERE page = 'NextSong'
"""

DEDUPE_EXACT_EVENTS_SQL = "SELECT DISTINCT * FROM app_events"

FACT_ROWS_SQL = FACT_ROWS_CTE + "\nSELECT * FROM fact"

# ---------------------------------------------------------------------------
# Analyst queries over the fact
# ---------------------------------------------------------------------------


def _catalog_subset(songs: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Catalogue rows whose ``column`` is among ``keys`` (a small, bounded set)."""
    return songs.join(F.broadcast(keys.select(column).distinct()), column, "left_semi")


def top_songs_report(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs with title and artist name.

    Counting is a partial-then-final aggregation; the top k come from a
    per-partition top-k merged once (no global sort).  Dimensions are then
    built only for those k songs, by semi-joining the catalogue to them, so
    the cost of naming the winners does not grow with the catalogue.
    """
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count("*").alias("plays"))
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    song_dim = dims.dim_songs_unique(_catalog_subset(songs, "song_id", top), guard=False)
    with_song = top.join(F.broadcast(song_dim.select("song_id", "title", "artist_id")), "song_id", "left")
    artist_dim = dims.dim_artists_unique(_catalog_subset(songs, "artist_id", with_song), guard=False)
    named = with_song.join(
        F.broadcast(artist_dim.select("artist_id", F.col("name").alias("artist_name"))), "artist_id", "left"
    )
    rank = F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song_id").asc()))
    return named.select(rank.alias("rank"), "song_id", "title", "artist_name", "plays")


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Which songs users listen to most: rank, song_id, title, artist_name, plays."""
    _, songs = staged(spark, data_dir)
    return top_songs_report(fact_rows(spark, data_dir), songs, k)


TOP_SONGS_SQL = FACT_ROWS_CTE + """,
counts AS (SELECT song_id, count(*) AS plays FROM fact WHERE song_id IS NOT NULL GROUP BY song_id),
top AS (SELECT * FROM counts ORDER BY plays DESC, song_id ASC LIMIT 10),
songs AS (""" + DIM_SONGS_UNIQUE_SQL + """),
artists AS (""" + DIM_ARTISTS_UNIQUE_SQL + """)
SELECT (row_number() OVER (ORDER BY t.plays DESC, t.song_id ASC))::INT AS rank,
       t.song_id, s.title, a.name AS artist_name, t.plays
FROM top t LEFT JOIN songs s ON t.song_id = s.song_id LEFT JOIN artists a ON s.artist_id = a.artist_id
"""


def top_artists_report(fact: DataFrame, songs: DataFrame, k: int = 20) -> DataFrame:
    stats = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.countDistinct("song_id").alias("songs"),
        )
    )
    top = stats.orderBy(F.col("plays").desc(), F.col("artist_id").asc()).limit(k)
    artist_dim = dims.dim_artists_unique(_catalog_subset(songs, "artist_id", top), guard=False)
    named = top.join(F.broadcast(artist_dim.select("artist_id", "name")), "artist_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("artist_id").asc()))
    return named.select(rank.alias("rank"), "artist_id", "name", "plays", "listeners", "songs")


def top_artists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Artists ranked by plays, with distinct listeners and songs."""
    _, songs = staged(spark, data_dir)
    return top_artists_report(fact_rows(spark, data_dir), songs, k)


TOP_ARTISTS_SQL = FACT_ROWS_CTE + """,
stats AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
                 count(DISTINCT song_id) AS songs
          FROM fact WHERE artist_id IS NOT NULL GROUP BY artist_id),
top AS (SELECT * FROM stats ORDER BY plays DESC, artist_id ASC LIMIT 20),
artists AS (""" + DIM_ARTISTS_UNIQUE_SQL + """)
SELECT (row_number() OVER (ORDER BY t.plays DESC, t.artist_id ASC))::INT AS rank,
       t.artist_id, a.name, t.plays, t.listeners, t.songs
FROM top t LEFT JOIN artists a ON t.artist_id = a.artist_id
"""


def busiest_session(fact: DataFrame) -> int | None:
    """The session with the most fact rows, the smallest id on a tie."""
    row = (
        fact.groupBy("session_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("session_id").asc())
        .select("session_id")
        .first()
    )
    return None if row is None else row["session_id"]


def session_plays_report(fact: DataFrame, session_id: int) -> DataFrame:
    """One session's plays in time order with a 1-based position ``seq``.

    The session id is a literal, so the filter reaches the Parquet scan of the
    events (and skips row groups of a session-sorted fact).
    """
    order = [F.col(c).asc_nulls_first() for c in
             ("start_time", "user_id", "level", "song_id", "artist_id", "location", "user_agent")]
    rows = fact.where(F.col("session_id") == F.lit(session_id))
    return rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("seq"),
        "start_time", "user_id", "level", "song_id", "artist_id", "location", "user_agent",
    )


def session_plays(spark: SparkSession, data_dir: str, session_id: int | None = None) -> DataFrame:
    fact = fact_rows(spark, data_dir)
    if session_id is None:
        session_id = busiest_session(fact)
    if session_id is None:
        return session_plays_report(fact, -1).limit(0)
    events, songs = staged(spark, data_dir)
    return session_plays_report(matched_fact_rows(events.where(F.col("session_id") == session_id), songs, guard=False), session_id)


SESSION_PLAYS_SQL = FACT_ROWS_CTE + """,
target AS (SELECT session_id FROM fact GROUP BY session_id ORDER BY count(*) DESC, session_id ASC LIMIT 1)
SELECT (row_number() OVER (ORDER BY start_time ASC NULLS FIRST, user_id ASC NULLS FIRST, level ASC NULLS FIRST,
        song_id ASC NULLS FIRST, artist_id ASC NULLS FIRST, location ASC NULLS FIRST,
        user_agent ASC NULLS FIRST))::INT AS seq,
       start_time, user_id, level, song_id, artist_id, location, user_agent
FROM fact WHERE session_id = (SELECT session_id FROM target)
"""

# ---------------------------------------------------------------------------
# Building and using the stored star
# ---------------------------------------------------------------------------

STAR_ORDER = ("songplays", "users", "songs", "artists", "time")


def write_star(wh: Warehouse, events: DataFrame, songs: DataFrame, stamp: str | None = None,
               buckets: int | None = None) -> None:
    """Replace the five star tables from staged events and songs, each in one commit.

    The fact, users, songs and artists do not depend on each other, so they
    are written by concurrent Spark jobs; the time dimension follows, built
    from the stored fact's start times.  Writes refuse nulls in declared
    not-null columns, leaving that table's earlier version.

    ``buckets`` hashes the fact and songs on song_id, which makes their join
    shuffle-free.  It is off by default: every play of a hit song lands in
    one bucket, written and read by a single task, whereas an unbucketed join
    lets adaptive execution split a hot key.
    """
    from concurrent.futures import ThreadPoolExecutor

    writes = [
        lambda: write_fact(wh, events, songs, stamp, buckets),
        lambda: write_users(wh, events, stamp),
        lambda: wh.replace(specs.SONGS, dims.dim_songs_unique(songs), stamp, buckets=buckets),
        lambda: wh.replace(specs.ARTISTS, dims.dim_artists_unique(songs), stamp),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    wh.replace(specs.TIME, dim_time_from_starts(wh.read("songplays")), stamp)


def write_fact(wh: Warehouse, events: DataFrame, songs: DataFrame, stamp: str | None = None, buckets: int | None = None) -> None:
    """Replace the fact with the matched plays of ``events``, numbered from 0."""
    with Scratch(wh.spark) as scratch:
        rows = with_sequential_ids(facts.matched_fact_rows(events, songs), "songplay_id", 0, "songplays", scratch)
        wh.replace(specs.SONGPLAYS, rows, stamp, buckets=buckets)


def write_users(wh: Warehouse, events: DataFrame, stamp: str | None) -> None:
    """Store each user's latest play key, then the users dimension derived from it."""
    store_users(wh, dims.latest_play_keys(events), stamp)


USER_KEYS = "tunestar.keys"  # marks a users table whose latest-play keys are stored beside it


def store_users(wh: Warehouse, keys: DataFrame, stamp: str | None = None) -> None:
    """Replace the latest-play keys, then the users dimension derived from them."""
    wh.replace(specs.USER_LATEST_PLAYS, keys, stamp)
    wh.replace(specs.USERS, dims.users_from_keys(wh.read("user_latest_plays")), stamp)
    if not has_user_keys(wh):
        wh.set_property("users", USER_KEYS, "stored")


def has_user_keys(wh: Warehouse) -> bool:
    """Whether ``user_latest_plays`` goes with the stored users (not after a reset or a merge of other users)."""
    return wh.exists("user_latest_plays") and wh.property("users", USER_KEYS) == "stored"


def merge_users(wh: Warehouse, keys: DataFrame) -> None:
    """Bring users and their stored keys up to date with more latest-play ``keys``; a later play always wins."""
    store_users(wh, dims.merge_latest_play_keys(wh.read("user_latest_plays"), keys))


def table_counts(wh: Warehouse, tables) -> DataFrame:
    """One row per stored table: table_name, row_count."""
    parts = [wh.read(t).select(F.lit(t).alias("table_name")).groupBy("table_name").count() for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # groupBy drops empty tables; count them as zero.
    names = wh.spark.createDataFrame([(t,) for t in tables], "table_name string")
    return names.join(out, "table_name", "left").select(
        "table_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("row_count")
    )


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or rebuild) the star from the staged tables; one row count per table."""
    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "star")
    write_star(wh, events, songs)
    return table_counts(wh, STAR_ORDER)


BUILD_STAR_SQL = FACT_ROWS_CTE + """
SELECT 'songplays' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL
UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM song_catalog
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM fact
"""


def star_join_report(wh: Warehouse) -> DataFrame:
    """The stored fact joined to its four dimensions, one row per fact row.

    users and artists are replicated to every worker (behind a size check);
    songs and time are joined by key.
    """
    fact = wh.read("songplays")
    users = wh.read("users").select(
        "user_id", *[F.col(c).alias(f"users_{c}") for c in ("first_name", "last_name", "gender", "level")]
    )
    songs = wh.read("songs").select(
        "song_id", *[F.col(c).alias(f"songs_{c}") for c in ("title", "year", "duration")]
    )
    artists = wh.read("artists").select(
        "artist_id", *[F.col(c).alias(f"artists_{c}") for c in ("name", "location", "latitude", "longitude")]
    )
    time = wh.read("time").select(
        "start_time", *[F.col(c).alias(f"time_{c}") for c in ("hour", "day", "week", "month", "year", "weekday")]
    )
    joined = (
        fact.join(replicated(users), "user_id", "left")
        .join(songs, "song_id", "left")
        .join(replicated(artists), "artist_id", "left")
        .join(time, "start_time", "left")
    )
    return joined.select(*specs.SONGPLAYS.columns, *STAR_DIMENSION_COLUMNS)


STAR_DIMENSION_COLUMNS = [
    "users_first_name", "users_last_name", "users_gender", "users_level",
    "songs_title", "songs_year", "songs_duration",
    "artists_name", "artists_location", "artists_latitude", "artists_longitude",
    "time_hour", "time_day", "time_week", "time_month", "time_year", "time_weekday",
]


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "starjoin")
    write_star(wh, events, songs)
    return star_join_report(wh)


DEFAULT_BUCKETS = 64


def bucketed_song_join(spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Join plays to song details from tables bucketed alike on song_id: no shuffle."""
    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "bucketed")
    wh.replace(specs.SONGPLAYS, facts.fact_songplays(events, songs), buckets=buckets)
    wh.replace(specs.SONGS, dims.dim_songs_unique(songs), buckets=buckets)
    return bucketed_join_report(wh)


def bucketed_join_report(wh: Warehouse) -> DataFrame:
    fact = wh.read("songplays").where(F.col("song_id").isNotNull())
    songs = wh.read("songs")
    return fact.join(songs, "song_id").select(
        "start_time", "user_id", "session_id", "song_id", "title", "year", "duration"
    )


BUCKETED_SONG_JOIN_SQL = FACT_ROWS_CTE + """,
songs AS (""" + DIM_SONGS_UNIQUE_SQL + """)
SELECT f.start_time, f.user_id, f.session_id, f.song_id, s.title, s.year, s.duration
FROM fact f JOIN songs s ON f.song_id = s.song_id
"""


def session_sorted_fact(spark: SparkSession, data_dir: str, session_lo: int = 100, session_hi: int = 199) -> DataFrame:
    """Store the fact range-partitioned and sorted by session, songs sorted by year; read a session range.

    Range partitioning gives every fact file a narrow, disjoint session range,
    so Parquet file and row-group statistics let the range filter skip data;
    the number of ranges follows the shuffle-partition setting and adaptive
    execution merges small ones.  Songs are only sorted within their files:
    ranges by year would put the many songs of unknown year (0) in one task.
    """
    events, songs = staged(spark, data_dir)
    wh = new_warehouse(spark, "sorted")
    fact = facts.fact_songplays(events, songs)
    # Ranges over (session, time) split even a very large session across
    # files, while every file still covers a narrow range of sessions.
    ranged = fact.repartitionByRange("session_id", "start_time")
    wh.replace(specs.SONGPLAYS, ranged, sort_within=("session_id", "start_time"))
    wh.replace(specs.SONGS, dims.dim_songs_unique(songs), sort_within=("year",))
    return (
        wh.read("songplays")
        .where(F.col("session_id").between(session_lo, session_hi))
        .select("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")
    )


SESSION_SORTED_FACT_SQL = FACT_ROWS_CTE + """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact WHERE session_id BETWEEN 100 AND 199
"""


NORMALIZED_FACT_ROWS_SQL = """
WITH plays AS (SELECT * FROM app_events WHERE page = 'NextSong'),
cat AS (SELECT DISTINCT lower(regexp_replace(artist_name, '^\\s+|\\s+$', '', 'g')) AS na,
               lower(regexp_replace(song_title, '^\\s+|\\s+$', '', 'g')) AS nt, song_duration, song_id, artist_id
        FROM song_catalog WHERE song_duration IS NOT NULL AND artist_name IS NOT NULL AND song_title IS NOT NULL),
triples AS (SELECT DISTINCT artist_name, song_title, song_length FROM plays
            WHERE artist_name IS NOT NULL AND song_title IS NOT NULL AND song_length IS NOT NULL),
winners AS (
    SELECT artist_name, song_title, song_length, song_id, artist_id FROM (
        SELECT t.*, c.song_id, c.artist_id,
               row_number() OVER (PARTITION BY t.artist_name, t.song_title, t.song_length
                                  ORDER BY c.song_id, c.artist_id) AS rn
        FROM triples t JOIN cat c
          ON c.na = lower(regexp_replace(t.artist_name, '^\\s+|\\s+$', '', 'g'))
         AND c.nt = lower(regexp_replace(t.song_title, '^\\s+|\\s+$', '', 'g'))
         AND abs(c.song_duration - t.song_length) <= 0.01) WHERE rn = 1)
SELECT DISTINCT epoch_ms(p.ts) AS start_time, p.user_id, p.user_level AS level, w.song_id, w.artist_id,
       p.session_id, p.user_location AS location, p.user_agent
FROM plays p LEFT JOIN winners w
  ON p.artist_name = w.artist_name AND p.song_title = w.song_title AND p.song_length = w.song_length
"""


STAR_JOIN_ROWS_SQL = FACT_ROWS_CTE + """,
users AS (""" + DIM_USERS_LATEST_SQL + """),
songs AS (""" + DIM_SONGS_UNIQUE_SQL + """),
artists AS (""" + DIM_ARTISTS_UNIQUE_SQL + """)
SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent,
       u.first_name AS users_first_name, u.last_name AS users_last_name, u.gender AS users_gender,
       u.level AS users_level, s.title AS songs_title, s.year AS songs_year, s.duration AS songs_duration,
       a.name AS artists_name, a.location AS artists_location, a.latitude AS artists_latitude,
       a.longitude AS artists_longitude, hour(f.start_time)::INT AS time_hour, day(f.start_time)::INT AS time_day,
       weekofyear(f.start_time)::INT AS time_week, month(f.start_time)::INT AS time_month,
       year(f.start_time)::INT AS time_year, CAST(dayofweek(f.start_time) AS VARCHAR) AS time_weekday
FROM fact f LEFT JOIN users u ON f.user_id = u.user_id LEFT JOIN songs s ON f.song_id = s.song_id
LEFT JOIN artists a ON f.artist_id = a.artist_id
"""
