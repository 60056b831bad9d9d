"""Builders of the users, songs, artists and time dimensions.

"One row per key" choices are grouped minimum/maximum aggregates over a
struct of the ordering columns.  Unlike ``row_number`` over a window, an
aggregate combines on the map side, so a key that owns a large share of the
rows (one user has about a tenth of all events) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_ms_to_timestamp, time_parts
from tunestar.operators.plays import filter_plays
from tunestar.operators.plays import required as _required


def _guarded(guard: bool):
    """``required`` when guarding, else the plain column (reports describe rows, writes refuse them)."""
    return _required if guard else (lambda column, message: F.col(column))


def _nulls_last_asc(name: str) -> list[Column]:
    """Struct fields that sort ``name`` ascending with nulls last under min()."""
    return [F.col(name).isNull().alias(f"_{name}_null"), F.col(name).alias(name)]


def _null_count(columns: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


LATEST_PLAY_KEY = ["ts", "session_id", "item_in_session", "user_firstname", "user_lastname", "user_gender",
                   "user_level"]


def latest_play_keys(events: DataFrame) -> DataFrame:
    """Per user, the ordering key of their latest play: user_id plus ``LATEST_PLAY_KEY`` columns.

    Latest is the greatest (ts, session_id, item_in_session, first name, last
    name, gender, level), nulls lowest: Spark orders a null struct field below
    any value, so ``max`` of the struct is "descending with nulls last".  Keys
    of two sources merge with the same grouped max (``merge_latest_play_keys``).
    """
    plays = filter_plays(events).where(F.col("user_id").isNotNull())
    latest = plays.groupBy("user_id").agg(F.max(F.struct(*LATEST_PLAY_KEY)).alias("_m"))
    return latest.select("user_id", *[F.col(f"_m.{c}").alias(c) for c in LATEST_PLAY_KEY])


def merge_latest_play_keys(*keys: DataFrame) -> DataFrame:
    """The latest key per user over several key tables."""
    union = keys[0]
    for more in keys[1:]:
        union = union.unionByName(more)
    latest = union.groupBy("user_id").agg(F.max(F.struct(*LATEST_PLAY_KEY)).alias("_m"))
    return latest.select("user_id", *[F.col(f"_m.{c}").alias(c) for c in LATEST_PLAY_KEY])


def users_from_keys(keys: DataFrame, guard: bool = True) -> DataFrame:
    """The users dimension from latest-play keys."""
    required = _guarded(guard)
    return keys.select(
        "user_id",
        F.col("user_firstname").alias("first_name"),
        F.col("user_lastname").alias("last_name"),
        F.col("user_gender").alias("gender"),
        F.col("user_level").alias("level"),
    ).select(
        "user_id",
        required("first_name", "users.first_name would be null").alias("first_name"),
        required("last_name", "users.last_name would be null").alias("last_name"),
        "gender",
        required("level", "users.level would be null").alias("level"),
    )


def dim_users_latest(events: DataFrame, guard: bool = True) -> DataFrame:
    """One row per user with the attributes of their latest play (see ``latest_play_keys``)."""
    return users_from_keys(latest_play_keys(events), guard)


def dim_users_as_written(events: DataFrame, guard: bool = True) -> DataFrame:
    """Distinct user attribute sets over plays: a user gets one row per variant."""
    required = _guarded(guard)
    return (
        filter_plays(events)
        .select(
            F.col("user_id"),
            F.col("user_firstname").alias("first_name"),
            F.col("user_lastname").alias("last_name"),
            F.col("user_gender").alias("gender"),
            F.col("user_level").alias("level"),
        )
        .distinct()
        .select(
            required("user_id", "users.user_id would be null").alias("user_id"),
            required("first_name", "users.first_name would be null").alias("first_name"),
            required("last_name", "users.last_name would be null").alias("last_name"),
            "gender",
            required("level", "users.level would be null").alias("level"),
        )
    )


def _most_complete(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per ``key``, the attribute set with the fewest nulls; ties by attrs asc, nulls last."""
    order = [_null_count(attrs).alias("_nulls")]
    for a in attrs:
        order += _nulls_last_asc(a)
    best = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_m"))
    return best.select(key, *[F.col(f"_m.{a}").alias(a) for a in attrs])


def dim_songs_unique(songs: DataFrame, guard: bool = True) -> DataFrame:
    required = _guarded(guard)
    renamed = songs.select(
        "song_id",
        F.col("song_title").alias("title"),
        "artist_id",
        F.col("song_year").alias("year"),
        F.col("song_duration").alias("duration"),
    )
    chosen = _most_complete(renamed, "song_id", ["title", "artist_id", "year", "duration"])
    return chosen.select(
        "song_id", "title", required("artist_id", "songs.artist_id would be null").alias("artist_id"), "year", "duration"
    )


def dim_songs_as_written(songs: DataFrame, guard: bool = True) -> DataFrame:
    required = _guarded(guard)
    return (
        songs.select(
            "song_id",
            F.col("song_title").alias("title"),
            "artist_id",
            F.col("song_year").alias("year"),
            F.col("song_duration").alias("duration"),
        )
        .distinct()
        .select(
            required("song_id", "songs.song_id would be null").alias("song_id"),
            "title",
            required("artist_id", "songs.artist_id would be null").alias("artist_id"),
            "year",
            "duration",
        )
    )


def dim_artists_unique(songs: DataFrame, guard: bool = True) -> DataFrame:
    required = _guarded(guard)
    renamed = songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    chosen = _most_complete(renamed, "artist_id", ["name", "location", "latitude", "longitude"])
    return chosen.select(
        "artist_id", required("name", "artists.name would be null").alias("name"), "location", "latitude", "longitude"
    )


def dim_artists_as_written(songs: DataFrame, guard: bool = True) -> DataFrame:
    required = _guarded(guard)
    return (
        songs.select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
        .select(
            required("artist_id", "artists.artist_id would be null").alias("artist_id"),
            required("name", "artists.name would be null").alias("name"),
            "location",
            "latitude",
            "longitude",
        )
    )


def dim_time_from_starts(start_times: DataFrame) -> DataFrame:
    """One row per distinct start_time with its calendar parts."""
    return start_times.select("start_time").distinct().select("start_time", *time_parts("start_time"))


def dim_time_per_fact_row(fact: DataFrame) -> DataFrame:
    """Time rows for every fact row, repeats kept (the as-written time table)."""
    return fact.select("start_time", *time_parts("start_time"))


def dim_time_unique(events: DataFrame) -> DataFrame:
    """Time dimension over the distinct start times of plays."""
    starts = filter_plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return dim_time_from_starts(starts)
