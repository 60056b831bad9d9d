"""Table specifications: schema, required columns, keys and storage layout.

Each table of the job is described once here; loaders, guards, checks
and writers all read these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    replicate: bool = False
    properties: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}

STAGING_EVENTS = TableSpec(
    "staging_events",
    _schema(
        "artist_name string, auth string, user_firstname string, user_gender string, "
        "item_in_session int, user_lastname string, song_length double, user_level string, "
        "user_location string, method string, page string, registration double, "
        "session_id int, song_title string, status int, ts bigint, user_agent string, "
        "user_id bigint, log_file string"
    ),
)

# The JSON-loaded part of staging events: the path list fills these in order.
EVENT_JSON_COLUMNS = STAGING_EVENTS.columns[:18]

STAGING_SONGS = TableSpec(
    "staging_songs",
    _schema(
        "artist_id string, artist_latitude double, artist_location string, "
        "artist_longitude double, artist_name string, song_duration double, "
        "num_songs int, song_id string, song_title string, song_year int"
    ),
)

# Document key for each staging songs column (the documents use short names
# for duration, title and year).
SONG_DOC_KEYS = {
    "artist_id": "artist_id",
    "artist_latitude": "artist_latitude",
    "artist_location": "artist_location",
    "artist_longitude": "artist_longitude",
    "artist_name": "artist_name",
    "song_duration": "duration",
    "num_songs": "num_songs",
    "song_id": "song_id",
    "song_title": "title",
    "song_year": "year",
}

SONGPLAYS = TableSpec(
    "songplays",
    _schema(
        "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
        "song_id string, artist_id string, session_id int, location string, user_agent string"
    ),
    not_null=("songplay_id", "start_time", "user_id"),
    primary_key=("songplay_id",),
    foreign_keys=(
        ("start_time", "time", "start_time"),
        ("user_id", "users", "user_id"),
        ("song_id", "songs", "song_id"),
        ("artist_id", "artists", "artist_id"),
    ),
    bucket_by="song_id",
    sort_by=("session_id",),
)

USERS = TableSpec(
    "users",
    _schema("user_id bigint, first_name string, last_name string, gender string, level string"),
    not_null=("user_id", "first_name", "last_name", "level"),
    primary_key=("user_id",),
    replicate=True,
)

SONGS = TableSpec(
    "songs",
    _schema("song_id string, title string, artist_id string, year int, duration double"),
    not_null=("song_id", "artist_id"),
    primary_key=("song_id",),
    foreign_keys=(("artist_id", "artists", "artist_id"),),
    bucket_by="song_id",
    sort_by=("year",),
)

ARTISTS = TableSpec(
    "artists",
    _schema("artist_id string, name string, location string, latitude double, longitude double"),
    not_null=("artist_id", "name"),
    primary_key=("artist_id",),
    replicate=True,
)

TIME = TableSpec(
    "time",
    _schema(
        "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday string"
    ),
    primary_key=("start_time",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR_TABLES
SPECS = {s.name: s for s in ALL_TABLES}

# Column schemas of the raw inputs.
LOG_LINES_SCHEMA = _schema("file_path string, line_no int, line string")
SONG_DOCS_SCHEMA = _schema("file_path string, doc string")
EVENT_PATHS_SCHEMA = _schema("position bigint, path string")
LISTENER_SNAPSHOT_SCHEMA = USERS.schema

QUARANTINE_EVENTS = TableSpec(
    "quarantine_events",
    _schema("file_path string, line_no int, reason string, column string"),
)

QUARANTINE_SONGS = TableSpec(
    "quarantine_songs",
    _schema("file_path string, reason string, column string"),
)

# Staging events stored by the date of the log file they arrived in, so one
# day can be reloaded by overwriting its partition only.
STAGING_EVENTS_BY_DAY = TableSpec(
    "staging_events_by_day",
    T.StructType(STAGING_EVENTS.schema.fields + [T.StructField("file_date", T.DateType(), True)]),
)

QUARANTINE_EVENTS_BY_DAY = TableSpec(
    "quarantine_events_by_day",
    T.StructType(QUARANTINE_EVENTS.schema.fields + [T.StructField("file_date", T.DateType(), True)]),
)

# Each user's latest play key, kept beside the star so that a new batch of
# events updates users without rereading all earlier events.
USER_LATEST_PLAYS = TableSpec(
    "user_latest_plays",
    _schema(
        "user_id bigint, ts bigint, session_id int, item_in_session int, user_firstname string, "
        "user_lastname string, user_gender string, user_level string"
    ),
    primary_key=("user_id",),
)

# Referenced tables before the tables that reference them.
CREATE_ORDER = (STAGING_EVENTS, STAGING_SONGS, USERS, ARTISTS, SONGS, TIME, SONGPLAYS)
