"""Loading jobs: JSON into staging, quarantine, one-day reloads, table replace and append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.config import scratch_path
from tunestar.plans.common import new_warehouse
from tunestar.plans.quality import file_date
from tunestar.sources import inputs
from tunestar.sources.catalog import Warehouse
from tunestar.sources.events_json import (
    bad_event_lines,
    classify_event_lines,
    event_path_list,
    event_paths_from_json,
    staged_events,
)
from tunestar.sources.files import lines_under_prefix, list_files, log_lines_under, song_docs_under
from tunestar.sources.songs_json import bad_song_docs, classify_song_docs

# A load fails, keeping the previous staging table, above this share of bad
# non-empty lines.
MAX_BAD_FRACTION = 0.01


class TooManyBadLines(RuntimeError):
    """A load found more bad lines than allowed; nothing was replaced."""


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    Later uses read the stored rows instead of recomputing them, and the
    lineage ends at the stored copy.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_split(wh: Warehouse, rows: DataFrame, label: str) -> tuple[str, int, int]:
    """Write rows once, split by ``_kind`` (good/bad); return the folder and both counts.

    The counts come from the written files, so the input is parsed once.  A
    kind without rows still gets an empty Parquet folder, so both tables can
    point at it.
    """
    folder = wh.new_folder(label)
    rows.write.partitionBy("_kind").parquet(folder)
    written = wh.spark.read.parquet(folder)
    counts = {r["_kind"]: r["count"] for r in written.groupBy("_kind").count().collect()}
    for kind in ("good", "bad"):
        if kind not in counts:
            wh.spark.createDataFrame([], rows.drop("_kind").schema).write.parquet(f"{folder}/_kind={kind}")
    return folder, counts.get("good", 0), counts.get("bad", 0)


def load_staging_events_into(wh: Warehouse, lines: DataFrame, paths: list[str],
                             max_bad_fraction: float = MAX_BAD_FRACTION, stamp: str | None = None) -> None:
    """Parse log lines, quarantine bad ones, and replace staging_events in one commit.

    Every non-blank line is parsed and written once, good and bad lines into
    two folders of one write.  Above ``max_bad_fraction`` bad lines the load
    stops before either table points at them, so the previous staging table
    stays; otherwise each table switches to its folder in one commit.
    """
    # No filter on the computed status before the write: Catalyst would push
    # it below the parse and repeat the JSON parse inside every column check.
    # Blank lines get their own folder, which no table reads.
    classified = classify_event_lines(lines, paths)
    kind = (
        F.when(F.col("_status") == "ok", F.lit("good"))
        .when(F.col("_status") == "blank", F.lit("blank"))
        .otherwise(F.lit("bad"))
    )
    rows = classified.select(
        kind.alias("_kind"),
        *specs.EVENT_JSON_COLUMNS,
        F.col("file_path").alias("log_file"),
        "file_path",
        "line_no",
        F.when(F.col("_status") != "ok", F.col("_status")).alias("reason"),
        F.col("_bad_column").alias("column"),
    )
    folder, good, bad = _write_split(wh, rows, "staging_events_load")
    if bad > max_bad_fraction * (good + bad):
        raise TooManyBadLines(f"{bad} of {good + bad} lines are bad; staging left unchanged")
    wh.adopt(specs.QUARANTINE_EVENTS, f"{folder}/_kind=bad", stamp)
    wh.adopt(specs.STAGING_EVENTS, f"{folder}/_kind=good", stamp)


def load_staging_songs_into(wh: Warehouse, docs: DataFrame, mapping: str = "mapped",
                            stamp: str | None = None) -> None:
    """Parse song documents once; bad ones to quarantine_songs, good ones to staging_songs."""
    classified = classify_song_docs(docs, mapping)
    rows = classified.select(
        F.when(F.col("_status") == "ok", F.lit("good")).otherwise(F.lit("bad")).alias("_kind"),
        *specs.STAGING_SONGS.columns,
        "file_path",
        F.when(F.col("_status") != "ok", F.col("_status")).alias("reason"),
        F.col("_bad_column").alias("column"),
    )
    folder, _, _ = _write_split(wh, rows, "staging_songs_load")
    wh.adopt(specs.QUARANTINE_SONGS, f"{folder}/_kind=bad", stamp)
    wh.adopt(specs.STAGING_SONGS, f"{folder}/_kind=good", stamp)


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines into the typed staging_events table; returns the stored rows."""
    wh = new_warehouse(spark, "events")
    paths = event_path_list(inputs.event_paths(spark, data_dir))
    load_staging_events_into(wh, inputs.log_lines(spark, data_dir), paths)
    return wh.read("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song documents into staging_songs with every document key mapped."""
    wh = new_warehouse(spark, "songs")
    load_staging_songs_into(wh, inputs.song_docs(spark, data_dir), "mapped")
    return wh.read("staging_songs")


def load_staging_songs_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song documents loaded by exact key-to-column names: renamed fields stay null."""
    wh = new_warehouse(spark, "songsaw")
    load_staging_songs_into(wh, inputs.song_docs(spark, data_dir), "as_written")
    return wh.read("staging_songs")


def load_raw_files(wh: Warehouse, root: str, path_file: str, log_prefix: str = "log_data", song_prefix: str = "song_data") -> DataFrame:
    """Load both staging tables from the raw files below ``root``, and report what each file gave.

    A file is read if its key, its path relative to ``root``, starts with the prefix as
    text; a prefix may end inside a name.  ``path_file`` is a JSON file that lists the
    paths of the event columns under ``jsonpaths``.  Returns table_name, file_path (the key), records (lines
    that aren't blank; 1 for a song), loaded and bad for every file, empty ones too.
    Without any file under a prefix, nothing is replaced.
    """
    spark = wh.spark
    files = {prefix: list_files(spark, root, prefix) for prefix in (log_prefix, song_prefix)}
    for prefix, found in files.items():
        if found.isEmpty():
            raise FileNotFoundError(f"no file below {root} has a key that starts with {prefix!r}")
    load_staging_events_into(wh, log_lines_under(spark, root, log_prefix, files[log_prefix]), event_paths_from_json(spark, path_file))
    load_staging_songs_into(wh, song_docs_under(spark, root, song_prefix, files[song_prefix]))

    def number(table: str, path: str, name: str) -> DataFrame:
        return wh.read(table).groupBy(F.col(path).alias("file_path")).agg(F.count("*").alias(name))

    zero = F.lit(0).cast("long")
    logs = files[log_prefix].join(number("staging_events", "log_file", "loaded"), "file_path", "left").join(
        number("quarantine_events", "file_path", "bad"), "file_path", "left").select(
            F.lit("staging_events").alias("table_name"), "file_path", F.coalesce("loaded", zero).alias("loaded"), F.coalesce("bad", zero).alias("bad"))
    songs = files[song_prefix].join(number("quarantine_songs", "file_path", "bad"), "file_path", "left").select(
        F.lit("staging_songs").alias("table_name"), "file_path", (1 - F.coalesce("bad", zero)).alias("loaded"), F.coalesce("bad", zero).alias("bad"))
    return logs.unionByName(songs).select("table_name", "file_path", (F.col("loaded") + F.col("bad")).alias("records"), "loaded", "bad")


def quarantine_bad_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = event_path_list(inputs.event_paths(spark, data_dir))
    return bad_event_lines(classify_event_lines(inputs.log_lines(spark, data_dir), paths))


def quarantine_bad_song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_song_docs(classify_song_docs(inputs.song_docs(spark, data_dir), "mapped"))


def load_events_under_prefix(spark: SparkSession, data_dir: str, prefix: str = "log_data/2025/01/") -> DataFrame:
    """Staging rows of the log files whose path starts with ``prefix`` (nested folders included)."""
    paths = event_path_list(inputs.event_paths(spark, data_dir))
    lines = lines_under_prefix(inputs.log_lines(spark, data_dir), prefix)
    return staged_events(classify_event_lines(lines, paths))


# ---------------------------------------------------------------------------
# Reloading one day
# ---------------------------------------------------------------------------


def rows_by_file_date(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine rows) of classified lines, each with the file date as ``file_date``."""
    good = staged_events(classified).withColumn("file_date", file_date(F.col("log_file")))
    bad = bad_event_lines(classified).withColumn("file_date", file_date(F.col("file_path")))
    return good, bad


def reload_day(wh: Warehouse, lines: DataFrame, paths: list[str], day: str) -> None:
    """Parse the lines of one day's files and overwrite that day's partitions only.

    The new rows are complete before they take the place of the old ones, so a
    failed reload leaves the day as it was.  Only a day without rows is emptied.
    """
    todays = lines.where(file_date(F.col("file_path")) == F.lit(day).cast("date"))
    good, bad = rows_by_file_date(classify_event_lines(todays, paths))
    for spec, rows in ((specs.STAGING_EVENTS_BY_DAY, good), (specs.QUARANTINE_EVENTS_BY_DAY, bad)):
        rows = materialize(rows, "reload-day")
        if rows.isEmpty():
            wh.clear_partition(spec.name, "file_date", day)
        else:
            wh.overwrite_partitions(spec, rows)


def reload_one_day(spark: SparkSession, data_dir: str, day: str = "2025-01-15") -> DataFrame:
    """Store staging events by file date, empty one day, reload it, and read the table back."""
    wh = new_warehouse(spark, "reload")
    paths = event_path_list(inputs.event_paths(spark, data_dir))
    lines = inputs.log_lines(spark, data_dir)
    wh.create(specs.STAGING_EVENTS_BY_DAY, partition_by=("file_date",))
    wh.create(specs.QUARANTINE_EVENTS_BY_DAY, partition_by=("file_date",))
    good, bad = rows_by_file_date(classify_event_lines(lines, paths))
    wh.overwrite_partitions(specs.STAGING_EVENTS_BY_DAY, good)
    wh.overwrite_partitions(specs.QUARANTINE_EVENTS_BY_DAY, bad)
    wh.clear_partition("staging_events_by_day", "file_date", day)
    for _ in range(2):  # reloading twice must not double the day
        reload_day(wh, lines, paths, day)
    return wh.read("staging_events_by_day").select(*specs.STAGING_EVENTS.columns)


# ---------------------------------------------------------------------------
# Replace and append
# ---------------------------------------------------------------------------


def replace_table_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored table's rows with the catalogue's, twice; read back one copy.

    The table first holds other rows (the songs loaded from the raw song
    documents), so the replace must remove them.
    """
    wh = new_warehouse(spark, "replace")
    load_staging_songs_into(wh, inputs.song_docs(spark, data_dir), "mapped")
    catalog = inputs.song_catalog(spark, data_dir)
    wh.replace(specs.STAGING_SONGS, catalog)
    wh.replace(specs.STAGING_SONGS, catalog)
    return wh.read("staging_songs")


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append catalogue rows to an empty songs table by position, in two commits."""
    wh = new_warehouse(spark, "append")
    wh.create(specs.SONGS)
    rows = inputs.song_catalog(spark, data_dir).select(
        "song_id", "song_title", "artist_id", "song_year", "song_duration"
    )
    columns = ["song_id", "title", "artist_id", "year", "duration"]
    wh.append(specs.SONGS, rows, columns)
    wh.append(specs.SONGS, rows, columns)
    return wh.read("songs")


REPLACE_TABLE_ATOMICALLY_SQL = "SELECT * FROM song_catalog"

APPEND_BY_POSITION_SQL = """
SELECT song_id, song_title AS title, artist_id, song_year AS year, song_duration AS duration FROM song_catalog
UNION ALL
SELECT song_id, song_title, artist_id, song_year, song_duration FROM song_catalog
"""


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the loaders, written with DuckDB's JSON functions
# ---------------------------------------------------------------------------

# JSON keys of the event log, in staging column order (the path list's order).
EVENT_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "user_id",
]

_DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}


def _duck_value(text: str, key: str, dtype: str) -> tuple[str, str]:
    raw = f"json_extract_string({text}, '$.\"{key}\"')"
    if dtype == "string":
        return raw, "false"
    cast = f"TRY_CAST(NULLIF({raw}, '') AS {_DUCK_TYPES[dtype]})"
    if dtype in ("int", "bigint"):
        # A plain integer, or any whole number (3.0, 1e3) that fits the type.
        exact = f"TRY_CAST(NULLIF({raw}, '') AS DECIMAL(38,18))"
        plain = f"CASE WHEN regexp_full_match(trim({raw}), '[+-]?[0-9]+') THEN {cast} END"
        whole = f"CASE WHEN {exact} = floor({exact}) THEN TRY_CAST({exact} AS {_DUCK_TYPES[dtype]}) END"
        cast = f"coalesce({plain}, {whole})"
    bad = f"({raw} IS NOT NULL AND {raw} <> '' AND {cast} IS NULL)"
    return cast, bad


def _duck_parse(source: str, text: str, keys: list[str], columns: list[tuple[str, str]], ident: str) -> str:
    values, bads = [], []
    for key, (col, dtype) in zip(keys, columns):
        if key is None:
            values.append(f"CAST(NULL AS {_DUCK_TYPES.get(dtype, 'VARCHAR')}) AS {col}")
            continue
        value, bad = _duck_value(text, key, dtype)
        values.append(f"{value} AS {col}")
        bads.append(f"CASE WHEN {bad} THEN '{col}' END")
    malformed = (f"NOT coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)")
    first_bad = f"coalesce({', '.join(bads)})" if bads else "NULL"
    return (
        f"SELECT {ident}, {malformed} AS malformed, CASE WHEN {malformed} THEN NULL ELSE {first_bad} END AS bad_column, "
        f"{', '.join(values)} FROM {source}"
    )


_EVENT_COLUMNS = [(f.name, f.dataType.simpleString()) for f in specs.STAGING_EVENTS.schema.fields][:18]
_SONG_COLUMNS = [(f.name, f.dataType.simpleString()) for f in specs.STAGING_SONGS.schema.fields]

_EVENTS_PARSED = _duck_parse(
    "(SELECT * FROM log_lines WHERE NOT regexp_matches(coalesce(line, ''), '^\\s*$'))",
    "line", EVENT_KEYS, _EVENT_COLUMNS, "file_path, line_no",
)
_EVENT_OUT = ", ".join(c for c, _ in _EVENT_COLUMNS)

LOAD_STAGING_EVENTS_SQL = (
    f"SELECT {_EVENT_OUT}, file_path AS log_file FROM ({_EVENTS_PARSED}) "
    "WHERE NOT malformed AND bad_column IS NULL"
)

QUARANTINE_BAD_EVENT_LINES_SQL = (
    "SELECT file_path, line_no, CASE WHEN malformed THEN 'malformed' ELSE 'bad_value' END AS reason, "
    f"bad_column AS \"column\" FROM ({_EVENTS_PARSED}) WHERE malformed OR bad_column IS NOT NULL"
)

LOAD_EVENTS_UNDER_PREFIX_SQL = (
    f"SELECT * FROM ({LOAD_STAGING_EVENTS_SQL}) WHERE starts_with(log_file, 'log_data/2025/01/')"
)

RELOAD_ONE_DAY_SQL = LOAD_STAGING_EVENTS_SQL

_SONG_KEYS = [specs.SONG_DOC_KEYS[c] for c, _ in _SONG_COLUMNS]
_SONG_KEYS_AS_WRITTEN = [c if c in ("artist_id", "artist_latitude", "artist_location", "artist_longitude",
                                    "artist_name", "song_id") else None for c, _ in _SONG_COLUMNS]
_SONG_OUT = ", ".join(c for c, _ in _SONG_COLUMNS)
_SONGS_PARSED = _duck_parse("song_docs", "doc", _SONG_KEYS, _SONG_COLUMNS, "file_path")
_SONGS_PARSED_AS_WRITTEN = _duck_parse("song_docs", "doc", _SONG_KEYS_AS_WRITTEN, _SONG_COLUMNS, "file_path")

LOAD_STAGING_SONGS_SQL = f"SELECT {_SONG_OUT} FROM ({_SONGS_PARSED}) WHERE NOT malformed AND bad_column IS NULL"
LOAD_STAGING_SONGS_AS_WRITTEN_SQL = (
    f"SELECT {_SONG_OUT} FROM ({_SONGS_PARSED_AS_WRITTEN}) WHERE NOT malformed AND bad_column IS NULL"
)
QUARANTINE_BAD_SONG_DOCS_SQL = (
    "SELECT file_path, CASE WHEN malformed THEN 'malformed' ELSE 'bad_value' END AS reason, "
    f"bad_column AS \"column\" FROM ({_SONGS_PARSED}) WHERE malformed OR bad_column IS NOT NULL"
)

LOAD_RAW_FILES_SQL = f"""
WITH bad_lines AS MATERIALIZED ({QUARANTINE_BAD_EVENT_LINES_SQL}),
bad_docs AS MATERIALIZED ({QUARANTINE_BAD_SONG_DOCS_SQL})
SELECT table_name, file_path, records, records - bad AS loaded, bad FROM (
    SELECT 'staging_events' AS table_name, l.file_path, count(*) FILTER (WHERE trim(l.line, ' \t\r\n') <> '') AS records,
           coalesce(any_value(q.n), 0) AS bad
    FROM log_lines l LEFT JOIN (SELECT file_path, count(*) AS n FROM bad_lines GROUP BY 1) q ON l.file_path = q.file_path
    GROUP BY l.file_path
    UNION ALL
    SELECT 'staging_songs', d.file_path, 1, CASE WHEN q.file_path IS NULL THEN 0 ELSE 1 END
    FROM song_docs d LEFT JOIN bad_docs q ON d.file_path = q.file_path)
"""
