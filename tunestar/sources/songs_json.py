"""Load raw song documents (one JSON object per file) into typed staging songs.

Two key mappings exist:

* ``mapped``      - every document key goes to its column (duration, title and
  year fill song_duration, song_title and song_year)
* ``as_written``  - a column is filled only by a key of exactly its name, and
  num_songs is never loaded, so song_duration, song_title, song_year and
  num_songs stay null.  This reproduces loads that match keys to column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.specs import SONG_DOC_KEYS, STAGING_SONGS
from tunestar.sources.json_values import key_path, parse_single_object, raw_value, typed_value, with_parsed

AS_WRITTEN_LOADED = (
    "artist_id",
    "artist_latitude",
    "artist_location",
    "artist_longitude",
    "artist_name",
    "song_id",
)


def _key_map(mapping: str) -> dict[str, str | None]:
    if mapping == "mapped":
        return dict(SONG_DOC_KEYS)
    if mapping == "as_written":
        return {c: (c if c in AS_WRITTEN_LOADED else None) for c in STAGING_SONGS.columns}
    raise ValueError(f"unknown key mapping {mapping!r}")


def classify_song_docs(docs: DataFrame, mapping: str = "mapped") -> DataFrame:
    keys = _key_map(mapping)
    with_variant = with_parsed(docs.select("file_path", "doc"), "doc")
    obj, malformed = parse_single_object(F.col("doc"), F.col("_wrapped"))
    parsed = with_variant.select("file_path", malformed.alias("_malformed"), obj.alias("_obj"))
    values, bads = [], []
    for field in STAGING_SONGS.schema.fields:
        key = keys[field.name]
        if key is None:
            values.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value, bad = typed_value(raw_value(F.col("_obj"), key_path(key)), field.dataType)
        values.append(value.alias(field.name))
        bads.append(F.when(bad, F.lit(field.name)))
    first_bad = F.coalesce(*bads)
    status = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(first_bad.isNotNull(), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "file_path",
        status.alias("_status"),
        F.when(~F.col("_malformed"), first_bad).alias("_bad_column"),
        *values,
    )


def staged_songs(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_status") == "ok").select(*STAGING_SONGS.columns)


def bad_song_docs(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_status") != "ok").select(
        "file_path", F.col("_status").alias("reason"), F.col("_bad_column").alias("column")
    )


def load_songs(docs: DataFrame, mapping: str = "mapped") -> tuple[DataFrame, DataFrame]:
    classified = classify_song_docs(docs, mapping)
    return staged_songs(classified), bad_song_docs(classified)
