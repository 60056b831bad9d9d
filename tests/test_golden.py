"""The small built fixture end to end: JSON loading, the star in both profiles, failures."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tunestar.config import scratch_path
from tunestar.operators.dims import dim_time_from_starts
from tunestar.plans.loading import TooManyBadLines, load_staging_events_into
from tunestar.plans.star import write_star
from tunestar.sources.catalog import Warehouse


def _warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "golden"), f"golden_{uuid.uuid4().hex[:10]}")


def test_too_many_bad_lines_keep_old_staging(spark):
    wh = _warehouse(spark)
    load_staging_events_into(wh, fixtures.lines_df(spark), fixtures.EVENT_PATHS)
    broken = fixtures.EVENT_LINES + ['{"artist":"truncated']
    with pytest.raises(TooManyBadLines):
        load_staging_events_into(wh, fixtures.lines_df(spark, broken, fixtures.EVENT_FILES + ["log_data/c.json"]),
                                 fixtures.EVENT_PATHS)
    assert wh.read("staging_events").count() == 8


def test_restart_after_a_write_fails_midway(spark):
    from tunestar.plans.etl import Interrupted, run_etl

    class FailingOnce(Warehouse):
        """A warehouse whose first write of one table fails before its commit."""

        failed = False

        def replace(self, spec, df, *args, **kwargs):
            if spec.name == "artists" and not FailingOnce.failed:
                FailingOnce.failed = True
                df = df.withColumn("name", F.raise_error(F.lit("simulated failure during the write")))
            return super().replace(spec, df, *args, **kwargs)

    lines, docs = fixtures.lines_df(spark), fixtures.docs_df(spark)
    wh = FailingOnce(spark, scratch_path(spark, "restart"), f"restart_{uuid.uuid4().hex[:10]}")
    with pytest.raises(Exception, match="simulated failure"):
        run_etl(wh, lines, fixtures.EVENT_PATHS, docs, "run-1")
    assert wh.stamp("artists") != "run-1"
    run_etl(wh, lines, fixtures.EVENT_PATHS, docs, "run-1")
    counts = {t: wh.read(t).count() for t in ("staging_events", "staging_songs", "songplays", "users", "songs",
                                               "artists", "time")}
    assert counts == {"staging_events": 8, "staging_songs": 4, "songplays": 4, "users": 2, "songs": 3,
                      "artists": 2, "time": 3}
    # Stopping on purpose after a table and restarting gives the same tables.
    wh2 = Warehouse(spark, scratch_path(spark, "restart"), f"restart_{uuid.uuid4().hex[:10]}")
    with pytest.raises(Interrupted):
        run_etl(wh2, lines, fixtures.EVENT_PATHS, docs, "run-2", stop_after="songplays")
    run_etl(wh2, lines, fixtures.EVENT_PATHS, docs, "run-2")
    assert {t: wh2.read(t).count() for t in counts} == counts


def test_etl_from_json_folders(spark, tmp_path):
    from tunestar.plans.etl import etl_from_files

    for path, _, line in fixtures.line_rows():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        with target.open("a", encoding="utf-8") as fh:
            fh.write(line + "\n")
    for path, doc in fixtures.SONG_DOCS:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(doc, encoding="utf-8")
    wh = _warehouse(spark)
    counts = {r["table_name"]: r["row_count"] for r in etl_from_files(
        spark, str(tmp_path / "log_data"), str(tmp_path / "song_data"), fixtures.EVENT_PATHS, wh).collect()}
    assert counts == {"staging_events": 8, "staging_songs": 4, "songplays": 4, "users": 2, "songs": 3,
                      "artists": 2, "time": 3}
    again = {r["table_name"]: r["row_count"] for r in etl_from_files(
        spark, str(tmp_path / "log_data"), str(tmp_path / "song_data"), fixtures.EVENT_PATHS, wh).collect()}
    assert again == counts


def test_command_line_etl(spark, tmp_path):
    from tunestar.__main__ import main
    from tunestar.config import RECOMMENDED_CONF

    for path, _, line in fixtures.line_rows():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        with target.open("a", encoding="utf-8") as fh:
            fh.write(line + "\n")
    for path, doc in fixtures.SONG_DOCS:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(doc, encoding="utf-8")
    paths_table = str(tmp_path / "event_paths.parquet")
    spark.createDataFrame(list(enumerate(fixtures.EVENT_PATHS, start=1)), "position bigint, path string") \
        .write.parquet(paths_table)
    previous = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        counts = dict(main(["etl", "--logs", str(tmp_path / "log_data"), "--songs", str(tmp_path / "song_data"),
                            "--paths", paths_table, "--warehouse", scratch_path(spark, "cli"),
                            "--database", f"cli_{uuid.uuid4().hex[:10]}"]))
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert counts["songplays"] == 4 and counts["staging_events"] == 8 and counts["time"] == 3


def test_song_document_edge_cases(spark):
    from tunestar.sources.songs_json import classify_song_docs

    # Made-up documents: quoted numbers, a fractional year, an empty location,
    # pretty printing, a second object, a truncated file and a non-number.
    docs = [
        ("a", '{"artist_id":"AR9","song_id":"SO9","year":"1999","duration":"201.5","artist_location":""}'),
        ("b", '{"artist_id":"AR9","song_id":"SO8","year":1999.5}'),
        ("c", '\n  {\n    "artist_id": "AR9",\n    "song_id": "SO7",\n    "num_songs": 1\n  }\n'),
        ("d", '{"artist_id":"AR9","song_id":"SO6"} {"artist_id":"AR9","song_id":"SO5"}'),
        ("e", '{"artist_id":"AR9","song_id":"SO4","title":"Cut'),
        ("f", '{"artist_id":"AR9","song_id":"SO3","artist_latitude":"north"}'),
    ]
    rows = {r["file_path"]: r for r in classify_song_docs(fixtures.docs_df(spark, docs)).collect()}
    assert [rows[f]["_status"] for f in "abcdef"] == ["ok", "bad_value", "ok", "malformed", "malformed",
                                                        "bad_value"]
    assert (rows["a"]["song_year"], rows["a"]["song_duration"], rows["a"]["artist_location"]) == (1999, 201.5, "")
    assert rows["b"]["_bad_column"] == "song_year" and rows["f"]["_bad_column"] == "artist_latitude"
    assert rows["c"]["num_songs"] == 1 and rows["c"]["song_id"] == "SO7"
