"""Erasures, song deliveries and resets of a stored star."""

from __future__ import annotations

import glob

import pytest
from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tunestar import specs
from tunestar.plans import upkeep
from tunestar.plans.common import new_warehouse
from tunestar.plans.star import STAR_ORDER, write_star
from tunestar.sources import inputs
from tunestar.sources.catalog import Warehouse


@pytest.mark.parametrize("job,sql", [(upkeep.erase_listeners, upkeep.ERASE_LISTENERS_SQL),
                                     (upkeep.apply_catalog_delivery, upkeep.APPLY_CATALOG_DELIVERY_SQL)])
def test_counts_match_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001).collect(), duckdb_rows(sf0001, sql))


def stored_star(spark, events, songs):
    wh = new_warehouse(spark, "upkeep")
    wh.replace(specs.STAGING_EVENTS, events)
    wh.replace(specs.STAGING_SONGS, songs)
    write_star(wh, events, songs)
    return wh


def contents(wh, tables=STAR_ORDER):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in tables}


def fail_at(monkeypatch, number):
    """The ``number``-th replaced table from now on fails after its rows are written."""
    replace, left = Warehouse.replace, [number]

    def failing(self, spec, *args, **kwargs):
        left[0] -= 1
        replace(self, spec, *args, **kwargs)
        if not left[0]:
            raise RuntimeError("lost")

    monkeypatch.setattr(Warehouse, "replace", failing)


def test_a_delivery_equals_a_new_build_and_keeps_ids(spark, sf0001, monkeypatch):
    events, songs = inputs.app_events(spark, sf0001), inputs.song_catalog(spark, sf0001)
    later = songs.where("song_year >= 2000")
    wh = stored_star(spark, events, songs.exceptAll(later))
    before = dict((r[1:], r[0]) for r in contents(wh)["songplays"])
    with monkeypatch.context() as context:
        fail_at(context, 1)
        with pytest.raises(RuntimeError, match="lost"):
            upkeep.add_songs(wh, later)
    upkeep.add_songs(wh, later)
    whole = new_warehouse(spark, "whole")
    write_star(whole, events, songs)
    found, wanted = contents(wh), contents(whole)
    assert {t: found[t] for t in STAR_ORDER[1:]} == {t: wanted[t] for t in STAR_ORDER[1:]}
    assert sorted(r[1:] for r in found["songplays"]) == sorted(r[1:] for r in wanted["songplays"])
    ids = dict((r[1:], r[0]) for r in found["songplays"])
    assert len(set(ids.values())) == len(ids)
    kept = before.keys() & ids.keys()
    assert 0 < len(kept) < len(ids) and all(before[row] == ids[row] for row in kept)
    assert upkeep.add_songs(wh, later) == {"artists": (0, 0), "songs": (0, 0), "songplays": (0, 0)}


def test_plays_that_look_alike_keep_their_own_songs(spark):
    """Two made-up plays at one moment differ in their song only; one of the songs is delivered later."""
    play = {"user_id": 1, "ts": 1000, "page": "NextSong", "user_firstname": "A", "user_lastname": "B", "user_level": "free", "artist_name": "X"}
    rows = [[(play | {"song_title": title, "song_length": 1.0}).get(c) for c in specs.STAGING_EVENTS.columns] for title in ("one", "two", "three")]
    songs = [[{"artist_id": "AR", "artist_name": "X", "song_duration": 1.0, "song_id": f"SO-{t}", "song_title": t}.get(c)
              for c in specs.STAGING_SONGS.columns] for t in ("one", "two")]
    events = spark.createDataFrame(rows, specs.STAGING_EVENTS.schema)
    first, second = (spark.createDataFrame([s], specs.STAGING_SONGS.schema) for s in songs)
    wh = stored_star(spark, events, first)
    assert {r["song_id"] for r in wh.read("songplays").collect()} == {"SO-one", None}
    assert upkeep.add_songs(wh, second)["songplays"] == (1, 0)  # the third play still has no song
    assert {r["song_id"] for r in wh.read("songplays").collect()} == {"SO-one", "SO-two", None}


def test_reset_of_any_tables(spark, sf0001):
    rows = upkeep.reset_schema(spark, sf0001)
    found = {(r["table_name"], r["position"]): r for r in rows.collect()}
    assert len(found) == sum(len(s.columns) for s in specs.ALL_TABLES)
    for spec in specs.ALL_TABLES:
        for i, field in enumerate(spec.schema.fields, 1):
            r = found[spec.name, i]
            assert (r["column_name"], r["data_type"], r["required"], r["row_count"]) == (
                field.name, field.dataType.simpleString(), field.name in spec.not_null, 0)
    wh = new_warehouse(spark, "odd")
    spark.range(3).write.saveAsTable(wh.qualified("songplays"))  # another shape under the table's name
    spark.range(5).write.saveAsTable(wh.qualified("notes"))
    for _ in range(2):
        wh.reset(specs.CREATE_ORDER)
        assert_same_rows(upkeep.describe_tables(wh, [s.name for s in specs.CREATE_ORDER]).collect(), rows.collect())
    assert wh.read("notes").count() == 5
