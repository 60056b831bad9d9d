"""Whole-job runs: counts against reference SQL, reruns, restarts and batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tunestar.plans import etl, star


def test_build_star_counts_and_keys(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in star.build_star(spark, sf001).collect()}
    ref = {r[0]: r[1] for r in duckdb_rows(sf001, star.FACT_ROWS_CTE + """
        SELECT 'songplays', count(*) FROM fact UNION ALL
        SELECT 'time', count(DISTINCT start_time) FROM fact UNION ALL
        SELECT 'users', count(DISTINCT user_id) FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL
        UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM song_catalog
        UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog""")}
    assert counts == ref


def test_etl_run_and_restart(spark, sf001):
    ref = duckdb_rows(sf001, etl.ETL_RUN_SQL)
    assert_same_rows(etl.etl_run(spark, sf001).collect(), ref)
    for stop in ("staging_events", "songplays", "time"):
        assert_same_rows(etl.etl_rerun_after_failure(spark, sf001, stop_after=stop).collect(), ref)


def test_upsert_users(spark, sf001):
    assert_same_rows(etl.upsert_users_snapshot(spark, sf001).collect(), duckdb_rows(sf001, etl.UPSERT_USERS_SNAPSHOT_SQL))


def test_star_join_keeps_every_fact_row(spark, sf001):
    joined = star.star_join(spark, sf001)
    assert joined.columns[:9] == ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                                  "session_id", "location", "user_agent"]
    fact_count = duckdb_rows(sf001, star.FACT_ROWS_CTE + " SELECT count(*) FROM fact")[0][0]
    stats = joined.agg(F.count("*"), F.countDistinct("songplay_id"), F.count("time_hour")).first()
    assert stats[0] == stats[1] == stats[2] == fact_count


def test_append_batch_is_idempotent(spark, sf001):
    out = {r["table_name"]: (r["row_count"], r["new_rows"]) for r in etl.append_new_log_batch(spark, sf001).collect()}
    assert out["songs"][1] == 0 and out["artists"][1] == 0
    assert out["songplays"][1] > 0
    assert out["songplays"][0] > out["songplays"][1]


def test_star_join_rows_match_sql(spark, sf001):
    rows = star.star_join(spark, sf001).drop("songplay_id").collect()
    assert_same_rows(rows, duckdb_rows(sf001, star.STAR_JOIN_ROWS_SQL))


def test_append_batch_counts_match_sql(spark, sf001):
    assert_same_rows(etl.append_new_log_batch(spark, sf001).collect(), duckdb_rows(sf001, etl.APPEND_NEW_LOG_BATCH_SQL))


def test_reports_over_the_stored_fact(spark, sf001):
    from tunestar.plans import reports
    from tunestar.plans.common import new_warehouse, staged

    events, songs = staged(spark, sf001)
    wh = new_warehouse(spark, "reports")
    star.write_star(wh, events, songs)
    stored = wh.read("songplays").drop("songplay_id")
    for name in ("plays_per_user", "weekly_song_chart", "plays_by_region", "play_gap_distribution"):
        from_store = getattr(reports, f"{name}_report")(stored).collect()
        assert_same_rows(from_store, getattr(reports, name)(spark, sf001).collect())


def test_stored_star_has_unique_keys_and_no_orphans(spark, sf001):
    from tunestar.operators.checks import orphans, repeated_or_null_keys
    from tunestar.plans.common import new_warehouse, staged

    events, songs = staged(spark, sf001)
    wh = new_warehouse(spark, "keys")
    star.write_star(wh, events, songs)
    for table, key in (("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time"),
                       ("songplays", "songplay_id")):
        assert repeated_or_null_keys(wh.read(table), table, key).count() == 0
    fact = wh.read("songplays")
    for column, parent, key in (("user_id", "users", "user_id"), ("song_id", "songs", "song_id"),
                                ("artist_id", "artists", "artist_id"), ("start_time", "time", "start_time")):
        row = orphans(fact, column, wh.read(parent), key, column).first()
        assert row["orphan_rows"] == 0 and row["checked"] > 0
    assert orphans(wh.read("songs"), "artist_id", wh.read("artists"), "artist_id", "songs").first()["orphan_rows"] == 0
