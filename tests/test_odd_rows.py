"""Reports on the small tables with nulls, repeated rows and repeated keys, against their SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tests.test_reports_sql import CASES as REPORT_CASES
from tunestar.plans import graphs, loading, star

STAR_CASES = [
    ("top_songs", star.top_songs, star.TOP_SONGS_SQL),
    ("top_artists", star.top_artists, star.TOP_ARTISTS_SQL),
    ("session_plays", star.session_plays, star.SESSION_PLAYS_SQL),
    ("dim_songs_as_written", star.dim_songs_as_written, star.DIM_SONGS_AS_WRITTEN_SQL),
    ("dim_time_unique", star.dim_time_unique, star.DIM_TIME_UNIQUE_SQL),
    ("dedupe_exact_events", star.dedupe_exact_events, star.DEDUPE_EXACT_EVENTS_SQL),
    ("song_transitions", graphs.song_transitions, graphs.SONG_TRANSITIONS_SQL),
    ("load_staging_songs", loading.load_staging_songs, loading.LOAD_STAGING_SONGS_SQL),
    ("quarantine_bad_song_docs", loading.quarantine_bad_song_docs, loading.QUARANTINE_BAD_SONG_DOCS_SQL),
    ("quarantine_bad_event_lines", loading.quarantine_bad_event_lines, loading.QUARANTINE_BAD_EVENT_LINES_SQL),
    ("load_events_under_prefix", loading.load_events_under_prefix, loading.LOAD_EVENTS_UNDER_PREFIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORT_CASES + STAR_CASES, ids=[c[0] for c in REPORT_CASES + STAR_CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))
