"""Loaders compared with reference SQL written with DuckDB's own JSON functions."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tunestar.plans import loading

CASES = [
    ("load_staging_events", loading.load_staging_events, loading.LOAD_STAGING_EVENTS_SQL),
    ("quarantine_bad_event_lines", loading.quarantine_bad_event_lines, loading.QUARANTINE_BAD_EVENT_LINES_SQL),
    ("load_events_under_prefix", loading.load_events_under_prefix, loading.LOAD_EVENTS_UNDER_PREFIX_SQL),
    ("reload_one_day", loading.reload_one_day, loading.RELOAD_ONE_DAY_SQL),
    ("load_staging_songs", loading.load_staging_songs, loading.LOAD_STAGING_SONGS_SQL),
    ("load_staging_songs_as_written", loading.load_staging_songs_as_written,
     loading.LOAD_STAGING_SONGS_AS_WRITTEN_SQL),
    ("quarantine_bad_song_docs", loading.quarantine_bad_song_docs, loading.QUARANTINE_BAD_SONG_DOCS_SQL),
    ("replace_table_atomically", loading.replace_table_atomically, loading.REPLACE_TABLE_ATOMICALLY_SQL),
    ("append_by_position", loading.append_by_position, loading.APPEND_BY_POSITION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, request):
    import os

    from tests.conftest import data_root

    # The larger scale carries the rarer dirty lines (non-numeric values).
    scales = ("sf0.01", "sf0.1") if name.startswith("quarantine") else ("sf0.01",)
    for scale in scales:
        folder = os.path.join(data_root(), scale)
        assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))
