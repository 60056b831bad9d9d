"""Reports compared with their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows
from tunestar.plans import quality, reports

CASES = [
    ("daily_active_users", reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    ("plays_by_hour_weekday", reports.plays_by_hour_weekday, reports.PLAYS_BY_HOUR_WEEKDAY_SQL),
    ("plays_by_level_daily", reports.plays_by_level_daily, reports.PLAYS_BY_LEVEL_DAILY_SQL),
    ("match_rate_by_day", reports.match_rate_by_day, reports.MATCH_RATE_BY_DAY_SQL),
    ("session_summary", reports.session_summary, reports.SESSION_SUMMARY_SQL),
    ("plays_per_user", reports.plays_per_user, reports.PLAYS_PER_USER_SQL),
    ("top_songs_per_location", reports.top_songs_per_location, reports.TOP_SONGS_PER_LOCATION_SQL),
    ("user_favorite_artist", reports.user_favorite_artist, reports.USER_FAVORITE_ARTIST_SQL),
    ("user_level_history", reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    ("listening_streaks", reports.listening_streaks, reports.LISTENING_STREAKS_SQL),
    ("weekly_retention_cohorts", reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    ("weekly_song_chart", reports.weekly_song_chart, reports.WEEKLY_SONG_CHART_SQL),
    ("plays_by_release_decade", reports.plays_by_release_decade, reports.PLAYS_BY_RELEASE_DECADE_SQL),
    ("churned_users", reports.churned_users, reports.CHURNED_USERS_SQL),
    ("subscription_funnel_daily", reports.subscription_funnel_daily, reports.SUBSCRIPTION_FUNNEL_DAILY_SQL),
    ("user_agent_platform_share", reports.user_agent_platform_share, reports.USER_AGENT_PLATFORM_SHARE_SQL),
    ("plays_by_region", reports.plays_by_region, reports.PLAYS_BY_REGION_SQL),
    ("error_rate_by_page", reports.error_rate_by_page, reports.ERROR_RATE_BY_PAGE_SQL),
    ("plays_cube_level_gender_hour", reports.plays_cube_level_gender_hour,
     reports.PLAYS_CUBE_LEVEL_GENDER_HOUR_SQL),
    ("peak_listeners_daily", reports.peak_listeners_daily, reports.PEAK_LISTENERS_DAILY_SQL),
    ("artist_payout_shares", reports.artist_payout_shares, reports.ARTIST_PAYOUT_SHARES_SQL),
    ("session_length_by_platform", reports.session_length_by_platform, reports.SESSION_LENGTH_BY_PLATFORM_SQL),
    ("check_required_columns", quality.check_required_columns, quality.CHECK_REQUIRED_COLUMNS_SQL),
    ("check_primary_keys", quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("catalog_conflicts", quality.catalog_conflicts, quality.CATALOG_CONFLICTS_SQL),
    ("artist_attribute_conflicts", quality.artist_attribute_conflicts, quality.ARTIST_ATTRIBUTE_CONFLICTS_SQL),
    ("unmatched_plays_report", quality.unmatched_plays_report, quality.UNMATCHED_PLAYS_REPORT_SQL),
    ("length_mismatch_report", quality.length_mismatch_report, quality.LENGTH_MISMATCH_REPORT_SQL),
    ("late_arrivals_report", quality.late_arrivals_report, quality.LATE_ARRIVALS_REPORT_SQL),
    ("song_docs_distinct_content", quality.song_docs_distinct_content, quality.SONG_DOCS_DISTINCT_CONTENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql))


def test_play_gap_distribution(spark, sf001):
    assert_same_rows(reports.play_gap_distribution(spark, sf001).collect(),
                     duckdb_rows(sf001, reports.PLAY_GAP_DISTRIBUTION_SQL))
