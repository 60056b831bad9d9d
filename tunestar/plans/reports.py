"""Listening reports over the matched fact and the event log.

All are grouped aggregations (partial aggregation before the shuffle, so
heavy users and hit songs are combined map-side) or windows over already
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.config import stored
from tunestar.functions.text import platform_of_agent, region_of_location
from tunestar.functions.timeparts import epoch_ms_to_timestamp, extract_weekday, utc_date, week_start
from tunestar.operators import dims
from tunestar.operators.concurrency import daily_peaks, listening_spans
from tunestar.operators.plays import dedupe_exact, filter_plays, is_play
from tunestar.operators.sessions import GAP_MINUTES, gap_sessions, level_runs, longest_streaks
from tunestar.plans.common import FACT_ROWS_CTE, fact_rows, staged
from tunestar.plans.star import DIM_ARTISTS_UNIQUE_SQL

# ---------------------------------------------------------------------------
# Activity by time
# ---------------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: users active in the app, users who played, and plays."""
    events, _ = staged(spark, data_dir)
    active = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.countDistinct("user_id").alias("active_users"))
    )
    played = (
        fact_rows(spark, data_dir)
        .groupBy(F.col("start_time").cast("date").alias("day"))
        .agg(F.countDistinct("user_id").alias("listeners"), F.count("*").alias("plays"))
    )
    return active.join(played, "day", "left").select(
        "day",
        "active_users",
        F.coalesce("listeners", F.lit(0)).alias("listeners"),
        F.coalesce("plays", F.lit(0)).alias("plays"),
    )


DAILY_ACTIVE_USERS_SQL = FACT_ROWS_CTE + """,
active AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(DISTINCT user_id) AS active_users
           FROM app_events WHERE user_id IS NOT NULL GROUP BY 1),
played AS (SELECT CAST(start_time AS DATE) AS day, count(DISTINCT user_id) AS listeners, count(*) AS plays
           FROM fact GROUP BY 1)
SELECT a.day, a.active_users, coalesce(p.listeners, 0) AS listeners, coalesce(p.plays, 0) AS plays
FROM active a LEFT JOIN played p ON a.day = p.day
"""


def plays_by_hour_weekday_report(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        extract_weekday("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_hour_weekday_report(fact_rows(spark, data_dir))


PLAYS_BY_HOUR_WEEKDAY_SQL = FACT_ROWS_CTE + """
SELECT CAST(dayofweek(start_time) AS VARCHAR) AS weekday, hour(start_time)::INT AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY 1, 2
"""


def plays_by_level_daily_report(fact: DataFrame) -> DataFrame:
    counts = (
        fact.groupBy(F.col("start_time").cast("date").alias("day"), "level")
        .agg(F.count("*").alias("plays"))
    )
    return counts.select(
        "day", "level", "plays", (F.col("plays") / F.sum("plays").over(Window.partitionBy("day"))).alias("share")
    )


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_level_daily_report(fact_rows(spark, data_dir))


PLAYS_BY_LEVEL_DAILY_SQL = FACT_ROWS_CTE + """
SELECT day, level, plays, plays / sum(plays) OVER (PARTITION BY day) AS share FROM (
    SELECT CAST(start_time AS DATE) AS day, level, count(*) AS plays FROM fact GROUP BY 1, 2)
"""


def match_rate_by_day_report(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(F.col("start_time").cast("date").alias("day"))
        .agg(F.count("*").alias("plays"), F.count("song_id").alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_rate_by_day_report(fact_rows(spark, data_dir))


MATCH_RATE_BY_DAY_SQL = FACT_ROWS_CTE + """
SELECT CAST(start_time AS DATE) AS day, count(*) AS plays, count(song_id) AS matched,
       count(song_id) / count(*) AS match_rate
FROM fact GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Sessions and listeners
# ---------------------------------------------------------------------------


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app session: user, event and play counts, time span, distinct songs."""
    events = dedupe_exact(staged(spark, data_dir)[0])
    play = is_play()
    return events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count("*").alias("events"),
        F.count(F.when(play, 1)).alias("plays"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_ts"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_ts"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("duration_s"),
        F.countDistinct(
            F.when(play, F.col("artist_name")), F.when(play, F.col("song_title")), F.when(play, F.col("song_length"))
        ).alias("distinct_songs"),
    )


SESSION_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM app_events)
SELECT session_id, min(user_id) AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       epoch_ms(min(ts)) AS first_ts, epoch_ms(max(ts)) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_s,
       count(DISTINCT (artist_name, song_title, song_length)) FILTER (
           WHERE page = 'NextSong' AND artist_name IS NOT NULL AND song_title IS NOT NULL
                 AND song_length IS NOT NULL) AS distinct_songs
FROM ev GROUP BY session_id
"""


def plays_per_user_report(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id").agg(
        F.count("*").alias("plays"),
        F.countDistinct("song_id").alias("songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        (F.count(F.when(F.col("level") == "paid", 1)) / F.count("*")).alias("paid_share"),
    )


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_per_user_report(fact_rows(spark, data_dir))


PLAYS_PER_USER_SQL = FACT_ROWS_CTE + """
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, min(start_time) AS first_play,
       max(start_time) AS last_play, count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM fact GROUP BY user_id
"""


def top_songs_per_location_report(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k most played songs per location, ranked without one task per location."""
    from tunestar.operators.ranking import top_k_per_group

    counts = (
        fact.where(F.col("location").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("location", "song_id")
        .agg(F.count("*").alias("plays"))
    )
    top = top_k_per_group(counts, "location", [F.col("plays").desc(), F.col("song_id").asc()], "song_id", k)
    return top.select("location", "rank", "song_id", "plays")


def top_songs_per_location(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_songs_per_location_report(fact_rows(spark, data_dir), k)


TOP_SONGS_PER_LOCATION_SQL = FACT_ROWS_CTE + """
SELECT location, rank, song_id, plays FROM (
    SELECT location, song_id, plays,
           (row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id ASC))::INT AS rank
    FROM (SELECT location, song_id, count(*) AS plays FROM fact
          WHERE location IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


def user_favorite_artist_report(fact: DataFrame) -> DataFrame:
    per_artist = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("user_id", "artist_id")
        .agg(F.count("*").alias("plays"))
    )
    best = per_artist.groupBy("user_id").agg(
        F.min(F.struct((-F.col("plays")).alias("_neg"), F.col("artist_id"))).alias("_b"),
        F.sum("plays").alias("_total"),
    )
    return best.select(
        "user_id",
        F.col("_b.artist_id").alias("artist_id"),
        (-F.col("_b._neg")).alias("plays"),
        ((-F.col("_b._neg")) / F.col("_total")).alias("share"),
    )


def user_favorite_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_favorite_artist_report(fact_rows(spark, data_dir))


USER_FAVORITE_ARTIST_SQL = FACT_ROWS_CTE + """,
pa AS (SELECT user_id, artist_id, count(*) AS plays FROM fact WHERE artist_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, artist_id, plays, plays / total AS share FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id ASC) AS rn,
           sum(plays) OVER (PARTITION BY user_id) AS total
    FROM pa) WHERE rn = 1
"""


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_runs(staged(spark, data_dir)[0])


USER_LEVEL_HISTORY_SQL = """
WITH ev AS (
    SELECT DISTINCT user_id, ts, session_id, item_in_session, user_level FROM app_events
    WHERE user_id IS NOT NULL AND user_level IS NOT NULL),
marked AS (
    SELECT *, lag(user_level) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session, user_level) AS prev
    FROM ev),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> user_level)
SELECT user_id, epoch_ms(ts) AS valid_from, user_level AS level,
       epoch_ms(lead(ts) OVER w) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id, item_in_session, user_level)
"""


def listening_streaks_report(fact: DataFrame) -> DataFrame:
    days = fact.select("user_id", F.col("start_time").cast("date").alias("day")).distinct()
    return longest_streaks(days)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_streaks_report(fact_rows(spark, data_dir))


LISTENING_STREAKS_SQL = FACT_ROWS_CTE + """,
days AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM fact),
isl AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp
        FROM days),
runs AS (SELECT user_id, grp, count(*) AS len, min(day) AS start FROM isl GROUP BY 1, 2)
SELECT user_id, CAST(sum(len) AS INTEGER) AS active_days,
       CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY user_id
"""


def weekly_retention_cohorts_report(fact: DataFrame) -> DataFrame:
    weeks = fact.select("user_id", week_start("start_time").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active = weeks.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_id"
    )
    return (
        active.groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("users"))
        .join(sizes, "cohort_week")
        .select("cohort_week", "week_offset", "users", "cohort_size")
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention_cohorts_report(fact_rows(spark, data_dir))


WEEKLY_RETENTION_COHORTS_SQL = FACT_ROWS_CTE + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM fact),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users,
       s.cohort_size
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 4
"""


def weekly_song_chart_report(fact: DataFrame, size: int = 10) -> DataFrame:
    """Top songs per week with last week's rank of each charted song.

    The chart comes from a two-phase top-k (no task holds a whole week), and
    last week's rank is counted only for the charted songs.
    """
    from tunestar.operators.ranking import rank_among, top_k_per_group

    counts = stored(
        fact.where(F.col("song_id").isNotNull())
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(F.count("*").alias("plays")),
        "weekly-plays",
    )
    chart = top_k_per_group(counts, "week_start", [F.col("plays").desc(), F.col("song_id").asc()], "song_id", size)
    asked = chart.select(F.date_sub("week_start", 7).alias("week_start"), "song_id")
    previous = rank_among(asked, counts, "week_start", "song_id", "plays").select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("rank").alias("previous_rank")
    )
    return chart.join(previous, ["week_start", "song_id"], "left").select(
        "week_start", "rank", "song_id", "plays", "previous_rank"
    )


def weekly_song_chart(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return weekly_song_chart_report(fact_rows(spark, data_dir), size)


WEEKLY_SONG_CHART_SQL = FACT_ROWS_CTE + """,
counts AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays
           FROM fact WHERE song_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id ASC))::INT AS rank
           FROM counts)
SELECT r.week_start, r.rank, r.song_id, r.plays, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.song_id = r.song_id AND p.week_start + 7 = r.week_start
WHERE r.rank <= 10
"""


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    _, songs = staged(spark, data_dir)
    song_years = dims.dim_songs_unique(songs, guard=False).select("song_id", "year")
    fact = fact_rows(spark, data_dir).where(F.col("song_id").isNotNull())
    decade = F.when(F.col("year").isNull() | (F.col("year") == 0), F.lit(None)).otherwise(
        (F.floor(F.col("year") / 10) * 10).cast("int")
    )
    return (
        fact.join(song_years, "song_id")
        .groupBy(decade.alias("decade"))
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("song_id").alias("songs"),
            F.countDistinct("user_id").alias("listeners"),
        )
    )


PLAYS_BY_RELEASE_DECADE_SQL = FACT_ROWS_CTE + """,
songs AS (
    SELECT song_id, year FROM (
        SELECT song_id, song_year AS year,
               row_number() OVER (
                   PARTITION BY song_id
                   ORDER BY (song_title IS NULL)::INT + (artist_id IS NULL)::INT + (song_year IS NULL)::INT
                            + (song_duration IS NULL)::INT,
                            song_title ASC NULLS LAST, artist_id ASC NULLS LAST,
                            song_year ASC NULLS LAST, song_duration ASC NULLS LAST) AS rn
        FROM song_catalog) WHERE rn = 1)
SELECT CASE WHEN s.year IS NULL OR s.year = 0 THEN NULL ELSE CAST(floor(s.year / 10) * 10 AS INTEGER) END AS decade,
       count(*) AS plays, count(DISTINCT f.song_id) AS songs, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN songs s ON f.song_id = s.song_id
GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Subscriptions
# ---------------------------------------------------------------------------


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = staged(spark, data_dir)
    cancels = (
        events.where((F.col("page") == "Cancellation Confirmation") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", F.col("user_level").isNull().alias("_no_level"), "user_level",
                            "registration")).alias("_c"))
        .select("user_id", F.col("_c.ts").alias("_cts"), F.col("_c.user_level").alias("level"),
                F.col("_c.registration").alias("_reg"))
    )
    plays = dedupe_exact(filter_plays(events)).select("user_id", "ts")
    before = (
        plays.join(cancels.select("user_id", "_cts"), "user_id")
        .where(F.col("ts") < F.col("_cts"))
        .groupBy("user_id")
        .agg(F.count("*").alias("plays_before"))
    )
    return cancels.join(before, "user_id", "left").select(
        "user_id",
        epoch_ms_to_timestamp("_cts").alias("cancelled_at"),
        "level",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        F.floor((F.col("_cts") - F.col("_reg")) / 86400000.0).cast("int").alias("days_registered"),
    )


CHURNED_USERS_SQL = """
WITH c AS (
    SELECT user_id, ts, user_level, registration,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, user_level) AS rn
    FROM app_events WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL),
first AS (SELECT * FROM c WHERE rn = 1),
plays AS (SELECT DISTINCT * FROM app_events WHERE page = 'NextSong')
SELECT f.user_id, epoch_ms(f.ts) AS cancelled_at, f.user_level AS level,
       (SELECT count(*) FROM plays p WHERE p.user_id = f.user_id AND p.ts < f.ts) AS plays_before,
       CAST(floor((f.ts - f.registration) / 86400000.0) AS INTEGER) AS days_registered
FROM first f
"""

FUNNEL_PAGES = {
    "upgrade_views": "Upgrade",
    "upgrades": "Submit Upgrade",
    "downgrade_views": "Downgrade",
    "downgrades": "Submit Downgrade",
}


def subscription_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = staged(spark, data_dir)
    pages = list(FUNNEL_PAGES.values())
    # One row per (day, user, funnel page or null): counting rows afterwards
    # counts distinct users, without one distinct aggregate per page.
    base = (
        events.where(F.col("user_id").isNotNull())
        .select(
            utc_date("ts").alias("day"),
            "user_id",
            F.when(F.col("page").isin(*pages), F.col("page")).alias("_step"),
        )
        .distinct()
    )
    return base.groupBy("day").agg(
        *[F.count(F.when(F.col("_step") == page, 1)).alias(name) for name, page in FUNNEL_PAGES.items()]
    )


SUBSCRIPTION_FUNNEL_DAILY_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT user_id) FILTER (WHERE page = 'Upgrade') AS upgrade_views,
       count(DISTINCT user_id) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(DISTINCT user_id) FILTER (WHERE page = 'Downgrade') AS downgrade_views,
       count(DISTINCT user_id) FILTER (WHERE page = 'Submit Downgrade') AS downgrades
FROM app_events WHERE user_id IS NOT NULL GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Clients, places and health
# ---------------------------------------------------------------------------


def user_agent_platform_share_report(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(platform_of_agent("user_agent").alias("platform"))
        .agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def user_agent_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_agent_platform_share_report(fact_rows(spark, data_dir))


USER_AGENT_PLATFORM_SHARE_SQL = FACT_ROWS_CTE + """
SELECT CASE WHEN user_agent LIKE '%iPhone%' THEN 'iOS'
            WHEN user_agent LIKE '%Android%' THEN 'Android'
            WHEN user_agent LIKE '%Macintosh%' THEN 'Mac'
            WHEN user_agent LIKE '%Windows%' THEN 'Windows'
            WHEN user_agent LIKE '%Linux%' THEN 'Linux'
            ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY 1
"""


def plays_by_region_report(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(region_of_location("location").alias("region"))
        .agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_region_report(fact_rows(spark, data_dir))


PLAYS_BY_REGION_SQL = FACT_ROWS_CTE + """
SELECT CASE WHEN strpos(location, ', ') > 0
            THEN regexp_extract(location, '.*, (.*)$', 1) END AS region,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY 1
"""


def error_rate_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    events = dedupe_exact(staged(spark, data_dir)[0])
    return (
        events.groupBy(utc_date("ts").alias("day"), "page")
        .agg(F.count("*").alias("requests"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


ERROR_RATE_BY_PAGE_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, page, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM app_events) GROUP BY 1, 2
"""


def plays_cube_level_gender_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays for every subset of (level, gender, hour), with grouping_id bits 4, 2, 1.

    Gender comes from the users dimension (latest play per user), hour from
    the play's start time, as in the star join.
    """
    events, _ = staged(spark, data_dir)
    genders = dims.dim_users_latest(events, guard=False).select("user_id", F.col("gender").alias("_gender"))
    rows = fact_rows(spark, data_dir).join(genders, "user_id", "left").select(
        "level", F.col("_gender").alias("gender"), F.hour("start_time").alias("hour")
    )
    return rows.cube("level", "gender", "hour").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count("*").alias("plays")
    ).select("level", "gender", "hour", "grouping_id", "plays")


PLAYS_CUBE_LEVEL_GENDER_HOUR_SQL = FACT_ROWS_CTE + """,
users AS (
    SELECT user_id, user_gender AS gender FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST, item_in_session DESC NULLS LAST,
                     user_firstname DESC NULLS LAST, user_lastname DESC NULLS LAST,
                     user_gender DESC NULLS LAST, user_level DESC NULLS LAST) AS rn
        FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT f.level, u.gender, hour(f.start_time)::INT AS hour FROM fact f LEFT JOIN users u USING (user_id))
SELECT level, gender, hour, grouping_id(level, gender, hour)::INT AS grouping_id, count(*) AS plays
FROM r GROUP BY CUBE (level, gender, hour)
"""


# Lower bounds, in minutes, of the gap classes reported by play_gap_distribution.
GAP_CLASSES_MIN = [0, 1, 5, 15, 30, 60, 180, 1440]


def play_gap_distribution_report(fact: DataFrame) -> DataFrame:
    """How long users pause between consecutive plays, in classes of minutes.

    One row per class [gap_from_min, gap_to_min) with at least one gap (the
    last class is open, gap_to_min null): gaps counts consecutive play pairs of
    one user.  The share of gaps at or above 30 minutes shows how often the
    listening-session rule splits a user's listening.
    """
    from tunestar.operators.sessions import play_gaps

    gaps = play_gaps(fact)
    minutes = F.col("gap_ms") / 60000.0
    lower = F.lit(None).cast("int")
    for bound in GAP_CLASSES_MIN:
        lower = F.when(minutes >= bound, F.lit(bound)).otherwise(lower)
    upper = F.lit(None).cast("int")
    for lo, hi in zip(GAP_CLASSES_MIN, GAP_CLASSES_MIN[1:]):
        upper = F.when(F.col("gap_from_min") == lo, F.lit(hi)).otherwise(upper)
    counted = gaps.groupBy(lower.alias("gap_from_min")).agg(F.count("*").alias("gaps"))
    return counted.select("gap_from_min", upper.alias("gap_to_min"), "gaps")


def play_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_gap_distribution_report(fact_rows(spark, data_dir))


PLAY_GAP_DISTRIBUTION_SQL = FACT_ROWS_CTE + """,
g AS (SELECT (epoch_ms(start_time) - epoch_ms(lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time)))
             / 60000.0 AS m
      FROM fact WHERE user_id IS NOT NULL),
c AS (SELECT CASE WHEN m >= 1440 THEN 1440 WHEN m >= 180 THEN 180 WHEN m >= 60 THEN 60 WHEN m >= 30 THEN 30
                  WHEN m >= 15 THEN 15 WHEN m >= 5 THEN 5 WHEN m >= 1 THEN 1 ELSE 0 END AS lo
      FROM g WHERE m IS NOT NULL)
SELECT lo AS gap_from_min,
       CASE lo WHEN 0 THEN 1 WHEN 1 THEN 5 WHEN 5 THEN 15 WHEN 15 THEN 30 WHEN 30 THEN 60 WHEN 60 THEN 180
               WHEN 180 THEN 1440 END AS gap_to_min,
       count(*) AS gaps
FROM c GROUP BY lo
"""


# ---------------------------------------------------------------------------
# Capacity, income and session lengths
# ---------------------------------------------------------------------------


def peak_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the most users listening at one moment, and the first such moment."""
    return daily_peaks(listening_spans(filter_plays(staged(spark, data_dir)[0]).select("user_id", "ts", "song_length")))


# Counts the open spans at every start and every midnight, one by one.
PEAK_LISTENERS_DAILY_SQL = """
WITH plays AS (SELECT user_id, ts AS start, max(coalesce(CAST(round(song_length * 1000) AS BIGINT), 0)) AS length
               FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT start, least(start + length, coalesce(lead(start) OVER (PARTITION BY user_id ORDER BY start), start + length)) AS stop
          FROM plays),
heard AS (SELECT * FROM spans WHERE stop > start),
moments AS (SELECT start AS moment FROM heard UNION
            SELECT unnest(range((SELECT min(start) // 86400000 FROM heard), (SELECT max(stop) // 86400000 + 1 FROM heard))) * 86400000),
counted AS (SELECT moment, count(*) AS listeners FROM moments JOIN heard ON start <= moment AND moment < stop GROUP BY moment)
SELECT CAST(epoch_ms(moment) AS DATE) AS day, listeners AS peak_listeners, epoch_ms(moment) AS peak_at
FROM (SELECT *, row_number() OVER (PARTITION BY moment // 86400000 ORDER BY listeners DESC, moment) AS rn FROM counted) WHERE rn = 1
"""


def artist_payout_shares_report(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Shares of each month's income by artist: of all paid plays, and of each subscriber's own listening.

    A subscriber's plays are first weighed against each other and then added up,
    so every subscriber of the month moves the same part of the income.
    """
    paid = fact.where("level = 'paid' AND artist_id IS NOT NULL").groupBy(
        F.trunc("start_time", "month").alias("month"), "user_id", "artist_id").agg(F.count("*").alias("plays"))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "user_id"))  # one row for each artist of the user
    by_artist = paid.withColumn("share", share).groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"), F.sum("share").alias("share"))
    months = by_artist.groupBy("month").agg(F.sum("plays").alias("all_plays"), F.sum("share").alias("all_shares"))
    return by_artist.join(months, "month").join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "month", "artist_id", "name", "plays", "listeners", (F.col("plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("share") / F.col("all_shares")).alias("subscriber_share"))


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    artists = dims.dim_artists_unique(staged(spark, data_dir)[1], guard=False)
    return artist_payout_shares_report(fact_rows(spark, data_dir), artists)


ARTIST_PAYOUT_SHARES_SQL = FACT_ROWS_CTE + """,
artists AS (""" + DIM_ARTISTS_UNIQUE_SQL + """),
paid AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id FROM fact
         WHERE level = 'paid' AND artist_id IS NOT NULL),
weighed AS (SELECT *, count(*) OVER (PARTITION BY month) AS month_plays,
                   1.0 / count(*) OVER (PARTITION BY month, user_id) AS weight FROM paid),
sums AS (SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
                count(*) / any_value(month_plays) AS pooled_share, sum(weight) AS weight FROM weighed GROUP BY 1, 2)
SELECT s.month, s.artist_id, a.name, s.plays, s.listeners, s.pooled_share,
       s.weight / (SELECT sum(t.weight) FROM sums t WHERE t.month = s.month) AS subscriber_share
FROM sums s LEFT JOIN artists a ON s.artist_id = a.artist_id
"""


def session_length_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean, median and 90th percentile of the lengths of listening sessions per client platform.

    A session belongs to the platform of its first play.  The quantiles come from
    mergeable sketches and are lengths that occur.
    """
    plays = dedupe_exact(filter_plays(staged(spark, data_dir)[0]).where("user_id IS NOT NULL")).select("user_id", "ts", "user_agent")
    platforms = plays.groupBy("user_id", epoch_ms_to_timestamp("ts").alias("session_start")).agg(
        F.min(platform_of_agent("user_agent")).alias("platform"))
    last = F.timestamp_diff("MILLISECOND", F.col("session_start"), F.col("session_end")) - GAP_MINUTES * 60_000
    length = (last / 1000).alias("length")
    sessions = gap_sessions(plays).join(platforms, ["user_id", "session_start"]).select("platform", length)
    quantiles = F.percentile_approx("length", [0.5, 0.9], 10_000)
    return sessions.groupBy("platform").agg(
        F.count("*").alias("sessions"), F.avg("length").alias("mean_length_s"), quantiles.alias("q")).select(
            "platform", "sessions", "mean_length_s", F.col("q")[0].alias("median_length_s"), F.col("q")[1].alias("p90_length_s"))


SESSION_LENGTH_BY_PLATFORM_SQL = """
WITH plays AS (
    SELECT user_id, ts, min(CASE WHEN user_agent LIKE '%iPhone%' THEN 'iOS' WHEN user_agent LIKE '%Android%' THEN 'Android'
                                 WHEN user_agent LIKE '%Macintosh%' THEN 'Mac' WHEN user_agent LIKE '%Windows%' THEN 'Windows'
                                 WHEN user_agent LIKE '%Linux%' THEN 'Linux' ELSE 'Other' END) AS platform
    FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1, 2),
opened AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < 1800000 THEN 0 ELSE 1 END AS opens FROM plays),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM opened),
lengths AS (SELECT arg_min(platform, ts) AS platform, (max(ts) - min(ts)) / 1000 AS length FROM numbered GROUP BY user_id, session)
SELECT platform, count(*) AS sessions, avg(length) AS mean_length_s, quantile_disc(length, 0.5) AS median_length_s,
       quantile_disc(length, 0.9) AS p90_length_s
FROM lengths GROUP BY platform
"""
