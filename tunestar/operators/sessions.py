"""Ordered-run computations per user that stay balanced when one user is huge.

A window partitioned by user alone would put all of a heavy user's events in
one task.  These operators window over (user, day) instead, summarise each day
with aggregates, and stitch days together with windows over the much smaller
per-day summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_ms_to_timestamp, utc_date


def level_runs(events: DataFrame) -> DataFrame:
    """Validity intervals of each user's level: user_id, valid_from, level, valid_to, is_current.

    Events are ordered per user by (ts, session_id, item_in_session,
    user_level).  A run starts at every event whose level differs from the
    previous event's level.
    """
    keyed = (
        events.where(F.col("user_id").isNotNull() & F.col("user_level").isNotNull())
        .select("user_id", "ts", "session_id", "item_in_session", "user_level")
        .distinct()
        .withColumn("_day", utc_date("ts"))
    )
    order = ["ts", "session_id", "item_in_session", "user_level"]
    in_day = Window.partitionBy("user_id", "_day").orderBy(*order)
    marked = keyed.select("*", F.lag("user_level").over(in_day).alias("_prev"),
                          F.row_number().over(in_day).alias("_n"))
    # The level that ends each active day, then the one that ended the
    # previous active day of the same user (a window over one row per day).
    day_last = keyed.groupBy("user_id", "_day").agg(
        F.max(F.struct(*order)).alias("_last")
    ).select("user_id", "_day", F.col("_last.user_level").alias("_day_last_level"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    carried = day_last.select("user_id", "_day", F.lag("_day_last_level").over(by_day).alias("_carry"))
    starts = (
        marked.join(carried, ["user_id", "_day"])
        .withColumn("_before", F.when(F.col("_n") == 1, F.col("_carry")).otherwise(F.col("_prev")))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("user_level")))
        .select("user_id", "ts", "session_id", "item_in_session", "user_level")
    )
    # Run starts are few per user: a window over them is small.
    per_user = Window.partitionBy("user_id").orderBy("ts", "session_id", "item_in_session", "user_level")
    nxt = F.lead("ts").over(per_user)
    return starts.select(
        "user_id",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        F.col("user_level").alias("level"),
        epoch_ms_to_timestamp(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def longest_streaks(user_days: DataFrame) -> DataFrame:
    """Per user: active_days, longest_streak, streak_start (earliest on a tie).

    ``user_days`` holds distinct (user_id, day) pairs; days minus their rank
    is constant along a run of consecutive days (gaps and islands).  The
    window runs over distinct days, at most one row per calendar day per user.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    islands = user_days.select(
        "user_id", "day", F.date_sub("day", F.row_number().over(w).cast("int")).alias("_island")
    )
    runs = islands.groupBy("user_id", "_island").agg(F.count("*").alias("_len"), F.min("day").alias("_start"))
    best = runs.groupBy("user_id").agg(
        F.sum("_len").cast("int").alias("active_days"),
        F.min(F.struct((-F.col("_len")).alias("_neg"), F.col("_start"))).alias("_b"),
    )
    return best.select(
        "user_id",
        "active_days",
        (-F.col("_b._neg")).cast("int").alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
    )


GAP_MINUTES = 30


def gap_sessions(plays: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Group each user's plays into sessions that end after ``gap_minutes`` without a play.

    Input: user_id, ts (milliseconds).  Output: user_id, session_start,
    session_end (last play plus the gap), plays.  Sessions are first built
    inside each day and then joined across days, so no task sorts all plays of
    a heavy user.
    """
    gap = int(gap_minutes) * 60_000

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("first", "last")
        opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap, F.lit(True)).cast("int")
        numbered = rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
        return numbered.groupBy(*keys, "_session").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays")).drop("_session")

    at_once = plays.groupBy("user_id", "ts").agg(F.count("*").alias("plays"))
    rows = at_once.select("user_id", F.floor(F.col("ts") / 86_400_000).alias("_day"), F.col("ts").alias("first"), F.col("ts").alias("last"), "plays")
    return joined(joined(rows, "user_id", "_day").drop("_day"), "user_id").select(
        "user_id",
        epoch_ms_to_timestamp("first").alias("session_start"),
        epoch_ms_to_timestamp(F.col("last") + gap).alias("session_end"),
        "plays",
    )


def _millis_since_epoch(ts: str):
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def play_gaps(plays: DataFrame) -> DataFrame:
    """Milliseconds between each play and the same user's previous play.

    Input: user_id, start_time.  Gaps inside a day come from a window over
    (user, day); the gap before a day's first play comes from a window over
    one summary row per (user, day), so no task holds all of one user's plays.
    """
    rows = plays.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("start_time").cast("date").alias("_day"), _millis_since_epoch("start_time").alias("_ms")
    )
    in_day = Window.partitionBy("user_id", "_day").orderBy("_ms")
    inside = rows.select((F.col("_ms") - F.lag("_ms").over(in_day)).alias("gap_ms")).where(
        F.col("gap_ms").isNotNull()
    )
    days = rows.groupBy("user_id", "_day").agg(F.min("_ms").alias("_first"), F.max("_ms").alias("_last"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    across = days.select((F.col("_first") - F.lag("_last").over(by_day)).alias("gap_ms")).where(
        F.col("gap_ms").isNotNull()
    )
    return inside.unionByName(across)
