"""How many users listen at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_ms_to_timestamp

DAY_MS = 86_400_000

# Running counts are carried from one slice of time to the next, so a task holds
# the starts and ends of some slices, not of a whole day.
SLICE_MS = 600_000


def listening_spans(plays: DataFrame) -> DataFrame:
    """From when until when each play is heard: user_id, start and stop (exclusive), in milliseconds.

    ``plays`` has user_id, ts and song_length (seconds; null counts as 0).  A
    play ends with its song or with the user's next play.  Of plays that start at once,
    the longest counts.  Plays that are heard for no time are left out.
    """
    length = F.coalesce(F.expr("try_cast(round(song_length * 1000) AS BIGINT)"), F.lit(0))
    starts = plays.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", F.col("ts").alias("start")).agg(
        F.max(length).alias("length")).withColumn("_day", F.floor(F.col("start") / DAY_MS))
    # The next play of the same day, or else the first one of the user's next day with plays.
    in_day, by_day = Window.partitionBy("user_id", "_day").orderBy("start"), Window.partitionBy("user_id").orderBy("_day")
    later = starts.groupBy("user_id", "_day").agg(F.min("start").alias("first")).select(
        "user_id", "_day", F.lead("first").over(by_day).alias("later"))
    following = starts.withColumn("next", F.lead("start").over(in_day)).join(later, ["user_id", "_day"])
    stop = F.least(F.try_add("start", "length"), F.coalesce("next", "later"))
    return following.select("user_id", "start", stop.alias("stop")).where("stop > start")


def daily_peaks(spans: DataFrame) -> DataFrame:
    """Per UTC day, the largest number of ``spans`` (start, stop) open at one moment, and the first such moment.

    Returns day, peak_listeners and peak_at for every day on which a span is open.
    """
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    days = spans.agg(F.floor(F.min("start") / DAY_MS).alias("first"), F.floor(F.max("stop") / DAY_MS).alias("last")).where("last > first")
    midnights = days.select(F.explode(F.sequence(F.col("first") + 1, "last")).alias("_day")).select(
        (F.col("_day") * DAY_MS).alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("slice", F.floor(F.col("at") / SLICE_MS))

    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    carried = moments.groupBy("slice").agg(F.sum("change").alias("change")).select(
        "slice", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("slice").orderBy("at"))
    counted = moments.withColumn("so_far", so_far).join(carried, "slice").select(
        "at", (F.col("carried") + F.col("so_far")).alias("listeners")).where("listeners > 0")
    peaks = counted.groupBy(F.floor(F.col("at") / DAY_MS).alias("_day")).agg(F.max(F.struct("listeners", -F.col("at"))).alias("top"))
    at = epoch_ms_to_timestamp(-F.col("top.col2"))
    return peaks.select(at.cast("date").alias("day"), F.col("top.listeners").cast("long").alias("peak_listeners"), at.alias("peak_at"))
