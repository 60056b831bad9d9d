"""The largest number of listeners, on plays made up for the test."""

from __future__ import annotations

import datetime as dt

from tunestar.operators.concurrency import DAY_MS, daily_peaks, listening_spans


def peaks(spark, rows):
    plays = spark.createDataFrame(rows, "user_id bigint, ts bigint, song_length double")
    return sorted(map(tuple, daily_peaks(listening_spans(plays)).collect()))


def at(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_plays_end_with_the_next_one_and_run_past_midnight(spark):
    night = 3 * DAY_MS - 1000
    rows = [(1, 1000, 10.0), (2, 5000, 2.0), (1, 6000, 0.5), (3, 6500, 9.0), (3, 6500, 1.0), (4, 7000, None),
            (1, night, 90_000.0), (1, night, 3.0), (2, night + 500, 0.4), (2, 5000, 2.0)]
    assert peaks(spark, rows) == [
        (dt.date(1970, 1, 1), 2, at(5000)), (dt.date(1970, 1, 3), 2, at(night + 500)),
        (dt.date(1970, 1, 4), 1, at(3 * DAY_MS)), (dt.date(1970, 1, 5), 1, at(4 * DAY_MS))]


def test_no_listening(spark):
    assert peaks(spark, []) == [] == peaks(spark, [(1, 5, None), (None, 5, 3.0), (2, 5, 0.0)])
