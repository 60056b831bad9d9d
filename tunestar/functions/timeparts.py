"""Time expressions.

Event times are epoch milliseconds.  They become ``TIMESTAMP_NTZ`` values (UTC
wall-clock time without a zone) so that no result depends on the session time
zone.  Calendar parts follow the star schema's conventions: ISO 8601 week,
calendar year, weekday as text from '0' (Sunday) to '6' (Saturday).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """1970-01-01 00:00:00 plus ``ms`` milliseconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return epoch_ms_to_timestamp(ms).cast("date")


def extract_hour(ts) -> Column:
    return F.hour(_col(ts))


def extract_day(ts) -> Column:
    return F.dayofmonth(_col(ts))


def extract_week(ts) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(ts))


def extract_month(ts) -> Column:
    return F.month(_col(ts))


def extract_year(ts) -> Column:
    """Calendar year (not the ISO week-year)."""
    return F.year(_col(ts))


def extract_weekday(ts) -> Column:
    """'0' for Sunday through '6' for Saturday, as text."""
    return (F.dayofweek(_col(ts)) - 1).cast("string")


def week_start(ts) -> Column:
    """Date of the Monday that starts the week holding ``ts``."""
    return F.date_trunc("week", _col(ts)).cast("date")


def time_parts(ts_col: str = "start_time") -> list[Column]:
    """The six calendar parts of the time dimension, named as its columns."""
    ts = F.col(ts_col)
    return [
        extract_hour(ts).alias("hour"),
        extract_day(ts).alias("day"),
        extract_week(ts).alias("week"),
        extract_month(ts).alias("month"),
        extract_year(ts).alias("year"),
        extract_weekday(ts).alias("weekday"),
    ]
