"""Column expressions shared by the operators."""

from tunestar.functions.timeparts import (
    epoch_ms_to_timestamp,
    extract_day,
    extract_hour,
    extract_month,
    extract_week,
    extract_weekday,
    extract_year,
    time_parts,
    utc_date,
    week_start,
)
