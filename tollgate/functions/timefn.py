"""Wall-clock time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) from ISO text."""
    return F.lit(text).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute before subtracting, so
    10:00:59 -> 10:01:01 is 1 and 10:00:00 -> 10:00:59 is 0; the result is
    negative when ``end`` is earlier and NULL when either side is NULL.  It is
    built from calendar fields so that no time-zone conversion takes place.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    hours = (F.hour(end) - F.hour(start)).cast("bigint")
    mins = (F.minute(end) - F.minute(start)).cast("bigint")
    return days * F.lit(1440) + hours * F.lit(60) + mins


def seconds_between(start: Column, end: Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` as an exact decimal, fractions kept."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def filing_year(source_file: Column) -> Column:
    """The folder year of a delivered file: the digits before the first '/'."""
    return F.substring_index(source_file, "/", 1).cast("int")


def file_year_month(source_file: Column) -> tuple[Column, Column]:
    """Year and month named by a '{fleet}_tripdata_{YYYY}-{MM}.parquet' file."""
    pattern = r"_tripdata_(\d{4})-(\d{2})\.parquet$"
    year = F.regexp_extract(source_file, pattern, 1)
    month = F.regexp_extract(source_file, pattern, 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )


def shift_years(ts: Column, years: int) -> Column:
    """Move a wall-clock timestamp by whole calendar years (Feb 29 -> Feb 28)."""
    return ts + F.make_ym_interval(F.lit(years), F.lit(0))


def weekday0(ts: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("bigint")
