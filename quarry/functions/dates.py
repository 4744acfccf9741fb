"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The request export writes times as 12-hour clock text, for example "01/08/2016 01:08:05 PM":
# month/day/year, hour (01-12), minute, second, AM or PM.
REQUEST_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):([0-5]\d):([0-5]\d) (AM|PM)$"


def request_time(col: str | Column) -> Column:
    """Parse request time text into a zone-free timestamp; anything else becomes null.

    The parts are assembled with ``try_make_timestamp_ntz``, so the result never depends on
    the session time zone (no daylight-saving gaps or repeated hours) and impossible dates
    give null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    part = [F.regexp_extract(c, REQUEST_TIME_PATTERN, i) for i in range(1, 8)]
    month, day, year, hour12, minute, second = (p.try_cast("int") for p in part[:6])
    hour = F.pmod(hour12, F.lit(12)) + F.when(part[6] == "PM", F.lit(12)).otherwise(F.lit(0))
    valid = c.rlike(REQUEST_TIME_PATTERN) & hour12.between(1, 12)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def seconds_between(start: Column, end: Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (zone-free timestamps).

    Built from calendar parts, so no session time zone (and no daylight-saving shift) enters
    the difference, as it would through a cast to a zoned timestamp.
    """
    def second_of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return (F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 86400
            + second_of_day(end) - second_of_day(start))


def calendar_year(col: str | Column) -> Column:
    return F.year(col).cast("int")


def calendar_day_of_year(col: str | Column) -> Column:
    """Day of year 1..366 of the calendar date; 1 March is day 60 or 61 depending on the year."""
    return F.dayofyear(col).cast("int")


def start_of_window(year: int, day_of_year: str | Column, lead: int) -> Column:
    """The date ``lead`` days before a window centre, placed in ``year``.

    Day ``d`` of the centre maps to 1 January of ``year`` plus ``d - lead - 1`` days, so the
    result may fall in the previous or the next year at the edges.
    """
    d = F.col(day_of_year) if isinstance(day_of_year, str) else day_of_year
    return F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), (d - F.lit(lead) - 1).cast("int"))
