"""Time helpers that give the same answer whatever the session time zone.

The lake's calendar parts are always UTC.  ``utc_wallclock`` shifts an
instant so that Spark's field extractors, which read the session zone, return
its UTC fields; with a UTC session it is the identity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "Z" or numeric offset after the time of day in ISO-8601 text.
ZONE_SUFFIX = r"\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wallclock(ts: Column | str) -> Column:
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    return F.to_date(utc_wallclock(ts))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_wallclock(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_wallclock(ts))


def utc_day(ts: Column | str) -> Column:
    return F.dayofmonth(utc_wallclock(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.hour(utc_wallclock(ts))


def utc_format(ts: Column | str, pattern: str) -> Column:
    return F.date_format(utc_wallclock(ts), pattern)


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to an instant: no zone means UTC, an offset is honoured.

    Unparsable, empty or null text gives null, also with ANSI mode on.
    """
    s = F.trim(_col(text))
    with_zone = F.when(s.rlike(ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    # A time alone would be read as one of today.
    return F.when(s.rlike(r"^[+-]?\d{4,6}-"), F.try_to_timestamp(with_zone))


def parse_utc_local(text: Column | str, patterns: tuple[str, ...]) -> Column:
    """Parse zone-less text with the first matching pattern, read as UTC."""
    s = _col(text)
    return F.coalesce(*[F.try_to_timestamp(F.concat(s, F.lit(" +0000")),
                                           F.lit(p + " Z")) for p in patterns])


def start_of_month(year: Column | str, month: Column | str) -> Column:
    return F.make_date(_col(year), _col(month), F.lit(1))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _col(d)
    return F.date_sub(c, F.weekday(c))
