"""Parsing the exports' ISO-8601 text timestamps and doing UTC calendar math.

Timestamps inside records stay text in the warehouse. When a job needs an
instant, a value counts only if it is exactly ``YYYY-MM-DDTHH:MM:SS`` with an
optional 1-6 digit fraction and a ``Z`` suffix, and names a real calendar
time; anything else (other offsets, spaces, ``0000-00-00T00:00:00Z``) becomes
null instead of failing the job. Calendar math works on UTC dates derived
without the session time zone, so results do not move with configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
# 'X' reads the trailing Z as offset zero, so the instant is UTC in any session time zone.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: str | Column) -> Column:
    """The UTC instant of an export timestamp, or null when it is not a valid one."""
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c, F.lit(ISO_UTC_FORMAT)))


def utc_date_of_text(text: str | Column) -> Column:
    """The UTC calendar date of an export timestamp (null when unparseable)."""
    text = _col(text)
    return F.when(parse_utc(text).isNotNull(), F.substring(text, 1, 10).cast("date"))


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when end is earlier)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_monday(d: str | Column) -> Column:
    """The Monday of a date's week (ISO weeks start on Monday)."""
    d = _col(d)
    # dayofweek: Sunday=1 ... Saturday=7, so Monday is 0 days back and Sunday 6.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
