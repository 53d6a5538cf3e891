"""Date and time-of-day column functions.

Dates arrive as ISO text (``2021-09-11T00:00:00.000``) mixed with junk;
times arrive as ``H:mm``, ``HH:mm:ss`` or ``h:mm AM``.  Times are parsed on
their own (never together with a date) so no time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlog.functions.text import _col

# ISO date, optionally followed by T and a time of day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
# 24-hour clock, one or two hour digits, optional seconds.
CLOCK_24_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"
# 12-hour clock with AM or PM in any case after one space.
CLOCK_12_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])\z"

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def parse_date(c, formats: tuple[str, ...] = ()) -> Column:
    """ISO date text -> timestamp without zone; anything else -> null.

    Impossible days such as ``2019-02-30`` give null.  Extra ``formats``
    (Spark datetime patterns) are tried in order after the ISO form.
    Already-typed timestamp columns should not be passed through here.
    """
    c = _col(c)
    parsed = F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("timestamp_ntz"))
    extra = [F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats]
    return F.coalesce(parsed, *extra) if extra else parsed


def year_month(c) -> Column:
    """Month period text such as ``2021-09``."""
    return F.date_format(_col(c), "yyyy-MM")


def month_name(c) -> Column:
    """Full English month name (``September``)."""
    return F.date_format(_col(c), "MMMM")


def time_seconds(c) -> Column:
    """Seconds since midnight for a valid time text, else null."""
    c = _col(c)
    h24 = F.regexp_extract(c, CLOCK_24_PATTERN, 1)
    m24 = F.regexp_extract(c, CLOCK_24_PATTERN, 2)
    s24 = F.regexp_extract(c, CLOCK_24_PATTERN, 4)
    as_24 = (h24.cast("int") * 3600 + m24.cast("int") * 60
             + F.when(s24 != "", s24.cast("int")).otherwise(0))
    h12 = F.regexp_extract(c, CLOCK_12_PATTERN, 1).cast("int")
    m12 = F.regexp_extract(c, CLOCK_12_PATTERN, 2).cast("int")
    pm = F.upper(F.regexp_extract(c, CLOCK_12_PATTERN, 3)) == "PM"
    hour12 = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    as_12 = hour12 * 3600 + m12 * 60
    return (F.when(c.rlike(CLOCK_24_PATTERN), as_24)
            .when(c.rlike(CLOCK_12_PATTERN), as_12))


def parse_time(c) -> Column:
    """Mixed-format time text -> ``HH:mm:ss``; bad input -> null."""
    secs = time_seconds(c)
    return F.when(secs.isNotNull(), F.format_string(
        "%02d:%02d:%02d", F.floor(secs / 3600), F.floor(F.pmod(secs, 3600) / 60),
        F.pmod(secs, 60)))


def hour_of(time_text) -> Column:
    """Hour 0-23 from an ``HH:mm:ss`` text produced by :func:`parse_time`."""
    return F.substring(_col(time_text), 1, 2).cast("int")


def time_12h(time_text) -> Column:
    """Zero-padded 12-hour text such as ``09:05 AM`` from ``HH:mm:ss``."""
    t = _col(time_text)
    hour = hour_of(t)
    h12 = F.when(F.pmod(hour, 12) == 0, 12).otherwise(F.pmod(hour, 12))
    suffix = F.when(hour < 12, "AM").otherwise("PM")
    return F.when(t.isNotNull(),
                  F.format_string("%02d:%s %s", h12, F.substring(t, 4, 2), suffix))


def day_part(time_text, as_written: bool = False) -> Column:
    """Label the part of the day from an ``HH:mm:ss`` time.

    Default ranges: Night 23-06, Morning 07-10, Midday 11-13, Afternoon
    14-18, Evening 19-22.  ``as_written=True`` reproduces the notebook's
    branch order, which only ever yields Night (23 and 0-6) and Morning.
    """
    hour = hour_of(time_text)
    if as_written:
        return (F.when(hour.isNull(), None)
                .when((hour >= 23) | (hour <= 6), "Night")
                .otherwise("Morning"))
    return (F.when(hour.isNull(), None)
            .when((hour >= 23) | (hour <= 6), "Night")
            .when(hour <= 10, "Morning")
            .when(hour <= 13, "Midday")
            .when(hour <= 18, "Afternoon")
            .otherwise("Evening"))
