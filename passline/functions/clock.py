"""Time parsing, local-time conversion and time-bucket labels.

All functions return Spark ``Column`` expressions built from built-ins, so they
stay inside whole-stage code generation. None depends on the session time zone:
local time is always computed for an explicit zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from passline import DEFAULT_TZ

# Instant text: date, 'T' or space, time with optional fraction, then an offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Wall-clock text: the same, with the offset optional (it is discarded).
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_WALL_CLOCK_PART = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col, strict: bool = False) -> Column:
    """Offset text to an instant (``timestamp``); text that does not parse gives NULL.

    The offset is honoured: ``+07:00`` and ``Z`` forms of one instant are equal.
    Impossible dates (``2024-02-30``) give NULL too. With ``strict``, text that
    does not parse fails the job instead (NULL stays NULL).
    """
    c = _c(col)
    parsed = F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))
    if strict:
        return F.when(c.isNotNull() & parsed.isNull(),
                      F.raise_error(F.concat(F.lit("unparsable instant: "), c))).otherwise(parsed)
    return parsed


def is_instant_text(col) -> Column:
    """True when the text is a valid instant, as :func:`parse_instant` reads it."""
    return parse_instant(col).isNotNull()


def parse_wall_clock(col) -> Column:
    """Text to a wall-clock time (``timestamp_ntz``): the written date and time, offset discarded."""
    c = _c(col)
    part = F.regexp_extract(c, _WALL_CLOCK_PART, 1)
    return F.when(c.rlike(WALL_CLOCK_PATTERN), part.try_cast("timestamp_ntz"))


def _local_micros(ts, tz: str) -> Column:
    """Local wall-clock time as microseconds since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_c(ts), tz))


def to_local(ts, tz: str = DEFAULT_TZ) -> Column:
    """An instant as local wall-clock time (``timestamp_ntz``) in ``tz``, whatever the session's zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr("INTERVAL '0.000001' SECOND") * _local_micros(ts, tz)


def local_date(ts, tz: str = DEFAULT_TZ) -> Column:
    """The local calendar date of an instant in ``tz``."""
    return F.to_date(to_local(ts, tz))


def local_hour(ts, tz: str = DEFAULT_TZ) -> Column:
    return F.hour(to_local(ts, tz))


def bucket_label(wall, minutes: int = 5) -> Column:
    """``HH:mm - HH:mm`` of the left-closed bucket holding a wall-clock time.

    Buckets of ``minutes`` start on the hour; the last of the day is ``23:55 - 00:00``.
    """
    w = _c(wall)
    h = F.hour(w)
    start = F.minute(w) - F.pmod(F.minute(w), F.lit(minutes))
    end = start + F.lit(minutes)
    return F.format_string(
        "%02d:%02d - %02d:%02d", h, start, F.pmod(h + F.floor(end / 60), F.lit(24)), F.pmod(end, F.lit(60))
    )


def hour_label(wall) -> Column:
    """``HH:00 - HH:00`` of the hour holding a wall-clock time, both hours padded; 23 gives ``23:00 - 00:00``."""
    h = F.hour(_c(wall))
    return F.format_string("%02d:00 - %02d:00", h, F.pmod(h + 1, F.lit(24)))


def label_to_hour(label) -> Column:
    """A five-minute label to its hour label with the end hour unpadded.

    ``08:05 - 08:10`` gives ``08:00 - 9:00`` and ``23:55 - 00:00`` gives ``23:00 - 0:00``.
    """
    lab = _c(label)
    start = F.substring(lab, 1, 2)
    end = F.pmod(start.cast("int") + 1, F.lit(24)).cast("string")
    return F.concat(start, F.lit(":00 - "), end, F.lit(":00"))


def utc_offset_text(ts, tz: str = DEFAULT_TZ) -> Column:
    """``+HH:MM`` offset of ``tz`` at an instant."""
    c = _c(ts)
    minutes = ((F.unix_micros(F.from_utc_timestamp(c, tz)) - F.unix_micros(c)) / 60_000_000).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.format_string("%s%02d:%02d", sign, F.floor(a / 60), F.pmod(a, F.lit(60)))


def format_instant(ts, tz: str = DEFAULT_TZ) -> Column:
    """Local time with offset and six fraction digits: ``2024-03-14 11:53:29.142810+07:00``."""
    c = _c(ts)
    seconds = F.substring(to_local(c, tz).cast("string"), 1, 19)
    return F.concat(seconds, F.format_string(".%06d", F.pmod(F.unix_micros(c), F.lit(1_000_000))), utc_offset_text(c, tz))


def interval_micros(col) -> Column:
    """A day-time interval as whole microseconds (bigint), computed exactly."""
    c = _c(col)
    whole = (F.extract(F.lit("DAY"), c).cast("bigint") * 86400 + F.extract(F.lit("HOUR"), c).cast("bigint") * 3600
             + F.extract(F.lit("MINUTE"), c).cast("bigint") * 60)
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def interval_seconds(col) -> Column:
    """A day-time interval as seconds (double), microseconds included."""
    return interval_micros(col) / F.lit(1_000_000.0)


def zero_interval() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0))


# ---------------------------------------------------------------- driver-side literals


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value) -> dt.datetime:
    """An aware datetime from an aware datetime or ISO text with an offset."""
    if isinstance(value, dt.datetime):
        result = value
    else:
        result = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if result.tzinfo is None:
        raise ValueError(f"instant {value!r} has no offset")
    return result


def instant_lit(value) -> Column:
    return F.lit(as_instant(value).astimezone(dt.timezone.utc)).cast("timestamp")


def day_bounds(date, tz: str = DEFAULT_TZ) -> tuple[dt.datetime, dt.datetime]:
    """Local midnight of ``date`` and of the next day, as aware instants: a half-open day."""
    d = as_date(date)
    zone = ZoneInfo(tz)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=zone)
    nxt = d + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return start, end


def business_day_bounds(date, tz: str = DEFAULT_TZ) -> tuple[dt.datetime, dt.datetime]:
    """Local 06:00:00 to 23:59:59.999999 of ``date``, both inclusive."""
    d = as_date(date)
    zone = ZoneInfo(tz)
    return (
        dt.datetime(d.year, d.month, d.day, 6, tzinfo=zone),
        dt.datetime(d.year, d.month, d.day, 23, 59, 59, 999999, tzinfo=zone),
    )


def text_dates(start: dt.datetime, end: dt.datetime) -> tuple[str, str]:
    """First date, and the day after the last, that instant text of ``[start, end]`` can begin with.

    Text is written in some offset within a day of UTC, so its written date lies
    within a day of the UTC date.
    """
    first = start.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)
    after = end.astimezone(dt.timezone.utc).date() + dt.timedelta(days=2)
    return first.isoformat(), after.isoformat()
