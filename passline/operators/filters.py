"""Row filters: camera kind, time windows, local days and identifier checks.

Time windows compare instants, never text. Where the input still holds raw
time text, :func:`text_on_dates` adds a coarse range of dates on the text
that Parquet can evaluate against row-group statistics, so unrelated days are
skipped at the scan; the exact instant filter follows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions.labels import is_digits


def by_camera(df: DataFrame, kind: str) -> DataFrame:
    """Rows of one camera kind, compared exactly (``far`` or ``near``)."""
    return df.where(F.col("camera_type") == F.lit(kind))


def in_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose instant lies in ``[start, end]``, both ends inclusive. NULL is outside."""
    return df.where(F.col(col).between(clock.instant_lit(start), clock.instant_lit(end)))


def on_local_date(df: DataFrame, col: str, date, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows whose instant falls on local ``date`` in ``tz``: a half-open range on the column itself."""
    start, end = clock.day_bounds(date, tz)
    c = F.col(col)
    return df.where((c >= clock.instant_lit(start)) & (c < clock.instant_lit(end)))


def on_local_dates(df: DataFrame, col: str, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows whose instant falls on a local date from ``first`` to ``last``, inclusive; None leaves that side open.

    Rows without an instant are on no date.
    """
    c = F.col(col)
    out = df.where(c.isNotNull())
    if first is not None:
        out = out.where(c >= clock.instant_lit(clock.day_bounds(first, tz)[0]))
    return out if last is None else out.where(c < clock.instant_lit(clock.day_bounds(last, tz)[1]))


def business_day(df: DataFrame, col: str, date, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows whose instant lies in local 06:00:00 to 23:59:59.999999 of ``date``."""
    start, end = clock.business_day_bounds(date, tz)
    return in_range(df, col, start, end)


def trailing_window(df: DataFrame, col: str, as_of, minutes: int = 5) -> DataFrame:
    """Rows in ``(t - minutes, t]`` where ``t`` is ``as_of`` truncated to the whole minute."""
    t = clock.as_instant(as_of).replace(second=0, microsecond=0)
    lo = t - dt.timedelta(minutes=minutes)
    c = F.col(col)
    return df.where((c > clock.instant_lit(lo)) & (c <= clock.instant_lit(t)))


def numeric_ids(df: DataFrame, col: str) -> DataFrame:
    """Rows whose id is one or more ASCII digits; NULL, ``-1``, ``n/a`` and ``1.0`` drop out."""
    return df.where(is_digits(col))


def text_on_dates(df: DataFrame, text_col: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Coarse, pushdown-friendly pre-filter on raw time text for the instants ``[start, end]``.

    Keeps any text whose written date could belong to the window under any
    offset within a day of UTC. It never drops a row the exact filter keeps.
    """
    first, after = clock.text_dates(start, end)
    return df.where((F.col(text_col) >= first) & (F.col(text_col) < after))


def text_on_local_date(df: DataFrame, text_col: str, date, tz: str = DEFAULT_TZ) -> DataFrame:
    start, end = clock.day_bounds(date, tz)
    return text_on_dates(df, text_col, start, end)


def split_activity(df: DataFrame, genders=("female", "male"), kind_col: str = "activity", entry: str = "in",
                   exit: str = "out") -> tuple[DataFrame, DataFrame]:
    """Rows of the given genders split into entries and exits, kinds compared exactly."""
    rows = df.where(F.col("gender").isin(*genders))
    return rows.where(F.col(kind_col) == F.lit(entry)), rows.where(F.col(kind_col) == F.lit(exit))


def order_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ascending order on ``columns`` with NULLs last, for display and export only.

    A global sort is a range shuffle; reports themselves never depend on row order.
    """
    return df.orderBy(*[F.asc_nulls_last(c) for c in columns])
