"""Staffing forecast: how many people will enter each zone in every hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.plans import history, monitoring
from passline.session import materialize

ZONE = ["client_id", "zone_id"]


def hourly_forecast(entries: DataFrame, weeks: int = 4) -> DataFrame:
    """Expected entries per zone, local hour and date: for the week after the last date of ``entries``, and for the last week itself as a test.

    The forecast for an hour lies halfway between the mean and the median of that hour over up to ``weeks`` weeks, on dates on which any zone has a row. The median keeps a
    single event or a dead sensor from moving it; the mean keeps rare visitors from being forgotten. The test week is forecast from earlier dates only, next to its ``actual`` entries.
    An hour without a row has no entries, and a zone without earlier dates is expected to have none.

    The grid holds one row per zone, hour and date of those weeks, so it doesn't grow with the readings.
    """
    entries = materialize(entries)
    dates = sorted(r.date for r in entries.select("date").distinct().collect())
    if not dates:
        return entries.select("date", "hour", *ZONE, F.lit(0.0).alias("expected"), F.col("entries").alias("actual"))
    last, week = dates[-1], dt.timedelta(days=7)

    def usual(until: dt.date, name: str) -> list:
        """The forecast from known dates up to ``until``."""
        known = F.col("date").isin([d for d in dates if until - weeks * week < d <= until])
        seen = F.when(known, F.col("entries"))
        return [F.coalesce((F.avg(seen) + F.percentile(seen, 0.5)) / 2, F.lit(0.0)).alias(name)]

    zones = entries.select(*ZONE).distinct()
    days = lambda some: F.explode(F.array(*[F.lit(d) for d in some])).alias("date")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    past = [d for d in dates if last - (weeks + 1) * week < d]
    grid = zones.select("*", days(past)).select("*", hours).join(entries, ["date", "hour", *ZONE], "left").na.fill(0, ["entries"])
    expected = grid.groupBy(*ZONE, "hour").agg(*usual(last - week, "_test"), *usual(last, "_next"))
    wanted = expected.select("*", days([last + dt.timedelta(days=i) for i in range(-6, 8)])).join(entries, ["date", "hour", *ZONE], "left")
    test = F.col("date") <= F.lit(last)
    return wanted.select("date", "hour", *ZONE, F.when(test, F.col("_test")).otherwise(F.col("_next")).alias("expected"),
                         F.when(test, F.coalesce("entries", F.lit(0).cast("bigint"))).alias("actual"))


def run_hourly_entries_forecast(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The coming week's expected entries per zone and hour, with a test on the last known week."""
    return hourly_forecast(history.hourly_entries(monitoring.read_counters(spark, tables_dir), tz))
