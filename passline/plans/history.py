"""Corrections of published history, and reports that bring the feeds together per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.operators.filters import by_camera
from passline.operators.readings import with_names
from passline.plans import daily, demographics, dwell, monitoring, reports
from passline.plans.monitoring import DEFAULT_AS_OF
from passline.schemas import SENSOR
from passline.session import materialize, run_folder
from passline.sources import sinks, tables

ZONE_DAY = ["date", "client_id", "zone_id"]
PEAK_KEY = ["date", "client_id", "zone_id", "hour", "gender"]


def hourly_entries(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """People entering each zone per local hour, from counters that add up over a sensor's day.

    An hour gets what its sensor's total rose by since the last hour with readings, so people counted while a sensor
    was silent fall in the hour of its next reading. Only one row per sensor and hour is put in order.
    """
    far = by_camera(readings, "far").where(F.col("visitor_in").isNotNull() & F.col("recording_time").isNotNull())
    hours = far.groupBy(clock.local_date("recording_time", tz).alias("date"), clock.local_hour("recording_time", tz).alias("hour"), *SENSOR).agg(
        F.greatest(F.max("visitor_in"), F.lit(0)).alias("_top"))
    day = Window.partitionBy("date", *SENSOR).orderBy("hour")
    total = F.max("_top").over(day.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.max("_top").over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return hours.withColumn("_new", total - before).groupBy("date", "hour", "client_id", "zone_id").agg(
        F.sum("_new").cast("bigint").alias("entries"))


def changed_peaks(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly peaks whose figure at the end of their day differs from that of all readings.

    A reading whose arrival time is unknown counts as late. A count is NULL where that set has no row.
    """
    def peaks(some: DataFrame, name: str) -> DataFrame:
        return monitoring.hourly_peaks_rows(monitoring.zone_peaks_by_device(some, None, None, tz)).withColumnRenamed("count", name)

    in_time = readings.where(clock.local_date("created_at", tz) <= clock.local_date("recording_time", tz))
    published, final = peaks(in_time, "published_count"), peaks(readings, "final_count")
    # Both sets' counts are gathered per key, which matches NULL genders too.
    both = published.withColumn("final_count", F.lit(None).cast("bigint")).unionByName(
        final.withColumn("published_count", F.lit(None).cast("bigint")))
    return (both.groupBy(*PEAK_KEY).agg(F.max("published_count").alias("published_count"), F.max("final_count").alias("final_count"))
            .where(~F.col("published_count").eqNullSafe(F.col("final_count"))))


def zone_day_report(readings: DataFrame, crossings: DataFrame, profiles: DataFrame, clients: DataFrame, zones: DataFrame,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """One line per zone and local date across all feeds; a feed without rows gives NULL in its columns."""
    parts = [
        reports.zone_entries(readings, None, None, tz),
        reports.busiest_bucket_per_zone(readings, None, None, tz).select(*ZONE_DAY, F.col("people").alias("peak_people")),
        dwell.dwell_pairs_all_days(crossings, tz).groupBy(*ZONE_DAY).agg(F.avg("dwell").alias("mean_dwell")),
        profiles.where(F.col("date").isNotNull()).groupBy(*ZONE_DAY).agg(
            F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("gender") == "female").alias("female_profiles"),
            F.percentile("age", 0.5).alias("median_age")),
        profiles.where(F.col("emotion").isNotNull() & F.col("date").isNotNull()).groupBy(*ZONE_DAY, "emotion").count()
        .groupBy(*ZONE_DAY).agg(F.min(F.struct(-F.col("count"), "emotion"))["emotion"].alias("top_emotion")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, ZONE_DAY, "full_outer")
    return with_names(out, clients, zones).select(
        "date", "client_id", "client_name", "zone_id", "zone_name", "entries", "peak_people", "mean_dwell", "profiles",
        "female_profiles", "median_age", "top_emotion")


# -------------------------------------------------------------------------- jobs over a folder


def run_hourly_entries(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """People entering each zone per local hour of every date."""
    return hourly_entries(monitoring.read_counters(spark, tables_dir), tz)


def run_zone_day_report(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily line of every zone across the three feeds."""
    profiles = materialize(demographics.track_profiles(demographics.read_detections(spark, tables_dir)))
    return zone_day_report(monitoring.read_counters(spark, tables_dir), dwell.read_crossings(spark, tables_dir), profiles,
                           tables.clients(spark, tables_dir), tables.zones(spark, tables_dir), tz)


def run_restate_hourly_peaks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, history: str | None = None,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """Lists published hourly peaks that late readings changed, and replaces their dates in the history."""
    readings = monitoring.read_counters(spark, tables_dir)
    changed = materialize(changed_peaks(readings, tz))
    final = monitoring.hourly_peaks_history(readings, tables.clients(spark, tables_dir), tables.zones(spark, tables_dir), None, None, as_of, tz)
    sinks.write_history(final.join(changed.select("date").distinct(), "date", "left_semi"), history or run_folder(spark, "hourly_peaks"))
    return changed.select(*PEAK_KEY, "published_count", "final_count")


def run_history_rebuild(spark: SparkSession, tables_dir: str, first=None, last=None, as_of=DEFAULT_AS_OF, folder: str | None = None,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """Rebuilds the daily state, hourly peaks and demographics history from ``first`` to ``last``.

    None leaves that side open; without both, the dates are those that get rows in any of the three tables. Each date's rows replace those stored,
    also when there are none now. Returns per table and date what was stored.
    """
    folder = folder or run_folder(spark, "history")
    readings, clients, zones = monitoring.read_counters(spark, tables_dir, first, last, tz), tables.clients(spark, tables_dir), tables.zones(spark, tables_dir)
    profiles = demographics.track_profiles(demographics.read_detections(spark, tables_dir), as_of)
    rebuilt = {
        "daily_state": daily.daily_state_history(readings, dwell.read_crossings(spark, tables_dir), clients, zones, first, last, as_of, tz),
        "hourly_peaks": monitoring.hourly_peaks_history(readings, clients, zones, first, last, as_of, tz),
        "daily_demographics": demographics.demographics_history(profiles, clients, zones, first, last, as_of),
    }
    rebuilt = {name: materialize(rows) for name, rows in rebuilt.items()}
    dates = None
    if first is None and last is None:
        dates = {r.date for rows in rebuilt.values() for r in rows.select("date").distinct().collect()}
    stored = None
    for name, rows in rebuilt.items():
        sinks.write_period(rows, f"{folder}/{name}", first, last, dates=dates)
        dwelt = F.count("avg_dwell_time") if "avg_dwell_time" in rows.columns else F.lit(0).cast("bigint")
        counted = rows.groupBy(F.lit(name).alias("table_name"), "date").agg(
            F.count(F.lit(1)).alias("history_rows"), F.sum("count").alias("total_count"), dwelt.alias("dwell_rows"))
        stored = counted if stored is None else stored.unionByName(counted)
    return stored


# -------------------------------------------------------------------------- reference SQL

HOURLY_ENTRIES_SQL = f"""WITH r AS (
  SELECT client_id, device_id, zone_id, visitor_in, {monitoring._q.local(monitoring._q.instant('recording_time'))} AS t
  FROM counter_readings WHERE camera_type = 'far' AND visitor_in IS NOT NULL
), h AS (
  SELECT CAST(t AS DATE) AS date, hour(t) AS hour, client_id, device_id, zone_id, max(visitor_in) AS top
  FROM r WHERE t IS NOT NULL GROUP BY ALL
), e AS (
  SELECT *, (SELECT greatest(max(top), 0) FROM h b WHERE b.date = h.date AND b.client_id = h.client_id AND b.device_id = h.device_id
              AND b.zone_id = h.zone_id AND b.hour <= h.hour)
          - (SELECT greatest(coalesce(max(top), 0), 0) FROM h b WHERE b.date = h.date AND b.client_id = h.client_id
              AND b.device_id = h.device_id AND b.zone_id = h.zone_id AND b.hour < h.hour) AS entered
  FROM h
)
SELECT date, CAST(hour AS INTEGER) AS hour, client_id, zone_id, CAST(sum(entered) AS BIGINT) AS entries FROM e GROUP BY ALL"""
