"""Derived reports over the zone state and zone peaks of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.plans import monitoring
from passline.plans.monitoring import _winning_in_sql, _winning_peak_sql
from passline.plans.monitoring import FIRST_DATE, LAST_DATE
from passline.sources import tables


def busiest_bucket_per_zone(readings: DataFrame, first=FIRST_DATE, last=LAST_DATE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per zone and local date, the five-minute bucket with the most people, summed over devices and genders.

    Ties go to the earliest bucket; the pick is a ``min(struct)`` aggregate, not a sort.
    """
    peaks = monitoring.zone_peaks_by_device(readings, first, last, tz)
    per_bucket = peaks.groupBy("date", "client_id", "zone_id", "hour").agg(F.sum("count").alias("people"))
    best = per_bucket.groupBy("date", "client_id", "zone_id").agg(
        F.min(F.struct((-F.col("people")).alias("_neg"), F.col("hour"))).alias("_b"))
    return best.select("date", "client_id", "zone_id", F.col("_b.hour").alias("hour"),
                       (-F.col("_b._neg")).cast("bigint").alias("people"))


def zone_entries(readings: DataFrame, first=FIRST_DATE, last=LAST_DATE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Entries per date, client and zone from the zone state, devices and genders summed."""
    state = monitoring.zone_state_by_device(readings, first, last, tz)
    return state.groupBy("date", "client_id", "zone_id").agg(F.sum("count").cast("bigint").alias("entries"))


def top_zones_by_entries(readings: DataFrame, k: int = 3, first=FIRST_DATE, last=LAST_DATE,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """For each client and date, the ``k`` zones with the most entries (ties to the smaller zone id).

    The window runs over one row per zone of a client-day, already aggregated,
    and the rank filter lets Spark keep only the top rows per partition.
    """
    e = zone_entries(readings, first, last, tz)
    w = Window.partitionBy("date", "client_id").orderBy(F.desc("entries"), F.asc("zone_id"))
    return (e.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", "client_id", "rank", "zone_id", "entries"))


def daily_entries_by_client(readings: DataFrame, clients: DataFrame, first=FIRST_DATE, last=LAST_DATE,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """Female and male entries per client and local date, summed over its zones' zone state."""
    state = monitoring.zone_state_by_device(readings, first, last, tz)
    g = state.groupBy("date", "client_id", "gender").agg(F.sum("count").cast("bigint").alias("entries"))
    c = clients.select(F.col("id").alias("_cid"), F.col("name").alias("client_name"))
    g = g.join(c, g["client_id"] == c["_cid"], "left").drop("_cid")
    return g.select("date", "client_id", "client_name", "gender", "entries")


def peak_hour_per_zone(readings: DataFrame, first=None, last=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per zone and local date, the hour whose hourly peaks (female plus male, devices together) are highest.

    ``people`` is the sum over genders of the hour's maximum five-minute peak;
    ties go to the earliest hour.
    """
    hourly = monitoring.hourly_peaks_rows(monitoring.zone_peaks_by_device(readings, first, last, tz))
    per_hour = hourly.groupBy("date", "client_id", "zone_id", "hour").agg(F.sum("count").alias("people"))
    best = per_hour.groupBy("date", "client_id", "zone_id").agg(
        F.min(F.struct((-F.col("people")).alias("_neg"), F.col("hour"))).alias("_b"))
    return best.select("date", "client_id", "zone_id", F.col("_b.hour").alias("hour"),
                       (-F.col("_b._neg")).cast("bigint").alias("people"))


def run_peak_hour_per_zone(spark: SparkSession, tables_dir: str, first=None, last=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The hour with the highest hourly peaks per zone and local date, for all dates unless some are given."""
    return peak_hour_per_zone(monitoring.read_counters(spark, tables_dir, first, last, tz), first, last, tz)


def run_busiest_bucket_per_zone(spark: SparkSession, tables_dir: str, first=FIRST_DATE, last=LAST_DATE,
                                tz: str = DEFAULT_TZ) -> DataFrame:
    """The five-minute bucket with the most people per zone and local date."""
    return busiest_bucket_per_zone(monitoring.read_counters(spark, tables_dir, first, last, tz), first, last, tz)


def run_top_zones_by_entries(spark: SparkSession, tables_dir: str, first=FIRST_DATE, last=LAST_DATE, k: int = 3,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``k`` zones with the most entries per client and local date."""
    return top_zones_by_entries(monitoring.read_counters(spark, tables_dir, first, last, tz), k, first, last, tz)


def run_daily_entries_by_client(spark: SparkSession, tables_dir: str, first=FIRST_DATE, last=LAST_DATE,
                                tz: str = DEFAULT_TZ) -> DataFrame:
    """Female and male entries per client and local date."""
    return daily_entries_by_client(monitoring.read_counters(spark, tables_dir, first, last, tz),
                                   tables.clients(spark, tables_dir), first, last, tz)


# -------------------------------------------------------------------------- reference SQL

_PERIOD = (FIRST_DATE, LAST_DATE)
_COUNT_SQL = "CAST(CASE WHEN v >= 0 THEN v ELSE 0 END AS BIGINT)"

BUSIEST_BUCKET_PER_ZONE_SQL = f"""WITH {_winning_peak_sql(*_PERIOD)},
b AS (SELECT date, client_id, zone_id, hour, sum({_COUNT_SQL}) AS people FROM g GROUP BY ALL)
SELECT date, client_id, zone_id, hour, CAST(people AS BIGINT) AS people FROM (
  SELECT *, row_number() OVER (PARTITION BY date, client_id, zone_id ORDER BY people DESC, hour) AS rn FROM b)
WHERE rn = 1"""

TOP_ZONES_BY_ENTRIES_SQL = f"""WITH {_winning_in_sql(*_PERIOD)},
e AS (SELECT date, client_id, zone_id, CAST(sum({_COUNT_SQL}) AS BIGINT) AS entries FROM g GROUP BY ALL)
SELECT date, client_id, CAST(rank AS INTEGER) AS rank, zone_id, entries FROM (
  SELECT *, row_number() OVER (PARTITION BY date, client_id ORDER BY entries DESC, zone_id) AS rank FROM e)
WHERE rank <= 3"""

DAILY_ENTRIES_BY_CLIENT_SQL = f"""WITH {_winning_in_sql(*_PERIOD)}
SELECT g.date, g.client_id, c.name AS client_name, CASE WHEN v >= 0 THEN src END AS gender,
       CAST(sum({_COUNT_SQL}) AS BIGINT) AS entries
FROM g LEFT JOIN client_master c ON c.id = g.client_id GROUP BY ALL"""

PEAK_HOUR_PER_ZONE_SQL = f"""WITH {_winning_peak_sql('1900-01-01', '2999-12-31')},
h AS (
  SELECT date, client_id, zone_id,
         substr(hour, 1, 2) || ':00 - ' || CAST((CAST(substr(hour, 1, 2) AS INTEGER) + 1) % 24 AS VARCHAR) || ':00'
           AS hour, CASE WHEN v >= 0 THEN src END AS gender, {_COUNT_SQL} AS count
  FROM g
), m AS (SELECT date, client_id, zone_id, hour, gender, max(count) AS count FROM h GROUP BY ALL),
p AS (SELECT date, client_id, zone_id, hour, sum(count) AS people FROM m GROUP BY ALL)
SELECT date, client_id, zone_id, hour, CAST(people AS BIGINT) AS people FROM (
  SELECT *, row_number() OVER (PARTITION BY date, client_id, zone_id ORDER BY people DESC, hour) AS rn FROM p)
WHERE rn = 1"""
