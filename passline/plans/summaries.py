"""Reports over ranges of dates, answered from small stored summaries of each zone's days.

A day's summary holds its number of entry/exit pairs, a quantile sketch of their dwell and a set sketch of the tracks seen. Sketches can be merged, so a week
or any other range needs no old events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.plans import demographics, dwell
from passline.schemas import TRACK
from passline.session import run_folder
from passline.sources import sinks

ZONE_DAY = ["date", "client_id", "zone_id"]
SUMMARY_SCHEMA = "date date, client_id bigint, zone_id bigint, pairs bigint, dwell_sketch binary, track_sketch binary"
#: Size of a quantile sketch: ranks are off by less than half a percent of the pairs, and not at all for fewer pairs than this.
DWELL_K = 1000
#: Binary logarithm of the tracks a set sketch keeps: estimates are off by about 0.8%, and not at all for fewer tracks.
TRACK_LG_K = 14


def day_summaries(crossings: DataFrame, detections: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One summary per zone and date with a first-in first-out pair or a track of either camera kind.

    Both sketches are combined in every task before the shuffle, so a busy zone sends as little as a quiet one.
    """
    pairs = dwell.dwell_pairs_all_days(crossings, tz).groupBy(*ZONE_DAY).agg(
        F.count(F.lit(1)).alias("pairs"), F.kll_sketch_agg_double(clock.interval_seconds("dwell"), F.lit(DWELL_K)).alias("dwell_sketch"))
    tracks = demographics.sightings(detections).groupBy(*ZONE_DAY).agg(
        F.theta_sketch_agg(F.xxhash64(*TRACK), TRACK_LG_K).alias("track_sketch"))
    return pairs.join(tracks, ZONE_DAY, "full_outer").withColumn("pairs", F.coalesce("pairs", F.lit(0).cast("bigint")))


def store_summaries(summaries: DataFrame, store: str) -> None:
    """Replaces the stored summaries of the dates given; other dates stay."""
    sinks.write_history(summaries, store)


def read_summaries(spark: SparkSession, store: str, first=None, last=None) -> DataFrame:
    """Stored summaries of dates from ``first`` to ``last``; None leaves that side open."""
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(store)
    for bound, ok in ((first, F.col("date").__ge__), (last, F.col("date").__le__)):
        rows = rows if bound is None else rows.where(ok(F.lit(clock.as_date(bound))))
    return rows


def trailing_report(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per zone and date with a summary: typical dwell, distinct tracks and recurring tracks of the ``days`` that end there.

    ``recurring_tracks`` were seen on the date and on an earlier one of its window, such as fixtures taken for people. Dwell is in seconds, NULL without pairs.
    """
    ends = summaries.select(*ZONE_DAY).withColumn("_end", F.col("date")).drop("date")
    windows = summaries.withColumn("_end", F.explode(F.sequence("date", F.date_add("date", days - 1)))).join(ends, ["_end", "client_id", "zone_id"])
    today = F.col("date") == F.col("_end")
    merged = windows.groupBy("_end", "client_id", "zone_id").agg(
        F.sum("pairs").alias("pairs"), F.kll_merge_agg_double("dwell_sketch", F.lit(DWELL_K)).alias("_dwell"),
        F.theta_union_agg("track_sketch", TRACK_LG_K).alias("_tracks"),
        F.theta_union_agg(F.when(today, F.col("track_sketch")), TRACK_LG_K).alias("_today"),
        F.theta_union_agg(F.when(~today, F.col("track_sketch")), TRACK_LG_K).alias("_earlier"))
    quantile = lambda q: F.when(F.col("pairs") > 0, F.kll_sketch_get_quantile_double("_dwell", F.lit(q)))
    return merged.select(
        F.col("_end").alias("date"), "client_id", "zone_id", "pairs", quantile(0.5).alias("dwell_p50"), quantile(0.9).alias("dwell_p90"),
        F.theta_sketch_estimate("_tracks").cast("double").alias("tracks"),
        F.theta_sketch_estimate(F.theta_intersection("_today", "_earlier")).cast("double").alias("recurring_tracks"))


def run_trailing_week_report(spark: SparkSession, tables_dir: str, first=None, last=None, store: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stores the summaries of all dates, then answers the trailing week of every date from ``first`` to ``last`` from these alone."""
    store = store or run_folder(spark, "day_summaries")
    store_summaries(day_summaries(dwell.read_crossings(spark, tables_dir), demographics.read_detections(spark, tables_dir), tz), store)
    report = trailing_report(read_summaries(spark, store))
    for bound, ok in ((first, F.col("date").__ge__), (last, F.col("date").__le__)):
        report = report if bound is None else report.where(ok(F.lit(clock.as_date(bound))))
    return report
