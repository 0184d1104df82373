"""One entry point for landing an arrival window of any feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passline import DEFAULT_TZ
from passline.plans import daily, demographics, monitoring
from passline.sources import sinks


def ingest(spark: SparkSession, items: DataFrame, feed: str, start, end, target: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Lands one arrival window ``[start, end]`` of a feed's items, as each feed is landed.

    * ``counter_readings``: far-camera items, typed, appended to the readings
      store (items with a missing count go to ``{target}_quarantine``);
    * ``crossings``: items of any camera, typed, replacing the staging table;
    * ``detections``: near-camera items, typed, replacing the staging table.

    Returns the landed table.
    """
    if feed == "counter_readings":
        return monitoring.ingest_counters(spark, items, target, f"{target.rstrip('/')}_quarantine", start, end, tz)
    if feed == "crossings":
        sinks.replace(daily.stage_crossings(items, start, end), target)
    elif feed == "detections":
        sinks.replace(demographics.stage_detections(items, start, end), target)
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return spark.read.parquet(target)
