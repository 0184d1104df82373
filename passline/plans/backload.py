"""Loading the full history of all feeds from export files into typed stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions.labels import digits_to_long, is_digits, is_uuid, session_key
from passline.operators.filters import by_camera
from passline.schemas import COUNT_COLUMNS, FEEDS
from passline.session import materialize
from passline.sources.exports import read_export
from passline.sources.partitioned import append_new_ids

EVENT_TIME = {"counter_readings": "recording_time", "crossings": "activity_date", "detections": "recording_time"}


def _reasons(feed: str) -> dict[str, Column]:
    """Why an item of a feed is set aside."""
    no_time = {"event_time_unparsable": ~clock.is_instant_text(EVENT_TIME[feed])}
    return {
        "counter_readings": {"null_count": F.greatest(*[F.col(c).isNull() for c in COUNT_COLUMNS])},
        "crossings": no_time,
        "detections": no_time | {"object_id_not_numeric": ~is_digits("object_id"), "session_id_not_uuid": ~is_uuid("session_id")},
    }[feed]


def judged_items(items: DataFrame, feed: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Items of a feed with their event ``date`` and ``reasons`` for setting them aside (none for good ones).

    The date is local; detections have it as written. It is NULL if the event time doesn't parse. Of counter readings only far-camera ones count.
    """
    if feed == "counter_readings":
        items = by_camera(items, "far")
    at = EVENT_TIME[feed]
    written = F.when(clock.is_instant_text(at), F.to_date(clock.parse_wall_clock(at)))
    date = written if feed == "detections" else clock.local_date(clock.parse_instant(at), tz)
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in _reasons(feed).items()]))
    return items.withColumn("date", date).withColumn("reasons", reasons)


def load_exports(spark: SparkSession, exports: str, stores: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Loads ``{exports}/{feed}`` of every feed into ``{stores}/{feed}``, and bad items with their reasons into ``{stores}/{feed}_rejected``.

    Stores are split by event date and keep each id once, so loading the same files again adds nothing. Text stays as received, but session ids are
    lower-cased and object ids are integers. Returns per feed and date how many items came (copies included), and how many distinct ones were loaded and rejected.
    """
    report = None
    for feed, schema in FEEDS.items():
        if feed not in EVENT_TIME:
            continue
        items = materialize(judged_items(read_export(spark, f"{exports}/{feed}", schema), feed, tz))
        good = items.where("size(reasons) = 0").drop("reasons")
        if feed == "detections":
            good = good.withColumn("session_id", session_key("session_id")).withColumn("object_id", digits_to_long("object_id"))
        append_new_ids(spark, good, f"{stores}/{feed}", "id", "date")
        append_new_ids(spark, items.where("size(reasons) > 0"), f"{stores}/{feed}_rejected", "id", "date")
        # Copies are brought together by id first, so a day's items never meet in one task.
        ids = items.groupBy("date", "id").agg(F.count(F.lit(1)).alias("items"), F.max(F.size("reasons")).alias("broken"))
        counts = ids.groupBy(F.lit(feed).alias("feed"), "date").agg(
            F.sum("items").alias("received"), F.count_if(F.col("broken") == 0).alias("loaded"), F.count_if(F.col("broken") > 0).alias("rejected"))
        report = counts if report is None else report.unionByName(counts)
    return report
