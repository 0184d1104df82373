"""Typing the raw feeds: time text to instants or wall clock, columns kept as received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passline.functions.clock import parse_instant, parse_wall_clock
from passline.schemas import COUNT_COLUMNS


def typed_counters(raw: DataFrame) -> DataFrame:
    """Counter readings with ``created_at`` and ``recording_time`` as instants (NULL when unparsable)."""
    return raw.select(
        "id",
        parse_instant("created_at").alias("created_at"),
        parse_instant("recording_time").alias("recording_time"),
        "client_id", "device_id", "zone_id", "camera_type", *COUNT_COLUMNS,
    )


def typed_crossings(raw: DataFrame) -> DataFrame:
    """Crossings with ``created_at`` and ``activity_date`` as instants; labels kept exactly."""
    return raw.select(
        "id",
        parse_instant("created_at").alias("created_at"),
        parse_instant("activity_date").alias("activity_date"),
        "client_id", "device_id", "zone_id", "gender", "activity",
    )


def typed_detections(raw: DataFrame) -> DataFrame:
    """Detections with arrival times as instants and ``recording_time`` as local wall clock."""
    return raw.select(
        "id",
        parse_instant("created_at").alias("created_at"),
        parse_instant("updated_at").alias("updated_at"),
        parse_wall_clock("recording_time").alias("recording_time"),
        "client_id", "device_id", "zone_id", "session_id", "object_id", "camera_type",
        "gender", "age", "emotion", "confidence",
    )


def has_all(cols: list[str]):
    return F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0

