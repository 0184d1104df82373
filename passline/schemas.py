"""Declared schemas of the raw feeds and of the typed tables derived from them.

Raw feeds arrive as device items: times are text and counts may be NULL.
Schemas are always declared, never inferred, so a drifting producer fails loudly.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()

SENSOR = ["client_id", "device_id", "zone_id"]
TRACK = ["client_id", "device_id", "session_id", "zone_id", "object_id"]

COUNT_COLUMNS = [
    "visitor_in", "female_in", "male_in",
    "visitor_peak", "female_peak", "male_peak",
    "visitor_out", "female_out", "male_out",
]


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENT_MASTER = _struct(("id", L), ("name", S))
ZONE_MASTER = _struct(("id", L), ("zone_name", S))

COUNTER_READINGS = _struct(
    ("id", S), ("created_at", S), ("recording_time", S),
    ("client_id", L), ("device_id", L), ("zone_id", L), ("camera_type", S),
    *[(c, I) for c in COUNT_COLUMNS],
)

CROSSINGS = _struct(
    ("id", S), ("created_at", S), ("activity_date", S),
    ("client_id", L), ("device_id", L), ("zone_id", L),
    ("gender", S), ("activity", S),
)

DETECTIONS = _struct(
    ("id", S), ("created_at", S), ("updated_at", S), ("recording_time", S),
    ("client_id", L), ("device_id", L), ("zone_id", L),
    ("session_id", S), ("object_id", S), ("camera_type", S),
    ("gender", S), ("age", I), ("emotion", S), ("confidence", D),
)

FEEDS = {
    "client_master": CLIENT_MASTER,
    "zone_master": ZONE_MASTER,
    "counter_readings": COUNTER_READINGS,
    "crossings": CROSSINGS,
    "detections": DETECTIONS,
}

# Typed counter readings as landed by ingest.
READINGS = _struct(
    ("id_dynamo", S), ("created_at", T.TimestampType()), ("recording_time", T.TimestampType()),
    ("client_id", L), ("device_id", L), ("zone_id", L), ("camera_type", S),
    *[(c, I) for c in COUNT_COLUMNS],
)

# The readings store adds the local event date it is partitioned by.
STORED_READINGS = T.StructType(READINGS.fields + [T.StructField("event_date", T.DateType(), True)])
