"""Delivery-quality reports over the raw feeds: duplicates, violations, lateness, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions import sql as _q
from passline.functions.labels import is_digits, is_uuid, normalize_gender
from passline.operators.quality import constraint_counts
from passline.operators.pairing import in_ranges
from passline.plans.feeds import typed_counters, typed_crossings
from passline.schemas import COUNT_COLUMNS, FEEDS, SENSOR
from passline.sources import tables


def dedupe(raw: DataFrame) -> DataFrame:
    """Distinct rows over every column, NULL equal to NULL; repeated deliveries collapse to one."""
    return raw.distinct()


def _rule_rows(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """One ``(id, rule)`` row per item and broken rule; an id delivered twice appears once per rule."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (df.select("id", F.explode(F.array_compact(arr)).alias("rule")).distinct())


def counter_reading_violations(raw: DataFrame) -> DataFrame:
    """Counter items that break ingest typing: unparsable times, missing counts (``-1`` is fine)."""
    return _rule_rows(raw, {
        "created_at_unparsable": ~clock.is_instant_text("created_at"),
        "recording_time_unparsable": ~clock.is_instant_text("recording_time"),
        "null_count": F.greatest(*[F.col(c).isNull() for c in COUNT_COLUMNS]),
    })


def detection_violations(raw: DataFrame) -> DataFrame:
    """Detection rows that track resolution drops: non-numeric object ids, malformed sessions, bad times."""
    return _rule_rows(raw, {
        "object_id_not_numeric": ~is_digits("object_id"),
        "session_id_not_uuid": ~is_uuid("session_id"),
        "recording_time_unparsable": clock.parse_wall_clock("recording_time").isNull(),
    })


def arrival_lag_report(readings: DataFrame, crossings: DataFrame, detections: DataFrame,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Per feed and local event date: items, items arriving after their event day, and the largest lag."""
    feeds = [("counter_readings", readings, "recording_time"), ("crossings", crossings, "activity_date"),
             ("detections", detections, "recording_time")]
    parts = None
    for name, df, event_col in feeds:
        ev = df.select("id", clock.parse_instant("created_at").alias("_arr"), clock.parse_instant(event_col).alias("_ev"))
        ev = ev.where(F.col("_arr").isNotNull() & F.col("_ev").isNotNull()).dropDuplicates(["id"])
        ev = ev.select(F.lit(name).alias("feed"), clock.local_date("_ev", tz).alias("event_date"),
                       (clock.local_date("_arr", tz) > clock.local_date("_ev", tz)).alias("_late"),
                       (F.col("_arr") - F.col("_ev")).alias("_lag"))
        parts = ev if parts is None else parts.unionByName(ev)
    return parts.groupBy("feed", "event_date").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("_late").alias("late_items"), F.max("_lag").alias("max_lag"))


def feed_constraint_report(readings: DataFrame, crossings: DataFrame, detections: DataFrame) -> DataFrame:
    """Primary-key and not-null violations of each raw feed, as counts per check."""
    out = None
    for name, df in (("counter_readings", readings), ("crossings", crossings), ("detections", detections)):
        c = constraint_counts(df, "id", name)
        out = c if out is None else out.unionByName(c)
    return out


def gender_label_audit(crossings: DataFrame, detections: DataFrame) -> DataFrame:
    """Rows per feed, camera type and raw gender text, with the label each mapping gives it."""
    c = crossings.dropDuplicates(["id"]).select(
        F.lit("crossings").alias("feed"), F.lit("door").alias("camera_type"), "gender",
        F.when(F.col("gender").isin("female", "male"), F.col("gender")).alias("mapped"))
    d = detections.dropDuplicates(["id"]).select(
        F.lit("detections").alias("feed"), "camera_type", "gender", normalize_gender("gender").alias("mapped"))
    return c.unionByName(d).groupBy("feed", "camera_type", "gender", "mapped").agg(F.count(F.lit(1)).alias("rows"))


def latest_counter_reading(readings: DataFrame) -> DataFrame:
    """The most recent reading of each sensor; at one instant the greatest id wins."""
    r = readings.where(F.col("recording_time").isNotNull())
    g = r.groupBy(*SENSOR).agg(F.max(F.struct("recording_time", "id", "visitor_in")).alias("_b"))
    return g.select(*SENSOR, F.col("_b.id").alias("id"), F.col("_b.recording_time").alias("recording_time"),
                    F.col("_b.visitor_in").alias("visitor_in"))


def sensor_reading_gaps(readings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """Per far sensor and local date: readings, first and last, and the longest silence between readings.

    The longest gap needs time order. Rather than sorting a whole sensor-day in
    one task, readings are dealt into ranges of about equal size: gaps inside a range
    come from a window over it, gaps across ranges from one summary row for each.
    """
    keys = ["date", *SENSOR]
    r = readings.where((F.col("camera_type") == "far") & F.col("recording_time").isNotNull())
    r = r.withColumn("date", clock.local_date("recording_time", tz))
    part = [*keys, "_chunk"]
    r = in_ranges(r, [*keys, "recording_time", "id"], ranges).repartition(*part).dropDuplicates([*part, "id"])
    w = Window.partitionBy(*part).orderBy("recording_time")
    r = r.withColumn("_gap", F.col("recording_time") - F.lag("recording_time").over(w))
    chunks = r.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("recording_time").alias("_first"),
                                  F.max("recording_time").alias("_last"), F.max("_gap").alias("_inner"))
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn("_across", F.col("_first") - F.lag("_last").over(cw))
    g = chunks.groupBy(*keys).agg(
        F.sum("_n").alias("readings"), F.min("_first").alias("first_reading"), F.max("_last").alias("last_reading"),
        F.max("_inner").alias("_i"), F.max("_across").alias("_a"))
    zero = clock.zero_interval()
    return g.select(*keys, "readings", "first_reading", "last_reading",
                    F.greatest(F.coalesce("_i", zero), F.coalesce("_a", zero)).alias("max_gap"))


def counter_crossing_reconciliation(readings: DataFrame, crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per sensor and local date: the counter's daily entries against the door sensor's entry events."""
    keys = ["date", *SENSOR]
    far = readings.where((F.col("camera_type") == "far") & F.col("visitor_in").isNotNull()
                         & F.col("recording_time").isNotNull())
    far = far.withColumn("date", clock.local_date("recording_time", tz))
    counter = far.groupBy(*keys).agg(F.max(F.struct("visitor_in", "recording_time")).alias("_b")).select(
        *keys, F.col("_b.visitor_in").cast("bigint").alias("counter_entries"))
    ins = crossings.where((F.col("activity") == "in") & F.col("activity_date").isNotNull()).dropDuplicates(["id"])
    door = ins.groupBy(clock.local_date("activity_date", tz).alias("date"), *SENSOR).agg(
        F.count(F.lit(1)).alias("crossing_entries"))
    j = counter.join(door, keys, "full_outer")
    return j.select(*keys, "counter_entries", "crossing_entries",
                    (F.col("counter_entries") - F.col("crossing_entries")).alias("difference"))


# -------------------------------------------------------------------------- jobs over a folder


def run_dedupe_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rows of the crossings feed."""
    return dedupe(tables.crossings(spark, tables_dir))


def run_dedupe_counter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rows of the counter readings feed."""
    return dedupe(tables.counter_readings(spark, tables_dir))


def run_counter_reading_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter items per broken typing rule: unparsable times, missing counts."""
    return counter_reading_violations(tables.counter_readings(spark, tables_dir))


def run_detection_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows per rule that track resolution would drop them for."""
    return detection_violations(tables.detections(spark, tables_dir))


def run_arrival_lag_report(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Items, late items and largest arrival lag per feed and local event date."""
    return arrival_lag_report(tables.counter_readings(spark, tables_dir), tables.crossings(spark, tables_dir),
                              tables.detections(spark, tables_dir), tz)


def run_feed_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-id, repeated-row and NULL counts of each raw feed."""
    return feed_constraint_report(tables.counter_readings(spark, tables_dir), tables.crossings(spark, tables_dir),
                                  tables.detections(spark, tables_dir))


def run_gender_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed, camera kind and raw gender text, with the label each mapping gives."""
    return gender_label_audit(tables.crossings(spark, tables_dir), tables.detections(spark, tables_dir))


def run_latest_counter_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent counter reading of each sensor."""
    return latest_counter_reading(typed_counters(tables.counter_readings(spark, tables_dir)))


def run_sensor_reading_gaps(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings, first and last reading and longest silence per far sensor and local date."""
    return sensor_reading_gaps(typed_counters(tables.counter_readings(spark, tables_dir)), tz)


def run_counter_crossing_reconciliation(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Counter entries against door-sensor entry events per sensor and local date."""
    return counter_crossing_reconciliation(typed_counters(tables.counter_readings(spark, tables_dir)),
                                           typed_crossings(tables.crossings(spark, tables_dir)), tz)


# -------------------------------------------------------------------------- reference SQL

DEDUPE_CROSSINGS_SQL = "SELECT DISTINCT * FROM crossings"
DEDUPE_COUNTER_READINGS_SQL = "SELECT DISTINCT * FROM counter_readings"

_NULL_COUNT_SQL = " OR ".join(f"{c} IS NULL" for c in COUNT_COLUMNS)
COUNTER_READING_VIOLATIONS_SQL = f"""
SELECT DISTINCT id, 'created_at_unparsable' AS rule FROM counter_readings WHERE {_q.instant('created_at')} IS NULL
UNION
SELECT DISTINCT id, 'recording_time_unparsable' FROM counter_readings WHERE {_q.instant('recording_time')} IS NULL
UNION
SELECT DISTINCT id, 'null_count' FROM counter_readings WHERE {_NULL_COUNT_SQL}"""

DETECTION_VIOLATIONS_SQL = f"""
SELECT DISTINCT id, 'object_id_not_numeric' AS rule FROM detections
WHERE object_id IS NULL OR NOT regexp_full_match(object_id, '[0-9]+')
UNION
SELECT DISTINCT id, 'session_id_not_uuid' FROM detections
WHERE session_id IS NULL OR NOT regexp_full_match(session_id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
UNION
SELECT DISTINCT id, 'recording_time_unparsable' FROM detections WHERE {_q.wall('recording_time')} IS NULL"""


def _lag_part(feed: str, event_col: str) -> str:
    arr, ev = _q.instant("created_at"), _q.instant(event_col)
    return f"""SELECT '{feed}' AS feed, {_q.local_date('ev')} AS event_date,
       {_q.local_date('arr')} > {_q.local_date('ev')} AS late, arr - ev AS lag
FROM (SELECT DISTINCT id, {arr} AS arr, {ev} AS ev FROM {feed}) WHERE arr IS NOT NULL AND ev IS NOT NULL"""


ARRIVAL_LAG_REPORT_SQL = f"""
SELECT feed, event_date, count(*) AS items, count(*) FILTER (WHERE late) AS late_items, max(lag) AS max_lag
FROM ({_lag_part('counter_readings', 'recording_time')} UNION ALL {_lag_part('crossings', 'activity_date')}
      UNION ALL {_lag_part('detections', 'recording_time')})
GROUP BY ALL"""


def _constraint_part(table: str) -> str:
    cols = FEEDS[table].fieldNames()
    nulls = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'null:{c}' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) AS violations "
        f"FROM {table}" for c in cols)
    return f"""SELECT '{table}' AS table_name, 'duplicate_id' AS "check",
       (SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
UNION ALL {nulls}"""


FEED_CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    f"({_constraint_part(t)})" for t in ("counter_readings", "crossings", "detections"))

GENDER_LABEL_AUDIT_SQL = """
SELECT 'crossings' AS feed, 'door' AS camera_type, gender,
       CASE WHEN gender IN ('female', 'male') THEN gender END AS mapped, count(*) AS rows
FROM (SELECT DISTINCT id, gender FROM crossings) GROUP BY ALL
UNION ALL
SELECT 'detections', camera_type, gender, CASE WHEN gender = 'Man' THEN 'male' ELSE 'female' END, count(*)
FROM (SELECT DISTINCT id, camera_type, gender FROM detections) GROUP BY ALL"""

LATEST_COUNTER_READING_SQL = f"""
SELECT client_id, device_id, zone_id, id, rt AS recording_time, visitor_in FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, device_id, zone_id ORDER BY rt DESC, id DESC) AS rn
  FROM (SELECT id, client_id, device_id, zone_id, visitor_in, {_q.instant('recording_time')} AS rt
        FROM counter_readings) WHERE rt IS NOT NULL)
WHERE rn = 1"""

SENSOR_READING_GAPS_SQL = f"""
WITH r AS (
  SELECT DISTINCT id, client_id, device_id, zone_id, {_q.instant('recording_time')} AS rt
  FROM counter_readings WHERE camera_type = 'far' AND {_q.instant('recording_time')} IS NOT NULL
), g AS (
  SELECT *, {_q.local_date('rt')} AS date,
         rt - lag(rt) OVER (PARTITION BY client_id, device_id, zone_id, {_q.local_date('rt')} ORDER BY rt) AS gap
  FROM r
)
SELECT date, client_id, device_id, zone_id, count(*) AS readings, min(rt) AS first_reading, max(rt) AS last_reading,
       coalesce(max(gap), INTERVAL 0 SECOND) AS max_gap
FROM g GROUP BY ALL"""

COUNTER_CROSSING_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT client_id, device_id, zone_id, visitor_in, {_q.instant('recording_time')} AS rt
  FROM counter_readings WHERE camera_type = 'far' AND visitor_in IS NOT NULL
), c AS (
  SELECT date, client_id, device_id, zone_id, CAST(visitor_in AS BIGINT) AS counter_entries FROM (
    SELECT *, {_q.local_date('rt')} AS date,
           row_number() OVER (PARTITION BY client_id, device_id, zone_id, {_q.local_date('rt')}
                              ORDER BY visitor_in DESC, rt DESC) AS rn
    FROM r WHERE rt IS NOT NULL) WHERE rn = 1
), x AS (
  SELECT {_q.local_date('t')} AS date, client_id, device_id, zone_id, count(*) AS crossing_entries
  FROM (SELECT DISTINCT id, client_id, device_id, zone_id, {_q.instant('activity_date')} AS t
        FROM crossings WHERE activity = 'in') WHERE t IS NOT NULL GROUP BY ALL
)
SELECT coalesce(c.date, x.date) AS date, coalesce(c.client_id, x.client_id) AS client_id,
       coalesce(c.device_id, x.device_id) AS device_id, coalesce(c.zone_id, x.zone_id) AS zone_id,
       c.counter_entries, x.crossing_entries, c.counter_entries - x.crossing_entries AS difference
FROM c FULL OUTER JOIN x ON c.date = x.date AND c.client_id = x.client_id AND c.device_id = x.device_id
                        AND c.zone_id = x.zone_id"""
