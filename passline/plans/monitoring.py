"""Monitoring reports from counter readings: zone state, zone peaks, hourly peaks.

Counter readings are cumulative within a local day, so a sensor's entries for a
day are those of its highest reading, never a sum. Every report here reduces the
readings with one ``max(struct(...))`` aggregate per group, which Spark combines
map-side before its single shuffle, so one very busy sensor costs one small
partial aggregate per input partition.

Each report comes in two forms: a function over DataFrames (``zone_state``) and
a job over a folder of feed tables (``run_zone_state``) that reads, computes and
writes the table the report maintains.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions import sql as _q
from passline.operators.filters import by_camera, on_local_dates, text_on_dates, trailing_window
from passline.operators.readings import reading_at_max, unpivot_gender, with_names
from passline.plans.feeds import has_all, typed_counters
from passline.schemas import COUNT_COLUMNS, READINGS, SENSOR, STORED_READINGS
from passline.session import materialize, run_folder
from passline.sources import sinks, tables
from passline.sources.partitioned import append_new_ids

DEFAULT_DATE = "2024-03-14"
DEFAULT_AS_OF = "2024-03-14T18:00:30+07:00"
# The reporting period the feeds cover, local dates; backfills rebuild every day of it.
FIRST_DATE = "2024-03-04"
LAST_DATE = "2024-03-17"


def _audit(as_of) -> F.Column:
    return clock.instant_lit(as_of)


def read_counters(spark: SparkSession, tables_dir: str, first=None, last=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed counter readings; with ``first``/``last`` the scan skips text of other days."""
    raw = tables.counter_readings(spark, tables_dir)
    if first is not None and last is not None:
        raw = text_on_dates(raw, "recording_time", clock.day_bounds(first, tz)[0], clock.day_bounds(last, tz)[1])
    return typed_counters(raw)


# ------------------------------------------------------------------------------ zone state


# Columns that decide which reading of a group wins, most important first.
STATE_ORDER = ["visitor_in", "recording_time", "female_in", "male_in"]
PEAK_ORDER = ["visitor_peak", "arrival_unknown", "created_at", "female_peak", "male_peak"]


def highest(readings: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The winning reading per group; the winners of parts can be compared again for that of the whole."""
    return reading_at_max(readings, keys, [(c, F.col(c)) for c in order])


def winning_readings(readings: DataFrame, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local date and sensor, the far reading with the highest ``visitor_in``.

    Ties go to the latest ``recording_time``, then the higher ``female_in``, then
    the higher ``male_in`` (NULL lowest). Copies of one item are identical, so
    they cannot change a maximum and need no de-duplication here.
    """
    far = by_camera(readings, "far").where(F.col("visitor_in").isNotNull())
    far = on_local_dates(far, "recording_time", first, last, tz)
    far = far.withColumn("date", clock.local_date("recording_time", tz))
    return highest(far, ["date", *SENSOR], STATE_ORDER)


def zone_state_by_device(readings: DataFrame, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """``date``, sensor, ``gender`` and ``count``: the winning reading's female and male entries."""
    best = winning_readings(readings, first, last, tz)
    return unpivot_gender(best, "female_in", "male_in", ["date", *SENSOR])


def zone_state(readings: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE,
               as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per sensor, the day's female and male entries from its highest far reading.

    The device is dropped without merging, so a zone with two devices has four rows.
    """
    rows = with_names(zone_state_by_device(readings, date, date, tz), clients, zones)
    return rows.select(
        _audit(as_of).alias("created_at"), _audit(as_of).alias("updated_at"),
        "client_id", "client_name", "zone_id", "zone_name", "gender",
        F.lit("").alias("age"), F.col("count").cast("bigint").alias("count"),
        clock.zero_interval().alias("avg_dwelling_time"),
    )


def zone_state_history(readings: DataFrame, clients: DataFrame, zones: DataFrame, first=FIRST_DATE,
                       last=LAST_DATE, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Zone state of every local date from ``first`` to ``last`` in one job, with a ``date`` column."""
    rows = with_names(zone_state_by_device(readings, first, last, tz), clients, zones)
    return rows.select(
        "date", _audit(as_of).alias("created_at"), _audit(as_of).alias("updated_at"),
        "client_id", "client_name", "zone_id", "zone_name", "gender",
        F.lit("").alias("age"), F.col("count").cast("bigint").alias("count"),
        clock.zero_interval().alias("avg_dwelling_time"),
    )


# ------------------------------------------------------------------------------ zone peaks


def winning_peaks(readings: DataFrame, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local date, sensor and five-minute bucket, the far reading with the most people present.

    Ties go to the latest ``created_at``, where a NULL (unparsable) arrival time
    beats any value, then to the higher female and male peaks.
    """
    far = by_camera(readings, "far").where(F.col("visitor_peak").isNotNull())
    far = on_local_dates(far, "recording_time", first, last, tz)
    wall = clock.to_local("recording_time", tz)
    far = far.withColumn("date", F.to_date(wall)).withColumn("hour", clock.bucket_label(wall))
    return highest(far.withColumn("arrival_unknown", F.col("created_at").isNull()), ["date", *SENSOR, "hour"], PEAK_ORDER)


def zone_peaks_by_device(readings: DataFrame, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local date, sensor and five-minute bucket, the winning reading's female and male peaks."""
    best = winning_peaks(readings, first, last, tz)
    return unpivot_gender(best, "female_peak", "male_peak", ["date", *SENSOR, "hour"])


def zone_peaks(readings: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE,
               as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per sensor and five-minute bucket of ``date``, the winning reading's female and male peaks."""
    rows = with_names(zone_peaks_by_device(readings, date, date, tz), clients, zones)
    return rows.select(
        _audit(as_of).alias("created_at"), _audit(as_of).alias("updated_at"),
        "client_id", "client_name", "zone_id", "zone_name", "hour", "gender",
        F.lit("").alias("age"), F.col("count").cast("bigint").alias("count"),
    )


# ------------------------------------------------------------------------------ hourly peaks


def hourly_peaks_rows(peaks_by_device: DataFrame) -> DataFrame:
    """Maximum five-minute count per date, client, zone, hour and gender, across buckets and devices."""
    return (peaks_by_device.withColumn("hour", clock.label_to_hour("hour"))
            .groupBy("date", "client_id", "zone_id", "hour", "gender")
            .agg(F.max("count").cast("bigint").alias("count")))


def hourly_peaks_history(readings: DataFrame, clients: DataFrame, zones: DataFrame, first=FIRST_DATE,
                         last=LAST_DATE, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly peaks of every date from ``first`` to ``last``, with names."""
    rows = with_names(hourly_peaks_rows(zone_peaks_by_device(readings, first, last, tz)), clients, zones)
    return rows.select(
        "client_id", "client_name", "zone_id", "zone_name", "hour", "gender",
        F.lit("").alias("age"), "count", "date", _audit(as_of).alias("created_at"),
    )


def hourly_peaks(readings: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE,
                 as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly peaks of one date."""
    return hourly_peaks_history(readings, clients, zones, date, date, as_of, tz)


# ------------------------------------------------------------------------------ extracts and landing


def typed_far_items(raw: DataFrame) -> DataFrame:
    """Far-camera items typed for the readings store: ``id`` becomes ``id_dynamo``."""
    typed = typed_counters(by_camera(raw, "far"))
    return typed.select(F.col("id").alias("id_dynamo"), *[c for c in READINGS.fieldNames() if c != "id_dynamo"])


def trailing_slice(raw: DataFrame, as_of, minutes: int = 5) -> DataFrame:
    """Far items whose arrival lies in ``(t - minutes, t]``, ``t`` being ``as_of`` truncated to the minute."""
    t = clock.as_instant(as_of).replace(second=0, microsecond=0)
    raw = text_on_dates(raw, "created_at", t - dt.timedelta(minutes=minutes), t)
    typed = typed_counters(by_camera(raw, "far"))
    return trailing_window(typed, "created_at", as_of, minutes)


def split_quarantine(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items with all nine counts present, and the rest (set aside, not landed)."""
    complete = has_all(COUNT_COLUMNS)
    return items.where(complete), items.where(~complete)


def land_readings(spark: SparkSession, items: DataFrame, store: str, quarantine: str, tz: str = DEFAULT_TZ) -> None:
    """Appends typed items to the readings store, one row per id, never one already stored.

    The store is partitioned by the local event date. A repeated delivery has
    the same event time as its first copy, so the check against stored ids only
    reads the store partitions of the dates in this batch.
    """
    batch = materialize(items.withColumn("event_date", clock.local_date("recording_time", tz)))
    for rows, target in zip(split_quarantine(batch), (store, quarantine)):
        append_new_ids(spark, rows, target, "id_dynamo", "event_date")
        if not sinks.path_exists(spark, target):
            sinks.append(rows.limit(0), target, partition_by=["event_date"])


def read_store(spark: SparkSession, store: str, dates: list | None = None) -> DataFrame:
    """The readings store; with ``dates`` only those local event-date partitions are read."""
    if not sinks.path_exists(spark, store):
        return spark.createDataFrame([], READINGS)
    df = spark.read.schema(STORED_READINGS).parquet(store)
    if dates is not None:
        df = df.where(F.col("event_date").isin([clock.as_date(d) for d in dates]))
    return df.select(*READINGS.fieldNames())


def ingest_counters(spark: SparkSession, raw: DataFrame, store: str, quarantine: str, start, end,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Lands one arrival window ``[start, end]`` of far items; returns the store."""
    s, e = clock.as_instant(start), clock.as_instant(end)
    items = typed_far_items(text_on_dates(raw, "created_at", s, e))
    items = items.where(F.col("created_at").between(clock.instant_lit(s), clock.instant_lit(e)))
    land_readings(spark, items, store, quarantine, tz)
    return read_store(spark, store)


# ------------------------------------------------------------------------------ jobs over a folder


def run_zone_state(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                   snapshot: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Computes zone state for ``date`` and replaces the snapshot table with it."""
    df = zone_state(read_counters(spark, tables_dir, date, date, tz), tables.clients(spark, tables_dir),
                    tables.zones(spark, tables_dir), date, as_of, tz)
    snapshot = snapshot or run_folder(spark, "zone_state")
    sinks.refresh_snapshot(df, snapshot)
    return spark.read.parquet(snapshot)


def run_zone_peaks(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                   snapshot: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Zone peaks for ``date``, replacing the zone peaks snapshot."""
    df = zone_peaks(read_counters(spark, tables_dir, date, date, tz), tables.clients(spark, tables_dir),
                    tables.zones(spark, tables_dir), date, as_of, tz)
    snapshot = snapshot or run_folder(spark, "zone_peaks")
    sinks.refresh_snapshot(df, snapshot)
    return spark.read.parquet(snapshot)


def run_hourly_peaks(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                     history: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly peaks of ``date``, overwriting that date's partition of the history table."""
    df = hourly_peaks(read_counters(spark, tables_dir, date, date, tz), tables.clients(spark, tables_dir),
                      tables.zones(spark, tables_dir), date, as_of, tz)
    history = history or run_folder(spark, "hourly_peaks")
    sinks.write_day(df, history, "date", clock.as_date(date))
    d = clock.as_date(date)
    out = spark.read.parquet(history).where(F.col("date") == F.lit(d))
    return out.select(*df.columns)


def run_zone_state_backfill(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, first=FIRST_DATE,
                            last=LAST_DATE, history: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Zone state of every date of the period in one job, one history partition per day."""
    df = zone_state_history(read_counters(spark, tables_dir, first, last, tz), tables.clients(spark, tables_dir),
                            tables.zones(spark, tables_dir), first, last, as_of, tz)
    history = history or run_folder(spark, "zone_state_history")
    sinks.write_period(df, history, first, last)
    return spark.read.parquet(history).select(*df.columns)


def run_hourly_peaks_backfill(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, first=FIRST_DATE,
                              last=LAST_DATE, history: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly peaks of every date of the period in one job, one history partition per day."""
    df = hourly_peaks_history(read_counters(spark, tables_dir, first, last, tz), tables.clients(spark, tables_dir),
                              tables.zones(spark, tables_dir), first, last, as_of, tz)
    history = history or run_folder(spark, "hourly_peaks_history")
    sinks.write_period(df, history, first, last)
    return spark.read.parquet(history).select(*df.columns)


def run_counter_trailing_slice(spark: SparkSession, tables_dir: str,
                               as_of="2024-03-14T12:02:30+07:00") -> DataFrame:
    """The monitoring extract: far items of the five minutes before ``as_of``, one per id."""
    s = trailing_slice(tables.counter_readings(spark, tables_dir), as_of)
    return s.select("id", "created_at").dropDuplicates(["id"])


def run_ingest_counter_readings(spark: SparkSession, tables_dir: str, start="2024-03-04T00:00:00+07:00",
                                end="2024-03-17T23:59:59.999999+07:00", store: str | None = None,
                                quarantine: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Lands one arrival window into the readings store; items with a NULL count go to quarantine."""
    base = run_folder(spark, "readings") if store is None else None
    store = store or f"{base}/store"
    quarantine = quarantine or (f"{base}/quarantine" if base else f"{store.rstrip('/')}_quarantine")
    return ingest_counters(spark, tables.counter_readings(spark, tables_dir), store, quarantine, start, end, tz)


def landed_until(spark: SparkSession, record: str) -> dt.datetime | None:
    """The arrival time up to which everything has landed, None if no run recorded one."""
    if not sinks.path_exists(spark, record):
        return None
    micros = spark.read.schema("micros long").parquet(record).agg(F.max("micros")).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def monitoring_refresh(spark: SparkSession, raw: DataFrame, clients: DataFrame, zones: DataFrame, store: str,
                       state_snapshot: str, peaks_snapshot: str, as_of=DEFAULT_AS_OF,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """The five-minute monitoring run.

    1. Land every far item that arrived since the last one of the latest complete
       landing, up to this run (its minute). After missed runs that is more than five
       minutes of items, and at first all there are, as if every earlier run had
       happened. How far landing got is recorded beside the store once the store and
       the quarantine are both written, so a run that stops before is made up for.
    2. Rebuild today's zone state and zone peaks from what has landed, items with
       missing counts included, and replace both snapshots. Rerunning with the same
       ``as_of`` changes nothing.
    """
    t = clock.as_instant(as_of).replace(second=0, microsecond=0)
    quarantine, record = (f"{store.rstrip('/')}_{name}" for name in ("quarantine", "landed"))
    arrived = typed_far_items(raw).where(F.col("created_at") <= clock.instant_lit(t))
    landed = landed_until(spark, record)
    if landed is not None:
        recent = typed_far_items(text_on_dates(raw, "created_at", min(landed, t), t))
        # Items may share the last landed instant, so it is read again; stored ids are not landed twice.
        arrived = recent.where(F.col("created_at").between(clock.instant_lit(landed), clock.instant_lit(t)))
    arrived = materialize(arrived)
    land_readings(spark, arrived, store, quarantine, tz)
    latest = arrived.agg(F.unix_micros(F.max("created_at")).alias("micros")).first()[0]
    if latest is not None:
        sinks.append(spark.createDataFrame([(latest,)], "micros long").coalesce(1), record)
    day = t.astimezone(ZoneInfo(tz)).date()
    # Only day D's partitions can hold readings of day D: partition pruning skips the rest.
    kept = read_store(spark, store, [day]).unionByName(read_store(spark, quarantine, [day]))
    visible = kept.where(F.col("created_at") <= clock.instant_lit(t))
    sinks.refresh_snapshot(zone_state(visible, clients, zones, day, as_of, tz), state_snapshot)
    sinks.refresh_snapshot(zone_peaks(visible, clients, zones, day, as_of, tz), peaks_snapshot)
    return spark.read.parquet(state_snapshot)


def run_monitoring_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, folder: str | None = None,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """The monitoring run for ``as_of`` in a run folder; returns today's zone state snapshot."""
    folder = folder or run_folder(spark, "monitoring")
    return monitoring_refresh(
        spark, tables.counter_readings(spark, tables_dir), tables.clients(spark, tables_dir),
        tables.zones(spark, tables_dir), f"{folder}/readings", f"{folder}/zone_state", f"{folder}/zone_peaks",
        as_of, tz)


# ------------------------------------------------------------------------------ reference SQL
# DuckDB statements of what the reports return for the default parameters, over
# the raw feeds registered as views under their table names. They rank with
# row_number instead of the max(struct) aggregate used above.

_AS_OF_SQL = _q.ts_lit("2024-03-14 18:00:30+07:00")


def _winning_in_sql(first: str, last: str, source: str = "counter_readings") -> str:
    rt = _q.instant("recording_time")
    return f"""
r AS (
  SELECT client_id, device_id, zone_id, visitor_in, female_in, male_in, {rt} AS rt
  FROM {source} WHERE camera_type = 'far' AND visitor_in IS NOT NULL
), d AS (
  SELECT *, {_q.local_date('rt')} AS date FROM r
  WHERE rt IS NOT NULL AND {_q.local_date('rt')} BETWEEN DATE '{first}' AND DATE '{last}'
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, client_id, device_id, zone_id
                                 ORDER BY visitor_in DESC, rt DESC, female_in DESC NULLS LAST,
                                          male_in DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1
), g AS (
  SELECT date, client_id, device_id, zone_id, 'female' AS src, female_in AS v FROM best
  UNION ALL
  SELECT date, client_id, device_id, zone_id, 'male' AS src, male_in AS v FROM best
)"""


def _winning_peak_sql(first: str, last: str) -> str:
    rt, ca = _q.instant("recording_time"), _q.instant("created_at")
    return f"""
r AS (
  SELECT client_id, device_id, zone_id, visitor_peak, female_peak, male_peak, {rt} AS rt, {ca} AS ca
  FROM counter_readings WHERE camera_type = 'far' AND visitor_peak IS NOT NULL
), d AS (
  SELECT *, {_q.local_date('rt')} AS date, {_q.bucket_label(_q.local('rt'))} AS hour FROM r
  WHERE rt IS NOT NULL AND {_q.local_date('rt')} BETWEEN DATE '{first}' AND DATE '{last}'
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, client_id, device_id, zone_id, hour
                                 ORDER BY visitor_peak DESC, (ca IS NULL) DESC, ca DESC,
                                          female_peak DESC NULLS LAST, male_peak DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1
), g AS (
  SELECT date, client_id, device_id, zone_id, hour, 'female' AS src, female_peak AS v FROM best
  UNION ALL
  SELECT date, client_id, device_id, zone_id, hour, 'male' AS src, male_peak AS v FROM best
)"""


_GENDER_SQL = "CASE WHEN v >= 0 THEN src END"
_COUNT_SQL = "CAST(CASE WHEN v >= 0 THEN v ELSE 0 END AS BIGINT)"
_NAMES_SQL = "LEFT JOIN client_master c ON c.id = g.client_id LEFT JOIN zone_master z ON z.id = g.zone_id"


def zone_state_sql(first: str = DEFAULT_DATE, last: str | None = None, with_date: bool = False,
                   source: str = "counter_readings", prelude: str = "") -> str:
    date_col = "g.date, " if with_date else ""
    return f"""WITH {prelude}{_winning_in_sql(first, last or first, source)}
SELECT {date_col}{_AS_OF_SQL} AS created_at, {_AS_OF_SQL} AS updated_at, g.client_id, c.name AS client_name,
       g.zone_id, z.zone_name, {_GENDER_SQL} AS gender, '' AS age, {_COUNT_SQL} AS count,
       INTERVAL 0 SECOND AS avg_dwelling_time
FROM g {_NAMES_SQL}"""


def zone_peaks_sql(first: str = DEFAULT_DATE) -> str:
    return f"""WITH {_winning_peak_sql(first, first)}
SELECT {_AS_OF_SQL} AS created_at, {_AS_OF_SQL} AS updated_at, g.client_id, c.name AS client_name,
       g.zone_id, z.zone_name, g.hour, {_GENDER_SQL} AS gender, '' AS age, {_COUNT_SQL} AS count
FROM g {_NAMES_SQL}"""


def hourly_peaks_sql(first: str = DEFAULT_DATE, last: str | None = None) -> str:
    return f"""WITH {_winning_peak_sql(first, last or first)},
h AS (
  SELECT date, client_id, zone_id,
         substr(hour, 1, 2) || ':00 - ' || CAST((CAST(substr(hour, 1, 2) AS INTEGER) + 1) % 24 AS VARCHAR) || ':00'
           AS hour,
         {_GENDER_SQL} AS gender, {_COUNT_SQL} AS count
  FROM g
), m AS (
  SELECT date, client_id, zone_id, hour, gender, max(count) AS count FROM h GROUP BY ALL
)
SELECT g.client_id, c.name AS client_name, g.zone_id, z.zone_name, g.hour, g.gender, '' AS age,
       CAST(g.count AS BIGINT) AS count, g.date, {_AS_OF_SQL} AS created_at
FROM m AS g {_NAMES_SQL}"""


ZONE_STATE_SQL = zone_state_sql()
ZONE_PEAKS_SQL = zone_peaks_sql()
HOURLY_PEAKS_SQL = hourly_peaks_sql()
ZONE_STATE_BACKFILL_SQL = zone_state_sql(FIRST_DATE, LAST_DATE, with_date=True)
HOURLY_PEAKS_BACKFILL_SQL = hourly_peaks_sql(FIRST_DATE, LAST_DATE)

COUNTER_TRAILING_SLICE_SQL = f"""
SELECT DISTINCT id, {_q.instant('created_at')} AS created_at FROM counter_readings
WHERE camera_type = 'far'
  AND {_q.instant('created_at')} > TIMESTAMPTZ '2024-03-14 11:57:00+07:00'
  AND {_q.instant('created_at')} <= TIMESTAMPTZ '2024-03-14 12:02:00+07:00'"""

INGEST_COUNTER_READINGS_SQL = f"""
SELECT DISTINCT id AS id_dynamo, {_q.instant('created_at')} AS created_at,
       {_q.instant('recording_time')} AS recording_time, client_id, device_id, zone_id, camera_type,
       visitor_in, female_in, male_in, visitor_peak, female_peak, male_peak, visitor_out, female_out, male_out
FROM counter_readings
WHERE camera_type = 'far'
  AND {_q.instant('created_at')} BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+07:00'
                                     AND TIMESTAMPTZ '2024-03-17 23:59:59.999999+07:00'
  AND visitor_in IS NOT NULL AND female_in IS NOT NULL AND male_in IS NOT NULL
  AND visitor_peak IS NOT NULL AND female_peak IS NOT NULL AND male_peak IS NOT NULL
  AND visitor_out IS NOT NULL AND female_out IS NOT NULL AND male_out IS NOT NULL"""

_ALL_COUNTS_SQL = " AND ".join(f"{c} IS NOT NULL" for c in COUNT_COLUMNS)
# The store a run at 18:00:30 sees: complete far items that arrived by 18:00, one per id.
MONITORING_REFRESH_SQL = zone_state_sql(DEFAULT_DATE, source="store", prelude=f"""store AS (
  SELECT DISTINCT * FROM counter_readings
  WHERE camera_type = 'far' AND {_q.instant('created_at')} <= TIMESTAMPTZ '2024-03-14 18:00:00+07:00'
    AND {_ALL_COUNTS_SQL}
),""")
