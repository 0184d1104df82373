"""Far-camera visits: one row per tracked visitor, merged into keyed tables.

A visit is a far-camera track (see :mod:`passline.plans.demographics`) seen in
an arrival window. Its gender is the three-tier vote over the raw gender text,
unmapped and case-sensitive; age is not estimated for far cameras.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passline.functions import clock
from passline.functions import sql as _q
from passline.operators.filters import in_range, text_on_dates
from passline.operators.quantiles import exact_quantile
from passline.operators.readings import with_names
from passline.operators.voting import vote
from passline.plans.demographics import (TRACK_ROW_COLUMNS, TRACK_SQL, read_detections, stored_track_rows, track_rows,
                                         track_rows_sql, vote_sql)
from passline.plans.feeds import typed_detections
from passline.plans.monitoring import DEFAULT_AS_OF, DEFAULT_DATE
from passline.schemas import TRACK
from passline.session import materialize, run_folder
from passline.sources import sinks, tables
from passline.sources.id_index import append_indexed
from passline.sources.partitioned import insert_new_keys, merge_partitions

VISIT_KEY = ["client_id", "device_id", "session_id", "object_id", "zone_id", "date"]
VISIT_COLUMNS = ["created_at", "updated_at", "client_id", "device_id", "session_id", "object_id", "zone_id", "date",
                 "in", "out", "duration", "gender", "age", "confidence"]
UPDATED_ON_MERGE = ["updated_at", "out", "duration", "gender", "age", "confidence"]
# Two successive arrival windows of the visit merge: the first ends where the second begins.
RUN_A = ("2024-03-14T00:00:00+07:00", "2024-03-14T14:00:00+07:00", "2024-03-14T14:05:00+07:00")
RUN_B = ("2024-03-14T14:00:00.000001+07:00", "2024-03-15T23:59:59.999999+07:00", "2024-03-16T00:05:00+07:00")


def _visits(rows: DataFrame, keys: list[str], as_of: F.Column) -> DataFrame:
    g = rows.groupBy(*keys).agg(F.min("recording_time").alias("in"), F.max("recording_time").alias("out"),
                                F.max("confidence").alias("confidence"))
    v = g.join(vote(rows, keys, "gender").drop("tier"), keys)
    return v.select(as_of.alias("created_at"), as_of.alias("updated_at"), "client_id", "device_id", "session_id",
                    "object_id", "zone_id", F.to_date("in").alias("date"), "in", "out",
                    (F.col("out") - F.col("in")).alias("duration"), "gender", F.lit("").alias("age"), "confidence")


def visits(detections: DataFrame, start=None, end=None, as_of=DEFAULT_AS_OF, first_seen=None) -> DataFrame:
    """One visit per far-camera track whose rows arrived in ``[start, end]`` (all rows without a window).

    With ``first_seen`` only visits that began on that date are worked out.
    """
    d = detections
    if start is not None:
        d = in_range(d, "created_at", start, end)
    return _visits(stored_track_rows(d, "far", first_seen), TRACK, clock.instant_lit(as_of))


SLICE_MICROS = 5 * 60 * 1_000_000


def sliced_rows(detections: DataFrame) -> DataFrame:
    """Far-camera track rows with ``slice``, the end of the five minutes in which they arrived.

    A row that arrives on the full five minutes belongs to the slice that ends there. Rows without an arrival time are in none.
    """
    end = F.timestamp_micros((F.ceil(F.unix_micros("created_at") / SLICE_MICROS) * SLICE_MICROS).cast("bigint"))
    return track_rows(detections.where(F.col("created_at").isNotNull()), camera="far").select(
        "id", *TRACK_ROW_COLUMNS, end.alias("slice"), F.to_date("created_at").alias("arrival_day"))


def slice_visits(rows: DataFrame) -> DataFrame:
    """The visits of each arrival slice on its own, written at the slice's end. ``rows`` are whole slices."""
    return _visits(rows, ["slice", *TRACK], F.col("slice"))


def merged_slices(slices: DataFrame) -> DataFrame:
    """Slices' visits merged in order of time: a visit begins as first written and is otherwise as last written."""
    first, last = ["created_at", "in"], ["updated_at", "out", "duration", "gender", "age", "confidence"]
    g = slices.groupBy(*VISIT_KEY).agg(F.min_by(F.struct(*first), "created_at").alias("_first"), F.max_by(F.struct(*last), "created_at").alias("_last"))
    return g.select("*", "_first.*", "_last.*").select(*VISIT_COLUMNS)


def first_slices(slices: DataFrame) -> DataFrame:
    """The visit log of slices' visits: each visit as first written, with the bucket of its exit time."""
    g = slices.groupBy(*VISIT_KEY).agg(F.min_by(F.struct(*[c for c in VISIT_COLUMNS if c not in VISIT_KEY]), "created_at").alias("_v"))
    return with_exit_bucket(g.select(*VISIT_KEY, "_v.*"))


def with_exit_bucket(v: DataFrame) -> DataFrame:
    """Adds ``hour``: the five-minute label of the exit time, as wall clock without any zone shift."""
    cols = VISIT_COLUMNS[:11] + ["hour"] + VISIT_COLUMNS[11:]
    return v.withColumn("hour", clock.bucket_label("out")).select(*cols)


def _named_counts(df: DataFrame, keys: list[str], clients, zones, with_dwell: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("count")]
    if with_dwell:
        aggs.append(F.avg("duration").alias("avg_dwelling_time"))
    return with_names(df.groupBy(*keys).agg(*aggs), clients, zones)


def visit_state(v: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visit count and mean duration per client, zone, gender and age for ``date``.

    Visits with a NULL client, zone, gender or age are left out; empty text is not NULL.
    """
    d = clock.as_date(date)
    keys = ["client_id", "zone_id", "gender", "age"]
    rows = v.where(F.col("date") == F.lit(d))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    a = clock.instant_lit(as_of)
    return _named_counts(rows, keys, clients, zones, True).select(
        a.alias("created_at"), a.alias("updated_at"), "client_id", "client_name", "zone_id", "zone_name", "gender",
        "age", "count", "avg_dwelling_time")


def visit_daily_state(v: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """The visit state of ``date`` stamped with the date, for the visit history."""
    s = visit_state(v, clients, zones, date, as_of)
    return s.select(F.lit(clock.as_date(date)).alias("date"), "created_at", "client_id", "client_name", "zone_id",
                    "zone_name", "gender", "age", "count", F.col("avg_dwelling_time").alias("avg_dwell_time"))


def visit_peaks(log: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visit count per client, zone, gender, age and five-minute exit bucket for ``date``."""
    d = clock.as_date(date)
    keys = ["client_id", "zone_id", "gender", "age", "hour"]
    a = clock.instant_lit(as_of)
    return _named_counts(log.where(F.col("date") == F.lit(d)), keys, clients, zones, False).select(
        a.alias("created_at"), a.alias("updated_at"), "client_id", "client_name", "zone_id", "zone_name", "hour",
        "gender", "age", "count")


def visit_hourly_counts(v: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE,
                        as_of=DEFAULT_AS_OF, time_col: str = "in") -> DataFrame:
    """Visit count per client, zone, gender, age and hour (``HH:00 - HH:00``) of ``time_col``.

    The default is the first sighting, ``in``; ``out`` gives the hour of leaving.
    The write time (``created_at``) would put every visit of a run in one hour.
    """
    d = clock.as_date(date)
    rows = v.where(F.col("date") == F.lit(d)).withColumn("hour", clock.hour_label(time_col))
    keys = ["client_id", "zone_id", "hour", "gender", "age"]
    return _named_counts(rows, keys, clients, zones, False).select(
        "client_id", "client_name", "zone_id", "zone_name", "hour", "gender", "age", "count",
        F.lit(d).alias("date"), clock.instant_lit(as_of).alias("created_at"))


def visit_duration_stats(v: DataFrame) -> DataFrame:
    """Visit count and exact mean, median and maximum duration in seconds per date, client and zone.

    The median is an exact two-pass selection (:func:`exact_quantile`) over
    one-second buckets, so no group is ever held whole in one task.
    """
    keys = ["date", "client_id", "zone_id"]
    secs = materialize(v.select(*keys, clock.interval_seconds("duration").alias("_s")))
    base = secs.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"), F.avg("_s").alias("mean_seconds"),
                                   F.max("_s").alias("max_seconds"))
    med = exact_quantile(secs, keys, "_s", 0.5, 1.0, out="median_seconds")
    return base.join(med, keys, "left").select(*keys, "visits", "mean_seconds", "median_seconds", "max_seconds")


def far_detection_archive_rows(raw: DataFrame) -> DataFrame:
    """The twelve raw columns of far-camera detections, copied unchanged, one row per id."""
    return raw.where(F.col("camera_type") == "far").select(*ARCHIVE_COLUMNS).dropDuplicates(["id"])


ARCHIVE_COLUMNS = ["created_at", "client_id", "device_id", "zone_id", "gender", "updated_at", "session_id",
                   "confidence", "object_id", "id", "camera_type", "age"]


def append_archive(spark: SparkSession, rows: DataFrame, archive: str) -> DataFrame:
    """Appends rows whose id the archive does not hold yet; rerunning adds nothing. A bitmap index tells most new ids without reading the archive.

    The archive is partitioned by the date written in ``created_at``. A repeated
    delivery is an identical row, so the id check reads only the partitions the
    new rows fall into, not the whole archive.
    """
    schema = StructType(rows.schema.fields).add("arrival_day", "string")
    append_indexed(spark, rows.withColumn("arrival_day", F.when(F.col("created_at") != "", F.substring("created_at", 1, 10))), archive, "id",
                   "arrival_day")
    return spark.read.schema(schema).parquet(archive).select(*ARCHIVE_COLUMNS)


# -------------------------------------------------------------------------- jobs over a folder


def visit_schema(spark: SparkSession, with_hour: bool) -> StructType:
    ddl = ("created_at timestamp, updated_at timestamp, client_id bigint, device_id bigint, session_id string, "
           "object_id bigint, zone_id bigint, date date, in timestamp_ntz, out timestamp_ntz, "
           "duration interval day to second, " + ("hour string, " if with_hour else "")
           + "gender string, age string, confidence double")
    return spark.createDataFrame([], ddl).schema


def _windowed(spark, tables_dir, start, end):
    raw = tables.detections(spark, tables_dir)
    s, e = clock.as_instant(start), clock.as_instant(end)
    return typed_detections(text_on_dates(raw, "created_at", s, e))


def run_visits(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, first_seen=None) -> DataFrame:
    """One visit per far-camera track of an arrival window (all rows without one)."""
    d = read_detections(spark, tables_dir) if start is None else _windowed(spark, tables_dir, start, end)
    return visits(d, start, end, as_of, first_seen)


def read_visit_table(spark: SparkSession, table: str, with_hour: bool) -> DataFrame:
    """A visit table or visit log, partitioned by ``date``, in report column order."""
    schema = visit_schema(spark, with_hour)
    if not sinks.path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def merge_visits(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Merges a slice's visits into the visit table: new keys are inserted; stored keys keep
    ``created_at`` and ``in`` and take the other values. Only the slice's dates are rewritten."""
    merge_partitions(spark, rows.select(*VISIT_COLUMNS), table, VISIT_KEY, "date", UPDATED_ON_MERGE)


def log_visits(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Adds a slice's visits (with exit bucket) to the visit log; a logged key is never changed."""
    insert_new_keys(spark, rows, table, VISIT_KEY, "date")


def run_visits_upsert(spark: SparkSession, tables_dir: str, table: str | None = None, runs=(RUN_A, RUN_B)) -> DataFrame:
    """Merges the visits of successive arrival windows into the keyed visit table."""
    table = table or run_folder(spark, "visits")
    for start, end, as_of in runs:
        merge_visits(spark, run_visits(spark, tables_dir, start, end, as_of), table)
    return read_visit_table(spark, table, False)


def run_visit_log_insert(spark: SparkSession, tables_dir: str, table: str | None = None, runs=(RUN_A, RUN_B)) -> DataFrame:
    """Logs the visits of successive arrival windows with their exit bucket; the first write of a key wins."""
    table = table or run_folder(spark, "visit_log")
    for start, end, as_of in runs:
        log_visits(spark, with_exit_bucket(run_visits(spark, tables_dir, start, end, as_of)), table)
    return read_visit_table(spark, table, True)


def _names(spark, tables_dir):
    return tables.clients(spark, tables_dir), tables.zones(spark, tables_dir)


def run_visit_state(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visit count and mean duration per client, zone, gender and age for ``date``."""
    return visit_state(run_visits(spark, tables_dir, as_of=as_of, first_seen=date), *_names(spark, tables_dir), date, as_of)


def run_visit_peaks(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visit count per client, zone, gender, age and exit bucket for ``date``."""
    log = with_exit_bucket(run_visits(spark, tables_dir, as_of=as_of, first_seen=date))
    return visit_peaks(log, *_names(spark, tables_dir), date, as_of)


def run_visit_daily_state(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                          history: str | None = None) -> DataFrame:
    """The visit state of ``date``, overwriting that date's visit history partition."""
    df = visit_daily_state(run_visits(spark, tables_dir, as_of=as_of, first_seen=date), *_names(spark, tables_dir), date, as_of)
    history = history or run_folder(spark, "visit_daily_state")
    sinks.write_day(df, history, "date", clock.as_date(date))
    return spark.read.parquet(history).where(F.col("date") == F.lit(clock.as_date(date))).select(*df.columns)


def run_visit_hourly_counts(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                            history: str | None = None) -> DataFrame:
    """Visit count per client, zone, gender, age and hour of first sighting, as history."""
    df = visit_hourly_counts(run_visits(spark, tables_dir, as_of=as_of, first_seen=date), *_names(spark, tables_dir), date, as_of)
    history = history or run_folder(spark, "visit_hourly_counts")
    sinks.write_day(df, history, "date", clock.as_date(date))
    return spark.read.parquet(history).where(F.col("date") == F.lit(clock.as_date(date))).select(*df.columns)


def run_visit_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit count and exact mean, median and longest duration per date, client and zone."""
    return visit_duration_stats(run_visits(spark, tables_dir))


def run_archive_far_detections(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Appends far-camera detections to the archive, never repeating an id."""
    archive = archive or run_folder(spark, "far_detection_archive")
    return append_archive(spark, far_detection_archive_rows(tables.detections(spark, tables_dir)), archive)


# -------------------------------------------------------------------------- reference SQL

_AS_OF_SQL = _q.ts_lit("2024-03-14 18:00:30+07:00")


def visits_cte_sql(where: str = "", as_of_sql: str = _AS_OF_SQL, name: str = "vis") -> str:
    """``{name}``: visits of the far rows selected by ``where`` (on the raw columns)."""
    tr = track_rows_sql("far", where).replace("tr AS (", f"{name}_tr AS (", 1)
    return f"""{tr}, {vote_sql('gender', name + '_gv', name + '_tr')},
{name} AS (
  SELECT {as_of_sql} AS created_at, {as_of_sql} AS updated_at, s.client_id, s.device_id, s.session_id, s.object_id,
         s.zone_id, CAST(s."in" AS DATE) AS date, s."in", s."out", s."out" - s."in" AS duration, g.label AS gender,
         '' AS age, s.confidence
  FROM (SELECT {TRACK_SQL}, min(rt) AS "in", max(rt) AS "out", max(confidence) AS confidence
        FROM {name}_tr GROUP BY {TRACK_SQL}) s
  JOIN {name}_gv g USING ({TRACK_SQL})
)"""


def _window_where(start: str, end: str) -> str:
    return f" AND {_q.instant('created_at')} BETWEEN TIMESTAMPTZ '{start}' AND TIMESTAMPTZ '{end}'"


_COLS_SQL = ", ".join(f'"{c}"' if c in ("in", "out") else c for c in VISIT_COLUMNS)

VISITS_SQL = f"WITH {visits_cte_sql()} SELECT {_COLS_SQL} FROM vis"

_KEY_ON = " AND ".join(f"a.{k} = b.{k}" for k in VISIT_KEY)
_A = visits_cte_sql(_window_where(*RUN_A[:2]), _q.ts_lit(RUN_A[2]), "va")
_B = visits_cte_sql(_window_where(*RUN_B[:2]), _q.ts_lit(RUN_B[2]), "vb")


def _merged(col: str, updated: bool) -> str:
    q = f'"{col}"' if col in ("in", "out") else col
    if col in VISIT_KEY:
        return f"coalesce(a.{q}, b.{q}) AS {q}"
    if updated:
        return f"CASE WHEN b.client_id IS NOT NULL THEN b.{q} ELSE a.{q} END AS {q}"
    return f"CASE WHEN a.client_id IS NOT NULL THEN a.{q} ELSE b.{q} END AS {q}"


VISITS_UPSERT_SQL = f"""WITH {_A}, {_B}
SELECT {", ".join(_merged(c, c in UPDATED_ON_MERGE) for c in VISIT_COLUMNS)}
FROM va a FULL OUTER JOIN vb b ON {_KEY_ON}"""

_LOG_COLS = VISIT_COLUMNS[:11] + ["hour"] + VISIT_COLUMNS[11:]
_LOG_SQL = ", ".join(f'"{c}"' if c in ("in", "out") else c for c in _LOG_COLS)
_HOUR_SQL = _q.bucket_label('"out"')
VISIT_LOG_INSERT_SQL = f"""WITH {_A}, {_B},
la AS (SELECT *, {_HOUR_SQL} AS hour FROM va), lb AS (SELECT *, {_HOUR_SQL} AS hour FROM vb)
SELECT {_LOG_SQL} FROM la
UNION ALL
SELECT {_LOG_SQL} FROM lb b WHERE NOT EXISTS (SELECT 1 FROM la a WHERE {_KEY_ON})"""

_NAMES = "LEFT JOIN client_master c ON c.id = g.client_id LEFT JOIN zone_master z ON z.id = g.zone_id"
_D = f"DATE '{DEFAULT_DATE}'"

VISIT_STATE_SQL = f"""WITH {visits_cte_sql()},
g AS (
  SELECT client_id, zone_id, gender, age, count(*) AS count, {_q.mean_interval('duration')} AS avg_dwelling_time
  FROM vis WHERE date = {_D} AND client_id IS NOT NULL AND zone_id IS NOT NULL AND gender IS NOT NULL
        AND age IS NOT NULL
  GROUP BY ALL
)
SELECT {_AS_OF_SQL} AS created_at, {_AS_OF_SQL} AS updated_at, g.client_id, c.name AS client_name, g.zone_id,
       z.zone_name, g.gender, g.age, g.count, g.avg_dwelling_time
FROM g {_NAMES}"""

VISIT_DAILY_STATE_SQL = f"""SELECT {_D} AS date, created_at, client_id, client_name, zone_id, zone_name, gender, age,
       count, avg_dwelling_time AS avg_dwell_time FROM ({VISIT_STATE_SQL})"""

VISIT_PEAKS_SQL = f"""WITH {visits_cte_sql()},
g AS (SELECT client_id, zone_id, gender, age, {_HOUR_SQL} AS hour, count(*) AS count
      FROM vis WHERE date = {_D} GROUP BY ALL)
SELECT {_AS_OF_SQL} AS created_at, {_AS_OF_SQL} AS updated_at, g.client_id, c.name AS client_name, g.zone_id,
       z.zone_name, g.hour, g.gender, g.age, g.count
FROM g {_NAMES}"""

VISIT_HOURLY_COUNTS_SQL = f"""WITH {visits_cte_sql()},
g AS (SELECT client_id, zone_id,
             strftime("in", '%H') || ':00 - ' || lpad(CAST((hour("in") + 1) % 24 AS VARCHAR), 2, '0') || ':00' AS hour,
             gender, age, count(*) AS count
      FROM vis WHERE date = {_D} GROUP BY ALL)
SELECT g.client_id, c.name AS client_name, g.zone_id, z.zone_name, g.hour, g.gender, g.age, g.count, {_D} AS date,
       {_AS_OF_SQL} AS created_at
FROM g {_NAMES}"""

VISIT_DURATION_STATS_SQL = f"""WITH {visits_cte_sql()},
s AS (SELECT date, client_id, zone_id, epoch_us(duration) / 1e6 AS secs FROM vis)
SELECT date, client_id, zone_id, count(*) AS visits, avg(secs) AS mean_seconds, median(secs) AS median_seconds,
       max(secs) AS max_seconds
FROM s GROUP BY ALL"""

ARCHIVE_FAR_DETECTIONS_SQL = f"""SELECT DISTINCT {", ".join(ARCHIVE_COLUMNS)} FROM detections WHERE camera_type = 'far'"""
