"""End-of-day history: dwell pairs of a day's arrivals, daily state, staging and checks.

The daily run pairs the crossings that *arrived* on a date (by ``created_at``),
keyed by sensor and gender, and joins the mean dwell of the pairs whose entry
falls on that date to the day's zone state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions import sql as _q
from passline.operators import pairing
from passline.operators.filters import in_range, on_local_dates, text_on_dates
from passline.operators.quality import check_table
from passline.operators.readings import with_names
from passline.plans import monitoring
from passline.plans.dwell import GENDERS, events_sql, fifo_sql, scan_sql
from passline.plans.feeds import typed_crossings
from passline.plans.monitoring import DEFAULT_AS_OF, DEFAULT_DATE, FIRST_DATE, LAST_DATE
from passline.schemas import SENSOR
from passline.session import run_folder
from passline.sources import sinks, tables

ARRIVAL_KEY = ["arrival_date", *SENSOR, "gender"]


def arrival_pairs(crossings: DataFrame, first, last, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """First-in first-out pairs of the crossings that arrived on each local date from ``first`` to ``last``.

    Pairing for one date uses only that date's arrivals: the arrival date is
    part of the key, so all dates are paired in one job.
    """
    c = on_local_dates(crossings.where(F.col("gender").isin(*GENDERS)), "created_at", first, last, tz)
    c = c.withColumn("arrival_date", clock.local_date("created_at", tz))
    ev = pairing.events(c, ARRIVAL_KEY, "activity_date", "activity")
    return pairing.pair_events(ev, ARRIVAL_KEY, "fifo", ranges).select(
        *ARRIVAL_KEY, F.col("t_in").alias("activity_date_in"), F.col("t_out").alias("activity_date_out"))


def dwell_pairs(crossings: DataFrame, date=DEFAULT_DATE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Queue pairs per sensor and gender of the crossings that arrived on local ``date``."""
    return arrival_pairs(crossings, date, date, tz).select(
        "client_id", "zone_id", "device_id", "gender", "activity_date_in", "activity_date_out")


def mean_dwell(pairs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean dwell per arrival date, sensor and gender, of the pairs whose entry is on the arrival date.

    ``avg`` over a day-time interval rounds half up to whole microseconds.
    """
    same_day = pairs.where(clock.local_date("activity_date_in", tz) == F.col("arrival_date"))
    return same_day.groupBy(*ARRIVAL_KEY).agg(
        F.avg(F.col("activity_date_out") - F.col("activity_date_in")).alias("avg_dwell_time"))


def daily_state_history(readings: DataFrame, crossings: DataFrame | None, clients: DataFrame, zones: DataFrame,
                        first=FIRST_DATE, last=LAST_DATE, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                        pairs: DataFrame | None = None) -> DataFrame:
    """Daily state of every date from ``first`` to ``last``: zone state plus the day's mean dwell.

    The zone state keeps its device for the join; rows with a NULL gender or no
    pairs get a NULL mean. The device is dropped afterwards without merging.
    ``pairs`` (with ``arrival_date``) may be given when they were already
    computed, for instance read back from the dwell pairs table.
    """
    state = monitoring.zone_state_by_device(readings, first, last, tz)
    if pairs is None:
        pairs = arrival_pairs(crossings, first, last, tz)
    dwell = mean_dwell(pairs, tz).withColumnRenamed("arrival_date", "date")
    joined = state.join(dwell, ["date", *SENSOR, "gender"], "left")
    return with_names(joined, clients, zones).select(
        "date", clock.instant_lit(as_of).alias("created_at"), "client_id", "client_name", "zone_id", "zone_name",
        "gender", F.lit("").alias("age"), F.col("count").cast("bigint").alias("count"), "avg_dwell_time")


def daily_state(readings: DataFrame, crossings: DataFrame, clients: DataFrame, zones: DataFrame,
                date=DEFAULT_DATE, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily state of one date (see :func:`daily_state_history`)."""
    return daily_state_history(readings, crossings, clients, zones, date, date, as_of, tz)


def history_partition_check(history: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """One row ``(check, passed)``: does the history hold at least one row for ``date``?"""
    d = clock.as_date(date)
    return check_table(history, F.col("date") == F.lit(d), {"table_check_count": "count(*) > 0"})


def stage_crossings(raw: DataFrame, start, end) -> DataFrame:
    """Typed crossings that arrived in ``[start, end]``, any gender or activity, one per id."""
    s, e = clock.as_instant(start), clock.as_instant(end)
    typed = typed_crossings(text_on_dates(raw, "created_at", s, e))
    return in_range(typed, "created_at", s, e).dropDuplicates(["id"])


def csv_rows(pairs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pairs as text: integers in plain decimal, times local with offset and six fraction digits."""
    return pairs.select(
        *[F.col(c).cast("string").alias(c) for c in ("client_id", "zone_id", "device_id")],
        F.col("gender"),
        clock.format_instant("activity_date_in", tz).alias("activity_date_in"),
        clock.format_instant("activity_date_out", tz).alias("activity_date_out"),
    )


# -------------------------------------------------------------------------- jobs over a folder


def arrivals(spark: SparkSession, tables_dir: str, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed crossings whose arrival text may lie on ``first`` to ``last``; the scan skips other days."""
    start, end = clock.day_bounds(first, tz)[0], clock.day_bounds(last, tz)[1]
    return typed_crossings(text_on_dates(tables.crossings(spark, tables_dir), "created_at", start, end))


def _inputs(spark, tables_dir, first, last, tz):
    return (monitoring.read_counters(spark, tables_dir, first, last, tz), arrivals(spark, tables_dir, first, last, tz),
            tables.clients(spark, tables_dir), tables.zones(spark, tables_dir))


def run_dwell_pairs(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, staging: str | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Pairs the crossings that arrived on ``date`` and replaces the dwell pairs staging table."""
    staging = staging or run_folder(spark, "dwell_pairs")
    sinks.replace(dwell_pairs(arrivals(spark, tables_dir, date, date, tz), date, tz), staging)
    return spark.read.parquet(staging)


def run_daily_state(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                    history: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily state of ``date``, overwriting that date's history partition."""
    df = daily_state(*_inputs(spark, tables_dir, date, date, tz), date, as_of, tz)
    history = history or run_folder(spark, "daily_state")
    sinks.write_day(df, history, "date", clock.as_date(date))
    return spark.read.parquet(history).where(F.col("date") == F.lit(clock.as_date(date))).select(*df.columns)


def run_daily_state_backfill(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, first=FIRST_DATE,
                             last=LAST_DATE, history: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily state of every date of the period in one job, one history partition per day."""
    df = daily_state_history(*_inputs(spark, tables_dir, first, last, tz), first, last, as_of, tz)
    history = history or run_folder(spark, "daily_state_history")
    sinks.write_period(df, history, first, last)
    return spark.read.parquet(history).select(*df.columns)


def run_history_partition_check(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                                history: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Builds the daily state history up to ``date`` at least, then checks that ``date`` has rows."""
    day = str(clock.as_date(date))
    built = run_daily_state_backfill(spark, tables_dir, as_of, min(FIRST_DATE, day), max(LAST_DATE, day), history, tz)
    return history_partition_check(built, date)


def run_stage_crossings(spark: SparkSession, tables_dir: str, start="2024-03-14T06:00:00+07:00",
                        end="2024-03-14T23:59:59.999999+07:00", staging: str | None = None) -> DataFrame:
    """Replaces the crossings staging table with one arrival window; an empty window writes an empty table."""
    staging = staging or run_folder(spark, "staged_crossings")
    sinks.replace(stage_crossings(tables.crossings(spark, tables_dir), start, end), staging)
    return spark.read.parquet(staging)


def run_dwell_pairs_csv_export(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, folder: str | None = None,
                               tz: str = DEFAULT_TZ) -> DataFrame:
    """Writes the pairs of arrival date ``date`` as CSV files with a header; returns the text rows."""
    rows = csv_rows(dwell_pairs(arrivals(spark, tables_dir, date, date, tz), date, tz), tz)
    folder = folder or run_folder(spark, "dwell_pairs_csv")
    sinks.export_csv(rows, folder)
    return spark.read.schema(rows.schema).option("header", "true").csv(folder)


def daily_history_run(spark: SparkSession, tables_dir: str, folder: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                      tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """The end-of-day run for ``date``; returns the daily state rows and the check row.

    Steps: stage the business day's crossings; pair the day's arrivals into the
    replaced dwell pairs table; overwrite the daily state and hourly peaks
    partitions of ``date``; check that the daily state partition is not empty and
    store the outcome in ``checks``.
    Every write replaces what an earlier run for ``date`` wrote.
    """
    start, end = clock.business_day_bounds(date, tz)
    raw = tables.crossings(spark, tables_dir)
    sinks.replace(stage_crossings(raw, start, end), f"{folder}/staged_crossings")
    sinks.replace(dwell_pairs(arrivals(spark, tables_dir, date, date, tz), date, tz), f"{folder}/dwell_pairs")
    # The day's mean dwell comes from the pairs just written, not from pairing again.
    pairs = spark.read.parquet(f"{folder}/dwell_pairs").withColumn("arrival_date", F.lit(clock.as_date(date)))
    readings = monitoring.read_counters(spark, tables_dir, date, date, tz)
    clients, zones = tables.clients(spark, tables_dir), tables.zones(spark, tables_dir)
    state = daily_state_history(readings, None, clients, zones, date, date, as_of, tz, pairs=pairs)
    d = clock.as_date(date)
    sinks.write_day(state, f"{folder}/daily_state", "date", d)
    sinks.write_day(monitoring.hourly_peaks(readings, clients, zones, date, as_of, tz), f"{folder}/hourly_peaks", "date", d)
    history = spark.read.parquet(f"{folder}/daily_state")
    sinks.write_day(history_partition_check(history, date), f"{folder}/checks", "date", d)
    check = spark.read.parquet(f"{folder}/checks/date={d}")
    cols = ["date", "created_at", "client_id", "client_name", "zone_id", "zone_name", "gender", "age", "count",
            "avg_dwell_time"]
    return history.where(F.col("date") == F.lit(d)).select(*cols), check


def run_daily_history_run(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                          folder: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The end-of-day run for ``date`` in a run folder; returns the day's daily state rows."""
    rows, _check = daily_history_run(spark, tables_dir, folder or run_folder(spark, "daily_run"), date, as_of, tz)
    return rows


# -------------------------------------------------------------------------- reference SQL

_AS_OF_SQL = _q.ts_lit("2024-03-14 18:00:30+07:00")
_ARRIVAL_KEY_SQL = "date, client_id, device_id, zone_id, gender"


def dwell_pairs_sql(date: str = DEFAULT_DATE) -> str:
    """Queue pairs of one arrival date; ``date`` in the pairs is the arrival date."""
    return f"WITH {events_sql(date)}, {scan_sql(_ARRIVAL_KEY_SQL)}, {fifo_sql(_ARRIVAL_KEY_SQL)}"


DWELL_PAIRS_SQL = dwell_pairs_sql() + """
SELECT client_id, zone_id, device_id, gender, t_in AS activity_date_in, t_out AS activity_date_out FROM fifo"""

DWELL_PAIRS_CSV_EXPORT_SQL = dwell_pairs_sql() + f"""
SELECT CAST(client_id AS VARCHAR) AS client_id, CAST(zone_id AS VARCHAR) AS zone_id,
       CAST(device_id AS VARCHAR) AS device_id, gender,
       strftime({_q.local('t_in')}, '%Y-%m-%d %H:%M:%S.%f') || '+07:00' AS activity_date_in,
       strftime({_q.local('t_out')}, '%Y-%m-%d %H:%M:%S.%f') || '+07:00' AS activity_date_out
FROM fifo"""


def _daily_state_sql(dates: list[str]) -> str:
    parts = []
    for d in dates:
        zs = monitoring._winning_in_sql(d, d)
        parts.append(f"""(WITH {zs}, {events_sql(d)}, {scan_sql(_ARRIVAL_KEY_SQL)}, {fifo_sql(_ARRIVAL_KEY_SQL)},
dw AS (
  SELECT client_id, device_id, zone_id, gender, {_q.mean_interval('t_out - t_in')} AS avg_dwell_time
  FROM fifo WHERE {_q.local_date('t_in')} = DATE '{d}' GROUP BY ALL
), st AS (
  SELECT g.date, g.client_id, g.device_id, g.zone_id, CASE WHEN v >= 0 THEN src END AS gender,
         CAST(CASE WHEN v >= 0 THEN v ELSE 0 END AS BIGINT) AS count FROM g
)
SELECT st.date, {_AS_OF_SQL} AS created_at, st.client_id, c.name AS client_name, st.zone_id, z.zone_name,
       st.gender, '' AS age, st.count, dw.avg_dwell_time
FROM st LEFT JOIN dw ON dw.client_id = st.client_id AND dw.device_id = st.device_id AND dw.zone_id = st.zone_id
                    AND dw.gender = st.gender
LEFT JOIN client_master c ON c.id = st.client_id LEFT JOIN zone_master z ON z.id = st.zone_id)""")
    return "\nUNION ALL\n".join(parts)


def _period_dates() -> list[str]:
    import datetime as _dt
    first, last = _dt.date.fromisoformat(FIRST_DATE), _dt.date.fromisoformat(LAST_DATE)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


DAILY_STATE_SQL = _daily_state_sql([DEFAULT_DATE])
DAILY_STATE_BACKFILL_SQL = _daily_state_sql(_period_dates())
DAILY_HISTORY_RUN_SQL = DAILY_STATE_SQL
HISTORY_PARTITION_CHECK_SQL = f"""
SELECT 'table_check_count' AS "check", count(*) > 0 AS passed
FROM ({DAILY_STATE_BACKFILL_SQL}) h WHERE h.date = DATE '{DEFAULT_DATE}'"""

STAGE_CROSSINGS_SQL = f"""
SELECT DISTINCT id, {_q.instant('created_at')} AS created_at, {_q.instant('activity_date')} AS activity_date,
       client_id, device_id, zone_id, gender, activity
FROM crossings
WHERE {_q.instant('created_at')} BETWEEN TIMESTAMPTZ '2024-03-14 06:00:00+07:00'
                                     AND TIMESTAMPTZ '2024-03-14 23:59:59.999999+07:00'"""
