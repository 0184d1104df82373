"""Dwell-time reports from anonymous entry and exit events.

Events take part when their gender is exactly ``female`` or ``male``, their
activity exactly ``in`` or ``out`` and their event time parses; each item id
counts once. Unless stated otherwise the pairing key is the sensor, the gender
and the local date of the event, so no pair spans midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions import sql as _q
from passline.operators import pairing
from passline.plans.feeds import typed_crossings
from passline.schemas import SENSOR
from passline.session import materialize
from passline.sources import tables

GENDERS = ("female", "male")
DAY_KEY = ["date", *SENSOR, "gender"]


def read_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed crossings of a folder of feed tables."""
    return typed_crossings(tables.crossings(spark, tables_dir))


def pairable(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Crossings that can be paired, with the local ``date`` of the event."""
    return (crossings.where(F.col("gender").isin(*GENDERS))
            .withColumn("date", clock.local_date("activity_date", tz)))


def day_events(crossings: DataFrame, tz: str = DEFAULT_TZ, carry=()) -> DataFrame:
    """Pairing events keyed by sensor, gender and local date."""
    return pairing.events(pairable(crossings, tz), DAY_KEY, "activity_date", "activity", carry=carry)


def _pairs_out(pairs: DataFrame, keys: list[str], t_in: str, t_out: str) -> DataFrame:
    return pairs.select(*keys, F.col("t_in").alias(t_in), F.col("t_out").alias(t_out))


# -------------------------------------------------------------------------- pairs per policy


def dwell_pairs_all_days(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """First-in first-out pairs over the whole history, keyed by sensor, gender and local date."""
    p = pairing.pair_events(day_events(crossings, tz), DAY_KEY, "fifo", ranges)
    return p.select(*DAY_KEY, F.col("t_in").alias("activity_date_in"), F.col("t_out").alias("activity_date_out"),
                    (F.col("t_out") - F.col("t_in")).alias("dwell"))


def policy_pairs(crossings: DataFrame, policy: str, keep_open: bool | None = None, tz: str = DEFAULT_TZ,
                 ranges: int | None = None) -> DataFrame:
    """Pairs of one policy, keyed by sensor, gender and local date."""
    p = pairing.pair_events(day_events(crossings, tz), DAY_KEY, policy, ranges, keep_open=keep_open)
    return _pairs_out(p, DAY_KEY, "activity_time_in", "activity_time_out")


def lifo_pairs(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Newest-open-entry pairs; entries never closed are kept with a NULL exit."""
    return policy_pairs(crossings, "lifo", True, tz)


def lifo_closed_pairs(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Newest-open-entry pairs whose entry an exit closed."""
    return policy_pairs(crossings, "lifo", False, tz)


def last_in_pairs(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Exits paired with the event just before them when that is an entry."""
    return policy_pairs(crossings, "last_in", None, tz)


def first_in_pairs(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each exit paired with the earliest entry pending since the previous exit."""
    return policy_pairs(crossings, "first_in", None, tz)


def pooled_fifo_pairs(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """First-in first-out per sensor and day with genders pooled, each exit instant used once.

    Exits of one key at the same instant merge into one exit carrying the gender
    of the smallest id; each pair carries both sides' gender.
    """
    keys = ["date", *SENSOR]
    ev = pairing.events(pairable(crossings, tz), keys, "activity_date", "activity", carry=["gender"])
    entries = ev.where(F.col("is_entry") == 1)
    exits = (ev.where(F.col("is_entry") == 0).groupBy(*keys, "t")
             .agg(F.min(F.struct("id", "gender")).alias("_first"))
             .select(*keys, "t", F.lit(0).alias("is_entry"), F.col("_first.id").alias("id"),
                     F.col("_first.gender").alias("gender")))
    p = pairing.pair_events(entries.unionByName(exits), keys, "fifo", ranges, carry=["gender"])
    return p.select(*keys, "gender_in", "gender_out", F.col("t_in").alias("activity_time_in"),
                    F.col("t_out").alias("activity_time_out"))


def orphan_exits(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """Exits that find nobody inside their sensor, gender and day."""
    o = pairing.orphan_exits(day_events(crossings, tz), DAY_KEY, ranges)
    return o.select("id", *DAY_KEY, F.col("t").alias("activity_date"))


def open_entries(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """Entries still waiting at the end of their sensor, gender and day under first-in first-out."""
    o = pairing.open_entries(day_events(crossings, tz), DAY_KEY, ranges)
    return o.select("id", *DAY_KEY, F.col("t").alias("activity_date"))


def zone_occupancy_5min(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """People inside per sensor, gender and day at the end of each local five-minute bucket with events."""
    sc = pairing.scan(day_events(crossings, tz), DAY_KEY, ranges)
    sc = sc.withColumn("hour", clock.bucket_label(clock.to_local("t", tz)))
    return sc.groupBy(*DAY_KEY, "hour").agg(
        F.sum("is_entry").cast("bigint").alias("entries"),
        F.sum(((F.col("is_entry") == 0) & ~F.col("orphan")).cast("int")).cast("bigint").alias("exits"),
        F.max(F.struct("t", "is_entry", "id", "inside")).alias("_last"),
    ).select(*DAY_KEY, "hour", "entries", "exits", F.col("_last.inside").cast("bigint").alias("inside"))


def occupancy_by_zone_hour(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """People inside each zone at the end of every local hour of a day with events, devices and genders summed.

    A sensor-gender key without events in an hour keeps its last count (0
    before its first event). The 24 hours of a key-day come from a per-key
    ``explode``; the carry-forward window runs over those 24 rows only.
    """
    sc = pairing.scan(day_events(crossings, tz), DAY_KEY, ranges)
    sc = sc.withColumn("hour", F.hour(clock.to_local("t", tz)))
    per_hour = sc.groupBy(*DAY_KEY, "hour").agg(F.max(F.struct("t", "is_entry", "id", "inside")).alias("_last"))
    per_hour = per_hour.select(*DAY_KEY, "hour", F.col("_last.inside").alias("_inside"))
    hours = (per_hour.select(*DAY_KEY).distinct()
             .select(*DAY_KEY, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    grid = hours.join(per_hour, [*DAY_KEY, "hour"], "left")
    w = Window.partitionBy(*DAY_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("inside", F.coalesce(F.last("_inside", ignorenulls=True).over(w), F.lit(0)))
    return (grid.groupBy("date", "client_id", "zone_id", "hour")
            .agg(F.sum("inside").cast("bigint").alias("inside")))


# -------------------------------------------------------------------------- summaries of pairs


def dwell_stats_by_zone_day(pairs_all_days: DataFrame) -> DataFrame:
    """Pair count and mean, shortest and longest dwell per date, client, zone and gender."""
    return pairs_all_days.groupBy("date", "client_id", "zone_id", "gender").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("dwell").alias("mean_dwell"),
        F.min("dwell").alias("min_dwell"), F.max("dwell").alias("max_dwell"))


# Dwell bands of the dwell histogram: upper bounds in seconds and their labels.
DWELL_BANDS = [(60, "under 1 min"), (300, "1-5 min"), (900, "5-15 min"), (3600, "15-60 min")]
LONGEST_BAND = "60 min and over"


def dwell_band(seconds) -> F.Column:
    out = F.lit(LONGEST_BAND)
    for bound, label in reversed(DWELL_BANDS):
        out = F.when(seconds < bound, F.lit(label)).otherwise(out)
    return out


def dwell_histogram(pairs_all_days: DataFrame) -> DataFrame:
    """Pairs per sensor, gender, local day and dwell band, for the shape of visit lengths."""
    band = dwell_band(clock.interval_seconds("dwell"))
    return (pairs_all_days.groupBy(*DAY_KEY, band.alias("band"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def approx_dwell_quantiles(pairs_all_days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of dwell seconds per date, client and zone.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy zone costs
    no more memory than a quiet one; its rank error is at most ``1/accuracy`` of
    the group size.
    """
    secs = clock.interval_seconds("dwell")
    q = F.percentile_approx(secs, [0.5, 0.9], accuracy)
    return (pairs_all_days.groupBy("date", "client_id", "zone_id")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("date", "client_id", "zone_id", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def pairing_policy_comparison(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """Pair count and mean dwell of the four policies per sensor, gender and day.

    The four matchings share one scan of the events, stored once so none repeats it.
    """
    sc = materialize(pairing.scan(day_events(crossings, tz), DAY_KEY, ranges))
    allp = None
    for policy, keep in (("fifo", False), ("lifo", False), ("last_in", None), ("first_in", None)):
        p = pairing.pair_scanned(sc, DAY_KEY, policy, keep_open=keep)
        p = p.select(*DAY_KEY, F.lit(policy).alias("policy"), (F.col("t_out") - F.col("t_in")).alias("d"))
        allp = p if allp is None else allp.unionByName(p)
    return allp.groupBy(*DAY_KEY, "policy").agg(F.count(F.lit(1)).alias("pairs"), F.avg("d").alias("mean_dwell"))


def crossing_counts_hourly(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Entry and exit counts per client, zone, local date, local hour and raw gender label."""
    ev = crossings.where(F.col("activity").isin("in", "out") & F.col("activity_date").isNotNull())
    ev = ev.dropDuplicates(["id"])
    wall = clock.to_local("activity_date", tz)
    return (ev.groupBy(F.to_date(wall).alias("date"), F.hour(wall).alias("hour"), "client_id", "zone_id", "gender")
            .agg(F.count(F.when(F.col("activity") == "in", 1)).alias("entries"),
                 F.count(F.when(F.col("activity") == "out", 1)).alias("exits")))


# -------------------------------------------------------------------------- jobs over a folder


def run_dwell_pairs_all_days(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """First-in first-out pairs over the whole history, per sensor, gender and local day."""
    return dwell_pairs_all_days(read_crossings(spark, tables_dir), tz)


def run_lifo_pairs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Newest-open-entry pairs per sensor, gender and local day, open entries kept with no exit."""
    return lifo_pairs(read_crossings(spark, tables_dir), tz)


def run_lifo_closed_pairs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Newest-open-entry pairs whose entry an exit closed."""
    return lifo_closed_pairs(read_crossings(spark, tables_dir), tz)


def run_last_in_pairs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Exits paired with the event just before them when that is an entry."""
    return last_in_pairs(read_crossings(spark, tables_dir), tz)


def run_first_in_pairs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each exit paired with the earliest entry pending since the previous exit."""
    return first_in_pairs(read_crossings(spark, tables_dir), tz)


def run_pooled_fifo_pairs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """First-in first-out pairs per sensor and day with genders pooled, each exit instant once."""
    return pooled_fifo_pairs(read_crossings(spark, tables_dir), tz)


def run_orphan_exits(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Exits that find nobody inside their sensor, gender and day."""
    return orphan_exits(read_crossings(spark, tables_dir), tz)


def run_open_entries(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Entries that no exit closed by the end of their sensor, gender and day."""
    return open_entries(read_crossings(spark, tables_dir), tz)


def run_zone_occupancy_5min(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """People inside per sensor, gender and day at the end of each five-minute bucket with events."""
    return zone_occupancy_5min(read_crossings(spark, tables_dir), tz)


def run_dwell_stats_by_zone_day(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pair count and mean, shortest and longest dwell per date, client, zone and gender."""
    return dwell_stats_by_zone_day(dwell_pairs_all_days(read_crossings(spark, tables_dir), tz))


def run_occupancy_by_zone_hour(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """People inside each zone at the end of every local hour of a day with events."""
    return occupancy_by_zone_hour(read_crossings(spark, tables_dir), tz)


def run_dwell_histogram(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pairs per sensor, gender, local day and dwell band."""
    return dwell_histogram(dwell_pairs_all_days(read_crossings(spark, tables_dir), tz))


def run_approx_dwell_quantiles(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Approximate median and 90th percentile of dwell seconds per date, client and zone."""
    return approx_dwell_quantiles(dwell_pairs_all_days(read_crossings(spark, tables_dir), tz))


def run_pairing_policy_comparison(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pair count and mean dwell of the four pairing policies per sensor, gender and day."""
    return pairing_policy_comparison(read_crossings(spark, tables_dir), tz)


def run_crossing_counts_hourly(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Entry and exit counts per client, zone, local date, hour and raw gender label."""
    return crossing_counts_hourly(read_crossings(spark, tables_dir), tz)



# -------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same results. Each scans a whole key with one window
# (no chunking), which checks the chunked scan above.

_KEY_SQL = "date, client_id, device_id, zone_id, gender"
_ORDER_SQL = "ORDER BY t, is_entry, id"


def events_sql(by_arrival_date: str | None = None) -> str:
    """Pairable crossings as ``ev(id, client_id, device_id, zone_id, gender, t, is_entry, date)``, one per id.

    With ``by_arrival_date`` only crossings that arrived on that local date take
    part, and ``date`` is the arrival date.
    """
    t = _q.instant("activity_date")
    ca = _q.instant("created_at")
    if by_arrival_date:
        date = f"DATE '{by_arrival_date}'"
        extra = f" AND {ca} IS NOT NULL AND {_q.local_date(ca)} = {date}"
    else:
        date, extra = _q.local_date(t), ""
    return f"""ev AS (
  SELECT DISTINCT id, client_id, device_id, zone_id, gender, {t} AS t,
         CASE WHEN activity = 'in' THEN 1 ELSE 0 END AS is_entry, {date} AS date
  FROM crossings
  WHERE gender IN ('female', 'male') AND activity IN ('in', 'out') AND {t} IS NOT NULL{extra}
)"""


def scan_sql(key: str = _KEY_SQL, source: str = "ev") -> str:
    """``sc``: every event with ``inside`` after it, ``orphan``, entry and exit ordinals, previous event."""
    w = f"PARTITION BY {key} {_ORDER_SQL}"
    return f"""s0 AS (
  SELECT *, sum(CASE WHEN is_entry = 1 THEN 1 ELSE -1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(is_entry) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ne,
         sum(1 - is_entry) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nx,
         lag(is_entry) OVER (w) AS prev_is_entry, lag(t) OVER (w) AS prev_t
  FROM {source} WINDOW w AS ({w})
), sc AS (
  SELECT *, run - floor_now AS inside, (is_entry = 0 AND run < floor_prev) AS orphan,
         ne AS entry_no, nx + floor_now AS exit_no, nx - (1 - is_entry) AS exits_before
  FROM (
    SELECT *, least(0, min(run) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS floor_now,
           least(0, coalesce(min(run) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS floor_prev
    FROM s0 WINDOW w AS ({w}))
)"""


def fifo_sql(key: str = _KEY_SQL) -> str:
    """``fifo(key..., t_in, t_out)`` from ``sc``."""
    cols = ", ".join(f"i.{k.strip()}" for k in key.split(","))
    on = " AND ".join(f"i.{k.strip()} = o.{k.strip()}" for k in key.split(","))
    return f"""fifo AS (
  SELECT {cols}, i.t AS t_in, o.t AS t_out, i.id AS id_in
  FROM (SELECT * FROM sc WHERE is_entry = 1) i
  JOIN (SELECT * FROM sc WHERE is_entry = 0 AND NOT orphan) o ON {on} AND i.entry_no = o.exit_no
)"""


def lifo_sql(key: str = _KEY_SQL, keep_open: bool = True) -> str:
    cols = ", ".join(f"i.{k.strip()}" for k in key.split(","))
    on = " AND ".join(f"i.{k.strip()} = o.{k.strip()}" for k in key.split(","))
    join = "LEFT JOIN" if keep_open else "JOIN"
    return f"""lv AS (
  SELECT *, (row_number() OVER (PARTITION BY {key}, level {_ORDER_SQL}) + 1) // 2 AS pair_no
  FROM (SELECT *, CASE WHEN is_entry = 1 THEN inside ELSE inside + 1 END AS level FROM sc WHERE NOT orphan)
), lifo AS (
  SELECT {cols}, i.t AS t_in, o.t AS t_out
  FROM (SELECT * FROM lv WHERE is_entry = 1) i
  {join} (SELECT * FROM lv WHERE is_entry = 0) o ON {on} AND i.level = o.level AND i.pair_no = o.pair_no
)"""


LAST_IN_SQL = "last_in AS (SELECT date, client_id, device_id, zone_id, gender, prev_t AS t_in, t AS t_out FROM sc WHERE is_entry = 0 AND prev_is_entry = 1)"
FIRST_IN_SQL = """first_in AS (
  SELECT * FROM (
    SELECT date, client_id, device_id, zone_id, gender, min(CASE WHEN is_entry = 1 THEN t END) AS t_in,
           max(CASE WHEN is_entry = 0 THEN t END) AS t_out
    FROM sc GROUP BY date, client_id, device_id, zone_id, gender, exits_before)
  WHERE t_in IS NOT NULL AND t_out IS NOT NULL
)"""

_POLICY_OUT = "SELECT date, client_id, device_id, zone_id, gender, t_in AS activity_time_in, t_out AS activity_time_out"

DWELL_PAIRS_ALL_DAYS_SQL = f"""WITH {events_sql()}, {scan_sql()}, {fifo_sql()}
SELECT date, client_id, device_id, zone_id, gender, t_in AS activity_date_in, t_out AS activity_date_out,
       t_out - t_in AS dwell FROM fifo"""
LIFO_PAIRS_SQL = f"WITH {events_sql()}, {scan_sql()}, {lifo_sql()} {_POLICY_OUT} FROM lifo"
LIFO_CLOSED_PAIRS_SQL = f"WITH {events_sql()}, {scan_sql()}, {lifo_sql(keep_open=False)} {_POLICY_OUT} FROM lifo"
LAST_IN_PAIRS_SQL = f"WITH {events_sql()}, {scan_sql()}, {LAST_IN_SQL} {_POLICY_OUT} FROM last_in"
FIRST_IN_PAIRS_SQL = f"WITH {events_sql()}, {scan_sql()}, {FIRST_IN_SQL} {_POLICY_OUT} FROM first_in"

ORPHAN_EXITS_SQL = f"""WITH {events_sql()}, {scan_sql()}
SELECT id, date, client_id, device_id, zone_id, gender, t AS activity_date FROM sc WHERE orphan"""

OPEN_ENTRIES_SQL = f"""WITH {events_sql()}, {scan_sql()}, {fifo_sql()}
SELECT id, date, client_id, device_id, zone_id, gender, t AS activity_date FROM sc
WHERE is_entry = 1 AND id NOT IN (SELECT id_in FROM fifo)"""

ZONE_OCCUPANCY_5MIN_SQL = f"""WITH {events_sql()}, {scan_sql()},
b AS (
  SELECT *, {_q.bucket_label(_q.local('t'))} AS hour,
         row_number() OVER (PARTITION BY {_KEY_SQL}, {_q.bucket_label(_q.local('t'))}
                            ORDER BY t DESC, is_entry DESC, id DESC) AS rn_last
  FROM sc
)
SELECT date, client_id, device_id, zone_id, gender, hour, CAST(sum(is_entry) AS BIGINT) AS entries,
       CAST(sum(CASE WHEN is_entry = 0 AND NOT orphan THEN 1 ELSE 0 END) AS BIGINT) AS exits,
       CAST(max(CASE WHEN rn_last = 1 THEN inside END) AS BIGINT) AS inside
FROM b GROUP BY ALL"""

DWELL_STATS_BY_ZONE_DAY_SQL = f"""WITH {events_sql()}, {scan_sql()}, {fifo_sql()}
SELECT date, client_id, zone_id, gender, count(*) AS pairs,
       {_q.mean_interval('t_out - t_in')} AS mean_dwell, min(t_out - t_in) AS min_dwell,
       max(t_out - t_in) AS max_dwell
FROM fifo GROUP BY ALL"""

PAIRING_POLICY_COMPARISON_SQL = f"""WITH {events_sql()}, {scan_sql()}, {fifo_sql()}, {lifo_sql(keep_open=False)},
{LAST_IN_SQL}, {FIRST_IN_SQL},
allp AS (
  SELECT date, client_id, device_id, zone_id, gender, 'fifo' AS policy, t_in, t_out FROM fifo
  UNION ALL SELECT date, client_id, device_id, zone_id, gender, 'lifo', t_in, t_out FROM lifo
  UNION ALL SELECT date, client_id, device_id, zone_id, gender, 'last_in', t_in, t_out FROM last_in
  UNION ALL SELECT date, client_id, device_id, zone_id, gender, 'first_in', t_in, t_out FROM first_in
)
SELECT date, client_id, device_id, zone_id, gender, policy, count(*) AS pairs,
       {_q.mean_interval('t_out - t_in')} AS mean_dwell
FROM allp GROUP BY ALL"""

POOLED_FIFO_PAIRS_SQL = f"""WITH {events_sql()},
pooled AS (
  SELECT id, client_id, device_id, zone_id, gender, t, is_entry, date FROM ev WHERE is_entry = 1
  UNION ALL
  SELECT min(id), client_id, device_id, zone_id, arg_min(gender, id), t, 0, date FROM ev WHERE is_entry = 0
  GROUP BY date, client_id, device_id, zone_id, t
), {scan_sql('date, client_id, device_id, zone_id', 'pooled')}
SELECT i.date, i.client_id, i.device_id, i.zone_id, i.gender AS gender_in, o.gender AS gender_out,
       i.t AS activity_time_in, o.t AS activity_time_out
FROM (SELECT * FROM sc WHERE is_entry = 1) i
JOIN (SELECT * FROM sc WHERE is_entry = 0 AND NOT orphan) o
  ON i.date = o.date AND i.client_id = o.client_id AND i.device_id = o.device_id AND i.zone_id = o.zone_id
 AND i.entry_no = o.exit_no"""

CROSSING_COUNTS_HOURLY_SQL = f"""WITH c AS (
  SELECT DISTINCT id, client_id, zone_id, gender, activity, {_q.local(_q.instant('activity_date'))} AS lt
  FROM crossings WHERE activity IN ('in', 'out') AND {_q.instant('activity_date')} IS NOT NULL
)
SELECT CAST(lt AS DATE) AS date, CAST(hour(lt) AS INTEGER) AS hour, client_id, zone_id, gender,
       count(*) FILTER (WHERE activity = 'in') AS entries, count(*) FILTER (WHERE activity = 'out') AS exits
FROM c GROUP BY ALL"""

_BAND_SQL = "CASE " + " ".join(
    f"WHEN epoch_us(t_out - t_in) < {b * 1_000_000} THEN '{label}'" for b, label in DWELL_BANDS
) + f" ELSE '{LONGEST_BAND}' END"
DWELL_HISTOGRAM_SQL = f"""WITH {events_sql()}, {scan_sql()}, {fifo_sql()}
SELECT date, client_id, device_id, zone_id, gender, {_BAND_SQL} AS band, count(*) AS pairs FROM fifo GROUP BY ALL"""

OCCUPANCY_BY_ZONE_HOUR_SQL = f"""WITH {events_sql()}, {scan_sql()},
last_in_hour AS (
  SELECT {_KEY_SQL}, hour, inside FROM (
    SELECT *, CAST(hour({_q.local('t')}) AS INTEGER) AS hour,
           row_number() OVER (PARTITION BY {_KEY_SQL}, hour({_q.local('t')}) ORDER BY t DESC, is_entry DESC, id DESC) AS rn
    FROM sc) WHERE rn = 1
), grid AS (
  SELECT k.*, unnest(range(24)) AS hour FROM (SELECT DISTINCT {_KEY_SQL} FROM sc) k
), filled AS (
  SELECT g.*, coalesce(last_value(l.inside IGNORE NULLS) OVER (
           PARTITION BY g.date, g.client_id, g.device_id, g.zone_id, g.gender ORDER BY g.hour
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS inside
  FROM grid g LEFT JOIN last_in_hour l
    ON l.date = g.date AND l.client_id = g.client_id AND l.device_id = g.device_id AND l.zone_id = g.zone_id
   AND l.gender = g.gender AND l.hour = g.hour
)
SELECT date, client_id, zone_id, CAST(hour AS INTEGER) AS hour, CAST(sum(inside) AS BIGINT) AS inside
FROM filled GROUP BY ALL"""
