"""Track profiles and demographic history from near-camera detections.

A *track* is one tracked person in one camera session: client, device, session
(lower-cased), zone and a digit-only object id read as an integer. Each item id
counts once. ``recording_time`` is local wall clock as written by the camera.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions import sql as _q
from passline.functions.labels import digits_to_long, normalize_gender, round_age, session_key
from passline.operators.filters import by_camera, in_range, text_on_dates
from passline.operators.readings import with_names
from passline.operators.sampling import pick
from passline.operators.voting import decide, merged_stats, vote
from passline.plans.feeds import typed_detections
from passline.plans.monitoring import DEFAULT_AS_OF, DEFAULT_DATE
from passline.schemas import TRACK
from passline.session import materialize, run_folder
from passline.sources import sinks, tables
from passline.sources.partitioned import upsert_partitions

PROFILE_SCHEMA = (
    "created_at timestamp, updated_at timestamp, client_id bigint, device_id bigint, session_id string, "
    "object_id bigint, zone_id bigint, date date, in timestamp_ntz, out timestamp_ntz, "
    "duration interval day to second, gender string, age int, emotion string, confidence double"
)


def read_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed detections of a folder of feed tables."""
    return typed_detections(tables.detections(spark, tables_dir))


def track_rows(detections: DataFrame, camera: str | None = "near", first_seen=None) -> DataFrame:
    """Detections that belong to a track, one per id, with the canonical track key.

    With ``first_seen`` only those of tracks first seen on that date. These are found from the keys and times alone,
    so a one-day report neither shuffles nor votes on the rows of all other days.
    """
    d = detections if camera is None else by_camera(detections, camera)
    d = d.withColumn("object_id", digits_to_long("object_id")).where(F.col("object_id").isNotNull())
    d = d.withColumn("session_id", session_key("session_id"))
    if first_seen is not None:
        spans = d.groupBy(*TRACK).agg(F.to_date(F.min("recording_time")).alias("_first"))
        d = d.join(spans.where(F.col("_first") == F.lit(clock.as_date(first_seen))), TRACK, "left_semi")
    return d.dropDuplicates(["id"])


# The columns the span and the votes read; stored rows keep only these.
TRACK_ROW_COLUMNS = [*TRACK, "recording_time", "gender", "age", "emotion", "confidence"]


def stored_track_rows(detections: DataFrame, camera: str | None = "near", first_seen=None) -> DataFrame:
    """:func:`track_rows`, stored once: the span and both votes each read them.

    Only the columns they read are kept, so arrival times are never parsed or stored.
    """
    return materialize(track_rows(detections, camera, first_seen).select(*TRACK_ROW_COLUMNS))


def gender_vote(rows: DataFrame) -> DataFrame:
    """Gender per track: ``Man`` maps to ``male``, everything else to ``female``, then the vote."""
    return vote(rows.withColumn("_g", normalize_gender("gender")), TRACK, "_g", out="gender")


def emotion_vote(rows: DataFrame) -> DataFrame:
    """Emotion per track, labels compared exactly as received (NULL is a label of its own)."""
    return vote(rows, TRACK, "emotion")


def track_spans(rows: DataFrame) -> DataFrame:
    """First and last sighting, duration, date of first sighting, median age and top confidence per track.

    The median is Spark's exact ``percentile``, whose buffer holds one count per
    distinct age, so it stays small however many rows a track has.
    """
    g = rows.groupBy(*TRACK).agg(
        F.min("recording_time").alias("in"), F.max("recording_time").alias("out"),
        F.percentile("age", 0.5).alias("_median_age"), F.max("confidence").alias("confidence"))
    return g.select(*TRACK, F.to_date("in").alias("date"), "in", "out", (F.col("out") - F.col("in")).alias("duration"),
                    round_age("_median_age").alias("age"), "confidence")


def profiles_of(rows: DataFrame) -> DataFrame:
    """Profiles of the tracks in ``rows`` (as :func:`track_rows` gives them), without audit columns.

    The three aggregations share the de-duplicated rows and each ends
    partitioned by the track key, so joining them adds no shuffle.
    """
    return track_spans(rows).join(gender_vote(rows).drop("tier"), TRACK).join(emotion_vote(rows).drop("tier"), TRACK)


def track_parts(rows: DataFrame) -> DataFrame:
    """What profiles need to know of some frames of each track: statistics per gender, emotion and age, which can be merged."""
    labels = F.array(*[F.struct(F.lit(kind).alias("kind"), label.cast("string").alias("label")) for kind, label in (
        ("gender", normalize_gender("gender")), ("emotion", F.col("emotion")), ("age", F.col("age")))])
    return rows.select(*TRACK, "recording_time", "confidence", F.inline(labels)).groupBy(*TRACK, "kind", "label").agg(
        F.count("label").alias("n"), F.count("confidence").alias("c"), F.avg("confidence").alias("mean"), F.var_pop("confidence").alias("v"),
        F.max("confidence").alias("mx"), F.min("recording_time").alias("in"), F.max("recording_time").alias("out"))


def profiles_of_parts(parts: DataFrame) -> DataFrame:
    """:func:`profiles_of` all frames, from the parts of disjoint sets of them."""
    def voted(kind: str) -> DataFrame:
        return decide(merged_stats(parts.where(F.col("kind") == kind), TRACK, "label"), TRACK, "label", kind).drop("tier")

    spans = parts.where("kind = 'age'").groupBy(*TRACK).agg(
        F.min("in").alias("in"), F.max("out").alias("out"), F.percentile(F.col("label").cast("int"), F.lit(0.5), F.col("n")).alias("_age"), F.max("mx").alias("confidence"))
    return spans.select(*TRACK, F.to_date("in").alias("date"), "in", "out", (F.col("out") - F.col("in")).alias("duration"),
                        round_age("_age").alias("age"), "confidence").join(voted("gender"), TRACK).join(voted("emotion"), TRACK)


def track_profiles(detections: DataFrame, as_of=DEFAULT_AS_OF, first_seen=None) -> DataFrame:
    """One profile per near-camera track (of those first seen on a date, if given), stamped with ``as_of``."""
    prof = profiles_of(stored_track_rows(detections, first_seen=first_seen))
    a = clock.instant_lit(as_of)
    return prof.select(a.alias("created_at"), a.alias("updated_at"), "client_id", "device_id", "session_id",
                       "object_id", "zone_id", "date", "in", "out", "duration", "gender", "age", "emotion",
                       "confidence")


def demographics_history(profiles: DataFrame, clients: DataFrame, zones: DataFrame, first=None, last=None,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Track count and mean duration per date, client, zone, gender, exact age and emotion.

    Covers the dates from ``first`` to ``last``; None leaves that side open.
    """
    rows = profiles.where(F.col("date").isNotNull())
    if first is not None:
        rows = rows.where(F.col("date") >= F.lit(clock.as_date(first)))
    if last is not None:
        rows = rows.where(F.col("date") <= F.lit(clock.as_date(last)))
    g = rows.groupBy("date", "client_id", "zone_id", "gender", "age", "emotion").agg(
        F.count(F.lit(1)).alias("count"), F.avg("duration").alias("avg_dwell_time"))
    return with_names(g, clients, zones).select(
        "date", clock.instant_lit(as_of).alias("created_at"), "client_id", "client_name",
        "zone_id", "zone_name", "gender", "age", "count", "avg_dwell_time", "emotion")


def daily_demographics(profiles: DataFrame, clients: DataFrame, zones: DataFrame, date=DEFAULT_DATE,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Demographics history of one date (see :func:`demographics_history`)."""
    return demographics_history(profiles, clients, zones, date, date, as_of)


def vote_tier_summary(detections: DataFrame) -> DataFrame:
    """How often each tier decided gender and emotion, per date of the track's first sighting."""
    rows = stored_track_rows(detections)
    dates = rows.groupBy(*TRACK).agg(F.to_date(F.min("recording_time")).alias("date"))
    tiers = (gender_vote(rows).select(*TRACK, F.lit("gender").alias("label_kind"), "tier")
             .unionByName(emotion_vote(rows).select(*TRACK, F.lit("emotion").alias("label_kind"), "tier")))
    return (tiers.join(dates, TRACK).groupBy("date", "label_kind", "tier")
            .agg(F.count(F.lit(1)).alias("tracks")))


def emotion_mix_by_zone_hour(profiles: DataFrame) -> DataFrame:
    """Tracks per date, hour of first sighting, client, zone and voted emotion."""
    return (profiles.groupBy("date", F.hour("in").alias("hour"), "client_id", "zone_id", "emotion")
            .agg(F.count(F.lit(1)).alias("tracks")))


def age_quartiles_by_zone_day(profiles: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of track age per date, client and zone.

    Ages take few distinct values, so the exact ``percentile`` buffer stays small.
    """
    q = F.percentile("age", [0.25, 0.5, 0.75])
    return (profiles.where(F.col("age").isNotNull()).groupBy("date", "client_id", "zone_id")
            .agg(F.count(F.lit(1)).alias("tracks"), q.alias("_q"))
            .select("date", "client_id", "zone_id", "tracks", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_age_quantiles(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per date, client and zone from a bounded sketch per group."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (profiles.where(F.col("age").isNotNull()).groupBy("date", "client_id", "zone_id")
            .agg(F.count(F.lit(1)).alias("tracks"), q.alias("_q"))
            .select("date", "client_id", "zone_id", "tracks", F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75")))


def sightings(detections: DataFrame) -> DataFrame:
    """Detections of both camera kinds that belong to a track, with the ``date`` they were made on."""
    d = detections.withColumn("object_id", digits_to_long("object_id")).where(F.col("object_id").isNotNull())
    d = d.withColumn("session_id", session_key("session_id")).where(F.col("recording_time").isNotNull())
    return d.withColumn("date", F.to_date("recording_time"))


def approx_distinct_tracks(detections: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct tracks per date, client and zone, both camera types.

    A HyperLogLog sketch of ``2**precision`` registers per group is exact for small
    groups and within about 1% for large ones at the default. Repeated
    deliveries cannot change a distinct count, so no de-duplication is needed.
    """
    key = F.xxhash64(*[F.col(c) for c in TRACK])
    return (sightings(detections).groupBy("date", "client_id", "zone_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, precision)).cast("double").alias("tracks")))


def label_review_sample(detections: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """``k`` near-camera tracks per date, client and zone with their voted labels, for people to check by hand.

    ``tracks`` is how many the group has, drawn or not, so that findings can be weighted. Tracks are drawn by their keys and dates alone; only the
    drawn ones are voted on.
    """
    rows = materialize(track_rows(detections).select(*TRACK_ROW_COLUMNS))
    group = ["date", "client_id", "zone_id"]
    tracks = materialize(rows.groupBy(*TRACK).agg(F.to_date(F.min("recording_time")).alias("date")))
    drawn = pick(tracks, group, TRACK, k, seed)
    sizes = tracks.groupBy(*group).agg(F.count(F.lit(1)).alias("tracks")).withColumnsRenamed({c: f"_{c}" for c in group})
    found = profiles_of(rows.join(drawn.select(*TRACK), TRACK, "left_semi"))
    return found.join(sizes, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]).select(
        *group, "device_id", "session_id", "object_id", "in", "out", "gender", "age", "emotion", "tracks")


def session_summary(detections: DataFrame) -> DataFrame:
    """Per camera session: detection rows, distinct digit-only tracks and first and last sighting."""
    d = detections.dropDuplicates(["id"]).withColumn("session_id", session_key("session_id"))
    return d.groupBy("client_id", "device_id", "zone_id", "session_id", "camera_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(digits_to_long("object_id")).alias("tracks"),
        F.min("recording_time").alias("first_seen"), F.max("recording_time").alias("last_seen"))


# Report order of the exported demographics.
EXPORT_ORDER = ["date", "age", "gender", "emotion", "client_id", "zone_id"]


def demographics_report(history: DataFrame) -> DataFrame:
    """The demographics history as readers outside the system get it: mean dwell in seconds, no audit columns."""
    seconds = (clock.interval_micros("avg_dwell_time").cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return history.select("date", "client_id", "client_name", "zone_id", "zone_name", "gender", "age", "emotion", "count", seconds.alias("avg_dwell_seconds"))


def stage_detections(raw: DataFrame, start, end) -> DataFrame:
    """Typed near-camera detections that arrived in ``[start, end]``, one per id, values as received."""
    s, e = clock.as_instant(start), clock.as_instant(end)
    typed = typed_detections(by_camera(text_on_dates(raw, "created_at", s, e), "near"))
    return in_range(typed, "created_at", s, e).dropDuplicates(["id"])


# -------------------------------------------------------------------------- jobs over a folder


def run_track_gender_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gender per near-camera track, with the deciding vote tier."""
    return gender_vote(track_rows(read_detections(spark, tables_dir)))


def run_track_emotion_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One emotion per near-camera track, with the deciding vote tier."""
    return emotion_vote(track_rows(read_detections(spark, tables_dir)))


PROFILE_BUCKETS = 64


def profile_bucket(n: int = PROFILE_BUCKETS):
    """Hash bucket of the track key; the profile store is partitioned by it."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in TRACK]), F.lit(n)).cast("int")


def store_profiles(spark: SparkSession, profiles: DataFrame, store: str, buckets: int = PROFILE_BUCKETS) -> None:
    """Writes profiles into the profile store, replacing stored rows of the same track.

    Only the hash buckets holding the given tracks are rewritten.
    """
    upsert_partitions(spark, profiles.withColumn("_bucket", profile_bucket(buckets)), store, TRACK, "_bucket")


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The profile store in report column order."""
    schema = spark.createDataFrame([], PROFILE_SCHEMA).schema
    if not sinks.path_exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(store).select(*schema.fieldNames())


def run_track_profiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Resolves all tracks and writes them into the profile store, replacing rows of the same track."""
    store = store or run_folder(spark, "track_profiles")
    store_profiles(spark, track_profiles(read_detections(spark, tables_dir), as_of), store)
    return read_profiles(spark, store)


def run_daily_demographics(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                           history: str | None = None) -> DataFrame:
    """Daily demographics of ``date``, overwriting that date's history partition."""
    df = daily_demographics(track_profiles(read_detections(spark, tables_dir), as_of, date),
                            tables.clients(spark, tables_dir), tables.zones(spark, tables_dir), date, as_of)
    history = history or run_folder(spark, "daily_demographics")
    sinks.write_day(df, history, "date", clock.as_date(date))
    return spark.read.parquet(history).where(F.col("date") == F.lit(clock.as_date(date))).select(*df.columns)


def demographic_run(spark: SparkSession, tables_dir: str, folder: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """The demographic run for ``date``.

    Stages the near detections that arrived in the local business day (replacing
    the staging table, also when empty), resolves tracks from the staged rows
    alone into the profile store (the partition of this run's date is replaced),
    and overwrites the daily demographics partition of ``date``.
    """
    start, end = clock.business_day_bounds(date, tz)
    staging = f"{folder}/staged_detections"
    sinks.replace(stage_detections(tables.detections(spark, tables_dir), start, end), staging)
    staged = spark.read.parquet(staging)
    d = clock.as_date(date)
    sinks.write_day(track_profiles(staged, as_of), f"{folder}/profiles", "run_date", d)
    stored = spark.read.schema(PROFILE_SCHEMA + ", run_date date").parquet(f"{folder}/profiles")
    mine = stored.where(F.col("run_date") == F.lit(d)).drop("run_date")
    demo = daily_demographics(mine, tables.clients(spark, tables_dir), tables.zones(spark, tables_dir), date, as_of)
    sinks.write_day(demo, f"{folder}/daily_demographics", "date", d)
    out = spark.read.parquet(f"{folder}/daily_demographics").where(F.col("date") == F.lit(d))
    return out.select(*demo.columns)


def run_demographic_run(spark: SparkSession, tables_dir: str, date=DEFAULT_DATE, as_of=DEFAULT_AS_OF,
                        folder: str | None = None) -> DataFrame:
    """The demographic run for ``date`` in a run folder; returns the day's daily demographics."""
    return demographic_run(spark, tables_dir, folder or run_folder(spark, "demographic_run"), date, as_of)


def run_vote_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per date of first sighting, label kind and deciding vote tier."""
    return vote_tier_summary(read_detections(spark, tables_dir))


def run_emotion_mix_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-camera tracks per date, hour of first sighting, client, zone and voted emotion."""
    return emotion_mix_by_zone_hour(track_profiles(read_detections(spark, tables_dir)))


def run_age_quartiles_by_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact age quartiles of the near-camera tracks per date, client and zone."""
    return age_quartiles_by_zone_day(track_profiles(read_detections(spark, tables_dir)))


def run_demographics_report_export(spark: SparkSession, tables_dir: str, path: str | None = None, files: int | None = None) -> DataFrame:
    """Exports the demographics of every date as one sorted and numbered report over several CSV files; returns its rows."""
    profiles = track_profiles(read_detections(spark, tables_dir))
    report = demographics_report(demographics_history(profiles, tables.clients(spark, tables_dir), tables.zones(spark, tables_dir)))
    return sinks.export_ordered_csv(report, path or run_folder(spark, "demographics_report"), EXPORT_ORDER, files)


def run_approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles of the near-camera tracks per date, client and zone."""
    return approx_age_quantiles(track_profiles(read_detections(spark, tables_dir)))


def run_approx_distinct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tracks, both camera kinds, per date, client and zone."""
    return approx_distinct_tracks(read_detections(spark, tables_dir))


def run_label_review_sample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """A fair sample of near-camera tracks per zone and day, with their voted labels."""
    return label_review_sample(read_detections(spark, tables_dir), k, seed)


def run_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct tracks and first and last sighting per camera session."""
    return session_summary(read_detections(spark, tables_dir))


def run_stage_detections(spark: SparkSession, tables_dir: str, start="2024-03-14T06:00:00+07:00",
                         end="2024-03-14T23:59:59.999999+07:00", staging: str | None = None) -> DataFrame:
    """Replaces the detections staging table with one arrival window; an empty window writes an empty table."""
    staging = staging or run_folder(spark, "staged_detections")
    sinks.replace(stage_detections(tables.detections(spark, tables_dir), start, end), staging)
    return spark.read.parquet(staging)


# -------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same results. The vote ranks labels with row_number
# instead of the min(struct) picks used above.

_AS_OF_SQL = _q.ts_lit("2024-03-14 18:00:30+07:00")
TRACK_SQL = "client_id, device_id, session_id, zone_id, object_id"


def track_rows_sql(camera: str | None = "near", where: str = "") -> str:
    cam = f"camera_type = '{camera}' AND " if camera else ""
    return f"""tr AS (
  SELECT DISTINCT id, client_id, device_id, lower(session_id) AS session_id, zone_id,
         CAST(object_id AS BIGINT) AS object_id, {_q.wall('recording_time')} AS rt, gender, age, emotion,
         confidence, created_at
  FROM detections WHERE {cam}regexp_full_match(object_id, '[0-9]+'){where}
)"""


def vote_sql(label: str, name: str, source: str = "tr") -> str:
    """``{name}(track..., label, tier)``: the three-tier vote over ``label``."""
    k = TRACK_SQL
    return f"""{name}_st AS (
  SELECT {k}, {label} AS label, count({label}) AS n, count(confidence) AS c, var_pop(confidence) AS v,
         max(confidence) AS mx
  FROM {source} GROUP BY {k}, {label}
), {name}_w AS (
  SELECT *, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) OVER (PARTITION BY {k}) AS m,
         max(CASE WHEN n > 1 THEN n END) OVER (PARTITION BY {k}) AS top
  FROM {name}_st
), {name}_s AS (
  SELECT *, CASE WHEN ntop >= 2 AND c > 0 THEN round(sqrt(m * c * v / (m * c - 1)), 9) END AS score
  FROM (SELECT *, sum(CASE WHEN n > 1 AND n = top THEN 1 ELSE 0 END) OVER (PARTITION BY {k}) AS ntop
        FROM {name}_w)
), {name}_r AS (
  SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY score IS NULL, score, label IS NULL, label) AS r_spread,
         row_number() OVER (PARTITION BY {k} ORDER BY mx IS NULL, mx DESC, label IS NULL, label) AS r_single,
         count(score) OVER (PARTITION BY {k}) AS scored
  FROM {name}_s
), {name} AS (
  SELECT {k},
         CASE WHEN max(ntop) = 1 THEN 'mode' WHEN max(ntop) >= 2 AND max(scored) > 0 THEN 'spread'
              ELSE 'single' END AS tier,
         CASE WHEN max(ntop) = 1 THEN max(CASE WHEN n > 1 AND n = top THEN label END)
              WHEN max(ntop) >= 2 AND max(scored) > 0 THEN max(CASE WHEN r_spread = 1 THEN label END)
              ELSE max(CASE WHEN r_single = 1 THEN label END) END AS label
  FROM {name}_r GROUP BY {k}
)"""


_GENDER_LABEL = "CASE WHEN gender = 'Man' THEN 'male' ELSE 'female' END"

PROFILES_SQL_CTE = f"""{track_rows_sql()}, {vote_sql(_GENDER_LABEL, 'gv')}, {vote_sql('emotion', 'ev')},
span AS (
  SELECT {TRACK_SQL}, min(rt) AS "in", max(rt) AS "out", CAST(round_even(median(age), 0) AS INTEGER) AS age,
         max(confidence) AS confidence
  FROM tr GROUP BY {TRACK_SQL}
), prof AS (
  SELECT s.client_id, s.device_id, s.session_id, s.object_id, s.zone_id, CAST(s."in" AS DATE) AS date, s."in",
         s."out", s."out" - s."in" AS duration, gv.label AS gender, s.age, ev.label AS emotion, s.confidence
  FROM span s JOIN gv USING ({TRACK_SQL}) JOIN ev USING ({TRACK_SQL})
)"""

TRACK_GENDER_VOTE_SQL = f"""WITH {track_rows_sql()}, {vote_sql(_GENDER_LABEL, 'gv')}
SELECT client_id, device_id, session_id, zone_id, object_id, label AS gender, tier FROM gv"""

TRACK_EMOTION_VOTE_SQL = f"""WITH {track_rows_sql()}, {vote_sql('emotion', 'ev')}
SELECT client_id, device_id, session_id, zone_id, object_id, label AS emotion, tier FROM ev"""

TRACK_PROFILES_SQL = f"""WITH {PROFILES_SQL_CTE}
SELECT {_AS_OF_SQL} AS created_at, {_AS_OF_SQL} AS updated_at, * FROM prof"""


def daily_demographics_sql(profiles_cte: str = PROFILES_SQL_CTE, date: str = DEFAULT_DATE) -> str:
    return f"""WITH {profiles_cte},
g AS (
  SELECT client_id, zone_id, gender, age, emotion, count(*) AS count,
         {_q.mean_interval('"out" - "in"')} AS avg_dwell_time
  FROM prof WHERE date = DATE '{date}' GROUP BY ALL
)
SELECT DATE '{date}' AS date, {_AS_OF_SQL} AS created_at, g.client_id, c.name AS client_name, g.zone_id,
       z.zone_name, g.gender, g.age, g.count, g.avg_dwell_time, g.emotion
FROM g LEFT JOIN client_master c ON c.id = g.client_id LEFT JOIN zone_master z ON z.id = g.zone_id"""


DAILY_DEMOGRAPHICS_SQL = daily_demographics_sql()

_STAGED_WHERE = (f" AND {_q.instant('created_at')} BETWEEN TIMESTAMPTZ '2024-03-14 06:00:00+07:00'"
                 f" AND TIMESTAMPTZ '2024-03-14 23:59:59.999999+07:00'")
DEMOGRAPHIC_RUN_SQL = daily_demographics_sql(PROFILES_SQL_CTE.replace(track_rows_sql(), track_rows_sql("near", _STAGED_WHERE)))

VOTE_TIER_SUMMARY_SQL = f"""WITH {track_rows_sql()}, {vote_sql(_GENDER_LABEL, 'gv')}, {vote_sql('emotion', 'ev')},
d AS (SELECT {TRACK_SQL}, CAST(min(rt) AS DATE) AS date FROM tr GROUP BY {TRACK_SQL}),
t AS (SELECT {TRACK_SQL}, 'gender' AS label_kind, tier FROM gv
      UNION ALL SELECT {TRACK_SQL}, 'emotion' AS label_kind, tier FROM ev)
SELECT d.date, t.label_kind, t.tier, count(*) AS tracks FROM t JOIN d USING ({TRACK_SQL}) GROUP BY ALL"""

EMOTION_MIX_BY_ZONE_HOUR_SQL = f"""WITH {PROFILES_SQL_CTE}
SELECT date, CAST(hour("in") AS INTEGER) AS hour, client_id, zone_id, emotion, count(*) AS tracks
FROM prof GROUP BY ALL"""

AGE_QUARTILES_BY_ZONE_DAY_SQL = f"""WITH {PROFILES_SQL_CTE}
SELECT date, client_id, zone_id, count(*) AS tracks, quantile_cont(age, 0.25) AS p25,
       quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75
FROM prof WHERE age IS NOT NULL GROUP BY ALL"""

SESSION_SUMMARY_SQL = f"""WITH d AS (
  SELECT DISTINCT id, client_id, device_id, zone_id, lower(session_id) AS session_id, camera_type,
         CASE WHEN regexp_full_match(object_id, '[0-9]+') THEN CAST(object_id AS BIGINT) END AS oid,
         {_q.wall('recording_time')} AS rt
  FROM detections
)
SELECT client_id, device_id, zone_id, session_id, camera_type, count(*) AS rows, count(DISTINCT oid) AS tracks,
       min(rt) AS first_seen, max(rt) AS last_seen
FROM d GROUP BY ALL"""

STAGE_DETECTIONS_SQL = f"""
SELECT DISTINCT id, {_q.instant('created_at')} AS created_at, {_q.instant('updated_at')} AS updated_at,
       {_q.wall('recording_time')} AS recording_time, client_id, device_id, zone_id, session_id, object_id,
       camera_type, gender, age, emotion, confidence
FROM detections WHERE camera_type = 'near'{_STAGED_WHERE}"""
