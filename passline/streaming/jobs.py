"""Live versions of the reports on Structured Streaming.

Each job reads a feed as a stream of arriving Parquet files with the feed's
declared schema and keeps a table current. No row is ever too late:

* **Winners** (zone state, zone peaks): Spark's state store keeps the winning
  reading per sensor and day (or five-minute bucket), and each micro-batch
  writes the winners it changed. A maximum doesn't depend on order or repeats.
  There is no watermark: state grows with sensors, days and buckets alone.
* **Carry on** (dwell pairs, track profiles): what earlier rows hand on is kept
  in a form that new rows add to: the people inside at any time, and statistics
  per track and label. A batch costs its own sensors and tracks.
* **Store and recompute** (hourly counts, occupancy, visits): each micro-batch
  lands its new rows (checked against stored ids), then recomputes the dates or
  slices it holds rows of, new or not. A late row corrects an earlier result.

Checkpoints make restarts resume where they stopped. A batch that was stopped
between its writes runs again as a whole; every write is idempotent, so nothing
is lost or counted twice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passline import DEFAULT_TZ
from passline.functions import clock
from passline.functions import sql as _q
from passline.operators import pairing
from passline.operators.readings import unpivot_gender, with_names
from passline.plans import demographics, dwell, monitoring, visits
from passline.plans.feeds import typed_counters, typed_crossings, typed_detections
from passline.schemas import FEEDS, SENSOR, TRACK
from passline.session import materialize
from passline.sources.partitioned import (append_new_ids, partition_filter, read_batches, read_partitions,
                                          replace_partitions, touched_values, upsert_partitions, write_batch)


def feed_stream(spark: SparkSession, landing: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's arriving files as a stream, read with the feed's declared schema."""
    r = spark.readStream.schema(FEEDS[feed])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)


def _start(df: DataFrame, fn, checkpoint: str, name: str, output_mode: str = "update",
           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.queryName(name).start()


# -------------------------------------------------------------------------- counter readings


def counter_ingest(spark: SparkSession, landing: str, store: str, quarantine: str, checkpoint: str,
                   tz: str = DEFAULT_TZ, **trigger) -> StreamingQuery:
    """Lands far-camera counter items into the readings store as they arrive, exactly once."""
    def write(batch: DataFrame, _epoch: int) -> None:
        monitoring.land_readings(spark, monitoring.typed_far_items(batch), store, quarantine, tz)
    return _start(feed_stream(spark, landing, "counter_readings"), write, checkpoint, "counter_ingest",
                  "append", **trigger)


WINNER_SCHEMA = ("date date, client_id bigint, device_id bigint, zone_id bigint, visitor_in int, "
                 "recording_time timestamp, female_in int, male_in int")


def _store_winners(spark: SparkSession, live: str, keys: list[str]):
    """Writes the winners that a batch changed over the stored ones of the same keys."""
    return lambda winners, _epoch: upsert_partitions(spark, winners, live, keys, "date")


def zone_state_stream(spark: SparkSession, landing: str, live: str, checkpoint: str, tz: str = DEFAULT_TZ,
                      **trigger) -> StreamingQuery:
    """Keeps each local day's winning counter reading per sensor current, however late readings arrive."""
    winners = monitoring.winning_readings(typed_counters(feed_stream(spark, landing, "counter_readings")), None, None, tz)
    return _start(winners, _store_winners(spark, live, ["date", *SENSOR]), checkpoint, "zone_state", "update", **trigger)


def zone_state_live(spark: SparkSession, live: str, clients: DataFrame, zones: DataFrame) -> DataFrame:
    """The live zone state table as report rows: female and male rows per sensor and day, names added."""
    best = spark.read.schema(WINNER_SCHEMA).parquet(live)
    rows = with_names(unpivot_gender(best, "female_in", "male_in", ["date", *SENSOR]), clients, zones)
    return rows.select("date", "client_id", "client_name", "zone_id", "zone_name", "gender", F.lit("").alias("age"),
                       "count", clock.zero_interval().alias("avg_dwelling_time"))


PEAK_SCHEMA = ("date date, client_id bigint, device_id bigint, zone_id bigint, hour string, visitor_peak int, "
               "arrival_unknown boolean, created_at timestamp, female_peak int, male_peak int")


def zone_peaks_stream(spark: SparkSession, landing: str, live: str, checkpoint: str, tz: str = DEFAULT_TZ,
                      **trigger) -> StreamingQuery:
    """Keeps the winning reading per sensor and five-minute bucket current, however late readings arrive."""
    winners = monitoring.winning_peaks(typed_counters(feed_stream(spark, landing, "counter_readings")), None, None, tz)
    return _start(winners, _store_winners(spark, live, ["date", *SENSOR, "hour"]), checkpoint, "zone_peaks", "update", **trigger)


def zone_peaks_live(spark: SparkSession, live: str, clients: DataFrame, zones: DataFrame) -> DataFrame:
    """The live zone peaks table as report rows."""
    best = spark.read.schema(PEAK_SCHEMA).parquet(live)
    rows = with_names(unpivot_gender(best, "female_peak", "male_peak", ["date", *SENSOR, "hour"]), clients, zones)
    return rows.select("date", "client_id", "client_name", "zone_id", "zone_name", "hour", "gender",
                       F.lit("").alias("age"), "count")


# -------------------------------------------------------------------------- crossings


COUNTS_SCHEMA = "date date, hour int, client_id bigint, zone_id bigint, gender string, entries bigint, exits bigint"


def crossing_counts_stream(spark: SparkSession, landing: str, events: str, live: str, checkpoint: str,
                           tz: str = DEFAULT_TZ, **trigger) -> StreamingQuery:
    """Hourly entry and exit counts per zone and raw gender label, recounted for the dates a batch touches.

    Events are kept in ``events``, once per id, so a copy in a later batch is not counted.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        rows = typed_crossings(batch).withColumn("date", clock.local_date("activity_date", tz))
        stored = _landed(spark, rows.where(F.col("activity").isin("in", "out")), events)
        if stored is not None:
            hours = stored.groupBy("date", clock.local_hour("activity_date", tz).alias("hour"), "client_id", "zone_id", "gender")
            replace_partitions(spark, hours.agg(
                F.count(F.when(F.col("activity") == "in", 1)).alias("entries"),
                F.count(F.when(F.col("activity") == "out", 1)).alias("exits")), live, "date")
    return _start(feed_stream(spark, landing, "crossings"), write, checkpoint, "crossing_counts", "append", **trigger)


def crossing_counts_live(spark: SparkSession, live: str) -> DataFrame:
    """The live hourly crossing counts table."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(live)


def _landed(spark: SparkSession, rows: DataFrame, events: str) -> DataFrame | None:
    """Lands events by local event date; returns all stored events of the batch's dates, None without any.

    Dates count even if all their events were stored before: a batch that was
    stopped after storing them still has its results to write.
    """
    rows = materialize(rows.where(F.col("activity_date").isNotNull()))
    dates = touched_values(rows, "date")
    if not dates:
        return None
    append_new_ids(spark, rows, events, "id", "date")
    return read_partitions(spark, events, rows.schema, "date", dates)


def _pairable(batch: DataFrame, tz: str) -> DataFrame:
    return dwell.pairable(typed_crossings(batch), tz).where(F.col("activity").isin("in", "out"))


PAIR_SCHEMA = ("date date, client_id bigint, device_id bigint, zone_id bigint, gender string, "
               "t_in timestamp, id_in string, t_out timestamp, id_out string")
CUT_SCHEMA = "date date, client_id bigint, device_id bigint, zone_id bigint, gender string, cut timestamp"


def dwell_pairs_stream(spark: SparkSession, landing: str, events: str, pairs: str, checkpoint: str,
                       tz: str = DEFAULT_TZ, ranges: int | None = None, **trigger) -> StreamingQuery:
    """First-in first-out pairs per sensor, gender and local day, paired again from a batch's earliest event on.

    All that earlier events hand on are the people still inside, so their entries and the later events of the batch's own sensors are enough. ``pairs`` keeps each batch's pairs
    and the times it paired again from; earlier pairs that end later are void. Read it with :func:`dwell_pairs_live`. It belongs to ``checkpoint``: delete one with the other.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        rows = materialize(_pairable(batch, tz).where(F.col("activity_date").isNotNull()))
        dates = touched_values(rows, "date")
        if not dates:
            return
        append_new_ids(spark, rows, events, "id", "date")
        cuts = materialize(rows.groupBy(*dwell.DAY_KEY).agg(F.min("activity_date").alias("cut")))
        later = read_partitions(spark, events, rows.schema, "date", dates).join(cuts, dwell.DAY_KEY).where("activity_date >= cut")
        inside = _valid_pairs(spark, pairs, epoch).where(partition_filter("date", dates)).join(cuts, dwell.DAY_KEY).where(
            "t_in < cut and (t_out is null or t_out >= cut)")
        inside = inside.select(*dwell.DAY_KEY, F.col("t_in").alias("t"), F.lit(1).alias("is_entry"), F.col("id_in").alias("id"))
        again = pairing.events(later, dwell.DAY_KEY, "activity_date", "activity").unionByName(inside)
        write_batch(pairing.pair_events(again, dwell.DAY_KEY, "fifo", ranges, keep_open=True), f"{pairs}/pairs", epoch)
        write_batch(cuts, f"{pairs}/cuts", epoch)
    return _start(feed_stream(spark, landing, "crossings"), write, checkpoint, "dwell_pairs", "append", **trigger)


def _valid_pairs(spark: SparkSession, pairs: str, before: int | None = None) -> DataFrame:
    """Pairs and open entries that no later batch paired again. A sensor's day has one cut per batch that held events of it."""
    def of(name: str, schema: str) -> DataFrame:
        return read_batches(spark, f"{pairs}/{name}", spark.createDataFrame([], schema).schema, before)

    cuts = of("cuts", CUT_SCHEMA).groupBy(*dwell.DAY_KEY).agg(F.collect_list(F.struct("batch", "cut")).alias("_cuts"))
    void = F.exists("_cuts", lambda c: (c["batch"] > F.col("batch")) & (F.col("t_out").isNull() | (c["cut"] <= F.col("t_out"))))
    return of("pairs", PAIR_SCHEMA).join(cuts, dwell.DAY_KEY).where(~void).drop("_cuts", "batch")


def dwell_pairs_live(spark: SparkSession, pairs: str) -> DataFrame:
    """The pairs of all events so far."""
    return _valid_pairs(spark, pairs).where("t_out is not null").select(
        *dwell.DAY_KEY, F.col("t_in").alias("activity_date_in"), F.col("t_out").alias("activity_date_out"), (F.col("t_out") - F.col("t_in")).alias("dwell"))


def occupancy_stream(spark: SparkSession, landing: str, events: str, live: str, checkpoint: str,
                     tz: str = DEFAULT_TZ, ranges: int | None = None, **trigger) -> StreamingQuery:
    """People inside per sensor, gender and day after the key's last event, recomputed per touched day."""
    def write(batch: DataFrame, _epoch: int) -> None:
        days = _landed(spark, _pairable(batch, tz), events)
        if days is not None:
            replace_partitions(spark, occupancy(days, tz, ranges), live, "date")
    return _start(feed_stream(spark, landing, "crossings"), write, checkpoint, "occupancy", "append", **trigger)


def occupancy(crossings: DataFrame, tz: str = DEFAULT_TZ, ranges: int | None = None) -> DataFrame:
    """People inside after each key's last event, and that event's time."""
    sc = pairing.scan(dwell.day_events(crossings, tz), dwell.DAY_KEY, ranges)
    g = sc.groupBy(*dwell.DAY_KEY).agg(F.max(F.struct("t", "is_entry", "id", "inside")).alias("_last"))
    return g.select(*dwell.DAY_KEY, F.col("_last.inside").cast("bigint").alias("inside"),
                    F.col("_last.t").alias("last_event"))


# -------------------------------------------------------------------------- detections


PART_SCHEMA = ("client_id bigint, device_id bigint, session_id string, zone_id bigint, object_id bigint, kind string, label string, "
               "n bigint, c bigint, mean double, v double, mx double, in timestamp_ntz, out timestamp_ntz")
LIVE_PROFILE_SCHEMA = ("client_id bigint, device_id bigint, session_id string, object_id bigint, zone_id bigint, date date, in timestamp_ntz, "
                       "out timestamp_ntz, duration interval day to second, gender string, age int, emotion string, confidence double")


def track_profiles_stream(spark: SparkSession, landing: str, store: str, profiles: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Near-camera track profiles, brought up to date for the tracks that a batch has new frames of.

    ``store`` keeps the ids of frames and, per batch, each track's label statistics. These can be merged, so no frame is read again, and an id
    counts once however often it is delivered. Each batch adds its tracks' profiles to ``profiles``; read the latest with :func:`track_profiles_live`.
    Both folders belong to ``checkpoint``: delete one with the others.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        rows = materialize(demographics.track_rows(typed_detections(batch)).withColumn("day", F.to_date("recording_time")))
        days = touched_values(rows, "day")
        if not days:
            return
        ids = rows.select("id", "day")
        # Copies of a frame share its day.
        known = read_batches(spark, f"{store}/ids", ids.schema, epoch).where(partition_filter("day", days)).select("id")
        new = materialize(rows.join(known, "id", "left_anti"))
        write_batch(new.select("id", "day"), f"{store}/ids", epoch)
        write_batch(demographics.track_parts(new), f"{store}/parts", epoch)
        parts = read_batches(spark, f"{store}/parts", spark.createDataFrame([], PART_SCHEMA).schema, epoch + 1)
        changed = materialize(parts.join(new.select(*TRACK).distinct(), TRACK, "left_semi"))
        write_batch(demographics.profiles_of_parts(changed), profiles, epoch)
    return _start(feed_stream(spark, landing, "detections"), write, checkpoint, "track_profiles", "append", **trigger)


def track_profiles_live(spark: SparkSession, profiles: str) -> DataFrame:
    """The latest profile of every track."""
    schema = spark.createDataFrame([], LIVE_PROFILE_SCHEMA).schema
    rest = [c for c in schema.fieldNames() if c not in TRACK]
    latest = read_batches(spark, profiles, schema).groupBy(*TRACK).agg(F.max_by(F.struct(*rest), "batch").alias("_p"))
    return latest.select(*TRACK, "_p.*").select(*schema.fieldNames())


def visits_stream(spark: SparkSession, landing: str, store: str, slices: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Far-camera visits of each five-minute arrival slice, recomputed for the slices a batch holds rows of.

    ``store`` keeps the slices' rows and ``slices`` their visits. Read the merged visits with :func:`visits_live` and
    the log with :func:`visit_log_live`; how the feed was cut into batches changes neither.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        rows = materialize(visits.sliced_rows(typed_detections(batch)))
        days = touched_values(rows, "arrival_day")
        if not days:
            return
        append_new_ids(spark, rows, store, "id", "arrival_day")
        stored = read_partitions(spark, store, rows.schema, "arrival_day", days)
        whole = materialize(stored.join(rows.select("slice").distinct(), "slice", "left_semi"))
        found = visits.slice_visits(whole).withColumn("slice_day", F.to_date("created_at"))
        upsert_partitions(spark, found, slices, ["created_at", *TRACK], "slice_day")
    return _start(feed_stream(spark, landing, "detections"), write, checkpoint, "visits", "append", **trigger)


def visits_live(spark: SparkSession, slices: str) -> DataFrame:
    """One row per visit: later slices update it, but not when it was first written and began."""
    return visits.merged_slices(spark.read.parquet(slices))


def visit_log_live(spark: SparkSession, slices: str) -> DataFrame:
    """One row per visit as its first slice had it, with the five-minute bucket of its exit time."""
    return visits.first_slices(spark.read.parquet(slices))


def far_archive_stream(spark: SparkSession, landing: str, archive: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Appends far-camera detections to the archive as they arrive, each id once."""
    def write(batch: DataFrame, _epoch: int) -> None:
        visits.append_archive(spark, visits.far_detection_archive_rows(batch), archive)
    return _start(feed_stream(spark, landing, "detections"), write, checkpoint, "far_archive", "append", **trigger)


# -------------------------------------------------------------------------- reference SQL
# What each live table holds once its stream is drained, as DuckDB over the raw feeds.

STREAM_COUNTER_INGEST_SQL = monitoring.INGEST_COUNTER_READINGS_SQL.replace(
    f"""  AND {_q.instant('created_at')} BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+07:00'
                                     AND TIMESTAMPTZ '2024-03-17 23:59:59.999999+07:00'
""", "\n")

STREAM_ZONE_STATE_SQL = f"""SELECT date, client_id, client_name, zone_id, zone_name, gender, age, count, avg_dwelling_time
FROM ({monitoring.zone_state_sql('1900-01-01', '2999-12-31', with_date=True)})"""

STREAM_ZONE_PEAKS_SQL = f"""WITH {monitoring._winning_peak_sql('1900-01-01', '2999-12-31')}
SELECT g.date, g.client_id, c.name AS client_name, g.zone_id, z.zone_name, g.hour,
       CASE WHEN v >= 0 THEN src END AS gender, '' AS age, CAST(CASE WHEN v >= 0 THEN v ELSE 0 END AS BIGINT) AS count
FROM g LEFT JOIN client_master c ON c.id = g.client_id LEFT JOIN zone_master z ON z.id = g.zone_id"""

STREAM_DWELL_PAIRS_SQL = dwell.DWELL_PAIRS_ALL_DAYS_SQL
STREAM_CROSSING_COUNTS_HOURLY_SQL = dwell.CROSSING_COUNTS_HOURLY_SQL
STREAM_FAR_DETECTION_ARCHIVE_SQL = visits.ARCHIVE_FAR_DETECTIONS_SQL
STREAM_TRACK_PROFILES_SQL = f"WITH {demographics.PROFILES_SQL_CTE} SELECT * FROM prof"
STREAM_OCCUPANCY_SQL = f"""WITH {dwell.events_sql()}, {dwell.scan_sql()}
SELECT date, client_id, device_id, zone_id, gender, CAST(inside AS BIGINT) AS inside, t AS last_event FROM (
  SELECT *, row_number() OVER (PARTITION BY date, client_id, device_id, zone_id, gender
                               ORDER BY t DESC, is_entry DESC, id DESC) AS rn FROM sc)
WHERE rn = 1"""
