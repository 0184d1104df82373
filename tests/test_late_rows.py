"""Rows that arrive late, runs that were missed, and jobs that stopped halfway. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from passline.functions import clock
from passline.plans import demographics, dwell, monitoring, reports, visits
from passline.plans.feeds import typed_crossings
from passline.schemas import COUNTER_READINGS, CROSSINGS, DETECTIONS
from passline.sources import sinks
from passline.streaming import jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _reading(i, arrived, when, entries, peak=1, female=None):
    female = entries if female is None else female
    return (f"r{i}", arrived, when, 1, 7, 100, "far", entries, female, 0, peak, peak, 0, 0, 0, 0)


def _crossing(i, when, act):
    return (f"c{i}", when, when, 1, 7, 100, "female", act)


def _detection(i, when, label):
    return (f"d{i}", when, when, when, 1, 7, 100, "5d0c0a1e-7b3f-4c2a-9e61-000000000000", "1", "near", label, 30, "happy", 0.5)


def _names(spark):
    return spark.createDataFrame([(1, "C")], "id bigint, name string"), spark.createDataFrame([(100, "Z")], "id bigint, zone_name string")


def _deliver(spark, scratch, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")


def test_reading_five_days_late_counts_for_its_day(spark, scratch):
    def run():
        jobs.zone_state_stream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/c1").awaitTermination()
        jobs.zone_peaks_stream(spark, f"{scratch}/landing", f"{scratch}/peaks", f"{scratch}/c2").awaitTermination()

    _deliver(spark, scratch, [_reading(1, "2024-03-05T09:00:05+07:00", "2024-03-05T09:00:00+07:00", 5, 2),
                              _reading(2, "2024-03-10T09:00:05+07:00", "2024-03-10T09:00:00+07:00", 9, 3)], COUNTER_READINGS)
    run()
    _deliver(spark, scratch, [_reading(3, "2024-03-10T10:00:00+07:00", "2024-03-05T09:03:00+07:00", 50, 8)], COUNTER_READINGS)
    run()
    state = jobs.zone_state_live(spark, f"{scratch}/state", *_names(spark)).where("gender = 'female'")
    assert sorted((r.date.day, r["count"]) for r in state.collect()) == [(5, 50), (10, 9)]
    peaks = jobs.zone_peaks_live(spark, f"{scratch}/peaks", *_names(spark)).where("gender = 'female'")
    assert sorted((r.date.day, r.hour, r["count"]) for r in peaks.collect()) == [(5, "09:00 - 09:05", 8), (10, "09:00 - 09:05", 3)]


def test_crossing_five_days_late_is_counted(spark, scratch):
    def run():
        jobs.crossing_counts_stream(spark, f"{scratch}/landing", f"{scratch}/events", f"{scratch}/live", f"{scratch}/c").awaitTermination()

    _deliver(spark, scratch, [_crossing(1, "2024-03-05T09:00:00+07:00", "in"), _crossing(2, "2024-03-10T09:00:00+07:00", "in")], CROSSINGS)
    run()
    _deliver(spark, scratch, [_crossing(3, "2024-03-05T09:10:00+07:00", "out")], CROSSINGS)
    run()
    live = jobs.crossing_counts_live(spark, f"{scratch}/live")
    assert sorted((r.date.day, r.hour, r.entries, r.exits) for r in live.collect()) == [(5, 9, 1, 1), (10, 9, 1, 0)]


STOPPABLE = {
    "pairs": (jobs.dwell_pairs_stream, CROSSINGS, "write_batch"),
    "occupancy": (jobs.occupancy_stream, CROSSINGS, "replace_partitions"),
    "profiles": (jobs.track_profiles_stream, DETECTIONS, "write_batch"),
}


@pytest.mark.parametrize("kind", list(STOPPABLE))
def test_stream_stopped_between_its_writes_still_writes_its_results(spark, scratch, monkeypatch, kind):
    start, schema, last_write = STOPPABLE[kind]
    crossings = [_crossing(1, "2024-03-14T09:00:00+07:00", "in"), _crossing(2, "2024-03-14T09:30:00+07:00", "out")]
    detections = [_detection(i, f"2024-03-14T09:00:0{i}+07:00", "Man") for i in range(3)]
    _deliver(spark, scratch, crossings if schema is CROSSINGS else detections, schema)

    def run():
        start(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/result", f"{scratch}/c").awaitTermination()

    def stop(rows, table, *more, write=getattr(jobs, last_write)):
        if "/result" in (table if isinstance(table, str) else more[0]):
            raise RuntimeError("stopped")
        write(rows, table, *more)

    with monkeypatch.context() as m:
        m.setattr(jobs, last_write, stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert spark.read.parquet(f"{scratch}/store{'/ids' if kind == 'profiles' else ''}").count() == len(crossings if schema is CROSSINGS else detections)
    run()
    if kind == "pairs":
        result = jobs.dwell_pairs_live(spark, f"{scratch}/result")
        batch = dwell.dwell_pairs_all_days(typed_crossings(spark.createDataFrame(crossings, CROSSINGS)))
        assert _rows(result.select(batch.columns)) == _rows(batch) and result.count() == 1
    elif kind == "occupancy":
        assert [r.inside for r in spark.read.parquet(f"{scratch}/result").collect()] == [0]
    else:
        assert [(r.gender, r.age) for r in jobs.track_profiles_live(spark, f"{scratch}/result").collect()] == [("male", 30)]


def test_monitoring_lands_what_missed_runs_left_and_counts_incomplete_items(spark, scratch):
    raw = [_reading(1, "2024-03-14T09:00:00+07:00", "2024-03-14T08:59:00+07:00", 3),
           _reading(2, "2024-03-14T09:40:00+07:00", "2024-03-14T09:39:00+07:00", 9),
           _reading(3, "2024-03-14T11:00:00+07:00", "2024-03-14T10:59:00+07:00", 12)]
    raw.append((*_reading(4, "2024-03-14T09:50:00+07:00", "2024-03-14T09:49:00+07:00", 10)[:-1], None))
    feed = spark.createDataFrame(raw, COUNTER_READINGS)

    def refresh(as_of):
        rows = monitoring.monitoring_refresh(spark, feed, *_names(spark), f"{scratch}/store", f"{scratch}/state", f"{scratch}/peaks", as_of)
        return rows.where("gender = 'female'").first()["count"]

    assert refresh("2024-03-14T09:01:00+07:00") == 3
    assert refresh("2024-03-14T10:00:00+07:00") == 10
    assert refresh("2024-03-14T11:30:00+07:00") == 12
    assert monitoring.read_store(spark, f"{scratch}/store").count() == 3


def test_monitoring_lands_what_a_stopped_run_or_a_later_window_left_out(spark, scratch, monkeypatch):
    raw = [_reading(1, "2024-03-14T09:00:00+07:00", "2024-03-14T08:59:00+07:00", 3),
           (*_reading(2, "2024-03-14T09:10:00+07:00", "2024-03-14T09:09:00+07:00", 10)[:-1], None),
           _reading(3, "2024-03-14T09:40:00+07:00", "2024-03-14T09:39:00+07:00", 9)]
    feed = spark.createDataFrame(raw, COUNTER_READINGS)

    def refresh(store):
        rows = monitoring.monitoring_refresh(spark, feed, *_names(spark), f"{scratch}/{store}", f"{scratch}/state", f"{scratch}/peaks",
                                             "2024-03-14T10:00:00+07:00")
        return rows.where("gender = 'female'").first()["count"]

    def store_only(spark, rows, table, *columns, write=monitoring.append_new_ids):
        if table.endswith("_quarantine"):
            raise RuntimeError("stopped")
        return write(spark, rows, table, *columns)

    with monkeypatch.context() as m:
        m.setattr(monitoring, "append_new_ids", store_only)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh("stopped")
    assert monitoring.read_store(spark, f"{scratch}/stopped").count() == 2
    assert refresh("stopped") == 10 and refresh("stopped") == 10
    assert monitoring.read_store(spark, f"{scratch}/stopped").count() == 2

    monitoring.ingest_counters(spark, feed, f"{scratch}/later", f"{scratch}/later_quarantine", "2024-03-14T09:30:00+07:00", "2024-03-14T09:50:00+07:00")
    assert refresh("later") == 10
    assert monitoring.read_store(spark, f"{scratch}/later").count() == 2


def test_reports_take_other_dates(spark, scratch):
    readings = [_reading(1, "2025-01-02T09:00:05+07:00", "2025-01-02T09:00:00+07:00", 4, 6)]
    spark.createDataFrame(readings, COUNTER_READINGS).write.parquet(f"{scratch}/counter_readings.parquet")
    day = ("2025-01-02", "2025-01-02")
    assert reports.run_top_zones_by_entries(spark, scratch, *day).first().entries == 4
    assert reports.run_busiest_bucket_per_zone(spark, scratch, *day).first().people == 6
    assert reports.run_busiest_bucket_per_zone(spark, scratch).count() == 0
    assert reports.run_peak_hour_per_zone(spark, scratch).first().hour == "09:00 - 10:00"


def test_local_time_is_the_same_in_any_session_zone(spark):
    # Instants around both clock changes in New York, and the local times at UTC+7.
    instants = {"2024-03-09T19:30:00Z": "2024-03-10 02:30:00.000000+07:00", "2024-11-03T05:30:00.25Z": "2024-11-03 12:30:00.250000+07:00",
                "2024-11-02T18:30:00Z": "2024-11-03 01:30:00.000000+07:00", "2024-11-03T06:30:00Z": "2024-11-03 13:30:00.000000+07:00"}
    df = spark.createDataFrame([(t,) for t in instants], "t string").select("t", clock.parse_instant("t").alias("i"))
    out = df.select("t", clock.format_instant("i").alias("text"), clock.local_date("i").cast("string").alias("date"),
                    clock.bucket_label(clock.to_local("i")).alias("bucket"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.t: r.text for r in rows} == instants
    assert all(r.text.startswith(r.date) and r.text[11:16] == r.bucket[:5] for r in rows)


def test_small_groups_of_tracks_are_counted_exactly(spark):
    rows = spark.range(15 * 400).select(
        F.concat(F.lit("d"), "id").alias("id"), (F.col("id") % 400).alias("zone_id"), F.lit(1).alias("client_id"), F.lit(7).alias("device_id"),
        F.lit("5d0c0a1e-7b3f-4c2a-9e61-000000000000").alias("session_id"), F.col("id").cast("string").alias("object_id"),
        F.lit(dt.datetime(2024, 3, 14, 9)).cast("timestamp_ntz").alias("recording_time"))
    assert {r.tracks for r in demographics.approx_distinct_tracks(rows).collect()} == {15.0}


@pytest.mark.parametrize("arrived", ["", None])
def test_archive_rerun_adds_nothing_without_an_arrival_time(spark, scratch, arrived):
    row = list(_detection(1, "2024-03-14T09:00:00+07:00", "Man"))
    row[1], row[9] = arrived, "far"
    rows = visits.far_detection_archive_rows(spark.createDataFrame([tuple(row)], DETECTIONS))
    for _ in range(2):
        assert visits.append_archive(spark, rows, f"{scratch}/archive").count() == 1


def test_snapshot_is_repaired_after_an_interrupted_write_and_kept_when_the_new_one_fails(spark, scratch):
    rows = spark.createDataFrame([(1,)], "v int")
    spark.createDataFrame([("",)], "value string").write.text(f"{scratch}/s")  # a folder without a table
    sinks.refresh_snapshot(rows, f"{scratch}/s")
    with pytest.raises(Exception):
        sinks.refresh_snapshot(rows.select(F.raise_error(F.lit("no result")).cast("int").alias("v")), f"{scratch}/s")
    assert [r.v for r in spark.read.parquet(f"{scratch}/s").collect()] == [1]


def test_visits_of_arrival_slices_merge_the_same_however_delivered(spark, scratch):
    def row(i, arrived, seen, label, confidence):
        return (f"d{i}", arrived, arrived, seen, 1, 7, 100, "5d0c0a1e-7b3f-4c2a-9e61-000000000000", "1", "far", label, 30, "happy", confidence)

    rows = [row(1, "2024-03-14T09:05:00+07:00", "2024-03-14T09:01:00+07:00", "Man", 0.5),
            row(2, "2024-03-14T09:05:00.000001+07:00", "2024-03-14T09:04:00+07:00", "Woman", 0.6),
            row(3, "2024-03-14T09:09:00+07:00", "2024-03-14T09:02:00+07:00", "Woman", 0.4),
            row(4, "NaT", "2024-03-14T10:00:00+07:00", "Man", 0.9)]
    results = []
    for name, deliveries in (("a", [rows]), ("b", [rows[2:], rows[:1], rows[1:3]])):
        for delivery in deliveries:
            _deliver(spark, f"{scratch}/{name}", delivery, DETECTIONS)
            jobs.visits_stream(spark, f"{scratch}/{name}/landing", *(f"{scratch}/{name}/{t}" for t in ("store", "slices", "c"))).awaitTermination()
        merged, log = jobs.visits_live(spark, f"{scratch}/{name}/slices"), jobs.visit_log_live(spark, f"{scratch}/{name}/slices")
        results.append((_rows(merged), _rows(log)))
    assert results[0] == results[1]
    at = lambda minute: dt.datetime(2024, 3, 14, 9, minute)
    r, first = merged.first(), log.first()
    assert merged.count() == log.count() == 1
    assert (r["in"], r.out, r.duration, r.gender, r.confidence) == (at(1), at(4), dt.timedelta(minutes=2), "Woman", 0.6)
    assert (first["in"], first.out, first.gender, first.hour, first.confidence) == (at(1), at(1), "Man", "09:00 - 09:05", 0.5)
    assert merged.select(F.unix_timestamp("created_at"), F.unix_timestamp("updated_at")).first() == (1710381900, 1710382200)
