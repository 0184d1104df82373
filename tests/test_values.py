"""Reports on made-up rows whose results were worked out by hand."""

import datetime as dt

import pytest

from passline.plans import daily, demographics, dwell, monitoring, quality, reports, visits
from passline.schemas import COUNTER_READINGS, CROSSINGS, DETECTIONS
from passline.streaming import jobs

DAY = dt.date(2024, 3, 14)
SESSION = "5d0c0a1e-7b3f-4c2a-9e61-000000000000"


def _at(time, day=14):
    return f"2024-03-{day}T{time}+07:00"


def _reading(i, time, entries, peak, device=7, zone=100, client=1, arrived=None, day=14, camera="far"):
    """A reading with a third of its counts male, and the rest female."""
    male_in, male_peak = entries // 3, peak // 3
    return (f"r{i}", arrived or _at(time, day), _at(time, day), client, device, zone, camera, entries, entries - male_in, male_in, peak, peak - male_peak, male_peak, 0, 0, 0)


def _crossing(i, time, kind, gender="female", device=7, zone=100, arrived=None):
    return (f"c{i}", arrived or _at(time), _at(time), 1, device, zone, gender, kind)


def _seen(i, time, track, gender="Man", age=30, emotion="happy", confidence=0.5, camera="near", zone=100):
    return (f"d{i}", _at(time), _at(time), _at(time), 1, 7, zone, SESSION, str(track), camera, gender, age, emotion, confidence)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    readings = [_reading(1, "08:01:00", 3, 3), _reading(2, "08:04:00", 9, 6), _reading(3, "08:06:00", 12, 3), _reading(4, "10:02:00", 30, 9), _reading(5, "10:03:00", 6, 12, device=8),
                _reading(6, "09:00:00", 15, 3, client=2, zone=101), _reading(7, "09:00:00", 99, 99, camera="near")]
    crossings = [_crossing(1, "09:00:00", "in"), _crossing(2, "09:10:00", "out"), _crossing(3, "09:20:00", "in"), _crossing(4, "09:50:00", "out"), _crossing(5, "09:55:00", "in"),
                 _crossing(6, "09:00:00", "in", "male"), _crossing(7, "09:01:00", "out", "male"), _crossing(8, "09:02:00", "out", "male")]
    detections = [_seen(1, "09:00:00", 1, "Man", 20), _seen(2, "09:01:00", 1, "Man", 21), _seen(3, "09:02:00", 1, "Woman", 40, "sad", 0.9),
                  _seen(4, "10:00:00", 2, "Woman", 50), _seen(5, "10:00:30", 2, "Woman", 51, None),
                  _seen(6, "11:03:00", 3, "Man", 20, camera="far"), _seen(7, "11:04:00", 3, "Man", 22, camera="far"), _seen(8, "11:59:00", 4, "Woman", 60, camera="far"),
                  _seen(9, "12:01:00", 4, "Woman", 60, camera="far")]
    for name, rows, schema in (("counter_readings", readings + readings[:2], COUNTER_READINGS), ("crossings", crossings + crossings[:1], CROSSINGS),
                               ("detections", detections + detections[:1], DETECTIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, "One"), (2, None)], "id bigint, name string").write.parquet(f"{folder}/client_master.parquet")
    spark.createDataFrame([(100, "Hall"), (101, "Gate")], "id bigint, zone_name string").write.parquet(f"{folder}/zone_master.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_daily_state_has_entries_and_mean_dwell(spark, tables):
    found = _rows(daily.run_daily_state(spark, tables, date=DAY).where("zone_id = 100"), "gender", "count", "avg_dwell_time")
    female, male = dt.timedelta(minutes=20), dt.timedelta(minutes=1)  # 10 and 30 minutes; one minute and an exit without an entry
    device_8 = [r for r in found if r[1] in (4, 2)]
    assert [r for r in found if r not in device_8] == [("female", 20, female), ("male", 10, male)] and len(device_8) == 2


def test_daily_demographics_count_tracks_and_average_their_time(spark, tables):
    found = _rows(demographics.run_daily_demographics(spark, tables, date=DAY), "client_name", "zone_name", "gender", "age", "emotion", "count", "avg_dwell_time")
    assert found == [("One", "Hall", "female", 50, "happy", 1, dt.timedelta(seconds=30)), ("One", "Hall", "male", 21, "happy", 1, dt.timedelta(minutes=2))]


def test_hourly_peaks_take_the_highest_bucket(spark, tables):
    found = _rows(monitoring.run_hourly_peaks_backfill(spark, tables).where("zone_id = 100"), "date", "hour", "gender", "count")
    assert found == [(DAY, "08:00 - 9:00", "female", 4), (DAY, "08:00 - 9:00", "male", 2), (DAY, "10:00 - 11:00", "female", 8), (DAY, "10:00 - 11:00", "male", 4)]


def test_entries_by_client_add_up_zones_and_devices(spark, tables):
    found = _rows(reports.run_daily_entries_by_client(spark, tables), "date", "client_id", "client_name", "gender", "entries")
    assert found == [(DAY, 1, "One", "female", 24), (DAY, 1, "One", "male", 12), (DAY, 2, None, "female", 10), (DAY, 2, None, "male", 5)]


def test_dwell_statistics(spark, tables):
    found = _rows(dwell.run_dwell_stats_by_zone_day(spark, tables), "gender", "pairs", "mean_dwell", "min_dwell", "max_dwell")
    minutes = lambda n: dt.timedelta(minutes=n)
    assert found == [("female", 2, minutes(20), minutes(10), minutes(30)), ("male", 1, minutes(1), minutes(1), minutes(1))]


def test_emotions_and_sessions(spark, tables):
    assert _rows(demographics.run_emotion_mix_by_zone_hour(spark, tables), "hour", "emotion", "tracks") == [(10, "happy", 1), (9, "happy", 1)]
    assert _rows(demographics.run_session_summary(spark, tables), "camera_type", "rows", "tracks", "first_seen", "last_seen") == [
        ("far", 4, 2, dt.datetime(2024, 3, 14, 11, 3), dt.datetime(2024, 3, 14, 12, 1)), ("near", 5, 2, dt.datetime(2024, 3, 14, 9), dt.datetime(2024, 3, 14, 10, 0, 30))]


def test_visits_by_exit_bucket_and_hour(spark, tables):
    assert _rows(visits.run_visit_peaks(spark, tables, date=DAY), "hour", "gender", "count") == [("11:00 - 11:05", "Man", 1), ("12:00 - 12:05", "Woman", 1)]
    assert _rows(visits.run_visit_hourly_counts(spark, tables, date=DAY), "hour", "gender", "count") == [("11:00 - 12:00", "Man", 1), ("11:00 - 12:00", "Woman", 1)]


def test_copies_are_dropped_and_labels_counted(spark, tables):
    assert quality.run_dedupe_crossings(spark, tables).count() == 8 and quality.run_dedupe_counter_readings(spark, tables).count() == 7
    assert {r.id for r in quality.run_latest_counter_reading(spark, tables).collect()} == {"r4", "r5", "r6"}
    lag = {r.feed: (r["items"], r.late_items) for r in quality.run_arrival_lag_report(spark, tables).collect()}
    assert lag == {"counter_readings": (7, 0), "crossings": (8, 0), "detections": (9, 0)}
    assert _rows(quality.run_gender_label_audit(spark, tables), "feed", "camera_type", "gender", "mapped", "rows") == [
        ("crossings", "door", "female", "female", 5), ("crossings", "door", "male", "male", 3), ("detections", "far", "Man", "male", 2),
        ("detections", "far", "Woman", "female", 2), ("detections", "near", "Man", "male", 2), ("detections", "near", "Woman", "female", 3)]


def test_stream_lands_each_far_reading_once(spark, tables, tmp_path):
    for _ in range(2):
        jobs.counter_ingest(spark, f"{tables}/counter_readings.parquet", f"{tmp_path}/store", f"{tmp_path}/quarantine", f"{tmp_path}/c").awaitTermination()
    assert sorted(r.id_dynamo for r in monitoring.read_store(spark, f"{tmp_path}/store").collect()) == [f"r{i}" for i in range(1, 7)]
