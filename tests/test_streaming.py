"""Streams equal batch: two deliveries, a restart from the checkpoint, a late row and a repeated item."""

# All readings and events in this file are made up for the test.

import random

from passline.plans import demographics, dwell, monitoring
from passline.plans.feeds import typed_counters, typed_crossings
from passline.schemas import COUNTER_READINGS, CROSSINGS, DETECTIONS
from passline.streaming import jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _crossing(i, created, when, act, gender="female"):
    return (f"c{i}", created, when, 1, 7, 100, gender, act)


def test_dwell_stream_matches_batch_after_restart_and_late_event(spark, scratch):
    first = [_crossing(1, "2024-03-14T09:00:05+07:00", "2024-03-14T09:00:00+07:00", "in"),
             _crossing(2, "2024-03-14T09:30:05+07:00", "2024-03-14T09:30:00+07:00", "out"),
             _crossing(3, "2024-03-14T09:40:05+07:00", "2024-03-14T09:40:00+07:00", "in")]
    # a late entry for the same day, a repeated delivery, and an exit
    second = [_crossing(4, "2024-03-15T10:00:00+07:00", "2024-03-14T08:00:00+07:00", "in"),
              _crossing(2, "2024-03-14T09:30:05+07:00", "2024-03-14T09:30:00+07:00", "out"),
              _crossing(5, "2024-03-14T10:00:05+07:00", "2024-03-14T10:00:00+07:00", "out")]
    landing = f"{scratch}/landing"

    def run():
        jobs.dwell_pairs_stream(spark, landing, f"{scratch}/events", f"{scratch}/pairs", f"{scratch}/ckpt").awaitTermination()

    spark.createDataFrame(first, CROSSINGS).coalesce(1).write.mode("append").parquet(landing)
    run()
    early = jobs.dwell_pairs_live(spark, f"{scratch}/pairs").count()
    spark.createDataFrame(second, CROSSINGS).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    got = jobs.dwell_pairs_live(spark, f"{scratch}/pairs")
    batch = dwell.dwell_pairs_all_days(typed_crossings(spark.createDataFrame(first + second, CROSSINGS)))
    assert early == 1
    assert _rows(got) == _rows(batch) and got.count() == 2


def _reading(i, created, rt, vin, fin, min_):
    return (f"r{i}", created, rt, 1, 7, 100, "far", vin, fin, min_, 1, 1, 0, 0, 0, 0)


def test_zone_state_stream_accepts_late_readings(spark, scratch):
    first = [_reading(1, "2024-03-14T09:00:05+07:00", "2024-03-14T09:00:00+07:00", 5, 3, 2),
             _reading(2, "2024-03-15T09:00:05+07:00", "2024-03-15T09:00:00+07:00", 9, 5, 4)]
    second = [_reading(3, "2024-03-15T20:00:00+07:00", "2024-03-14T21:00:00+07:00", 8, 4, 4)]
    landing = f"{scratch}/landing"

    def run():
        jobs.zone_state_stream(spark, landing, f"{scratch}/live", f"{scratch}/ckpt").awaitTermination()

    spark.createDataFrame(first, COUNTER_READINGS).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(second, COUNTER_READINGS).coalesce(1).write.mode("append").parquet(landing)
    run()
    clients = spark.createDataFrame([(1, "C")], "id bigint, name string")
    zones = spark.createDataFrame([(100, "Z")], "id bigint, zone_name string")
    live = jobs.zone_state_live(spark, f"{scratch}/live", clients, zones)
    batch = monitoring.zone_state_history(typed_counters(spark.createDataFrame(first + second, COUNTER_READINGS)),
                                          clients, zones, "2024-03-14", "2024-03-15").drop("created_at", "updated_at")
    assert _rows(live) == _rows(batch.select(*live.columns))
    assert sorted((r.date.day, r.gender, r["count"]) for r in live.collect()) == [
        (14, "female", 4), (14, "male", 4), (15, "female", 5), (15, "male", 4)]
    # The state holds one winner per sensor and day, however many readings came.
    assert spark.read.format("statestore").load(f"{scratch}/ckpt").count() == 2


def test_random_deliveries_pair_like_one_batch_and_leave_other_sensors_alone(spark, scratch):
    rnd = random.Random(5)
    rows = [(f"c{i}", "2024-03-14T23:00:00+07:00", f"2024-03-{rnd.choice((13, 14))}T{rnd.randint(9, 12):02}:{rnd.randint(0, 59):02}:00+07:00", 1, rnd.randint(7, 8), 100,
             rnd.choice(("female", "male")), rnd.choice(("in", "out"))) for i in range(160)]
    rnd.shuffle(rows)
    for part in (rows[:60], rows[50:90], rows[90:], [r for r in rows if r[4] == 7][:3]):
        spark.createDataFrame(part, CROSSINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        jobs.dwell_pairs_stream(spark, f"{scratch}/landing", f"{scratch}/events", f"{scratch}/pairs", f"{scratch}/ckpt").awaitTermination()
        seen = spark.read.schema(CROSSINGS).parquet(f"{scratch}/landing")
        assert _rows(jobs.dwell_pairs_live(spark, f"{scratch}/pairs")) == _rows(dwell.dwell_pairs_all_days(typed_crossings(seen)))
    last = spark.read.parquet(f"{scratch}/pairs/pairs").where("batch = 3")
    assert {r.device_id for r in last.collect()} == {7}


def test_profiles_from_merged_statistics_equal_those_of_all_frames(spark, scratch):
    rnd = random.Random(6)
    rows = [(f"d{i}", None, None, f"2024-03-{rnd.choice((13, 14))}T{rnd.randint(9, 12):02}:{i % 60:02}:00+07:00", 1, 7, 100, "5d0c0a1e-7b3f-4c2a-9e61-000000000000",
             str(i % 12), "near", rnd.choice(("Man", "Woman", None)), rnd.choice((20, 31, 44, None)), rnd.choice(("sad", "happy", None)),
             rnd.choice((0.3, 0.57, 0.9, None))) for i in range(150)]
    for part in (rows[:50], rows[40:100], rows[100:], rows[:5]):
        spark.createDataFrame(part, DETECTIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        jobs.track_profiles_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/profiles", f"{scratch}/ckpt").awaitTermination()
    live = jobs.track_profiles_live(spark, f"{scratch}/profiles")
    batch = demographics.track_profiles(demographics.typed_detections(spark.createDataFrame(rows, DETECTIONS)))
    assert _rows(live) == _rows(batch.select(*live.columns)) and live.count() == 12
    assert spark.read.parquet(f"{scratch}/profiles").where("batch = 3").count() == 0

def test_crossing_counts_drop_a_copy_in_a_later_batch(spark, scratch):
    first = [_crossing(1, "2024-03-14T09:00:05+07:00", "2024-03-14T09:00:00+07:00", "in"),
             _crossing(2, "2024-03-14T09:10:05+07:00", "2024-03-14T09:10:00+07:00", "out", " male")]
    second = [_crossing(1, "2024-03-14T09:00:05+07:00", "2024-03-14T09:00:00+07:00", "in"),
              _crossing(3, "2024-03-14T10:00:05+07:00", "2024-03-14T10:00:00+07:00", "pass")]
    landing = f"{scratch}/landing"

    def run():
        jobs.crossing_counts_stream(spark, landing, f"{scratch}/events", f"{scratch}/live", f"{scratch}/ckpt").awaitTermination()

    spark.createDataFrame(first, CROSSINGS).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(second, CROSSINGS).coalesce(1).write.mode("append").parquet(landing)
    run()
    live = jobs.crossing_counts_live(spark, f"{scratch}/live")
    assert sorted((r.hour, r.gender, r.entries, r.exits) for r in live.collect()) == [(9, " male", 0, 1),
                                                                                       (9, "female", 1, 0)]


def test_archive_stream_restart_keeps_each_id_once(spark, scratch):
    rows = [(f"d{i}", "2024-03-14T09:00:05+07:00", "2024-03-14T09:00:06+07:00", "2024-03-14T09:00:00+07:00",
             1, 7, 100, "5d0c0a1e-7b3f-4c2a-9e61-0f4b2d8c6a17", str(i), "far" if i % 2 else "near", "Man", 30,
             "happy", 0.5) for i in range(6)]
    landing = f"{scratch}/landing"

    def run():
        jobs.far_archive_stream(spark, landing, f"{scratch}/archive", f"{scratch}/ckpt").awaitTermination()

    spark.createDataFrame(rows[:4], DETECTIONS).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(rows[2:], DETECTIONS).coalesce(1).write.mode("append").parquet(landing)
    run()
    ids = [r.id for r in spark.read.parquet(f"{scratch}/archive").collect()]
    assert sorted(ids) == ["d1", "d3", "d5"]
