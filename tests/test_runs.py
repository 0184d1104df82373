"""Jobs that write: reruns and restarts leave stores and histories unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from passline.plans import daily, demographics, monitoring, visits
from tests.conftest import data_root


def _tables():
    return os.path.join(data_root(), "sf0.01")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_rerun_adds_nothing(spark, scratch):
    store, quarantine = f"{scratch}/store", f"{scratch}/quarantine"
    first = monitoring.run_ingest_counter_readings(spark, _tables(), store=store, quarantine=quarantine)
    n = first.count()
    again = monitoring.run_ingest_counter_readings(spark, _tables(), store=store, quarantine=quarantine)
    assert again.count() == n
    assert again.select("id_dynamo").distinct().count() == n
    assert spark.read.parquet(quarantine).count() > 0


def test_monitoring_refresh_is_idempotent(spark, scratch):
    first = _rows(monitoring.run_monitoring_refresh(spark, _tables(), folder=scratch))
    store = monitoring.read_store(spark, f"{scratch}/readings").count()
    peaks = _rows(spark.read.parquet(f"{scratch}/zone_peaks"))
    assert _rows(monitoring.run_monitoring_refresh(spark, _tables(), folder=scratch)) == first
    assert monitoring.read_store(spark, f"{scratch}/readings").count() == store
    assert _rows(spark.read.parquet(f"{scratch}/zone_peaks")) == peaks


def test_daily_history_run_rerun_leaves_history(spark, scratch):
    rows, check = daily.daily_history_run(spark, _tables(), scratch)
    first = {t: _rows(spark.read.parquet(f"{scratch}/{t}")) for t in ("daily_state", "hourly_peaks", "dwell_pairs")}
    assert [(r.check, r.passed) for r in check.collect()] == [("table_check_count", True)]
    daily.daily_history_run(spark, _tables(), scratch)
    assert {t: _rows(spark.read.parquet(f"{scratch}/{t}")) for t in first} == first


def test_history_check_fails_for_a_day_without_rows(spark, scratch):
    check = daily.run_history_partition_check(spark, _tables(), date="2024-03-20", history=f"{scratch}/h")
    assert [(r.check, r.passed) for r in check.collect()] == [("table_check_count", False)]


def test_demographic_run_rerun_and_empty_window(spark, scratch):
    first = _rows(demographics.run_demographic_run(spark, _tables(), folder=scratch))
    assert _rows(demographics.run_demographic_run(spark, _tables(), folder=scratch)) == first
    empty = demographics.run_demographic_run(spark, _tables(), date="2024-04-30", folder=scratch)
    assert empty.count() == 0
    assert spark.read.parquet(f"{scratch}/staged_detections").count() == 0


def test_archive_rerun_adds_nothing(spark, scratch):
    n = visits.run_archive_far_detections(spark, _tables(), archive=scratch).count()
    assert visits.run_archive_far_detections(spark, _tables(), archive=scratch).count() == n


def test_visit_merge_replay_changes_nothing(spark, scratch):
    first = _rows(visits.run_visits_upsert(spark, _tables(), table=scratch))
    assert _rows(visits.run_visits_upsert(spark, _tables(), table=scratch)) == first
    table = visits.read_visit_table(spark, scratch, False)
    assert table.count() == table.select(*visits.VISIT_KEY).distinct().count()
    assert table.where(F.col("created_at").isNull()).count() == 0


def test_ingest_entry_point_lands_each_feed(spark, scratch):
    from passline.plans.landing import ingest
    from passline.sources import tables
    window = ("2024-03-14T06:00:00+07:00", "2024-03-14T23:59:59.999999+07:00")
    staged = ingest(spark, tables.crossings(spark, _tables()), "crossings", *window, f"{scratch}/c")
    assert staged.count() == staged.select("id").distinct().count() > 0
    near = ingest(spark, tables.detections(spark, _tables()), "detections", *window, f"{scratch}/d")
    assert near.where(F.col("camera_type") != "near").count() == 0
    store = ingest(spark, tables.counter_readings(spark, _tables()), "counter_readings", *window, f"{scratch}/r")
    assert store.where(F.col("camera_type") != "far").count() == 0


def test_demographic_rerun_with_empty_window_never_repeats_old_rows(spark, scratch):
    from passline.schemas import FEEDS
    assert demographics.run_demographic_run(spark, _tables(), folder=f"{scratch}/run").count() > 0
    empty_tables = f"{scratch}/empty_tables"
    for name, schema in FEEDS.items():
        src = spark.read.parquet(f"{_tables()}/{name}.parquet")
        (src.limit(0) if name == "detections" else src).write.parquet(f"{empty_tables}/{name}.parquet")
    again = demographics.run_demographic_run(spark, empty_tables, folder=f"{scratch}/run")
    assert again.count() == 0
    stored = spark.read.parquet(f"{scratch}/run/profiles").where(F.col("run_date") == "2024-03-14")
    assert stored.count() == 0


@pytest.mark.parametrize("job", [monitoring.run_hourly_peaks, daily.run_daily_state, demographics.run_daily_demographics,
                                 visits.run_visit_daily_state, visits.run_visit_hourly_counts])
def test_single_day_history_rerun_is_unchanged(spark, scratch, job):
    first = _rows(job(spark, _tables(), history=scratch))
    again = _rows(job(spark, _tables(), history=scratch))
    assert again == first
    assert _rows(spark.read.parquet(scratch).drop("date")) == _rows(job(spark, _tables(), history=scratch).drop("date"))
