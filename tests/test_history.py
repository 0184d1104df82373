"""Hourly entries, corrected peaks, the zone day report and rebuilt history, on made-up rows with known results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from passline.plans import daily, demographics, history, monitoring
from passline.schemas import COUNTER_READINGS, CROSSINGS, DETECTIONS
from tests.compare import diff, duck
from tests.conftest import data_root

DAY = "2025-06-01"


def _at(time, day=DAY):
    return f"{day}T{time}+07:00"


def _reading(i, when, entries, peak=0, arrived=None, device=7):
    return (f"r{i}", arrived or when, when, 1, device, 100, "far", entries, entries, 0, peak, peak, 0, 0, 0, 0)


def _tables(spark, folder, readings=(), crossings=(), detections=()):
    for name, rows, schema in (("counter_readings", readings, COUNTER_READINGS), ("crossings", crossings, CROSSINGS),
                               ("detections", detections, DETECTIONS)):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, "C")], "id bigint, name string").write.parquet(f"{folder}/client_master.parquet")
    spark.createDataFrame([(100, "Z")], "id bigint, zone_name string").write.parquet(f"{folder}/zone_master.parquet")


def test_hourly_entries_follow_the_counters(spark, scratch):
    _tables(spark, scratch, [_reading(1, _at("08:10:00"), -1), _reading(2, _at("09:10:00"), 5), _reading(3, _at("09:50:00"), 9),
                             _reading(4, _at("12:00:00"), 8), _reading(5, _at("13:00:00"), 20), _reading(6, _at("13:30:00"), 3, device=8)])
    found = sorted((r.hour, r.entries) for r in history.run_hourly_entries(spark, scratch).collect())
    assert found == [(8, 0), (9, 9), (12, 0), (13, 14)]


def test_hourly_entries_match_reference_sql(spark):
    tables = os.path.join(data_root(), "odd")
    only_spark, only_sql, n, m = diff(history.run_hourly_entries(spark, tables), duck(tables), history.HOURLY_ENTRIES_SQL)
    assert not only_spark and not only_sql and n == m > 0


def test_late_readings_correct_their_dates_only(spark, scratch):
    _tables(spark, scratch + "/t", [
        _reading(1, _at("09:01:00"), 1, 4), _reading(2, _at("09:02:00"), 2, 9, arrived=_at("00:30:00", "2025-06-02")),
        _reading(3, _at("11:00:00"), 3, 5, arrived="NaT"), _reading(4, _at("09:00:00", "2025-06-02"), 1, 6)])
    old = spark.createDataFrame([(dt.date(2025, 6, 1), 1), (dt.date(2025, 6, 2), 1)], "date date, client_id bigint")
    old.write.partitionBy("date").parquet(f"{scratch}/h")
    found = {tuple(r)[3:] for r in history.run_restate_hourly_peaks(spark, scratch + "/t", history=f"{scratch}/h").collect()}
    assert found == {("09:00 - 10:00", "female", 4, 9), ("11:00 - 12:00", "female", None, 5), ("11:00 - 12:00", "male", None, 0)}
    kept = spark.read.option("mergeSchema", "true").parquet(f"{scratch}/h").groupBy("date").agg(F.count("*"), F.max("count")).collect()
    assert sorted(tuple(r) for r in kept) == [(dt.date(2025, 6, 1), 4, 9), (dt.date(2025, 6, 2), 1, None)]


def test_zone_day_report_brings_the_feeds_together(spark, scratch):
    seen = [(f"d{i}", _at("10:00:00"), _at("10:00:00"), _at("10:00:00"), 1, 7, 100, "5d0c0a1e-7b3f-4c2a-9e61-000000000000", str(i), "near",
             label, age, mood, 0.5) for i, (label, age, mood) in enumerate([("Man", 20, "sad"), ("Woman", 30, "happy"), ("Woman", 45, None), ("Man", 50, None)])]
    _tables(spark, scratch, [_reading(1, _at("09:01:00"), 7, 3), _reading(2, _at("09:02:00"), 2, 4, device=8)],
            [("c1", _at("09:00:00"), _at("09:00:00"), 1, 7, 100, "female", "in"), ("c2", _at("09:10:00"), _at("09:10:00"), 1, 7, 100, "female", "out"),
             ("c3", _at("09:00:00", "2025-06-02"), _at("09:00:00", "2025-06-02"), 1, 7, 101, "male", "in"),
             ("c4", _at("09:01:00", "2025-06-02"), _at("09:01:00", "2025-06-02"), 1, 7, 101, "male", "out")], seen)
    rows = sorted(tuple(r) for r in history.run_zone_day_report(spark, scratch).collect())
    assert rows == [
        (dt.date(2025, 6, 1), 1, "C", 100, "Z", 9, 7, dt.timedelta(minutes=10), 4, 2, 37.5, "happy"),
        (dt.date(2025, 6, 2), 1, "C", 101, None, None, None, dt.timedelta(minutes=1), None, None, None, None)]


def test_rebuilt_history_holds_what_single_days_give(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    found = {(r.table_name, str(r.date)): tuple(r)[2:] for r in history.run_history_rebuild(spark, tables, folder=f"{scratch}/all").collect()}
    day = "2024-03-14"
    for name, job in (("daily_state", daily.run_daily_state), ("hourly_peaks", monitoring.run_hourly_peaks),
                      ("daily_demographics", demographics.run_daily_demographics)):
        single = job(spark, tables, date=day)
        assert found[name, day][:2] == single.agg(F.count("*"), F.sum("count")).first()
        again = spark.read.parquet(f"{scratch}/all/{name}").where(F.col("date") == day).select(single.columns)
        assert sorted(map(str, again.collect())) == sorted(map(str, single.collect()))
    part = history.run_history_rebuild(spark, tables, day, "2024-03-15", folder=f"{scratch}/all").collect()
    assert {(r.table_name, str(r.date)): tuple(r)[2:] for r in part} == {k: v for k, v in found.items() if k[1] in (day, "2024-03-15")}
    assert spark.read.parquet(f"{scratch}/all/daily_state").select("date").distinct().count() == len({d for t, d in found if t == "daily_state"})


def test_rebuild_empties_stale_dates_of_open_ranges(spark, scratch):
    _tables(spark, f"{scratch}/t", [_reading(1, _at("09:01:00"), 7, 3)])

    def peaks(**bounds):
        """Dates with hourly peaks left after a rebuild that finds none but those of one day."""
        folder = f"{scratch}/{'-'.join(bounds) or 'all'}"
        old = monitoring.run_hourly_peaks(spark, f"{scratch}/t", date=DAY)
        for day in ("2025-05-30", DAY, "2025-06-03"):
            old.where("gender = 'female'").withColumn("date", F.lit(day).cast("date")).withColumn("count", F.lit(99).cast("bigint")).write.mode("append").partitionBy("date").parquet(f"{folder}/hourly_peaks")
        history.run_history_rebuild(spark, f"{scratch}/t", folder=folder, **bounds)
        return {(str(r.date), r["count"]) for r in spark.read.parquet(f"{folder}/hourly_peaks").where("gender = 'female'").collect()}

    assert peaks() == {("2025-05-30", 99), (DAY, 3), ("2025-06-03", 99)}
    assert peaks(first=DAY) == {("2025-05-30", 99), (DAY, 3)}
    assert peaks(last=DAY) == {(DAY, 3), ("2025-06-03", 99)}


def test_rebuild_empties_a_table_for_a_date_that_others_have(spark, scratch):
    # The one reading has entries but no one present, so its day has state and no peaks.
    reading = list(_reading(1, _at("09:01:00"), 7, 3))
    reading[10] = None
    _tables(spark, f"{scratch}/t", [tuple(reading)])
    spark.createDataFrame([(dt.date(2025, 6, 1), 1)], "date date, client_id bigint").write.partitionBy("date").parquet(f"{scratch}/h/hourly_peaks")
    found = {r.table_name for r in history.run_history_rebuild(spark, f"{scratch}/t", folder=f"{scratch}/h").collect()}
    assert found == {"daily_state"} and spark.read.parquet(f"{scratch}/h/hourly_peaks").count() == 0
