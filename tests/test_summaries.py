"""Trailing weeks from stored summaries, and the sorted export, on made-up rows with known results."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from passline.plans import demographics, dwell, summaries
from passline.schemas import CROSSINGS, DETECTIONS
from passline.sources import sinks
from tests.conftest import data_root

SESSION = "5d0c0a1e-7b3f-4c2a-9e61-000000000000"


def _pair(i, day, minutes, zone=100):
    at = dt.datetime(2024, 3, day, 9) + dt.timedelta(hours=i)
    return [(f"{zone}.{day}.{i}.{kind}", None, (at + dt.timedelta(minutes=m)).isoformat() + "+07:00", 1, 7, zone, "female", kind) for kind, m in (("in", 0), ("out", minutes))]


def _seen(track, day, zone=100):
    when = f"2024-03-{day:02}T10:00:00+07:00"
    return (f"{zone}.{day}.{track}", when, when, when, 1, 7, zone, SESSION, str(track), "near" if track % 2 else "far", "Man", 30, "happy", 0.5)


def test_week_is_answered_from_stored_summaries(spark, scratch):
    crossings = [*_pair(0, 4, 10), *_pair(0, 10, 30), *_pair(1, 10, 50), *_pair(0, 11, 20), *_pair(0, 10, 5, zone=101)]
    detections = [_seen(t, 5) for t in (1, 2, 3)] + [_seen(t, 10) for t in (2, 3, 4, 5)] + [_seen(2, 12)]
    spark.createDataFrame(crossings, CROSSINGS).write.parquet(f"{scratch}/t/crossings.parquet")
    spark.createDataFrame(detections, DETECTIONS).write.parquet(f"{scratch}/t/detections.parquet")
    found = {(r.zone_id, r.date.day): tuple(r)[3:] for r in summaries.run_trailing_week_report(spark, f"{scratch}/t", store=f"{scratch}/s").collect()}
    assert found == {
        (100, 4): (1, 600.0, 600.0, 0.0, 0.0), (100, 5): (1, 600.0, 600.0, 3.0, 0.0), (100, 10): (3, 1800.0, 3000.0, 5.0, 2.0),
        (100, 11): (3, 1800.0, 3000.0, 5.0, 0.0), (100, 12): (3, 1800.0, 3000.0, 4.0, 1.0), (101, 10): (1, 300.0, 300.0, 0.0, 0.0)}
    some = summaries.trailing_report(summaries.read_summaries(spark, f"{scratch}/s", "2024-03-11", "2024-03-12"), days=2)
    assert {(r.date.day, r.pairs, r.tracks) for r in some.collect()} == {(11, 1, 0.0), (12, 1, 1.0)}


def test_estimates_keep_their_error_on_large_days(spark):
    pairs = spark.range(40_000).select(F.lit(dt.date(2024, 3, 14)).alias("date"), F.lit(1).alias("client_id"), (F.col("id") % 2).alias("zone_id"), (F.col("id") * 7919 % 40_000).alias("s"))
    stored = pairs.groupBy(*summaries.ZONE_DAY).agg(
        F.count("*").alias("pairs"), F.kll_sketch_agg_double(F.col("s").cast("double"), F.lit(summaries.DWELL_K)).alias("dwell_sketch"),
        F.theta_sketch_agg("s", summaries.TRACK_LG_K).alias("track_sketch"))
    again = stored.unionByName(stored.withColumn("date", F.date_add("date", 3)))
    for r in summaries.trailing_report(again).collect():
        assert abs(r.dwell_p50 - 20_000) < 400 and abs(r.dwell_p90 - 36_000) < 400 and abs(r.tracks - 20_000) < 1000
        assert r.recurring_tracks == (r.tracks if r.date.day == 17 else 0)


def test_trailing_week_matches_exact_counts(spark):
    tables = os.path.join(data_root(), "sf0.001")
    found = {(r.date, r.client_id, r.zone_id): r for r in summaries.run_trailing_week_report(spark, tables).collect()}
    dwells, tracks = {}, {}
    for r in dwell.run_dwell_pairs_all_days(spark, tables).collect():
        dwells.setdefault((r.date, r.client_id, r.zone_id), []).append(r.dwell.total_seconds())
    for r in demographics.sightings(demographics.read_detections(spark, tables)).select("date", "client_id", "zone_id", F.struct("device_id", "session_id", "object_id").alias("t")).collect():
        tracks.setdefault((r.date, r.client_id, r.zone_id), set()).add(r.t)
    assert set(found) == set(dwells) | set(tracks)
    for (date, *zone), r in found.items():
        window = [(date - dt.timedelta(days=i), *zone) for i in range(7)]
        days = sorted(d for w in window for d in dwells.get(w, []))
        earlier = set().union(*(tracks.get(w, set()) for w in window[1:]))
        assert r.pairs == len(days) and r.tracks == len(earlier | tracks.get(window[0], set())) and r.recurring_tracks == len(earlier & tracks.get(window[0], set()))
        assert (r.dwell_p50 in days and abs(days.index(r.dwell_p50) + 1 - 0.5 * len(days)) <= 1) if days else r.dwell_p50 is None


# Made-up names with everything that a CSV field can trip over.
NAMES = ["plain", "", None, ' "quoted", with comma ', "two\nlines", "cr\r\nlf", "back\\slash\\", "null", "'", '"', "é\U0001f600", " ", "a\tb", ",", "\\\"", "#x", "cr\ralone"]


@pytest.mark.parametrize("files", [None, 5])
def test_export_is_one_sorted_report_over_its_files(spark, scratch, files):
    rows = [(i % 4 if i % 7 else None, i, NAMES[i % len(NAMES)]) for i in range(120)]
    df = spark.createDataFrame(rows, "a int, b int, name string").repartition(3)
    sinks.export_ordered_csv(df.limit(50), f"{scratch}/out", ["a", "b"], 9)
    returned = sinks.export_ordered_csv(df, f"{scratch}/out", ["a", "b"], files)
    expected = [(n + 1, *r) for n, r in enumerate(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])))]
    assert sorted(tuple(r) for r in returned.collect()) == sorted(expected)
    assert sorted(tuple(r) for r in sinks.read_exported_csv(spark, f"{scratch}/out", returned.schema).collect()) == sorted(expected)
    names, lines = sorted(glob.glob(f"{scratch}/out/part-*.csv")), []
    for name in names:
        with open(name, newline="", encoding="utf-8") as f:
            header, *some = csv.reader(f)
            assert header == ["row_number", "a", "b", "name"]
            lines += some
    assert lines == [["" if v is None else str(v) for v in r] for r in expected]
    assert len(names) == files if files else len(names) >= 1


def test_demographics_export_holds_every_date(spark, scratch):
    tables = os.path.join(data_root(), "odd")
    found = demographics.run_demographics_report_export(spark, tables, f"{scratch}/out", 3)
    again = sinks.read_exported_csv(spark, f"{scratch}/out", found.schema)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))
    numbers = sorted(r.row_number for r in found.collect())
    assert numbers == list(range(1, len(numbers) + 1)) and numbers
    day = demographics.run_daily_demographics(spark, tables, "2024-03-14")
    assert found.where("date = '2024-03-14'").agg(F.count("*"), F.sum("count")).first() == day.agg(F.count("*"), F.sum("count")).first()
