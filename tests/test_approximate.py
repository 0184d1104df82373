"""Approximate reports against exact answers and their stated error bounds."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from passline.functions import clock
from passline.functions.labels import digits_to_long, session_key
from passline.plans import demographics, dwell
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "odd")


def _rank_ok(values, estimate, q):
    """The estimate is a value of the group whose 1-based rank is within 0.01*n + 1 of q*n."""
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if abs(v - estimate) < 1e-9]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_tracks_within_five_percent(spark, tables_dir):
    det = demographics.read_detections(spark, tables_dir)
    got = {(r.date, r.client_id, r.zone_id): r.tracks
           for r in demographics.approx_distinct_tracks(det).collect()}
    d = det.withColumn("object_id", digits_to_long("object_id")).where(F.col("object_id").isNotNull())
    d = d.withColumn("session_id", session_key("session_id")).where(F.col("recording_time").isNotNull())
    exact = (d.select(F.to_date("recording_time").alias("date"), "client_id", "device_id", "session_id", "zone_id",
                      "object_id").distinct().groupBy("date", "client_id", "zone_id").count().collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.date, r.client_id, r.zone_id)] - r["count"]) <= 0.05 * r["count"]


def test_dwell_quantiles_within_rank_bound(spark, tables_dir):
    pairs = dwell.dwell_pairs_all_days(dwell.read_crossings(spark, tables_dir))
    groups = defaultdict(list)
    for r in pairs.select("date", "client_id", "zone_id", clock.interval_seconds("dwell").alias("s")).collect():
        groups[(r.date, r.client_id, r.zone_id)].append(r.s)
    for r in dwell.approx_dwell_quantiles(pairs).collect():
        vals = groups[(r.date, r.client_id, r.zone_id)]
        assert r.pairs == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_age_quantiles_within_rank_bound(spark, tables_dir):
    prof = demographics.track_profiles(demographics.read_detections(spark, tables_dir)).where(F.col("age").isNotNull())
    groups = defaultdict(list)
    for r in prof.select("date", "client_id", "zone_id", "age").collect():
        groups[(r.date, r.client_id, r.zone_id)].append(r.age)
    for r in demographics.approx_age_quantiles(prof).collect():
        vals = groups[(r.date, r.client_id, r.zone_id)]
        assert r.tracks == len(vals)
        for est, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert _rank_ok(vals, est, q)
