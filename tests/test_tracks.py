"""Track profiles and visits on hand-built detections."""

# All detections here are made up for the test.

import datetime as dt

from passline.plans import demographics, visits
from passline.plans.feeds import typed_detections
from passline.schemas import DETECTIONS

SESSION = "5D0C0A1E-7B3F-4C2A-9E61-0F4B2D8C6A17"


def _det(i, obj, rt, age, gender="Man", emotion="happy", conf=0.5, camera="near", session=SESSION):
    return (f"d{i}", "2024-03-14T10:00:00+07:00", "2024-03-14T10:00:01+07:00", rt, 1, 7, 100, session, obj, camera,
            gender, age, emotion, conf)


def test_median_age_rounds_half_to_even_and_ids_normalise(spark):
    rows = [_det(1, "1", "2024-03-14T10:00:00+07:00", 30), _det(2, "001", "2024-03-14T10:05:00+07:00", 31),
            _det(3, "2", "2024-03-14T10:00:00+07:00", 31), _det(4, "2", "2024-03-14T10:01:00+07:00", 32),
            _det(4, "2", "2024-03-14T10:01:00+07:00", 32), _det(5, "n/a", "2024-03-14T10:00:00+07:00", 99)]
    prof = demographics.track_profiles(typed_detections(spark.createDataFrame(rows, DETECTIONS)))
    got = {r.object_id: (r.age, r.session_id, r.duration) for r in prof.collect()}
    assert got == {1: (30, SESSION.lower(), dt.timedelta(minutes=5)), 2: (32, SESSION.lower(), dt.timedelta(minutes=1))}


def test_visit_state_leaves_out_null_gender_but_keeps_empty_text(spark):
    rows = [_det(1, "1", "2024-03-14T10:00:00+07:00", 30, gender=None, camera="far"),
            _det(2, "1", "2024-03-14T10:02:00+07:00", 30, gender=None, camera="far"),
            _det(3, "2", "2024-03-14T11:00:00+07:00", 30, gender="", camera="far"),
            _det(4, "2", "2024-03-14T11:04:00+07:00", 30, gender="", camera="far")]
    v = visits.visits(typed_detections(spark.createDataFrame(rows, DETECTIONS)))
    clients = spark.createDataFrame([(1, "C")], "id bigint, name string")
    zones = spark.createDataFrame([(100, "Z")], "id bigint, zone_name string")
    out = visits.visit_state(v, clients, zones, "2024-03-14").collect()
    assert [(r.gender, r["count"], r.avg_dwelling_time) for r in out] == [("", 1, dt.timedelta(minutes=4))]


def test_one_day_reports_vote_on_that_days_tracks_only(spark):
    from passline.plans import demographics
    # made-up frames: track 1 starts on the 13th and ends on the 14th, track 2 starts on the 14th
    rows = [(f"d{i}", when, when, when, 1, 7, 100, "5d0c0a1e-7b3f-4c2a-9e61-000000000000", track, "near", "Man", 30, "happy", 0.5)
            for i, (track, when) in enumerate([("1", "2024-03-13T23:59:00+07:00"), ("1", "2024-03-14T00:01:00+07:00"),
                                               ("02", "2024-03-14T09:00:00+07:00"), ("2", "2024-03-15T09:00:00+07:00")])]
    from passline.plans.feeds import typed_detections
    from passline.schemas import DETECTIONS
    found = demographics.track_rows(typed_detections(spark.createDataFrame(rows, DETECTIONS)), first_seen="2024-03-14")
    assert sorted(r.id for r in found.collect()) == ["d2", "d3"]
