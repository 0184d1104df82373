"""Winning-reading reports: zone state and zone peaks on hand-built readings."""

# All readings and events in this file are made up for the test.

import datetime as dt

from passline.plans import monitoring

UTC = dt.timezone.utc
SCHEMA = ("id string, created_at timestamp, recording_time timestamp, client_id bigint, device_id bigint, "
          "zone_id bigint, camera_type string, visitor_in int, female_in int, male_in int, visitor_peak int, "
          "female_peak int, male_peak int, visitor_out int, female_out int, male_out int")


def _t(h, m, s=0):
    # 2024-03-14 local (UTC+7) wall clock, as an instant
    return dt.datetime(2024, 3, 14, h - 7, m, s, tzinfo=UTC)


def _reading(i, rt, vin, fin, min_, device=1, ca=None, vp=0, fp=0, mp=0):
    return (f"r{i}", ca if ca is not None else rt, rt, 1, device, 100, "far", vin, fin, min_, vp, fp, mp, 0, 0, 0)


def _names(spark):
    return (spark.createDataFrame([(1, "Client")], "id bigint, name string"),
            spark.createDataFrame([(100, "Zone")], "id bigint, zone_name string"))


def test_highest_reading_wins_latest_on_ties(spark):
    rows = [_reading(1, _t(9, 0), 5, 4, 1), _reading(2, _t(10, 0), 5, 2, 3), _reading(3, _t(11, 0), 4, 4, 0)]
    out = monitoring.zone_state(spark.createDataFrame(rows, SCHEMA), *_names(spark), "2024-03-14")
    assert sorted((r.gender, r["count"]) for r in out.collect()) == [("female", 2), ("male", 3)]


def test_unresolved_gender_gives_null_and_zero(spark):
    rows = [_reading(1, _t(9, 0), 5, 4, -1)]
    out = monitoring.zone_state(spark.createDataFrame(rows, SCHEMA), *_names(spark), "2024-03-14")
    assert sorted((r.gender or "", r["count"]) for r in out.collect()) == [("", 0), ("female", 4)]


def test_two_devices_give_four_rows(spark):
    rows = [_reading(1, _t(9, 0), 5, 4, 1, device=1), _reading(2, _t(9, 0), 7, 3, 4, device=2)]
    out = monitoring.zone_state(spark.createDataFrame(rows, SCHEMA), *_names(spark), "2024-03-14")
    assert out.count() == 4


def test_copies_and_other_days_do_not_count(spark):
    rows = [_reading(1, _t(9, 0), 5, 4, 1), _reading(1, _t(9, 0), 5, 4, 1),
            _reading(2, dt.datetime(2024, 3, 14, 17, 0, tzinfo=UTC), 99, 50, 49)]
    out = monitoring.zone_state(spark.createDataFrame(rows, SCHEMA), *_names(spark), "2024-03-14")
    assert sorted((r.gender, r["count"]) for r in out.collect()) == [("female", 4), ("male", 1)]


def test_peak_with_unknown_arrival_wins_tie(spark):
    rows = [_reading(1, _t(8, 1), 0, 0, 0, ca=_t(8, 2), vp=3, fp=1, mp=2),
            _reading(2, _t(8, 2), 0, 0, 0, vp=3, fp=2, mp=1)]
    rows[1] = rows[1][:1] + (None,) + rows[1][2:]
    out = monitoring.zone_peaks(spark.createDataFrame(rows, SCHEMA), *_names(spark), "2024-03-14")
    assert sorted((r.hour, r.gender, r["count"]) for r in out.collect()) == [
        ("08:00 - 08:05", "female", 2), ("08:00 - 08:05", "male", 1)]


def test_hourly_peaks_take_maximum_over_buckets_and_devices(spark):
    rows = [_reading(1, _t(8, 1), 0, 0, 0, vp=3, fp=1, mp=2, device=1),
            _reading(2, _t(8, 7), 0, 0, 0, vp=3, fp=2, mp=1, device=2),
            _reading(3, _t(23, 58), 0, 0, 0, vp=1, fp=1, mp=0)]
    out = monitoring.hourly_peaks(spark.createDataFrame(rows, SCHEMA), *_names(spark), "2024-03-14")
    assert sorted((r.hour, r.gender, r["count"]) for r in out.collect()) == [
        ("08:00 - 9:00", "female", 2), ("08:00 - 9:00", "male", 2), ("23:00 - 0:00", "female", 1),
        ("23:00 - 0:00", "male", 0)]


def test_rows_at_extreme_keeps_ties(spark):
    from passline.operators.readings import rows_at_extreme
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, 1, "d")], "k int, v int, p string")
    assert sorted(r.p for r in rows_at_extreme(df, ["k"], "v").collect()) == ["a", "b", "d"]
    assert sorted(r.p for r in rows_at_extreme(df, ["k"], "v", "min").collect()) == ["c", "d"]
