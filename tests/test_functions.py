"""Time parsing, bucket labels and label normalisation."""

import datetime as dt

from pyspark.sql import functions as F

from passline.functions import clock, labels
from passline.operators.filters import trailing_window


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_parse_instant_honours_offsets(spark):
    texts = ["2024-03-14T11:53:29.142810+07:00", "2024-03-14 11:53:29.142810+07:00", "2024-03-14T04:53:29.142810Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(F.unix_micros(clock.parse_instant("s")).alias("u"))
    assert len({r.u for r in df.collect()}) == 1


def test_parse_instant_rejects_bad_text(spark):
    bad = ["", "NaT", "invalid", "2024-02-30T10:00:00+07:00", "2024-13-45T99:00:00", "2024-03-14T10:00:00", None,
           "2024-03-14T10:00:00+07:00\n"]
    df = spark.createDataFrame([(b,) for b in bad], "s string").select(clock.parse_instant("s").alias("t"))
    assert all(r.t is None for r in df.collect())


def test_wall_clock_discards_offset(spark):
    assert _one(spark, clock.parse_wall_clock("s"), "2024-03-14T11:53:29.5+07:00") == dt.datetime(2024, 3, 14, 11, 53, 29, 500000)
    assert _one(spark, clock.parse_wall_clock("s"), "2024-03-14 11:53:29Z") == dt.datetime(2024, 3, 14, 11, 53, 29)
    assert _one(spark, clock.parse_wall_clock("s"), "n/a") is None


def test_bucket_labels(spark):
    rows = [(dt.datetime(2024, 3, 14, 8, 4, 59, 999999),), (dt.datetime(2024, 3, 14, 8, 5),), (dt.datetime(2024, 3, 14, 23, 57),)]
    df = spark.createDataFrame(rows, "w timestamp_ntz").select(clock.bucket_label("w").alias("b"), clock.hour_label("w").alias("h"))
    got = [(r.b, r.h) for r in df.collect()]
    assert got == [("08:00 - 08:05", "08:00 - 09:00"), ("08:05 - 08:10", "08:00 - 09:00"), ("23:55 - 00:00", "23:00 - 00:00")]


def test_label_to_hour_keeps_end_unpadded(spark):
    df = spark.createDataFrame([("08:05 - 08:10",), ("23:55 - 00:00",)], "l string")
    assert [r.h for r in df.select(clock.label_to_hour("l").alias("h")).collect()] == ["08:00 - 9:00", "23:00 - 0:00"]


def test_local_date_and_format(spark):
    ts = dt.datetime(2024, 3, 13, 17, 0, 0, 123, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(clock.local_date("t").alias("d"), clock.format_instant("t").alias("f")).first()
    assert r.d == dt.date(2024, 3, 14)
    assert r.f == "2024-03-14 00:00:00.000123+07:00"


def test_interval_seconds_exact(spark):
    df = spark.sql("select interval '1 02:03:04.000005' day to second as d")
    assert df.select(clock.interval_seconds("d").alias("s")).first().s == 93784.000005


def test_trailing_window_is_open_left_closed_right(spark):
    base = dt.datetime(2024, 3, 14, 3, 0, tzinfo=dt.timezone.utc)  # 10:00 local
    times = [base + dt.timedelta(minutes=2), base + dt.timedelta(minutes=2, microseconds=1),
             base + dt.timedelta(minutes=7), base + dt.timedelta(minutes=7, seconds=1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp")
    kept = trailing_window(df, "t", "2024-03-14T10:07:30+07:00").collect()
    assert sorted(r.i for r in kept) == [1, 2]


def test_digit_ids(spark):
    df = spark.createDataFrame([("12",), ("-1",), ("1.0",), ("",), (None,), ("007",), ("12\n",)], "o string")
    got = [r.v for r in df.select(labels.digits_to_long("o").alias("v")).collect()]
    assert got == [12, None, None, None, None, 7, None]


def test_gender_and_age_rounding(spark):
    df = spark.createDataFrame([("Man", 30.5), ("man", 31.5), (None, 2.5)], "g string, a double")
    got = [(r.g, r.a) for r in df.select(labels.normalize_gender("g").alias("g"), labels.round_age("a").alias("a")).collect()]
    assert got == [("male", 30), ("female", 32), ("female", 2)]


def test_count_or_zero(spark):
    df = spark.createDataFrame([(5,), (-1,), (None,)], "c int")
    assert [r.c for r in df.select(labels.count_or_zero("c").alias("c")).collect()] == [5, 0, 0]


def test_strict_parsing_fails_on_bad_text(spark):
    import pytest as _pytest
    good = spark.createDataFrame([("2024-03-14T10:00:00+07:00",), (None,)], "s string")
    assert good.select(clock.parse_instant("s", strict=True).alias("t")).where("t is not null").count() == 1
    bad = spark.createDataFrame([("invalid",)], "s string")
    with _pytest.raises(Exception):
        bad.select(clock.parse_instant("s", strict=True)).collect()
    with _pytest.raises(Exception):
        spark.createDataFrame([("x1",)], "s string").select(labels.cast_strict("s", "int")).collect()
    assert spark.createDataFrame([("12",)], "s string").select(labels.cast_strict("s", "int").alias("v")).first().v == 12


def test_uuid_canonical_form(spark):
    rows = [("5D0C0A1E-7B3F-4C2A-9E61-0F4B2D8C6A17",), ("not-a-uuid",)]
    got = [r.u for r in spark.createDataFrame(rows, "s string").select(labels.as_uuid("s").alias("u")).collect()]
    assert got == ["5d0c0a1e-7b3f-4c2a-9e61-0f4b2d8c6a17", None]
