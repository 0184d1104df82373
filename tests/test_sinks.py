"""Sinks: keyed merges, insert-only logs, history partitions and CSV, in fresh folders."""

import datetime as dt

from pyspark.sql import functions as F

from passline.sources import sinks
from passline.sources.partitioned import insert_new_keys, merge_partitions

SCHEMA = "k int, date date, in timestamp_ntz, out timestamp_ntz, duration interval day to second, created_at string"


def _visit(spark, start, end, created):
    d = dt.date(2024, 3, 14)
    s, e = dt.datetime(2024, 3, 14, *start), dt.datetime(2024, 3, 14, *end)
    return spark.createDataFrame([(1, d, s, e, e - s, created)], SCHEMA)


def test_upsert_keeps_first_in_and_takes_new_duration(spark, scratch):
    table = f"{scratch}/visits"

    def merged(visit):
        merge_partitions(spark, visit, table, ["k", "date"], "date", ["out", "duration"])
        return spark.read.parquet(table)

    merged(_visit(spark, (10, 0), (10, 4), "a"))
    r = merged(_visit(spark, (10, 6), (10, 8), "b")).first()
    assert (r["in"], r.out, r.duration, r.created_at) == (
        dt.datetime(2024, 3, 14, 10, 0), dt.datetime(2024, 3, 14, 10, 8), dt.timedelta(minutes=2), "a")
    again = merged(_visit(spark, (10, 6), (10, 8), "b"))
    assert again.count() == 1 and again.first().asDict() == r.asDict()


def test_insert_ignore_keeps_first_write(spark, scratch):
    table = f"{scratch}/log"
    insert_new_keys(spark, _visit(spark, (10, 0), (10, 4), "a"), table, ["k", "date"], "date")
    insert_new_keys(spark, _visit(spark, (10, 6), (10, 8), "b"), table, ["k", "date"], "date")
    assert [r.created_at for r in spark.read.parquet(table).collect()] == ["a"]


def test_history_rerun_replaces_the_day(spark, scratch):
    table = f"{scratch}/history"
    day = spark.createDataFrame([(dt.date(2024, 3, 14), 1), (dt.date(2024, 3, 15), 2)], "date date, v int")
    sinks.write_history(day, table)
    sinks.write_history(day.where(F.col("v") == 1), table)
    sinks.write_history(day.where(F.col("v") == 1), table)
    assert sorted((r.date.day, r.v) for r in spark.read.parquet(table).collect()) == [(14, 1), (15, 2)]


def test_replace_writes_empty_table(spark, scratch):
    table = f"{scratch}/staging"
    rows = spark.createDataFrame([(1,)], "v int")
    sinks.replace(rows, table)
    sinks.replace(rows.where("v > 1"), table)
    assert spark.read.parquet(table).count() == 0


def test_snapshot_keeps_schema(spark, scratch):
    table = f"{scratch}/snapshot"
    first = spark.createDataFrame([(1, "x")], "a bigint, b string")
    sinks.refresh_snapshot(first, table, first.schema)
    sinks.refresh_snapshot(spark.createDataFrame([("y", 2)], "b string, a int"), table, first.schema)
    df = spark.read.parquet(table)
    assert df.columns == ["a", "b"] and dict(df.dtypes)["a"] == "bigint" and df.count() == 1


def test_csv_round_trip_with_empty_nulls(spark, scratch):
    folder = f"{scratch}/csv"
    rows = spark.createDataFrame([("1", None, "2024-03-14 11:53:29.142810+07:00")], "a string, b string, c string")
    sinks.export_csv(rows, folder)
    text = "".join(r.value + "\n" for r in spark.read.text(folder).collect())
    assert text.splitlines()[0] == "a,b,c"
    assert "1,,2024-03-14 11:53:29.142810+07:00" in text


def test_write_day_replaces_with_empty_result(spark, scratch):
    table = f"{scratch}/days"
    rows = spark.createDataFrame([(dt.date(2024, 3, 14), 1), (dt.date(2024, 3, 15), 2)], "date date, v int")
    sinks.write_history(rows, table)
    sinks.write_day(rows.where("v > 5"), table, "date", dt.date(2024, 3, 14))
    assert sorted((r.date.day, r.v) for r in spark.read.parquet(table).collect()) == [(15, 2)]


def test_write_period_empties_dates_without_rows(spark, scratch):
    table = f"{scratch}/period"
    rows = spark.createDataFrame([(dt.date(2024, 3, 14), 1), (dt.date(2024, 3, 15), 2)], "date date, v int")
    sinks.write_history(rows, table)
    sinks.write_period(rows.where("v = 2"), table, "2024-03-14", "2024-03-16")
    assert sorted((r.date.day, r.v) for r in spark.read.parquet(table).collect()) == [(15, 2)]
