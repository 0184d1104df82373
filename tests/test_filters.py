"""Filters, report ordering and the generic table readers."""

import datetime as dt

from passline.functions import clock
from passline.operators import filters
from passline.sources import sinks, tables

UTC = dt.timezone.utc


def _times(spark):
    # made-up instants around one local day (UTC+7)
    ts = [dt.datetime(2024, 3, 13, 16, 59, 59, tzinfo=UTC), dt.datetime(2024, 3, 13, 17, 0, tzinfo=UTC),
          dt.datetime(2024, 3, 13, 23, 0, tzinfo=UTC), dt.datetime(2024, 3, 14, 16, 59, 59, 999999, tzinfo=UTC),
          dt.datetime(2024, 3, 14, 17, 0, tzinfo=UTC)]
    return spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t timestamp")


def test_local_date_and_business_day(spark):
    df = _times(spark)
    assert sorted(r.i for r in filters.on_local_date(df, "t", "2024-03-14").collect()) == [1, 2, 3]
    assert sorted(r.i for r in filters.business_day(df, "t", "2024-03-14").collect()) == [2, 3]
    assert sorted(r.h for r in df.select(clock.local_hour("t").alias("h")).collect()) == [0, 0, 6, 23, 23]


def test_text_prefilter_keeps_every_offset(spark):
    rows = [("2024-03-14T00:30:00+07:00",), ("2024-03-13T17:30:00Z",), ("2024-03-10T10:00:00+07:00",)]
    df = spark.createDataFrame(rows, "s string")
    kept = filters.text_on_local_date(df, "s", "2024-03-14").collect()
    assert sorted(r.s for r in kept) == ["2024-03-13T17:30:00Z", "2024-03-14T00:30:00+07:00"]


def test_numeric_ids_and_activity_split(spark):
    df = spark.createDataFrame([("1", "female", "in"), ("x", "male", "out"), ("2", "unknown", "in"),
                                ("3", "male", "IN")], "object_id string, gender string, activity string")
    assert [r.object_id for r in filters.numeric_ids(df, "object_id").collect()] == ["1", "2", "3"]
    entries, exits = filters.split_activity(df)
    assert [r.object_id for r in entries.collect()] == ["1"] and [r.object_id for r in exits.collect()] == ["x"]


def test_order_report_puts_nulls_last(spark):
    df = tables.from_records(spark, [(None,), (2,), (1,)], "v int")
    assert [r.v for r in filters.order_report(df, ["v"]).collect()] == [1, 2, None]


def test_generic_readers(spark, scratch):
    path = f"{scratch}/t"
    tables.from_records(spark, [(1, "a"), (2, "b")], "k int, v string").write.parquet(path)
    assert [r.v for r in tables.read_table(spark, path, ["v"], "k = 2").collect()] == ["b"]
    sinks.write_history(tables.from_records(spark, [(dt.date(2024, 3, 14), 1)], "date date, n int"), f"{scratch}/h")
    assert sinks.read_history(spark, f"{scratch}/h").count() == 1
    json_path = f"{scratch}/items.json"
    with open(json_path, "w") as fh:
        fh.write('{"id": "a1", "activity": "in"}\n')
    items = tables.read_items(spark, json_path, spark.createDataFrame([], "id string, activity string").schema, "json")
    assert [(r.id, r.activity) for r in items.collect()] == [("a1", "in")]
