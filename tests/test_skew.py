"""A key with most of the rows is spread over several tasks, and aggregates combine before shuffling."""

import datetime as dt

from pyspark.sql import functions as F

from passline.operators import pairing
from passline.operators.voting import vote

BASE = dt.datetime(2024, 3, 14, 1, 0, tzinfo=dt.timezone.utc)


def test_hot_key_is_scanned_in_several_tasks(spark):
    # made-up events: key 0 holds 9 of every 10 rows, spread over six hours
    rows = [(f"e{i}", BASE + dt.timedelta(seconds=2 * i), "in" if i % 2 else "out", 0 if i % 10 else 1 + i % 7)
            for i in range(12_000)]
    ev = pairing.events(spark.createDataFrame(rows, "id string, ts timestamp, activity string, s int"), ["s"], "ts",
                        "activity")
    # Tiny test data would let adaptive execution merge every partition into one; look at the planned spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sc = pairing.scan(ev, ["s"], ranges=8)
        tasks = sc.where(F.col("s") == 0).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1


def test_more_events_need_more_ranges_not_larger_ones(spark):
    # made-up events of one sensor within ten minutes, ten times as many in the second case
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        largest = []
        for n, ranges in ((2_000, 4), (20_000, 40)):
            ev = spark.range(n).select(F.lit(1).alias("s"), F.timestamp_seconds(F.col("id") * 600 / n).alias("t"), "id")
            sizes = pairing.in_ranges(ev, ["s", "t", "id"], ranges).groupBy("_chunk").count()
            largest.append(sizes.agg(F.max("count")).first()[0])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert largest[1] < 1.5 * largest[0]


def test_vote_combines_before_its_shuffle(spark):
    df = spark.createDataFrame([(1, "a", 0.5)] * 50 + [(2, "b", 0.4)], "k int, label string, confidence double")
    plan = vote(df, ["k"], "label")._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning(k")
    assert "partial_count" in plan[first_exchange:]
