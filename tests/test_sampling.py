"""Fair samples of groups, and the sample of tracks for checking labels. All rows are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from passline.operators.sampling import pick
from passline.plans import demographics
from passline.schemas import DETECTIONS


def _drawn(df, k, seed=0):
    """Group and id of each drawn row."""
    return {(r.g, r.i) for r in pick(df, ["g"], ["i"], k, seed).collect()}


def test_same_rows_for_any_split_and_samples_can_be_merged(spark):
    rows = spark.range(3000).select((F.col("id") % 7).alias("g"), F.col("id").alias("i"))
    five = _drawn(rows, 5)
    assert len(five) == 35 and five == _drawn(rows.repartition(9).orderBy(F.desc("i")), 5)
    assert _drawn(rows, 3) < five
    parts = pick(rows.where("i < 1000"), ["g"], ["i"], 5).unionByName(pick(rows.where("i >= 1000"), ["g"], ["i"], 5))
    assert _drawn(parts, 5) == five
    assert _drawn(rows.where("g != 3"), 5) == {d for d in five if d[0] != 3}
    assert len(five - _drawn(rows.unionByName(spark.createDataFrame([(g, 9000 + g) for g in range(7)], "g long, i long")), 5)) <= 7


def test_groups_are_cut_down_before_the_shuffle(spark):
    plan = pick(spark.range(100).withColumn("g", F.col("id") % 3), ["g"], ["id"], 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and plan.index("Final") < plan.index("Exchange") < plan.index("Partial")


def test_every_row_is_drawn_about_equally_often(spark):
    rows = spark.createDataFrame([(1, i) for i in range(10)], "g int, i int").persist()
    times = Counter(i for seed in range(60) for _, i in _drawn(rows.coalesce(1), 3, seed))
    assert len(times) == 10 and all(5 < n < 33 for n in times.values())  # 18 expected, standard deviation 3.5


def test_review_sample_has_whole_profiles_and_group_sizes(spark):
    def seen(track, second, label, zone=100, day=14):
        return (f"d{zone}.{day}.{track}.{second}", None, None, f"2024-03-{day}T09:00:{second:02}+07:00", 1, 7, zone, "5D0C0A1E-7b3f-4c2a-9e61-000000000000", str(track), "near",
                label, 20 + track, "happy", 0.5)

    rows = [seen(t, s, "Man" if t % 2 else "Woman") for t in range(8) for s in range(3)] + [seen(1, 0, "Man", zone=101), seen(2, 0, "Woman", day=15)]
    feed = demographics.typed_detections(spark.createDataFrame(rows + rows[:5], DETECTIONS))
    found = demographics.label_review_sample(feed, k=3, seed=4).collect()
    # Track 2 is seen on two days and belongs to the first.
    assert Counter((r.date.day, r.zone_id, r.tracks) for r in found) == {(14, 100, 8): 3, (14, 101, 1): 1}
    for r in found:
        assert (r.gender, r.age, r.session_id[:8], r["in"].second) == ("male" if r.object_id % 2 else "female", 20 + r.object_id, "5d0c0a1e", 0)
        assert (r.out.day, r.out.second) == ((15, 0) if r.object_id == 2 else (14, 2 if r.zone_id == 100 else 0))
    assert set(found) == set(demographics.label_review_sample(feed.repartition(5), k=3, seed=4).collect())
