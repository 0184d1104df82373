"""Checks and constraint reports on hand-built rows."""

from pyspark.sql import functions as F

from passline.operators.quality import check_table, constraint_counts


def test_check_fails_without_rows(spark):
    df = spark.createDataFrame([("2024-03-14",)], "date string")
    r = check_table(df, F.col("date") == "2024-03-20", {"table_check_count": "count(*) > 0"}).collect()
    assert [(x.check, x.passed) for x in r] == [("table_check_count", False)]


def test_constraint_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None), (None, 3)], "id string, v int")
    got = {r.check: r.violations for r in constraint_counts(df, "id", "t").collect()}
    assert got == {"duplicate_id": 1, "repeated_rows": 1, "null:id": 1, "null:v": 1}


def test_rows_that_differ_only_in_where_a_null_stands_are_not_repeated(spark):
    df = spark.createDataFrame([("a", "x", None), ("a", None, "x"), ("b", None, None), ("b", None, None)], "id string, v string, w string")
    got = {r.check: r.violations for r in constraint_counts(df, "id", "t").collect()}
    assert got == {"duplicate_id": 2, "repeated_rows": 1, "null:id": 0, "null:v": 3, "null:w": 3}
    assert {r.violations for r in constraint_counts(df.limit(0), "id", "t").collect()} == {0}


def test_constraint_counts_shuffle_no_whole_rows(spark):
    df = spark.createDataFrame([("a", "x")], "id string, long_text string")
    plan = constraint_counts(df, "id", "t")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(id" in plan
    assert not any("Exchange" in line and "long_text" in line for line in plan.splitlines())
