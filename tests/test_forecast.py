"""The staffing forecast on made-up entries with known results, and its error on the feed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from passline.plans import forecast, history
from tests.conftest import data_root

LAST = dt.date(2024, 3, 17)
SCHEMA = "date date, hour int, client_id bigint, zone_id bigint, entries bigint"


def _day(back):
    return LAST - dt.timedelta(days=back)


def test_forecast_is_halfway_between_mean_and_median(spark):
    rows = [(_day(b), 9, 1, 100, n) for b, n in ((9, 2), (8, 4), (7, 12), (3, 8), (0, 6))] + [(_day(0), 10, 1, 101, 5)]
    found = {(r.zone_id, r.date, r.hour): (r.expected, r.actual) for r in forecast.hourly_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 2 * 14 * 24
    assert found[100, _day(3), 9] == ((6 + 4) / 2, 8) and found[100, _day(2), 9] == (5.0, 0)
    assert found[100, _day(-1), 9] == ((32 / 5 + 6) / 2, None) and found[100, _day(-7), 10] == (0.0, None)
    assert found[101, _day(0), 10] == (0.0, 5) and found[101, _day(-1), 10] == (0.5, None)


def test_test_week_does_not_see_itself(spark):
    rows = [(_day(b), 9, 1, 100, 10 + b) for b in range(14)]
    other = [(d, h, c, z, n * 50 if d > _day(7) else n) for d, h, c, z, n in rows]
    expected = [{(r.date, r.hour): r.expected for r in forecast.hourly_forecast(spark.createDataFrame(some, SCHEMA)).where(F.col("date") <= LAST).collect()}
                for some in (rows, other)]
    assert expected[0] == expected[1]
    assert forecast.hourly_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_error_is_no_larger_than_that_of_plain_means(spark, scale):
    tables = os.path.join(data_root(), scale)
    found = forecast.run_hourly_entries_forecast(spark, tables).where("actual is not null").collect()
    entries = {(r.date, r.hour, r.client_id, r.zone_id): r.entries for r in history.run_hourly_entries(spark, tables).collect()}
    last = max(k[0] for k in entries)
    known = sorted({k[0] for k in entries if k[0] <= last - dt.timedelta(days=7)})
    plain = lambda r: sum(entries.get((d, r.hour, r.client_id, r.zone_id), 0) for d in known) / len(known)
    assert all(r.actual == entries.get((r.date, r.hour, r.client_id, r.zone_id), 0) and r.expected >= 0 for r in found)
    assert sum(abs(r.expected - r.actual) for r in found) <= 1.05 * sum(abs(plain(r) - r.actual) for r in found)
