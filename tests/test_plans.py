"""Plan checks: no Python evaluation or cartesian products, scan filters reach Parquet."""

import os

import pytest

from passline.plans import daily, demographics, dwell, monitoring
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [monitoring.run_zone_peaks, dwell.run_dwell_pairs_all_days, dwell.run_lifo_pairs,
                                 demographics.run_track_gender_vote, daily.run_daily_state_backfill])
def test_no_python_or_cartesian(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_day_filter_reaches_the_scan(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = monitoring.zone_state(monitoring.read_counters(spark, tables_dir, "2024-03-14", "2024-03-14"),
                               spark.read.parquet(f"{tables_dir}/client_master.parquet"),
                               spark.read.parquet(f"{tables_dir}/zone_master.parquet"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(recording_time,2024-03-12)" in plan and "LessThan(recording_time,2024-03-16)" in plan


def test_pairing_has_no_single_partition_window(spark, tables_dir):
    plan = _plan(dwell.run_dwell_pairs_all_days(spark, tables_dir))
    assert "SinglePartition" not in plan
