"""Each report against its reference SQL in DuckDB, over the dirty copy of the tables."""

import os

import pytest

from passline.plans import daily, demographics, dwell, monitoring, quality, reports, visits
from tests.compare import diff, duck
from tests.conftest import data_root

CASES = [
    (monitoring.run_zone_state, monitoring.ZONE_STATE_SQL),
    (monitoring.run_zone_peaks, monitoring.ZONE_PEAKS_SQL),
    (monitoring.run_hourly_peaks, monitoring.HOURLY_PEAKS_SQL),
    (monitoring.run_zone_state_backfill, monitoring.ZONE_STATE_BACKFILL_SQL),
    (monitoring.run_ingest_counter_readings, monitoring.INGEST_COUNTER_READINGS_SQL),
    (monitoring.run_monitoring_refresh, monitoring.MONITORING_REFRESH_SQL),
    (reports.run_busiest_bucket_per_zone, reports.BUSIEST_BUCKET_PER_ZONE_SQL),
    (reports.run_top_zones_by_entries, reports.TOP_ZONES_BY_ENTRIES_SQL),
    (reports.run_peak_hour_per_zone, reports.PEAK_HOUR_PER_ZONE_SQL),
    (dwell.run_dwell_histogram, dwell.DWELL_HISTOGRAM_SQL),
    (dwell.run_occupancy_by_zone_hour, dwell.OCCUPANCY_BY_ZONE_HOUR_SQL),
    (daily.run_dwell_pairs, daily.DWELL_PAIRS_SQL),
    (daily.run_daily_state, daily.DAILY_STATE_SQL),
    (daily.run_dwell_pairs_csv_export, daily.DWELL_PAIRS_CSV_EXPORT_SQL),
    (dwell.run_lifo_pairs, dwell.LIFO_PAIRS_SQL),
    (dwell.run_pooled_fifo_pairs, dwell.POOLED_FIFO_PAIRS_SQL),
    (dwell.run_zone_occupancy_5min, dwell.ZONE_OCCUPANCY_5MIN_SQL),
    (dwell.run_pairing_policy_comparison, dwell.PAIRING_POLICY_COMPARISON_SQL),
    (dwell.run_open_entries, dwell.OPEN_ENTRIES_SQL),
    (dwell.run_crossing_counts_hourly, dwell.CROSSING_COUNTS_HOURLY_SQL),
    (demographics.run_track_profiles, demographics.TRACK_PROFILES_SQL),
    (demographics.run_daily_demographics, demographics.DAILY_DEMOGRAPHICS_SQL),
    (demographics.run_vote_tier_summary, demographics.VOTE_TIER_SUMMARY_SQL),
    (demographics.run_age_quartiles_by_zone_day, demographics.AGE_QUARTILES_BY_ZONE_DAY_SQL),
    (visits.run_visits_upsert, visits.VISITS_UPSERT_SQL),
    (visits.run_visit_log_insert, visits.VISIT_LOG_INSERT_SQL),
    (visits.run_visit_duration_stats, visits.VISIT_DURATION_STATS_SQL),
    (quality.run_counter_reading_violations, quality.COUNTER_READING_VIOLATIONS_SQL),
    (quality.run_detection_violations, quality.DETECTION_VIOLATIONS_SQL),
    (quality.run_feed_constraint_report, quality.FEED_CONSTRAINT_REPORT_SQL),
    (quality.run_sensor_reading_gaps, quality.SENSOR_READING_GAPS_SQL),
    (quality.run_counter_crossing_reconciliation, quality.COUNTER_CROSSING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    tables_dir = os.path.join(data_root(), "odd")
    only_spark, only_sql, n_spark, n_sql = diff(job(spark, tables_dir), duck(tables_dir), sql)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
    assert n_spark == n_sql
