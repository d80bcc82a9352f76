"""Each batch job against its DuckDB statement, on the sf0.01 tables."""

import pytest

from blotter.operators import clean, corrections, districts, features, history, quality, repair, spatial, summaries, trends
from blotter.plans import batch, model_jobs
from tests.oracle import assert_same, duck

CASES = [
    (batch.parse_incident_time, clean.PARSE_INCIDENT_TIME_SQL),
    (batch.cleaning_counts, clean.CLEANING_COUNTS_SQL),
    (batch.quarantine_invalid_reports, clean.QUARANTINE_INVALID_REPORTS_SQL),
    (batch.ingest_clean_incidents, clean.INGEST_CLEAN_INCIDENTS_SQL),
    (batch.counts_by_hour, summaries.COUNTS_BY_HOUR_SQL),
    (batch.counts_by_year, summaries.COUNTS_BY_YEAR_SQL),
    (batch.counts_by_district_hour, summaries.COUNTS_BY_DISTRICT_HOUR_SQL),
    (batch.district_hour_matrix, summaries.DISTRICT_HOUR_MATRIX_SQL),
    (batch.top_districts, summaries.TOP_DISTRICTS_SQL),
    (batch.top_categories, summaries.TOP_CATEGORIES_SQL),
    (batch.analytics_report, summaries.ANALYTICS_REPORT_SQL),
    (batch.district_profile, districts.DISTRICT_PROFILE_SQL),
    (batch.district_risk_report, districts.DISTRICT_RISK_REPORT_SQL),
    (batch.district_risk_by_year, districts.DISTRICT_RISK_BY_YEAR_SQL),
    (batch.district_year_rank, districts.DISTRICT_YEAR_RANK_SQL),
    (batch.incident_features, features.INCIDENT_FEATURES_SQL),
    (batch.area_density, features.AREA_DENSITY_SQL),
    (batch.max_area_density, features.MAX_AREA_DENSITY_SQL),
    (batch.attach_density_inner, features.ATTACH_DENSITY_INNER_SQL),
    (batch.hour_histogram, features.HOUR_HISTOGRAM_SQL),
    (batch.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (batch.high_risk_label_balance, features.HIGH_RISK_LABEL_BALANCE_SQL),
    (batch.area_risk_profile, features.AREA_RISK_PROFILE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


MORE_CASES = [
    (batch.null_profile, quality.NULL_PROFILE_SQL),
    (batch.validate_reference_keys, quality.VALIDATE_REFERENCE_KEYS_SQL),
    (batch.category_variants, quality.CATEGORY_VARIANTS_SQL),
    (batch.offense_code_usage, quality.OFFENSE_CODE_USAGE_SQL),
    (batch.reporting_delay_by_year, trends.REPORTING_DELAY_BY_YEAR_SQL),
    (batch.arrest_rate_by_category_year, trends.ARREST_RATE_BY_CATEGORY_YEAR_SQL),
    (batch.category_share_by_district, trends.CATEGORY_SHARE_BY_DISTRICT_SQL),
    (batch.monthly_area_trend, trends.MONTHLY_AREA_TREND_SQL),
    (batch.rolling_28day_district_counts, trends.ROLLING_28DAY_DISTRICT_COUNTS_SQL),
    (batch.repeat_block_incidents, trends.REPEAT_BLOCK_INCIDENTS_SQL),
    (batch.incident_history, history.INCIDENT_HISTORY_SQL),
    (batch.repair_clean_incidents, repair.REPAIR_CLEAN_INCIDENTS_SQL),
    (batch.hotspot_backtest, spatial.HOTSPOT_BACKTEST_SQL),
    (model_jobs.strict_training_check, features.STRICT_TRAINING_CHECK_SQL),
    (batch.late_correction_impact, corrections.LATE_CORRECTION_IMPACT_SQL),
    (batch.area_rates_by_year, trends.AREA_RATES_BY_YEAR_SQL),
    (batch.area_incident_rates, trends.AREA_INCIDENT_RATES_SQL),
    (batch.hot_grid_cells, spatial.HOT_GRID_CELLS_SQL),
    (batch.dedupe_incident_reports, corrections.DEDUPE_INCIDENT_REPORTS_SQL),
    (batch.correction_feed_audit, corrections.CORRECTION_FEED_AUDIT_SQL),
    (batch.apply_report_corrections, corrections.APPLY_REPORT_CORRECTIONS_SQL),
    (batch.district_station_distance, spatial.DISTRICT_STATION_DISTANCE_SQL),
    (batch.area_side_summary, features.AREA_SIDE_SUMMARY_SQL),
    (batch.index_offense_share, trends.INDEX_OFFENSE_SHARE_SQL),
    (batch.inactive_code_usage, quality.INACTIVE_CODE_USAGE_SQL),
    (batch.district_boundary_mismatch, quality.DISTRICT_BOUNDARY_MISMATCH_SQL),
    (batch.beat_shift_load, trends.BEAT_SHIFT_LOAD_SQL),
    (batch.ward_year_trend, trends.WARD_YEAR_TREND_SQL),
    (batch.repeat_case_numbers, quality.REPEAT_CASE_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_more_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
