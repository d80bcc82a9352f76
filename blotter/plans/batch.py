"""Batch jobs over the incident tables, one function per report.

Each takes a session and the folder holding the tables and returns the
result as a lazy DataFrame; sinks that a job must write are written before it
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import clean as clean_ops
from blotter.operators import approx, corrections, districts, features, forecast, history, quality, repair, sampling, spatial, summaries, trends
from blotter.operators.common import materialize
from blotter.plans.inputs import (
    clean_reports,
    feature_rows,
    raw_reports,
    read_clean_table,
    write_clean_table,
)
from blotter.session import work_path
from blotter.sources import csv as csv_io
from blotter.sources import parquet as pq
from blotter.sources import tables


# --- ingest -----------------------------------------------------------------


def ingest_clean_incidents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the raw reports, write the clean Parquet table (partitioned by
    year, replacing any earlier version) and report the raw and clean row
    counts.

    Cleaning is one narrow pass from the raw scan to the Parquet writer. The
    counts come from row-count-only scans of the raw input and of the written
    table, which read Parquet metadata rather than the data. Without
    ``out_path`` the table goes to a fresh folder of this run.
    """
    path = out_path or work_path(spark, "clean-incidents")
    write_clean_table(spark, data_dir, path)
    clean = read_clean_table(spark, path)
    print(f"ingest: raw_count={raw_reports(spark, data_dir).count()} clean_count={clean.count()}")
    return clean


def parse_incident_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw report with its occurrence text and parsed time (null when invalid)."""
    return clean_ops.parse_times(raw_reports(spark, data_dir))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw and clean row counts, from one pass over the raw reports."""
    return clean_ops.cleaning_counts(raw_reports(spark, data_dir))


def quarantine_invalid_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected rows with their reason and the accepted rows as the
    clean table, in the same run.

    Both outputs are narrow scans of the raw reports; two scans cost less than
    staging a tagged copy of the whole input, since rejected rows are few.
    """
    raw = raw_reports(spark, data_dir)
    root = out_root or work_path(spark, "quarantine")
    pq.write_parquet(clean_ops.quarantine_reports(raw), f"{root}/rejected")
    pq.write_parquet(clean_ops.clean_incidents(raw), f"{root}/clean")
    return spark.read.parquet(f"{root}/rejected")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw reports, for a quick look at the input."""
    return summaries.preview_rows(raw_reports(spark, data_dir))


# --- summaries --------------------------------------------------------------


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per hour of day, in hour order."""
    return summaries.counts_by_hour(clean_reports(spark, data_dir))


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per occurrence year, in year order."""
    return summaries.counts_by_year(clean_reports(spark, data_dir))


def counts_by_district_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per district and hour, in long form."""
    return summaries.counts_by_district_hour(clean_reports(spark, data_dir))


def district_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district with a count column for each of the 24 hours."""
    return summaries.district_hour_matrix(clean_reports(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten districts with the most clean incidents."""
    return summaries.top_districts(clean_reports(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent offense categories, text compared exactly."""
    return summaries.top_categories(clean_reports(spark, data_dir))


def analytics_report(spark: SparkSession, data_dir: str, points_path: str | None = None) -> DataFrame:
    """The five chart tables as one long table; the same run also draws the
    2% map point sample and stores it as Parquet for the map."""
    report = summaries.analytics_report(clean_reports(spark, data_dir))
    pq.write_parquet(sample_points(spark, data_dir), points_path or work_path(spark, "map-points"))
    return report


# --- districts --------------------------------------------------------------


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: incidents, arrest rate and domestic rate."""
    return districts.district_profile(clean_reports(spark, data_dir))


def district_risk_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rank districts by district risk, write the ranking as one ordered CSV
    file and show the first ten rows."""
    ranking = materialize(districts.district_risk_ranking(clean_reports(spark, data_dir)))
    path = out_path or work_path(spark, "district-risk")
    csv_io.write_single_csv(ranking, path)
    ranked = csv_io.read_csv_parts(spark, path, ranking.schema)
    ranked.show(10, truncate=False)
    return ranking


def district_risk_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district risk score per year and district."""
    return districts.district_risk_by_year(clean_reports(spark, data_dir))


def district_year_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each district by incidents within each year (ties share a rank)."""
    return districts.district_year_rank(clean_reports(spark, data_dir))


# --- features ---------------------------------------------------------------


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready incidents with density, time risk, severity, score and label."""
    return feature_rows(spark, data_dir)


def area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready incidents per community area."""
    complete = features.drop_incomplete_features(clean_reports(spark, data_dir))
    return features.area_density(complete)


def max_area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest community-area count, the divisor of the density score."""
    return features.max_area_density(area_density(spark, data_dir))


def attach_density_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area counts over all clean rows, joined to rows that have an area."""
    joined = features.attach_density_inner(clean_reports(spark, data_dir))
    return joined.select("incident_id", "area", "area_count", "density_norm")


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident hours in 24 equal-width bins over the observed range."""
    return features.hour_histogram(features.attach_density_inner(clean_reports(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's eight-number input vector per feature row."""
    return features.assemble_features(feature_rows(spark, data_dir))


def high_risk_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per high-risk label value."""
    return features.high_risk_label_balance(feature_rows(spark, data_dir))


def area_side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows, areas, mean score and high-risk share per side of the city."""
    return features.area_side_summary(feature_rows(spark, data_dir), tables.community_areas(spark, data_dir))


def area_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community area: incidents, mean composite score and high-risk share."""
    return features.area_risk_profile(
        feature_rows(spark, data_dir), tables.community_areas(spark, data_dir)
    )


# --- data quality -----------------------------------------------------------


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: nulls, NaNs, blank texts and distinct values."""
    return quality.null_profile(raw_reports(spark, data_dir))


def validate_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents whose offense code, district or area is unknown."""
    return quality.validate_reference_keys(
        clean_reports(spark, data_dir),
        tables.offense_codes(spark, data_dir),
        tables.police_districts(spark, data_dir),
        tables.community_areas(spark, data_dir),
    )


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case or white space."""
    return quality.category_variants(clean_reports(spark, data_dir))


def repeat_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers carried by more than one incident id."""
    return quality.repeat_case_numbers(raw_reports(spark, data_dir))


def inactive_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents filed under offense codes marked inactive."""
    return quality.inactive_code_usage(clean_reports(spark, data_dir), tables.offense_codes(spark, data_dir))


def district_boundary_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose community area is covered by another district."""
    return quality.district_boundary_mismatch(
        clean_reports(spark, data_dir), tables.community_areas(spark, data_dir)
    )


def offense_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offense code: incidents, reference category and mismatches."""
    return quality.offense_code_usage(clean_reports(spark, data_dir), tables.offense_codes(spark, data_dir))


# --- trends and places ------------------------------------------------------


def reporting_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest reporting delay and late reports per occurrence year."""
    return trends.reporting_delay_by_year(clean_reports(spark, data_dir))


def arrest_rate_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and arrest rate per offense category and year."""
    return trends.arrest_rate_by_category_year(clean_reports(spark, data_dir))


def category_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense category counts and shares within each district."""
    return trends.category_share_by_district(clean_reports(spark, data_dir))


def monthly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per community area with year-on-year change."""
    return trends.monthly_area_trend(clean_reports(spark, data_dir))


def rolling_28day_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incidents per district with a trailing 28-day total."""
    return trends.rolling_district_counts(clean_reports(spark, data_dir), 28)


def repeat_block_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents preceded by others on the same block within seven days."""
    return trends.repeat_block_incidents(clean_reports(spark, data_dir), 7)


def area_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per community area per 1000 residents and per km²."""
    return trends.area_incident_rates(clean_reports(spark, data_dir), tables.community_areas(spark, data_dir))


def beat_shift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, arrests and share per police beat and eight-hour shift."""
    return trends.beat_shift_load(clean_reports(spark, data_dir))


def ward_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per ward and year with the change against the year before."""
    return trends.ward_year_trend(clean_reports(spark, data_dir))


def hot_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 grid cells holding the most clean incidents."""
    return spatial.hot_grid_cells(clean_reports(spark, data_dir))


def district_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district by distance band from the district's station."""
    return spatial.district_station_distance(
        clean_reports(spark, data_dir), tables.police_districts(spark, data_dir)
    )


def index_offense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, non-index and unknown-code incidents per district and year."""
    return trends.index_offense_share(clean_reports(spark, data_dir), tables.offense_codes(spark, data_dir))


# --- samples for maps -------------------------------------------------------


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 2% repeatable random sample of clean incident points for the map."""
    return sampling.sample_points(clean_reports(spark, data_dir))


def yearly_point_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 2% point sample split into a frame per year, in year order."""
    return sampling.yearly_point_frames(clean_reports(spark, data_dir))


# --- approximate ------------------------------------------------------------


def approx_distinct_blocks_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct blocks per district (HLL sketch)."""
    return approx.approx_distinct_blocks_by_district(clean_reports(spark, data_dir))


def approx_reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per year."""
    return approx.approx_reporting_delay_quantiles(clean_reports(spark, data_dir))


def approx_top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest blocks from a frequent-items sketch."""
    return approx.approx_top_blocks(clean_reports(spark, data_dir))


# --- current incidents and corrections --------------------------------------


def dedupe_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per incident: its most recently delivered version."""
    return corrections.latest_reports(raw_reports(spark, data_dir))


def correction_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corrected incident: corrections, re-deliveries, out-of-order arrivals, deletes."""
    return corrections.correction_feed_audit(
        tables.report_corrections(spark, data_dir), raw_reports(spark, data_dir)
    )


def apply_report_corrections(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Store the current incident table, merge the corrections feed into it
    and return the merged table as stored.

    Each merge writes a new version of the table; the merge is idempotent, so
    replaying the same feed on the result gives the same rows.
    """
    root = table_root or work_path(spark, "incidents")
    current = corrections.latest_reports(raw_reports(spark, data_dir))
    pq.write_parquet(current, f"{root}/v0")
    merged = corrections.apply_corrections(spark.read.parquet(f"{root}/v0"), tables.report_corrections(spark, data_dir))
    pq.write_parquet(merged, f"{root}/v1")
    return spark.read.parquet(f"{root}/v1")


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, late corrections that would have undone a later change."""
    feeds = tables.report_corrections(spark, data_dir), tables.field_corrections(spark, data_dir)
    return corrections.late_correction_impact(raw_reports(spark, data_dir), *feeds)


def area_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per thousand residents for each community area and year."""
    return trends.area_rates_by_year(clean_reports(spark, data_dir), tables.area_population(spark, data_dir))


def incident_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store every version of each incident's corrected values with its period
    of validity, so that figures can be reproduced as of any past date."""
    current = corrections.latest_reports(raw_reports(spark, data_dir))
    path = out_path or work_path(spark, "incident-history")
    pq.write_parquet(history.incident_history(current, tables.report_corrections(spark, data_dir)), path)
    return spark.read.parquet(path)


def repair_clean_incidents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the clean incidents with repaired codes, categories and areas; the
    clean table itself stays as it is."""
    repaired = repair.repair_incidents(clean_reports(spark, data_dir), tables.offense_codes(spark, data_dir), tables.community_areas(spark, data_dir))
    path = out_path or work_path(spark, "repaired-incidents")
    pq.write_parquet(repaired, path)
    return spark.read.parquet(path)


def forecast_area_months(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Monthly incidents of each community area as expected from earlier years,
    beside those that happened."""
    return forecast.forecast_area_months(clean_reports(spark, data_dir), tables.community_areas(spark, data_dir), year)


def hotspot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the busiest grid cells of a year are those of the next."""
    return spatial.hotspot_backtest(clean_reports(spark, data_dir))
