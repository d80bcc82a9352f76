"""Cleaning raw incident reports into the clean incident table.

All steps are narrow (filters and projections), so cleaning runs inside the
scan's stage with no shuffle, and the null filters on the coordinates reach
the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.risk import flag_to_int
from blotter.functions.time import calendar_parts, parse_incident_time

# Columns of the clean table, in order.
CLEAN_COLUMNS = (
    "incident_id",
    "case_number",
    "occurred_at",
    "block",
    "iucr",
    "category",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "area",
    "fbi_code",
    "year",
    "updated_on",
    "latitude",
    "longitude",
    "ingested_at",
    "hour",
    "day_of_week",
    "month",
)


def has_point(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present and not NaN; no range check."""
    return (
        F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & ~F.isnan(F.col(lat))
        & ~F.isnan(F.col(lon))
    )


def drop_missing_coordinates(raw: DataFrame) -> DataFrame:
    """Rows whose latitude and longitude are both present and not NaN."""
    return raw.where(has_point())


def with_parsed_time(raw: DataFrame, text_col: str = "occurred_at") -> DataFrame:
    """Replace the occurrence text with its parsed timestamp (null when invalid)."""
    return raw.withColumn(text_col, parse_incident_time(text_col))


def drop_invalid_dates(df: DataFrame, ts_col: str = "occurred_at") -> DataFrame:
    return df.where(F.col(ts_col).isNotNull())


def with_calendar_parts(df: DataFrame, ts_col: str = "occurred_at") -> DataFrame:
    """Add hour, day_of_week and month and replace year by the occurrence year."""
    return df.withColumns(calendar_parts(ts_col))


def with_int_flags(df: DataFrame, flags: tuple[str, ...] = ("arrest", "domestic")) -> DataFrame:
    return df.withColumns({f: flag_to_int(f) for f in flags})


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean incident table: valid point and time, calendar parts, 0/1 flags.

    Repeated reports stay repeated; category text and coordinates are not
    altered. Columns other than the derived ones pass through unchanged.
    """
    extra = [c for c in raw.columns if c not in CLEAN_COLUMNS]
    return (
        raw.transform(drop_missing_coordinates)
        .transform(with_parsed_time)
        .transform(drop_invalid_dates)
        .transform(with_calendar_parts)
        .transform(with_int_flags)
        .select(*CLEAN_COLUMNS, *extra)
    )


def parse_times(raw: DataFrame) -> DataFrame:
    """Every raw row with its occurrence text and the parsed time (null when invalid)."""
    return raw.select(
        "incident_id",
        F.col("occurred_at").alias("occurred_text"),
        parse_incident_time("occurred_at").alias("occurred_at"),
    )


def rejection_reason() -> Column:
    """Why cleaning drops a raw row: missing_point, else bad_time; null if kept."""
    return (
        F.when(~has_point(), F.lit("missing_point"))
        .when(parse_incident_time("occurred_at").isNull(), F.lit("bad_time"))
    )


def quarantine_reports(raw: DataFrame) -> DataFrame:
    """The raw rows cleaning drops, unchanged, with the reason."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """One row: raw_count and clean_count, from a single pass over the raw rows."""
    kept = has_point() & parse_incident_time("occurred_at").isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(kept).cast("bigint").alias("clean_count"),
    )


# DuckDB statement of the clean table, shared by the SQL checks of the jobs
# built on it. ``clean`` is the clean incident table.
CLEAN_INCIDENTS_CTE = """
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(occurred_at,
                 '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]')
             THEN try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p') END AS occurred_ts
    FROM incident_reports
),
clean AS (
    SELECT incident_id, case_number, occurred_ts AS occurred_at, block, iucr, category,
        description, location_description,
        CAST(arrest AS INTEGER) AS arrest, CAST(domestic AS INTEGER) AS domestic,
        beat, district, ward, area, fbi_code,
        CAST(year(occurred_ts) AS INTEGER) AS year, updated_on, latitude, longitude,
        timezone('UTC', ingested_at) AS ingested_at,
        CAST(hour(occurred_ts) AS INTEGER) AS hour,
        CAST(dayofweek(occurred_ts) + 1 AS INTEGER) AS day_of_week,
        CAST(month(occurred_ts) AS INTEGER) AS month
    FROM parsed
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND occurred_ts IS NOT NULL
)
"""

INGEST_CLEAN_INCIDENTS_SQL = CLEAN_INCIDENTS_CTE + "SELECT * FROM clean"

PARSE_INCIDENT_TIME_SQL = """
SELECT incident_id, occurred_at AS occurred_text,
    CASE WHEN regexp_full_match(occurred_at,
             '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]')
         THEN try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
FROM incident_reports
"""

CLEANING_COUNTS_SQL = CLEAN_INCIDENTS_CTE + """
SELECT (SELECT count(*) FROM incident_reports) AS raw_count,
       (SELECT count(*) FROM clean) AS clean_count
"""

QUARANTINE_INVALID_REPORTS_SQL = """
WITH tagged AS (
    SELECT *,
        CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
                 THEN 'missing_point'
             WHEN NOT coalesce(regexp_full_match(occurred_at,
                 '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]'), false)
                 OR try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p') IS NULL
                 THEN 'bad_time' END AS reason
    FROM incident_reports
)
SELECT incident_id, case_number, occurred_at, block, iucr, category, description,
    location_description, arrest, domestic, beat, district, ward, area, fbi_code, year,
    updated_on, latitude, longitude, timezone('UTC', ingested_at) AS ingested_at, reason
FROM tagged WHERE reason IS NOT NULL
"""
