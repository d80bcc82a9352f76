"""Declared schemas of the input tables.

Declaring types avoids inference passes over the data and fixes the types a
CSV delivery is read with.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INCIDENT_REPORTS = StructType(
    [
        StructField("incident_id", LongType()),
        StructField("case_number", StringType()),
        StructField("occurred_at", StringType()),
        StructField("block", StringType()),
        StructField("iucr", StringType()),
        StructField("category", StringType()),
        StructField("description", StringType()),
        StructField("location_description", StringType()),
        StructField("arrest", BooleanType()),
        StructField("domestic", BooleanType()),
        StructField("beat", IntegerType()),
        StructField("district", IntegerType()),
        StructField("ward", IntegerType()),
        StructField("area", IntegerType()),
        StructField("fbi_code", StringType()),
        StructField("year", IntegerType()),
        StructField("updated_on", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in INCIDENT_REPORTS.fields)

# Headers of the city's public CSV export, by column of the incident reports.
EXPORT_HEADERS = {
    "incident_id": "ID",
    "case_number": "Case Number",
    "occurred_at": "Date",
    "block": "Block",
    "iucr": "IUCR",
    "category": "Primary Type",
    "description": "Description",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "beat": "Beat",
    "district": "District",
    "ward": "Ward",
    "area": "Community Area",
    "fbi_code": "FBI Code",
    "year": "Year",
    "updated_on": "Updated On",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Columns of an export without which its reports can't be cleaned or scored.
REQUIRED_IN_EXPORT = ("occurred_at", "category", "arrest", "domestic", "district", "area", "latitude", "longitude")

REPORT_CORRECTIONS = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("incident_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("arrest", BooleanType()),
        StructField("domestic", BooleanType()),
        StructField("category", StringType()),
        StructField("district", IntegerType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

OFFENSE_CODES = StructType(
    [
        StructField("iucr", StringType()),
        StructField("category", StringType()),
        StructField("description", StringType()),
        StructField("index_code", StringType()),
        StructField("active", BooleanType()),
    ]
)

COMMUNITY_AREAS = StructType(
    [
        StructField("area", LongType()),
        StructField("area_name", StringType()),
        StructField("side", StringType()),
        StructField("district", IntegerType()),
        StructField("land_sq_km", DoubleType()),
        StructField("population", LongType()),
        StructField("centroid_lat", DoubleType()),
        StructField("centroid_lon", DoubleType()),
    ]
)

POLICE_DISTRICTS = StructType(
    [
        StructField("district", LongType()),
        StructField("district_name", StringType()),
        StructField("station_lat", DoubleType()),
        StructField("station_lon", DoubleType()),
        StructField("opened_year", IntegerType()),
    ]
)

PREDICTIONS = StructType(
    [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("risk_score", DoubleType()),
        StructField("category", StringType()),
        StructField("district", IntegerType()),
        StructField("incident_id", LongType()),
    ]
)

DISTRICT_RANKING = StructType(
    [
        StructField("district", IntegerType()),
        StructField("incident_count", LongType()),
        StructField("arrest_rate", DoubleType()),
        StructField("domestic_rate", DoubleType()),
        StructField("district_risk", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "incident_reports": INCIDENT_REPORTS,
    "report_corrections": REPORT_CORRECTIONS,
    "field_corrections": REPORT_CORRECTIONS,
    "offense_codes": OFFENSE_CODES,
    "community_areas": COMMUNITY_AREAS,
    "police_districts": POLICE_DISTRICTS,
}
