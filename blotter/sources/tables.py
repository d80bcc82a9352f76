"""Readers for the Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema when one exists.

    Columns are matched by name, so filters and projections applied later are
    pushed into the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_corrections")


def offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_codes")


def community_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_areas")


def police_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "police_districts")


def field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_corrections")


def area_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_population")
