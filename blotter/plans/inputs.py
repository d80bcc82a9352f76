"""Shared first steps of the jobs: read the tables and clean the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.clean import CLEAN_COLUMNS, clean_incidents
from blotter.operators.features import incident_features
from blotter.schema import EXPORT_HEADERS, INCIDENT_REPORTS, REQUIRED_IN_EXPORT
from blotter.session import checkpoint_root, ensure_utc, input_fingerprint, path_exists, shared_root, write_once
from blotter.sources.parquet import write_parquet
from blotter.sources import tables
from blotter.sources.csv import read_csv_parts


#: Raise this when the rules of cleaning change, so that stored tables aren't reused.
CLEAN_VERSION = 1


def prepare(spark: SparkSession) -> None:
    """UTC session and a reachable checkpoint directory."""
    ensure_utc(spark)
    checkpoint_root(spark)


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.incident_reports(spark, data_dir)


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incident table for the raw reports under ``data_dir``.

    Cleaning runs once per version of the raw input: the result is written as
    Parquet under the shared folder, partitioned by year, and later jobs, also
    those of other applications, scan that table (with filter pushdown and year
    pruning) instead of parsing the raw text again.
    """
    path = clean_table_path(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_once(spark, path, lambda staged: write_clean_table(spark, data_dir, staged))
    return read_clean_table(spark, path)


def clean_table_path(spark: SparkSession, data_dir: str) -> str:
    """Where the clean table of the current raw input version is kept."""
    prepare(spark)
    raw_path = tables.table_path(data_dir, "incident_reports")
    return f"{shared_root(spark)}/blotter-clean-{CLEAN_VERSION}/{input_fingerprint(spark, raw_path)}"


def write_clean_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Clean the raw reports and write them as Parquet partitioned by year,
    replacing any earlier version at ``path``."""
    write_parquet(clean_incidents(raw_reports(spark, data_dir)), path, partition_by=("year",))


def ingest_csv_export(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Clean the city's CSV export and return the table stored at ``table_path``.

    ``csv_path`` is a file or folder under the export's own headers; columns it
    names as the reports do count as well. Files may differ in the order of
    columns and hold further ones. If any lacks a column that cleaning or the risk
    model needs, this fails before the earlier table is touched; other columns
    are null where missing. The clean table replaces any earlier version and is
    partitioned by year.
    """
    prepare(spark)
    raw = read_csv_parts(spark, csv_path, INCIDENT_REPORTS, EXPORT_HEADERS, required=REQUIRED_IN_EXPORT)
    write_parquet(clean_incidents(raw), table_path, partition_by=("year",))
    clean = read_clean_table(spark, table_path)
    print(f"ingest: raw_count={raw.count()} clean_count={clean.count()}")
    return clean


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean table by its declared schema, so that a table without any
    clean row, which has no files, reads as empty."""
    schema = clean_incidents(spark.createDataFrame([], INCIDENT_REPORTS)).schema
    return spark.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_features(clean_reports(spark, data_dir))
