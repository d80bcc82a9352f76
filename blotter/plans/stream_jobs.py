"""Streaming jobs over the incident tables, replayed as arrival feeds.

Each job lays the table out as a feed of arrival-month files (see
``streaming.feed``), runs the streaming job to the end of the feed and
returns the stored result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.clean import clean_incidents
from blotter.operators.corrections import latest_reports
from blotter.plans.inputs import raw_reports, read_clean_table
from blotter.schema import RAW_COLUMNS
from blotter.session import path_exists, work_path
from blotter.sources import tables
from blotter.streaming import jobs
from blotter.streaming.feed import stage_feed


def _report_feed(spark: SparkSession, data_dir: str, root: str) -> str:
    return stage_feed(raw_reports(spark, data_dir), "ingested_at", f"{root}/feed")


def incremental_ingest_restart(
    spark: SparkSession, data_dir: str, stop_after_batches: int | None = 3
) -> DataFrame:
    """Ingest the reports in arrival batches; by default the job is stopped
    after a few batches and started again, resuming from its checkpoint."""
    root = work_path(spark, "incremental-ingest")
    feed = _report_feed(spark, data_dir, root)
    table, ckpt = f"{root}/clean", f"{root}/checkpoint"
    if stop_after_batches is not None:
        jobs.ingest_stream(spark, feed, table, ckpt, stop_after_batches=stop_after_batches)
    jobs.ingest_stream(spark, feed, table, ckpt)
    return read_clean_table(spark, table) if path_exists(spark, table) else clean_incidents(raw_reports(spark, data_dir)).limit(0)


def stream_hourly_district_counts(
    spark: SparkSession, data_dir: str, stop_after_batches: int | None = None
) -> DataFrame:
    """Stream the reports and keep on-time and late counts per district and hour."""
    root = work_path(spark, "hourly-counts")
    feed = _report_feed(spark, data_dir, root)
    log, ckpt = f"{root}/counts", f"{root}/checkpoint"
    if stop_after_batches is not None:
        jobs.hourly_district_counts_stream(spark, feed, log, ckpt, stop_after_batches=stop_after_batches)
    jobs.hourly_district_counts_stream(spark, feed, log, ckpt)
    return jobs.hourly_district_counts(spark, log)


def stream_arrival_lateness(
    spark: SparkSession, data_dir: str, stop_after_batches: int | None = None
) -> DataFrame:
    """Stream the reports and keep arrivals, clean and late rows per arrival day."""
    root = work_path(spark, "arrival-lateness")
    feed = _report_feed(spark, data_dir, root)
    log, ckpt = f"{root}/lateness", f"{root}/checkpoint"
    if stop_after_batches is not None:
        jobs.arrival_lateness_stream(spark, feed, log, ckpt, stop_after_batches=stop_after_batches)
    jobs.arrival_lateness_stream(spark, feed, log, ckpt)
    return jobs.arrival_lateness(spark, log)


def default_block_size(reports: DataFrame, rows_per_block: int = 1_000_000, min_blocks: int = 64) -> int:
    """Id range per block so that blocks hold about ``rows_per_block`` rows."""
    lo, hi, n = reports.agg(F.min("incident_id"), F.max("incident_id"), F.count(F.lit(1))).collect()[0]
    span = max(1, (hi or 0) - (lo or 0) + 1)
    blocks = max(min_blocks, -(-int(n or 0) // rows_per_block))
    return max(1, -(-span // blocks))


def stream_corrections_upsert(
    spark: SparkSession, data_dir: str, stop_after_batches: int | None = None, block_size: int | None = None
) -> DataFrame:
    """Start from the newest delivery of each incident and merge the
    corrections feed into it as a stream.

    By default an id block holds about a million incidents (and the table at
    least 64 blocks), so a batch reads only the range of blocks it touches
    and each block is one task's work to store.
    """
    root = work_path(spark, "corrections-upsert")
    base, net, changes, ckpt = f"{root}/base", f"{root}/net-log", f"{root}/changes", f"{root}/checkpoint"
    current = latest_reports(raw_reports(spark, data_dir))
    if block_size is None:
        block_size = default_block_size(raw_reports(spark, data_dir))
    jobs.store_incident_table(current, base, block_size)
    feed = stage_feed(tables.report_corrections(spark, data_dir), "received_at", f"{root}/feed")
    if stop_after_batches is not None:
        jobs.corrections_upsert_stream(
            spark, feed, base, net, changes, ckpt, block_size, stop_after_batches=stop_after_batches
        )
    jobs.corrections_upsert_stream(spark, feed, base, net, changes, ckpt, block_size)
    return jobs.current_incidents(spark, base, changes).select(*RAW_COLUMNS)
