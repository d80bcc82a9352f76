"""Streaming jobs over arrival feeds.

Every job reads a file feed with Structured Streaming, keeps its progress in
a checkpoint folder and merges each micro-batch into a stored table with an
idempotent write, so a job stopped at any point resumes
from its checkpoint without losing or doubling work, and its final table
does not depend on how the feed was cut into batches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from blotter.config import LATE_AFTER_DAYS
from blotter.functions.time import delay_days, parse_incident_time
from blotter.operators import corrections as corr
from blotter.operators.clean import CLEAN_COLUMNS, CLEAN_INCIDENTS_CTE, clean_incidents, has_point
from blotter.operators.common import broadcast_if_small
from blotter.schema import INCIDENT_REPORTS, REPORT_CORRECTIONS
from blotter.streaming.feed import read_feed
from blotter.streaming.sinks import latest_groups, read_log, write_batch


def run_stream(query: StreamingQuery, stop_after_batches: int | None = None) -> None:
    """Wait until an available-now query has read its whole feed, however long
    that takes, or stop it once ``stop_after_batches`` batches have completed.
    An error in the stream is raised here, so no caller reads a partial table."""
    if stop_after_batches is None:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return
    while query.isActive:
        progress = query.lastProgress
        if progress and progress.get("batchId", -1) >= stop_after_batches - 1:
            break
        time.sleep(0.05)
    query.stop()
    if query.exception():
        raise query.exception()


def _start(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 48,
    stop_after_batches: int | None = None,
) -> None:
    """Clean each arrival batch and append it to the clean table.

    The file sink commits each batch's files in its own log, and readers of
    the table see only committed batches, so a restart neither loses nor
    repeats rows.
    """
    stream = read_feed(spark, landing_dir, INCIDENT_REPORTS, files_per_batch)
    clean = clean_incidents(stream).select(*CLEAN_COLUMNS)
    writer = clean.writeStream.format("parquet").option("path", table_path).outputMode("append")
    run_stream(_start(writer, checkpoint), stop_after_batches)


HOURLY_KEYS = ("district", "window_start")
HOURLY_COUNTS = "district int, window_start timestamp, incident_count bigint, late_count bigint"
ARRIVAL_KEYS = ("arrival_day",)
ARRIVAL_COUNTS = "arrival_day date, arrived bigint, clean bigint, late bigint"


def _keep_counts(counts: DataFrame, log_path: str, checkpoint: str, stop_after_batches: int | None) -> None:
    """Run a grouped stream, whose totals Spark keeps in its checkpointed state,
    and store the groups that each batch changes."""
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, log_path, batch_id))
    run_stream(_start(writer, checkpoint), stop_after_batches)


def hourly_district_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    log_path: str,
    checkpoint: str,
    files_per_batch: int = 48,
    late_days: int = LATE_AFTER_DAYS,
    stop_after_batches: int | None = None,
) -> None:
    """Keep on-time and late counts per (district, hour window) current.

    A clean row is on time when it arrives within ``late_days`` of its
    occurrence. Late rows are counted too, however late, so no watermark drops
    state: it holds one row per district and hour.
    """
    stream = clean_incidents(read_feed(spark, landing_dir, INCIDENT_REPORTS, files_per_batch))
    on_time = delay_days("ingested_at", "occurred_at") <= F.lit(float(late_days))
    counts = stream.groupBy("district", F.date_trunc("hour", "occurred_at").alias("window_start")).agg(
        F.count_if(on_time).alias("incident_count"), F.count_if(~on_time).alias("late_count")
    )
    _keep_counts(counts, log_path, checkpoint, stop_after_batches)


def hourly_district_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current hourly counts per district, as the stream stored them."""
    return latest_groups(spark, log_path, HOURLY_COUNTS, HOURLY_KEYS)


def arrival_lateness_stream(
    spark: SparkSession,
    landing_dir: str,
    log_path: str,
    checkpoint: str,
    files_per_batch: int = 48,
    late_days: int = LATE_AFTER_DAYS,
    stop_after_batches: int | None = None,
) -> None:
    """Keep current per arrival day: rows arrived, rows kept by cleaning and
    late clean rows."""
    stream = read_feed(spark, landing_dir, INCIDENT_REPORTS, files_per_batch)
    occurred = parse_incident_time("occurred_at")
    is_clean = has_point() & occurred.isNotNull()
    late = is_clean & (delay_days(F.col("ingested_at"), occurred) > F.lit(float(late_days)))
    counts = stream.groupBy(F.to_date("ingested_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("arrived"), F.count_if(is_clean).alias("clean"), F.count_if(late).alias("late")
    )
    _keep_counts(counts, log_path, checkpoint, stop_after_batches)


def arrival_lateness(spark: SparkSession, log_path: str) -> DataFrame:
    """Current per-day arrival counts, as the stream stored them."""
    t = latest_groups(spark, log_path, ARRIVAL_COUNTS, ARRIVAL_KEYS)
    return t.withColumn("late_share", F.when(F.col("clean") > 0, F.col("late") / F.col("clean")))


def id_block(block_size: int, col: str = "incident_id") -> F.Column:
    """Range block of an incident id; corrections cluster on recent ids, so a
    batch touches few blocks."""
    return F.floor(F.col(col) / F.lit(int(block_size))).cast("bigint")


def store_incident_table(current: DataFrame, base_path: str, block_size: int) -> None:
    """Store the starting incident rows, partitioned by id block."""
    blocked = current.withColumn("id_block", id_block(block_size))
    blocked.repartition("id_block").write.mode("overwrite").partitionBy("id_block").parquet(base_path)


def _starting_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """The stored starting rows, by their declared schema for a table without any."""
    return spark.read.schema(StructType([*INCIDENT_REPORTS.fields, StructField("id_block", LongType())])).parquet(base_path)


def current_incidents(spark: SparkSession, base_path: str, changes_path: str) -> DataFrame:
    """The live incident table: the latest version of each changed incident,
    unless deleted, and the starting rows of all others."""
    versions = StructType([*INCIDENT_REPORTS.fields, StructField("_deleted", BooleanType())])
    changed = latest_groups(spark, changes_path, versions, ("incident_id",))
    base = _starting_rows(spark, base_path).drop("id_block")
    unchanged = base.join(broadcast_if_small(changed.select("incident_id")), "incident_id", "left_anti")
    return unchanged.unionByName(changed.where(~F.col("_deleted")).drop("_deleted"))


def corrections_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    base_path: str,
    net_log: str,
    changes_path: str,
    checkpoint: str,
    block_size: int,
    files_per_batch: int = 48,
    stop_after_batches: int | None = None,
) -> None:
    """Merge the corrections feed into the stored incident table batch by batch.

    Each batch is folded per incident and stored in the net-effect log. The
    incidents it touches then get a new version in the stored table: their
    starting row with all their net effects so far (maxima over (changed_at,
    correction_id), so a re-delivered or late correction cannot undo a later
    one). What a batch writes follows its own size, not the table's. Both steps
    are idempotent, so a replayed batch changes nothing.
    """
    stream = read_feed(spark, landing_dir, REPORT_CORRECTIONS, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fold = corr.fold_corrections(batch).checkpoint(eager=True)
        first, last = fold.agg(F.min(id_block(block_size)), F.max(id_block(block_size))).first()
        if first is None:
            return
        write_batch(fold, net_log, batch_id)
        touched = broadcast_if_small(fold.select("incident_id"))
        net = corr.merge_folds(read_log(session, net_log).drop("batch").join(touched, "incident_id", "left_semi"))
        base = _starting_rows(session, base_path).where(F.col("id_block").between(first, last)).drop("id_block")
        changed = corr.apply_net_effects(base.join(touched, "incident_id", "left_semi"), net, keep_deleted=True)
        write_batch(changed, changes_path, batch_id)

    writer = stream.writeStream.foreachBatch(merge)
    run_stream(_start(writer, checkpoint), stop_after_batches)


# The final tables the streams converge to, as DuckDB statements.
INCREMENTAL_INGEST_SQL = CLEAN_INCIDENTS_CTE + "SELECT * FROM clean"

HOURLY_DISTRICT_COUNTS_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district, date_trunc('hour', occurred_at) AS window_start,
    count(*) FILTER (WHERE d <= 30) AS incident_count,
    count(*) FILTER (WHERE d > 30) AS late_count
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(occurred_at)) / 86400e6 AS d FROM clean)
GROUP BY district, window_start
"""

ARRIVAL_LATENESS_SQL = """
WITH parsed AS (
    SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_day,
        timezone('UTC', ingested_at) AS ingested,
        latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
            AND NOT isnan(longitude) AS has_point,
        CASE WHEN regexp_full_match(occurred_at,
                 '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]')
             THEN try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p') END AS occurred_ts
    FROM incident_reports
),
flagged AS (
    SELECT arrival_day, coalesce(has_point AND occurred_ts IS NOT NULL, false) AS is_clean,
        coalesce(has_point AND occurred_ts IS NOT NULL
            AND (epoch_us(ingested) - epoch_us(occurred_ts)) / 86400e6 > 30, false) AS is_late
    FROM parsed
)
SELECT arrival_day, count(*) AS arrived, count(*) FILTER (WHERE is_clean) AS clean,
    count(*) FILTER (WHERE is_late) AS late,
    CASE WHEN count(*) FILTER (WHERE is_clean) > 0
         THEN (count(*) FILTER (WHERE is_late)) / (count(*) FILTER (WHERE is_clean)) END AS late_share
FROM flagged GROUP BY arrival_day
"""
