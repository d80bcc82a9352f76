"""Idempotent stores for micro-batch results.

Each batch writes its own folder ``batch=<id>`` of a log, replaced as a whole when
the batch is replayed after a failure. Of groups that several batches changed,
readers take the latest version, so the work of a batch is proportional to the
batch, not to the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import path_exists


def write_batch(batch: DataFrame, log_path: str, batch_id: int) -> None:
    """Store one batch's rows as ``<log_path>/batch=<batch_id>``, replacing an
    earlier attempt of the same batch."""
    batch.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/batch={int(batch_id)}")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All stored batches, with their ``batch`` number as a column."""
    return spark.read.parquet(log_path)


def latest_groups(spark: SparkSession, log_path: str, schema: str | StructType, keys: Sequence[str]) -> DataFrame:
    """The current row of each group in a log of changed groups: that of the
    latest batch in which it changed. ``schema`` is that of the rows, which a log
    without any batch can't tell."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    rows = read_log(spark, log_path)
    values = [name for name in rows.columns if name not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*")
