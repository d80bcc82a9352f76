"""Arrival feeds: a table replayed as a folder of files that a stream reads.

Reports and corrections reach the platform as files dropped into a landing
folder. ``stage_feed`` lays a table out that way, one folder per arrival
month, so a backfill or a test can replay history through the same streaming
jobs that run on live deliveries.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import file_system


def stage_feed(df: DataFrame, arrival_col: str, landing_dir: str, files: int | None = None) -> str:
    """Write ``df`` under ``landing_dir`` as one folder of Parquet files per
    arrival month; returns the folder that a file stream reads.

    Rows are range-partitioned on the arrival time into ``files`` tasks (by
    default the shuffle partition count), so each task writes a contiguous
    stretch of arrivals, and no month, however busy, lands in a single task.
    Tasks write side by side, but a stream takes files by their modification
    time; the files are therefore dated in the order of their arrivals.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    month = F.date_format(F.col(arrival_col), "yyyy-MM")
    (
        df.repartitionByRange(n, F.col(arrival_col))
        .withColumn("arrival_month", month)
        .write.mode("overwrite")
        .partitionBy("arrival_month")
        .parquet(landing_dir)
    )
    fs, root = file_system(df.sparkSession, landing_dir)
    months = sorted((m.getPath() for m in fs.listStatus(root) if m.isDirectory()), key=lambda m: m.getName())
    staged = [file for m in months for file in sorted((f.getPath() for f in fs.listStatus(m)), key=lambda f: f.getName())]
    now = int(time.time() * 1000)
    for place, file in enumerate(staged):
        fs.setTimes(file, now - 1000 * (len(staged) - place), -1)
    return landing_dir


def read_feed(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """A file stream over the landing folders, ``files_per_batch`` files per micro-batch.

    A file counts however old it is: by default, Spark skips those a week older
    than the newest one it has seen.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
