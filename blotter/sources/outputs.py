"""Stored outputs that later runs and other applications read.

A run writes a folder of its own and marks it when all is there. Readers take the
newest marked one, so they never see half of a run, nor parts of two.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession

from blotter.session import file_system

_DONE = "_DONE"


def start_run(root: str) -> str:
    """A new folder under ``root``, later in order than those of earlier runs."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{root.rstrip('/')}/run-{now:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run as complete, which makes it the one that readers take."""
    fs, marker = file_system(spark, f"{run}/{_DONE}")
    fs.create(marker, True).close()


def latest_run(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete run under ``root``."""
    fs, folder = file_system(spark, root)
    runs = [status.getPath().toString() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [run for run in runs if fs.exists(file_system(spark, f"{run}/{_DONE}")[1])]
    if not done:
        raise FileNotFoundError(f"no complete run under {root}")
    return max(done)
