"""Intermediate tables in the shared folder, and joins that fit their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import work_path

#: Rows of at most a few dozen bytes that a join may broadcast: about 30 MB.
BROADCAST_ROWS = 500_000
#: Rows with all words of a text that a task hands to Python at once: about 5 MB.
BATCH_ROWS = 1_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the step it was working on.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_batches(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for rows that pass through Python with all words of a text:
    at most ``BATCH_ROWS`` at once, so that a task's memory doesn't follow the
    size of its share of the input."""
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    conf.set(setting, min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS)
    try:
        return stored(df, name)
    finally:
        conf.set(setting, before)


def broadcast_up_to(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most
    ``rows`` rows; a larger one is left to a shuffled join."""
    return F.broadcast(narrow) if narrow.count() <= rows else narrow
