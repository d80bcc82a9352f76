"""Helpers for small intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a table this library will broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the session's checkpoint directory, so a
    lost executor does not force recomputing the scan behind it.
    """
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    Above the bound the join falls back to a shuffle join planned by Spark.
    Call it on materialized or fixed-size tables, where counting is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def union_parts(*parts: DataFrame) -> DataFrame:
    """Append tables by column name, keeping repeated rows; a column missing
    from a part reads as null."""
    if not parts:
        raise ValueError("union_parts needs at least one table")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def project_columns(df: DataFrame, columns: list[str] | tuple[str, ...], renames: dict[str, str] | None = None) -> DataFrame:
    """Narrow ``df`` to ``columns`` (in that order), renaming some on the way."""
    renames = renames or {}
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in columns])
