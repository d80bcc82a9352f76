"""One-pass approximate reports built on mergeable sketches.

Each sketch is built per partition (map side) and merged, so only small
sketch states cross the shuffle whatever the row count or key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import block_key
from blotter.functions.time import delay_days

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small
# sets are held exactly before the sketch switches to estimation.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error about 1 / accuracy of N.
QUANTILE_ACCURACY = 10_000
# Items a frequent-items sketch tracks; count error about 3.5 / this of N.
TOP_K_TRACKED = 16_384


def approx_distinct_blocks_by_district(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per district: exact rows and the estimated number of distinct blocks."""
    rows = clean.where(F.col("district").isNotNull() & F.col("block").isNotNull())
    return rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(block_key("block"), lg_k)).alias("distinct_blocks"),
    )


def quantiles_by(
    df: DataFrame,
    key: str,
    value: str,
    probs: tuple[float, ...],
    names: tuple[str, ...],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per key: exact rows and approximate quantiles of ``value`` (values that
    occur in the data)."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
    )
    return agg.select(
        key, "incident_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_reporting_delay_quantiles(clean: DataFrame) -> DataFrame:
    """Per occurrence year: median, 90th and 99th percentile of the delay in days."""
    rows = clean.select("year", delay_days("ingested_at", "occurred_at").alias("delay_days"))
    return quantiles_by(rows, "year", "delay_days", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def approx_risk_quantiles_by_district(predictions: DataFrame) -> DataFrame:
    """Per district: quartiles of the risk score."""
    return quantiles_by(
        predictions, "district", "risk_score", (0.25, 0.5, 0.75), ("q25", "q50", "q75")
    )


#: Groups of scan tasks whose frequent-items sketches are merged side by side.
MERGE_GROUPS = 64


def approx_top_blocks(clean: DataFrame, k: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The k blocks (case and outer spaces ignored) with the most rows, from a
    frequent-items sketch. The tasks' sketches are merged in groups first, so
    that the last task only merges one sketch for each group."""
    keyed = clean.where(F.col("block").isNotNull()).select(block_key("block").alias("block_key"), (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
    parts = keyed.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(block_key, {int(tracked)})").alias("sketch"))
    merged = parts.agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("_top"))
    return (
        top.select(F.explode("_top").alias("_t"))
        .select(F.col("_t.item").alias("block_key"), F.col("_t.count").cast("bigint").alias("est_count"))
        .orderBy(F.desc("est_count"), "block_key")
    )
