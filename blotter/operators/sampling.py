"""Repeatable random samples for maps.

Every sample is keyed by a seeded hash of the row's values and, among equal
rows, of a copy number (``with_uniform``). It is the same on every run, in any
folder and under any partitioning, and copies are drawn independently.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.hashing import uniform01
from blotter.operators.common import materialize

# Buckets of the hash range used to find an exact-size sample's cut.
EXACT_SAMPLE_BUCKETS = 1 << 20
# Copies of a repeated row that are laid out together.
COPIES_AT_ONCE = 10_000


def with_uniform(df: DataFrame, seed: int, cols: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``_u``, a repeatable uniform number in [0, 1) of each row's own.

    Equal rows are counted, which merges them before they are shuffled, and laid
    out again as copies 1 to n with a number each. ``cols`` names the columns
    that the numbers depend on, if not all.
    """
    row = F.xxhash64(*(F.col(f"`{c}`") for c in cols or df.columns))
    counts = df.withColumn("_row", row).groupBy("_row", *(F.col(f"`{c}`") for c in df.columns)).agg(F.count(F.lit(1)).alias("_n"))
    runs = counts.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_n"), F.lit(COPIES_AT_ONCE))))
    copies = F.sequence("_from", F.least(F.col("_n"), F.col("_from") + (COPIES_AT_ONCE - 1)))
    copies = runs.withColumn("_copy", F.explode(copies)).withColumn("_u", uniform01(seed, "_row", F.col("_copy").cast("int")))
    return copies.select(*(F.col(f"`{c}`") for c in df.columns), "_u")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42, cols: tuple[str, ...] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``; the size is random."""
    return with_uniform(df, seed, cols).where(F.col("_u") < F.lit(float(fraction))).drop("_u")


def capped_sample(df: DataFrame, n: int, seed: int = 42, cols: tuple[str, ...] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement.

    The n smallest hash values, found with a top-k (each partition keeps n
    rows); meant for map-sized n.
    """
    keyed = with_uniform(df, seed, cols)
    order = [F.col("_u")] + [F.col(f"`{c}`").asc_nulls_last() for c in df.columns]
    return keyed.orderBy(*order).limit(int(n)).drop("_u")


def exact_fraction_sample(
    df: DataFrame,
    fraction: float,
    seed: int = 42,
    cols: tuple[str, ...] | None = None,
    buckets: int = EXACT_SAMPLE_BUCKETS,
) -> DataFrame:
    """Exactly round(fraction * rows) rows (halves to even), uniformly without
    replacement, for fractions far too large for a top-k.

    The hash range is cut into buckets; counts per bucket (at most
    ``buckets`` rows, checkpointed) and their running total locate the bucket
    where the sample ends. Whole buckets below it are kept by a filter, and
    only that one bucket is ranked. The numbered rows are stored for this, since
    all steps read them.
    """
    bucket = F.least(F.floor(F.col("_u") * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")
    keyed = materialize(with_uniform(df, seed, cols).withColumn("_b", bucket))
    counts = materialize(keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).collect()[0][0] or 0
    target = round(Fraction(total) * Fraction(str(fraction)))
    empty = keyed.where(F.lit(False)).drop("_u", "_b")
    if target <= 0:
        return empty
    running = counts.withColumn(
        "_cum", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    )
    cut = running.where(F.col("_cum") >= F.lit(target)).orderBy("_b").limit(1).collect()[0]
    boundary, before = int(cut["_b"]), int(cut["_cum"]) - int(cut["_n"])
    order = [F.col("_u")] + [F.col(f"`{c}`").asc_nulls_last() for c in df.columns]
    whole = keyed.where(F.col("_b") < F.lit(boundary))
    part = keyed.where(F.col("_b") == F.lit(boundary)).orderBy(*order).limit(target - before)
    return whole.unionByName(part).drop("_u", "_b")


def sample_points(clean: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Map points: each clean row kept with probability ``fraction``."""
    return bernoulli_sample(_points(clean), fraction, seed, ("_values",)).select("latitude", "longitude")


def yearly_point_frames(clean: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """One sample over all years, split into frames by year (long form)."""
    points = bernoulli_sample(_points(clean), fraction, seed, ("_values",))
    return points.select("year", "latitude", "longitude").orderBy("year")


def _points(clean: DataFrame) -> DataFrame:
    """Points with a hash of the whole row, so that only these are shuffled."""
    return clean.select("year", "latitude", "longitude", F.xxhash64(*sorted(clean.columns)).alias("_values"))


def risk_map_sample(predictions: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly one tenth (by default) of all prediction rows, unfiltered."""
    return exact_fraction_sample(predictions, fraction, seed)


def sample_capped(selected: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """At most n filtered prediction rows for the dashboard map."""
    return capped_sample(selected, n, seed)
