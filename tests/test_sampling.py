"""Samples are repeatable under any partitioning and have the promised sizes."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.operators import clean, sampling
from blotter.plans import batch
from blotter.sources import tables


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return clean.clean_incidents(tables.incident_reports(spark, sf001))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bernoulli_sample_is_repeatable_under_repartition(clean_rows):
    a = sampling.sample_points(clean_rows)
    b = sampling.sample_points(clean_rows.repartition(13))
    assert _rows(a) == _rows(b)


def test_bernoulli_sample_size_within_bound(clean_rows):
    n = clean_rows.count()
    got = sampling.sample_points(clean_rows).count()
    assert abs(got - 0.02 * n) <= 4 * (0.0196 * n) ** 0.5 + 1


def test_exact_fraction_sample_has_exact_size(clean_rows):
    preds = clean_rows.select("incident_id", "latitude", "longitude", F.col("hour").cast("double").alias("risk_score"))
    n = preds.count()
    got = sampling.risk_map_sample(preds)
    assert got.count() == round(Fraction(n) / 10)
    again = sampling.risk_map_sample(preds.repartition(5))
    assert _rows(got) == _rows(again)


@pytest.mark.parametrize("buckets", [1, 7, 1 << 20])
def test_exact_fraction_sample_any_bucket_count(clean_rows, buckets):
    rows = clean_rows.select("incident_id", "latitude")
    n = rows.count()
    got = sampling.exact_fraction_sample(rows, 0.25, 7, buckets=buckets)
    assert got.count() == round(Fraction(n) / 4)


def test_capped_sample_sizes(clean_rows):
    rows = clean_rows.select("incident_id", "latitude", "longitude")
    assert sampling.capped_sample(rows, 50).count() == 50
    small = rows.limit(10)
    assert sampling.capped_sample(small, 2000).count() == 10


def test_yearly_frames_sorted(spark, sf001):
    years = [r.year for r in batch.yearly_point_frames(spark, sf001).collect()]
    assert years == sorted(years)


def _mean_and_se(df, col, n_sample):
    stats = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"), F.count(F.lit(1)).alias("n")).collect()[0]
    n = stats.n
    fpc = ((n - n_sample) / max(n - 1, 1)) ** 0.5
    return stats.m, stats.s / n_sample**0.5 * fpc


@pytest.mark.parametrize("kind", ["fraction", "capped"])
def test_sample_mean_within_four_standard_errors(clean_rows, kind):
    rows = clean_rows.select("incident_id", "latitude", "longitude", F.col("hour").cast("double").alias("risk_score"))
    if kind == "fraction":
        sample = sampling.risk_map_sample(rows)
    else:
        sample = sampling.sample_capped(rows, 2000)
    k = sample.count()
    mean, se = _mean_and_se(rows, "risk_score", k)
    got = sample.agg(F.avg("risk_score")).collect()[0][0]
    assert abs(got - mean) <= 4 * se


def test_sample_ignores_folder_and_file_layout_and_splits_copies(spark, scratch):
    """The same rows in other files give the same sample, and each copy of a
    row is drawn on its own. The rows are made up for the test."""
    rows = spark.range(6000).selectExpr("id div 3 AS k", "id div 3 * 0.5 AS v")
    rows.repartition(3).write.parquet(f"{scratch}/a")
    rows.orderBy(F.desc("v")).repartition(7).write.parquet(f"{scratch}/b")
    drawn = [sampling.bernoulli_sample(spark.read.parquet(f"{scratch}/{d}"), 0.4).groupBy("k").count() for d in "ab"]
    first, second = (dict(d.collect()) for d in drawn)
    assert first == second
    assert 0 < sum(n < 3 for n in first.values()) and 2200 < sum(first.values()) < 2600


def test_clean_table_without_clean_rows_reads_as_empty(spark, scratch):
    from blotter.schema import INCIDENT_REPORTS

    spark.createDataFrame([], INCIDENT_REPORTS).write.parquet(f"{scratch}/incident_reports.parquet")
    assert batch.counts_by_hour(spark, scratch).count() == 0
