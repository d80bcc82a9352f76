"""Sketch reports against exact answers, within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import block_key
from blotter.functions.time import delay_days
from blotter.operators import approx
from blotter.plans.inputs import clean_reports


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_reports(spark, sf001)


def test_distinct_blocks_within_error(clean):
    got = {r.district: r for r in approx.approx_distinct_blocks_by_district(clean).collect()}
    exact = {
        r.district: r
        for r in clean.where(F.col("district").isNotNull() & F.col("block").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(block_key("block")).alias("d"))
        .collect()
    }
    assert set(got) == set(exact)
    within5 = 0
    for k, e in exact.items():
        g = got[k]
        assert g.incident_count == e.n
        err = abs(g.distinct_blocks - e.d) / e.d
        assert err <= 0.10
        within5 += err <= 0.05
        if e.d < 100:
            assert g.distinct_blocks == e.d
    assert within5 >= 0.95 * len(exact)


def test_small_sets_are_exact(clean):
    small = clean.where(F.col("year") == 2003)
    got = {r.district: r.distinct_blocks for r in approx.approx_distinct_blocks_by_district(small).collect()}
    exact = {
        r.district: r.d
        for r in small.where(F.col("district").isNotNull() & F.col("block").isNotNull())
        .groupBy("district")
        .agg(F.count_distinct(block_key("block")).alias("d"))
        .collect()
    }
    assert got == exact


def test_delay_quantiles_rank_error(clean):
    got = {r.year: r for r in approx.approx_reporting_delay_quantiles(clean).collect()}
    delays = clean.select("year", delay_days("ingested_at", "occurred_at").alias("d")).collect()
    by_year: dict[int, list[float]] = {}
    for r in delays:
        by_year.setdefault(r.year, []).append(r.d)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        row = got[year]
        assert row.incident_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (year, q)


def test_top_blocks_within_error(clean):
    got = approx.approx_top_blocks(clean).collect()
    rows = clean.where(F.col("block").isNotNull())
    n = rows.count()
    exact = {
        r.block_key: r.c
        for r in rows.groupBy(block_key("block").alias("block_key")).agg(F.count(F.lit(1)).alias("c")).collect()
    }
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(19, len(ranked) - 1)]
    assert len(got) == min(20, len(exact))
    assert [r.est_count for r in got] == sorted((r.est_count for r in got), reverse=True)
    for r in got:
        assert abs(r.est_count - exact[r.block_key]) <= 0.001 * n
        assert exact[r.block_key] >= kth - 0.002 * n
    returned = {r.block_key for r in got}
    for key, c in exact.items():
        if c > kth + 0.002 * n:
            assert key in returned
