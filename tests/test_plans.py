"""Plan shapes: no Python UDFs, pushed-down filters, broadcast small sides."""

import pytest

from blotter.operators import clean
from blotter.plans import batch
from blotter.sources import tables

JOBS = [
    batch.counts_by_hour,
    batch.district_risk_report,
    batch.incident_features,
    batch.analytics_report,
    batch.repeat_block_incidents,
    batch.null_profile,
    batch.validate_reference_keys,
    batch.apply_report_corrections,
    batch.approx_top_blocks,
    batch.monthly_area_trend,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_filters_reach_the_scan(spark, sf0001):
    plan = _plan(clean.clean_incidents(tables.incident_reports(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan


def test_year_filter_prunes_clean_partitions(spark, sf0001):
    from pyspark.sql import functions as F

    from blotter.plans.inputs import clean_reports

    plan = _plan(clean_reports(spark, sf0001).where(F.col("year") <= 2005))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_density_join_is_broadcast(spark, sf0001):
    plan = _plan(batch.incident_features(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_is_not_a_full_sort(spark, sf0001):
    plan = _plan(batch.top_districts(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_feature_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(batch.area_density(spark, sf0001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "block" not in scan and "description" not in scan
