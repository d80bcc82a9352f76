"""Corrections: latest change wins per field, deletes, idempotence, streams."""

import datetime as dt
import math

import pytest

from blotter.operators import corrections as corr
from blotter.schema import REPORT_CORRECTIONS
from blotter.session import ensure_utc
from tests.golden import golden_raw


def _t(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


# Made up for the tests: invented corrections against the hand-made reports.
FEED = [
    # incident 1: two updates arriving in reverse order; the later change wins
    (100, 1, "update", _t(5), _t(6), None, None, "ROBBERY", None, None, None),
    (101, 1, "UPDATE", _t(3), _t(9), True, None, "ASSAULT", 7, 41.5, -87.5),
    (101, 1, "UPDATE", _t(3), _t(9), True, None, "ASSAULT", 7, 41.5, -87.5),
    # incident 2: delete, then a later update: the incident stays, updated
    (200, 2, "Delete ", _t(1), _t(1), None, None, None, None, None, None),
    (201, 2, "update", _t(2), _t(2), None, True, None, None, None, None),
    # incident 3: update, then a later delete: the incident is removed
    (300, 3, "update", _t(1), _t(1), None, None, "THEFT", None, None, None),
    (301, 3, "delete", _t(2), _t(20), None, None, None, None, None, None),
    # an incident nobody reported: nothing is inserted
    (400, 999, "update", _t(1), _t(1), True, None, None, None, None, None),
    # an unknown operation is ignored
    (500, 4, "merge", _t(1), _t(1), True, None, "X", None, None, None),
]


@pytest.fixture(scope="module")
def reports(spark):
    ensure_utc(spark)
    return corr.latest_reports(golden_raw(spark))


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, REPORT_CORRECTIONS)


def test_apply(reports, feed):
    got = {r.incident_id: r for r in corr.apply_corrections(reports, feed).collect()}
    assert 3 not in got and 999 not in got and len(got) == 15
    assert got[1].category == "ROBBERY" and got[1].arrest is True and got[1].district == 7
    assert (got[1].latitude, got[1].longitude) == (41.5, -87.5)
    assert got[2].domestic is True
    assert got[4].category == "BURGLARY"


def _rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
        key=repr,
    )


def test_applying_twice_changes_nothing(reports, feed):
    once = corr.apply_corrections(reports, feed)
    twice = corr.apply_corrections(once, feed)
    assert _rows(once) == _rows(twice)


def test_folds_merge_like_one_fold(feed):
    whole = {r.incident_id: tuple(r) for r in corr.fold_corrections(feed).collect()}
    halves = corr.merge_folds(
        corr.fold_corrections(feed.where("correction_id < 200")).unionByName(
            corr.fold_corrections(feed.where("correction_id >= 200"))
        )
    )
    assert {r.incident_id: tuple(r) for r in halves.collect()} == whole


def test_audit(reports, feed):
    got = {r.incident_id: r for r in corr.correction_feed_audit(feed, reports).collect()}
    assert got[1].corrections == 2 and got[1].redeliveries == 1
    assert got[1].out_of_order == 1
    assert got[3].deletes == 1 and got[999].known is False and got[1].known is True


def test_latest_delivery_wins(spark):
    ensure_utc(spark)
    raw = golden_raw(spark)
    newer = raw.where("incident_id = 1").selectExpr(
        "*", "TIMESTAMP'2030-01-01 00:00:00' AS ingested_new"
    ).drop("ingested_at").withColumnRenamed("ingested_new", "ingested_at").selectExpr(
        *[c if c != "category" else "'NEWER' AS category" for c in raw.columns]
    )
    got = corr.latest_reports(raw.unionByName(newer).unionByName(raw))
    rows = {r.incident_id: r for r in got.collect()}
    assert len(rows) == 16 and got.count() == 16
    assert rows[1].category == "NEWER"


def test_out_of_order_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = []
    # Made up for the test: random change and arrival times for a few incidents.
    for cid in range(400):
        inc = rng.choice([1, 2, 3, 4])
        changed = dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 6))
        received = changed + dt.timedelta(hours=rng.randrange(0, 24 * 4))
        rows.append((cid, inc, "update", changed, received, None, None, None, None, None, None))
    df = spark.createDataFrame(rows, REPORT_CORRECTIONS)
    got = {r.correction_id: r._ooo for r in corr.out_of_order_flags(df).collect()}
    for cid, inc, _, ch, rc, *_ in rows:
        want = any(o[1] == inc and o[3] > ch and o[4] < rc for o in rows)
        assert got[cid] == want, cid


def test_late_corrections_match_reports_once(spark):
    ensure_utc(spark)
    feed = spark.createDataFrame(FEED, REPORT_CORRECTIONS)
    impact = corr.late_correction_impact(golden_raw(spark), feed, feed)
    assert "LeftSemi" not in impact._jdf.queryExecution().optimizedPlan().toString()
    assert sum(r.corrections for r in impact.collect()) > 0
