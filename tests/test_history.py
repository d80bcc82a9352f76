"""Versions of corrected incidents, worked out by hand."""

import datetime as dt

from blotter.operators import corrections as corr
from blotter.operators.history import incident_history
from blotter.session import ensure_utc
from blotter.schema import REPORT_CORRECTIONS
from tests.golden import golden_raw


def _t(day):
    return dt.datetime(2023, 1, day)


# Made up for the tests: invented corrections against the hand-made reports.
FEED = [
    (1, 1, "update", _t(3), _t(9), True, None, "ASSAULT", 7, None, None),
    (2, 1, " UPDATE", _t(5), _t(6), None, None, "ROBBERY", None, 41.5, None),
    (3, 1, "update", _t(5), _t(5), False, None, None, None, None, 9.0),
    (3, 1, "update", _t(5), _t(7), False, None, None, None, None, 9.0),
    # a delete in between is ignored, one at the end closes the incident
    (4, 2, "delete", _t(1), _t(1), None, None, None, None, None, None),
    (5, 2, "update", _t(2), _t(2), None, False, None, None, None, None),
    (6, 3, "update", _t(1), _t(1), None, None, "ARSON", None, None, None),
    (7, 3, "delete", _t(4), _t(1), None, None, None, None, None, None),
    # the update starts a version that ends at once
    (8, 4, "update", _t(6), _t(6), None, None, "ARSON", None, None, None),
    (9, 4, "delete", _t(6), _t(6), None, None, None, None, None, None),
    (10, 999, "update", _t(1), _t(1), True, None, None, None, None, None),
]


def test_versions_and_their_periods(spark):
    ensure_utc(spark)
    current = corr.latest_reports(golden_raw(spark).where("incident_id < 6"))
    feed = spark.createDataFrame(FEED, REPORT_CORRECTIONS)
    found = {(r.incident_id, r.version): tuple(r)[2:] for r in incident_history(current, feed.repartition(4)).collect()}
    assert found == {
        (1, 1): (None, _t(3), True, False, "HOMICIDE", 1, 41.801, -87.601),
        (1, 2): (_t(3), _t(5), True, False, "ASSAULT", 7, 41.801, -87.601),
        (1, 3): (_t(5), None, False, False, "ROBBERY", 7, 41.5, None),
        (2, 1): (None, _t(2), False, True, "ASSAULT", 1, 41.802, -87.602),
        (2, 2): (_t(2), None, False, False, "ASSAULT", 1, 41.802, -87.602),
        (3, 1): (None, _t(1), False, False, "THEFT", 1, 41.803, -87.603),
        (3, 2): (_t(1), _t(4), False, False, "ARSON", 1, 41.803, -87.603),
        (4, 1): (None, _t(6), True, False, "BURGLARY", 1, 41.804, -87.604),
        (5, 1): (None, None, False, False, "theft", 2, 41.811, -87.611),
    }
    shared = ("incident_id", "arrest", "domestic", "category", "district", "latitude", "longitude")
    open_now = sorted(incident_history(current, feed).where("valid_to is null").select(*shared).collect(), key=repr)
    assert open_now == sorted(corr.apply_corrections(current, feed).select(*shared).collect(), key=repr)
