"""Dashboard operators on small made-up predictions."""

import pytest

from blotter.operators import explore
from blotter.schema import PREDICTIONS

# Made up for the tests: invented points, scores and categories.
ROWS = [
    (41.80, -87.60, 0.30, "THEFT", 1, 1),
    (41.80, -87.60, 0.29, "THEFT", 1, 2),
    (41.81, -87.61, 1.00, "ASSAULT", 2, 3),
    (41.81, -87.61, 0.95, "theft", 2, 4),
    (41.82, -87.62, 0.50, "THEFT ", 3, 5),
    (41.82, -87.62, 0.70, "BATTERY", 3, 6),
    (41.83, -87.63, 0.70, "ARSON", None, 7),
    (41.83, -87.63, 0.70, "ZOO, \"ODD\"", 4, 8),
]


@pytest.fixture(scope="module")
def preds(spark):
    return spark.createDataFrame(ROWS, PREDICTIONS)


def test_drop_incomplete_removes_nulls(preds):
    assert explore.drop_incomplete_predictions(preds).count() == 7


def test_default_categories_are_first_five_in_code_point_order(preds):
    complete = explore.drop_incomplete_predictions(preds)
    got = [r.category for r in explore.default_categories(complete).collect()]
    assert got == ["ASSAULT", "BATTERY", "THEFT", "THEFT ", "ZOO, \"ODD\""]


def test_threshold_is_inclusive_and_exact_category(preds):
    complete = explore.drop_incomplete_predictions(preds)
    got = sorted(r.incident_id for r in explore.filter_predictions(complete, 0.3, ["THEFT"]).collect())
    assert got == [1]


def test_empty_category_list_keeps_nothing(preds):
    complete = explore.drop_incomplete_predictions(preds)
    selected = explore.filter_predictions(complete, 0.3, [])
    assert selected.count() == 0
    kpi = explore.risk_kpis(selected).collect()[0]
    assert (kpi.records, kpi.avg_risk, kpi.max_risk, kpi.categories) == (0, None, None, 0)


def test_raising_threshold_never_adds_rows(preds):
    complete = explore.drop_incomplete_predictions(preds)
    counts = [explore.filter_predictions(complete, t).count() for t in (0.0, 0.3, 0.5, 0.9, 1.0)]
    assert counts == sorted(counts, reverse=True)


def test_kpis_round_half_even(spark):
    rows = [(0.0, 0.0, 0.0625, "A", 1, 1)]
    kpi = explore.risk_kpis(spark.createDataFrame(rows, PREDICTIONS)).collect()[0]
    assert kpi.avg_risk == 0.062 and kpi.max_risk == 0.062


def test_histogram_closes_last_bin(preds):
    hist = explore.risk_histogram(explore.drop_incomplete_predictions(preds)).collect()
    bins = {(r.category, r.bin): r.incident_count for r in hist}
    assert bins[("ASSAULT", 49)] == 1
    assert sum(bins.values()) == 7
    assert all(r.lo == r.bin / 50 and r.hi == (r.bin + 1) / 50 for r in hist)


def test_top_risk_keeps_repeats_and_orders(preds):
    top = explore.top_risk_incidents(explore.drop_incomplete_predictions(preds), 3).collect()
    assert [r.risk_score for r in top] == [1.0, 0.95, 0.7]
