"""Repairs, hot spots and forecasts on a few invented incidents."""

import pytest

from blotter.operators import forecast, repair, spatial

CODES = [("0820", "THEFT"), ("1310", "DAMAGE")]
AREAS = [(1,), (2,), (3,)]


def test_repairs_by_code_spelling_and_cell(spark):
    # Made up for the test; all rows but the last lie in one grid cell.
    rows = [
        (1, "0820", "THEFT", 2, 41.001),
        (2, " 820 ", " theft ", 2, 41.001),
        (3, "820", None, None, 41.001),
        (4, "9999", "  ", 0, 41.001),
        (5, "1310", "", 1, 41.001),
        (6, None, None, 1, 41.001),
        (7, "08200", "A  b", 99, 42.0),
        (8, "0820", "THEFT", None, 41.001),
        (9, "0820", "THEFT", None, 41.001),
    ]
    clean = spark.createDataFrame([(*row, -87.001) for row in rows], "incident_id long, iucr string, category string, area int, latitude double, longitude double")
    codes = spark.createDataFrame(CODES, "iucr string, category string")
    found = repair.repair_incidents(clean, codes, spark.createDataFrame(AREAS, "area long")).orderBy("incident_id")
    # Areas 1 and 2 hold two rows each, filled ones don't count, and the smaller wins.
    assert [(r.iucr, r.category, r.area, r.repairs) for r in found.collect()] == [
        ("0820", "THEFT", 2, 0),
        ("0820", "THEFT", 2, 2),
        ("0820", "THEFT", 1, 3),
        ("9999", None, 1, 2),
        ("1310", "DAMAGE", 1, 1),
        (None, None, 1, 0),
        ("08200", "A B", None, 2),
        ("0820", "THEFT", 1, 1),
        ("0820", "THEFT", 1, 1),
    ]
    assert found.columns == [*clean.columns, "repairs"]


def test_last_years_cells_against_the_best_ones(spark):
    # Cell number and rows by year; 2012 has no year before it.
    counts = {2009: {1: 3, 2: 2, 3: 2}, 2010: {1: 1, 2: 1, 3: 5}, 2012: {7: 1}, 2013: {8: 2}}
    rows = [(year, 0.0025, 0.005 * cell + 0.0025) for year, cells in counts.items() for cell, n in cells.items() for _ in range(n)]
    found = spatial.hotspot_backtest(spark.createDataFrame(rows, "year int, latitude double, longitude double"), k=2).orderBy("year")
    assert [tuple(r) for r in found.collect()] == [(2010, 7, 2, 6, 2 / 7, 2 / 6), (2013, 2, 0, 2, 0.0, 0.0)]


def test_forecast_ignores_later_years(spark):
    def rows(year, area, by_month):
        return [(year, month, area) for month, n in by_month.items() for _ in range(n)]

    past = [*rows(2021, 1, {1: 4, 2: 4}), *rows(2022, 1, {1: 8, 2: 8}), *rows(2022, 2, {1: 4, 2: 4}), *rows(2022, None, {1: 5}), *rows(2022, 9, {1: 5})]
    areas = spark.createDataFrame(AREAS, "area long")

    def found(more):
        clean = spark.createDataFrame(past + more, "year int, month int, area int")
        return {(r.area, r.month): tuple(r)[2:] for r in forecast.forecast_area_months(clean, areas).collect()}

    first, second = found([]), found([*rows(2023, 1, {1: 3, 5: 1}), *rows(2024, 2, {1: 50})])
    assert len(first) == 36 and {k: v[2] for k, v in first.items()} == {k: v[2] for k, v in second.items()}
    assert second[1, 1][:2] == (3, 8) and second[1, 5][:2] == (1, 0) and second[3, 1] == (0, 0, 0.0)
    # Both months hold half: 16 in 2022 and 8 in the year before, which counts 0.6.
    assert first[1, 1][2] == pytest.approx((16 + 0.6 * 8) / 1.6 / 2) and first[2, 2][2] == pytest.approx(8 / 1.6 / 2)
