"""Sixteen hand-made raw reports covering the cleaning and scoring edge cases.

Made up for the tests: the ids, times, places and offense mix are invented.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import INCIDENT_REPORTS

# (incident_id, occurred_at, category, arrest, domestic, district, area, latitude, longitude)
GOLDEN = [
    (1, "01/05/2020 12:00:00 AM", "HOMICIDE", True, False, 1, 10, 41.801, -87.601),
    (2, "01/06/2020 04:59:59 AM", "ASSAULT", False, True, 1, 10, 41.802, -87.602),
    (3, "02/29/2020 05:00:00 AM", "THEFT", False, False, 1, 10, 41.803, -87.603),
    (4, "03/08/2020 02:30:00 AM", "BURGLARY", True, False, 1, 10, 41.804, -87.604),
    (5, "07/04/2021 05:59:59 PM", "theft", False, False, 2, 10, 41.811, -87.611),
    (6, "07/04/2021 06:00:00 PM", "BATTERY", None, True, 2, 20, 41.851, -87.651),
    (7, "12/31/2021 10:00:00 PM", "THEFT", True, False, 2, 20, 41.852, -87.652),
    (8, "12/31/2021 11:00:00 PM", "ROBBERY", True, False, 3, 30, 41.901, -87.701),
    (9, "06/15/2022 09:59:59 PM", "NARCOTICS", True, False, 3, 40, 41.951, -87.751),
    (10, "06/15/2022 12:30:00 PM", "THEFT", False, False, None, 10, 41.806, -87.606),
    (11, "06/16/2022 01:00:00 PM", "THEFT", None, False, 4, None, 41.701, -87.551),
    (12, "06/17/2022 02:00:00 PM", None, False, False, 3, 30, 41.902, -87.702),
    (13, "06/18/2022 03:00:00 PM", "THEFT", False, False, 1, 10, None, -87.601),
    (14, "06/18/2022 04:00:00 PM", "THEFT", False, False, 1, 10, 41.801, math.nan),
    (15, "02/30/2020 01:00:00 AM", "THEFT", False, False, 1, 10, 41.801, -87.601),
    (16, "1/5/2020 1:00:00 PM", "THEFT", False, False, 1, 10, 41.801, -87.601),
]

# id -> (hour, day_of_week, density_norm, time_risk, severity, risk_score_raw, high_risk)
EXPECTED_FEATURES = {
    1: (0, 1, 1.0, 1.0, 1.0, 1.0, 1),
    2: (4, 2, 1.0, 1.0, 0.7, 0.94, 1),
    3: (5, 7, 1.0, 0.2, 0.5, 0.66, 1),
    4: (2, 1, 1.0, 1.0, 0.5, 0.9, 1),
    5: (17, 1, 1.0, 0.2, 0.3, 0.62, 1),
    6: (18, 1, 0.4, 0.6, 0.7, 0.52, 0),
    7: (22, 6, 0.4, 1.0, 0.5, 0.6, 0),
    8: (23, 6, 0.2, 1.0, 1.0, 0.6000000000000001, 1),
    9: (21, 4, 0.2, 0.6, 0.3, 0.34, 0),
}

# district -> (incident_count, arrest_rate, domestic_rate, district_risk), in ranking order
EXPECTED_RANKING = [
    (None, 1, 0.0, 0.0, 20.6),
    (2, 3, 0.5, 1 / 3, 18.466667),
    (1, 4, 0.5, 0.25, 17.4),
    (3, 3, 2 / 3, 0.0, 8.466667),
    (4, 1, None, 0.0, None),
]


def golden_raw(spark: SparkSession) -> DataFrame:
    names = [f.name for f in INCIDENT_REPORTS.fields]
    rows = []
    for gid, occ, cat, arrest, dom, district, area, lat, lon in GOLDEN:
        values = dict.fromkeys(names)
        values.update(
            incident_id=gid,
            occurred_at=occ,
            category=cat,
            arrest=arrest,
            domestic=dom,
            district=district,
            area=area,
            latitude=lat,
            longitude=lon,
        )
        rows.append(tuple(values[n] for n in names))
    return spark.createDataFrame(rows, INCIDENT_REPORTS)
