"""Outputs shared between runs, the dashboard table and the strict training."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from blotter.operators import clean, explore, features
from blotter.plans import model_jobs
from blotter.schema import INCIDENT_REPORTS, PREDICTIONS
from blotter.sources import outputs
from tests.golden import golden_raw

READER = """
import sys
from pyspark.sql import SparkSession
from blotter.plans.model_jobs import city_outputs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("found", *(df.count() for df in city_outputs(spark, sys.argv[1]).values()))
"""


def stored(df, folder):
    df.write.parquet(f"{folder}/incident_reports.parquet")
    return str(folder)


def test_a_later_run_replaces_all_outputs(spark, tmp_path):
    data, root = stored(golden_raw(spark), tmp_path / "data"), str(tmp_path / "city")
    expected = [("clean_data", 12, 5), ("risk_predictions", 9, 3), ("area_risk_scores", 5, 5)]
    for _ in range(2):
        assert [tuple(r) for r in model_jobs.refresh_city_outputs(spark, data, root).collect()] == expected
    # A run that didn't finish is not read.
    os.makedirs(f"{outputs.start_run(root)}/clean_data")
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    said = subprocess.run([sys.executable, "-c", READER, root], env=env, capture_output=True, text=True, timeout=300)
    assert "found 12 9 5" in said.stdout, said.stderr[-2000:]


def test_no_clean_row_gives_zeros(spark, tmp_path):
    data = stored(golden_raw(spark).where("incident_id > 12"), tmp_path)
    assert [tuple(r)[1:] for r in model_jobs.refresh_city_outputs(spark, data, str(tmp_path / "city")).collect()] == [(0, 0)] * 3
    assert model_jobs.train_risk_model(spark, data).count() == 0
    assert model_jobs.score_incidents(spark, data).count() == 0
    assert [r.section for r in model_jobs.dashboard_report(spark, data).collect()] == ["kpis"]
    with pytest.raises(FileNotFoundError):
        model_jobs.city_outputs(spark, str(tmp_path / "none"))


def test_dashboard_sections_by_hand(spark):
    rows = [(0.5, "A", 1, 1), (0.5, "A", 2, 2), (1.0, "B", 1, 3), (0.3333, "B", 1, 4)]
    selected = spark.createDataFrame([(41.0, -87.0, *row) for row in rows], PREDICTIONS)
    found = [tuple(r) for r in explore.dashboard_report(selected, top=2).collect()]
    assert sorted(found, key=repr) == sorted(
        [
            ("kpis", None, None, None, None, 4, 0.583, 1.0, 2),
            ("category", "A", None, None, None, 2, 0.5, 0.5, None),
            ("category", "B", None, None, None, 2, (1.0 + 0.3333) / 2, 1.0, None),
            ("district", None, 1, None, None, 3, (0.5 + 1.0 + 0.3333) / 3, 1.0, None),
            ("district", None, 2, None, None, 1, 0.5, 0.5, None),
            ("histogram", "A", None, 25, None, 2, 0.5, 0.5, None),
            ("histogram", "B", None, 49, None, 1, 1.0, 1.0, None),
            ("histogram", "B", None, 16, None, 1, 0.3333, 0.3333, None),
            ("top", "B", 1, None, 3, 1, 1.0, 1.0, None),
            ("top", "A", 1, None, 1, 1, 0.5, 0.5, None),
        ],
        key=repr,
    )


def test_dashboard_over_real_predictions(spark, sf0001):
    report = model_jobs.dashboard_report(spark, sf0001)
    totals = {r.section: r.n for r in report.groupBy("section").agg(F.sum("incident_count").alias("n")).collect()}
    assert totals["kpis"] == totals["category"] == totals["district"] == totals["histogram"] > 0


def test_strict_training_needs_every_feature(spark, tmp_path):
    rows = clean.clean_incidents(golden_raw(spark))
    report = {r.feature: tuple(r)[1:] for r in features.feature_validity(features.strict_training_rows(rows)).collect()}
    # Eleven clean incidents have an area, one of them no district.
    assert report == {name: (11, int(name == "district"), False) for name in features.FEATURE_COLUMNS}
    gaps, whole = stored(golden_raw(spark), tmp_path / "gaps"), stored(golden_raw(spark).where("district is not null"), tmp_path / "whole")
    path = lambda data: model_jobs.risk_model.model_dir(spark, model_jobs.table_path(data, "incident_reports"), model_jobs.PARAMS, "strict")
    for data, fitted in ((gaps, False), (whole, True)):
        assert model_jobs.strict_training_check(spark, data).first().can_train == fitted
        assert model_jobs.path_exists(spark, path(data)) == fitted
    none = features.feature_validity(features.strict_training_rows(clean.clean_incidents(spark.createDataFrame([], INCIDENT_REPORTS))))
    assert {(r.row_count, r.invalid_count, r.can_train) for r in none.collect()} == {(0, 0, False)}
