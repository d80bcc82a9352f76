"""Jobs that write files: ranking CSV order, quarantine and clean tables."""

import csv
import os

from blotter.plans import batch
from blotter.plans.inputs import raw_reports


def test_district_ranking_csv_is_one_ordered_file(spark, sf0001, scratch):
    path = os.path.join(scratch, "ranking")
    batch.district_risk_report(spark, sf0001, out_path=path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["district", "incident_count", "arrest_rate", "domestic_rate", "district_risk"]
    scores = [float(r[4]) if r[4] else None for r in rows[1:]]
    present = [s for s in scores if s is not None]
    assert present == sorted(present, reverse=True)
    first_null = next((i for i, s in enumerate(scores) if s is None), len(scores))
    assert all(s is None for s in scores[first_null:])


def test_quarantine_and_clean_account_for_every_row(spark, sf0001, scratch):
    root = os.path.join(scratch, "quarantine")
    rejected = batch.quarantine_invalid_reports(spark, sf0001, out_root=root)
    clean = spark.read.parquet(os.path.join(root, "clean"))
    assert rejected.count() + clean.count() == raw_reports(spark, sf0001).count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"missing_point", "bad_time"}


def test_ingest_writes_and_counts(spark, sf0001, scratch):
    path = os.path.join(scratch, "clean")
    clean = batch.ingest_clean_incidents(spark, sf0001, out_path=path)
    counts = batch.cleaning_counts(spark, sf0001).collect()[0]
    assert clean.count() == counts.clean_count <= counts.raw_count
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
