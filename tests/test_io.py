"""Header CSV hand-off: write parts, read every part back unchanged."""

import math
import os

import pytest

from blotter.plans.inputs import ingest_csv_export
from blotter.schema import EXPORT_HEADERS, PREDICTIONS
from blotter.sources import csv as csv_io

# Made up for the tests: awkward category text on invented rows.
AWKWARD = [
    (41.8, -87.6, 0.1, 'ROBBERY, "ARMED"', 1, 1),
    (41.8, -87.6, 0.2, "LINE\nBREAK", 2, 2),
    (41.8, -87.6, 0.3, " PADDED ", 3, 3),
    (41.8, -87.6, 0.1 + 0.2, "X" * 1500, 4, 4),
    (math.nan, -87.6, 0.5, "NAN POINT", 5, 5),
    (41.8, -87.6, 0.5, "THEFT", 5, 5),
    (41.8, -87.6, 0.5, "THEFT", 5, 5),
    (41.8, -87.6, 0.5, "", 5, 6),
    (41.8, -87.6, 0.5, None, 5, 7),
]


def _norm(rows):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
        key=repr,
    )


def test_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PREDICTIONS).repartition(2)
    path = os.path.join(scratch, "preds")
    csv_io.write_csv_parts(df, path)
    with open(os.path.join(path, "NOTES.txt"), "w") as fh:
        fh.write("not,a,csv\n")
    back = csv_io.read_csv_parts(spark, path, PREDICTIONS)
    assert _norm(back.collect()) == _norm(df.collect())


def test_reads_by_header_name(spark, scratch):
    df = spark.createDataFrame(AWKWARD[:2], PREDICTIONS)
    path = os.path.join(scratch, "reordered")
    csv_io.write_csv_parts(df.select("incident_id", "category", "district", "risk_score", "longitude", "latitude"), path)
    back = csv_io.read_csv_parts(spark, path, PREDICTIONS)
    assert back.columns == [f.name for f in PREDICTIONS.fields]
    assert _norm(back.collect()) == _norm(df.collect())


def test_single_csv_keeps_order(spark, scratch):
    df = spark.range(200).selectExpr("id", "id % 7 AS k").orderBy("k", "id")
    path = os.path.join(scratch, "ordered")
    csv_io.write_single_csv(df, path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,k"
    assert [tuple(map(int, x.split(","))) for x in lines[1:]] == [(r.id, r.k) for r in df.collect()]


# Invented reports: one clean, one without a point, one with a broken date.
EXPORT = """
7,HX1,01/02/2015 11:30:00 PM,0000X W OAK ST,0820,THEFT,"$500, AND UNDER",STREET,true,false,1832,018,42,8,06,2015,01/09/2015 03:40:00 PM,41.9,-87.63
8,HX2,01/02/2015 11:30:00 PM,0000X W OAK ST,0820,THEFT,OVER,STREET,true,false,1832,018,42,8,06,2015,01/09/2015 03:40:00 PM,,
9,HX3,2015-01-02,0000X W OAK ST,0820,THEFT,OVER,STREET,true,false,1832,018,42,8,06,2015,01/09/2015 03:40:00 PM,41.9,-87.63
"""


def test_csv_export_becomes_a_clean_table(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",".join(EXPORT_HEADERS.values()) + EXPORT)
    for _ in range(2):
        clean = ingest_csv_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "clean"))
        [row] = clean.collect()
    assert (row.incident_id, row.category, row.district, row.area, row.arrest) == (7, "THEFT", 18, 8, 1)
    assert (row.year, row.month, row.hour, row.latitude) == (2015, 1, 23, 41.9)


def test_csv_export_without_a_column_is_refused(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",".join(EXPORT_HEADERS.values()).replace("Primary Type", "Kind") + EXPORT)
    with pytest.raises(ValueError, match="Primary Type"):
        ingest_csv_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "clean"))


def test_parts_differ_in_order_case_and_extra_columns(spark, tmp_path):
    names = list(EXPORT_HEADERS.values())
    first, second = EXPORT.strip().splitlines()[:2]
    swapped = [names[-1].lower(), *names[1:-1], names[0], "Notes"]
    values = second.split(",")
    values = ["-87.7", *values[1:-2], "41.8", values[0], "made up"]
    folder, clean = tmp_path / "export", str(tmp_path / "clean")
    folder.mkdir()
    (folder / "a.csv").write_text(f"{','.join(names)}\n{first}\n")
    (folder / "b.csv").write_text(f"{','.join(swapped)}\n{','.join(values)}\n")
    (folder / "c.csv").write_text("")
    rows = sorted(ingest_csv_export(spark, str(folder), clean).collect())
    assert [(r.incident_id, r.case_number, r.latitude, r.longitude) for r in rows] == [(7, "HX1", 41.9, -87.63), (8, "HX2", 41.8, -87.7)]
    (folder / "d.csv").write_text(",".join(names).replace("Domestic", "Home") + f"\n{first}\n")
    with pytest.raises(ValueError, match="Domestic in .*d.csv"):
        ingest_csv_export(spark, str(folder), clean)
    assert spark.read.parquet(clean).count() == 2
