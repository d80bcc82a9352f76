"""Small edge cases: ties at rank k, one distinct hour, unions, time text."""

import hypothesis.strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

from blotter.functions.risk import district_label
from blotter.functions.time import parse_incident_time
from blotter.operators import clean, common, features, quality, summaries
from blotter.session import ensure_utc
from tests.golden import golden_raw


def test_ties_at_rank_k_prefer_smaller_key_nulls_last(spark):
    df = spark.createDataFrame([(None,), (3,), (2,), (1,), (1,)], "district int")
    got = [tuple(r) for r in summaries.top_districts(df, 3).collect()]
    assert got == [(1, 2), (2, 1), (3, 1)]


def test_single_hour_gives_one_bin_and_full_matrix(spark):
    ensure_utc(spark)
    rows = clean.clean_incidents(golden_raw(spark)).withColumn("hour", F.lit(5))
    hist = features.hour_histogram(rows).collect()
    assert [(r.bin, r.incident_count) for r in hist] == [(1, 12)]
    matrix = summaries.district_hour_matrix(rows)
    assert matrix.columns == ["district"] + [f"h{h:02d}" for h in range(24)]
    by_district = {r.district: r for r in matrix.collect()}
    assert None in by_district and by_district[None].h05 == 1 and by_district[None].h00 == 0


def test_profile_counts_by_hand_and_of_no_rows(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), (" ", float("nan")), (None, None)], "t string, x double")
    found = {r[0]: tuple(r[1:]) for r in quality.null_profile(rows).collect()}
    assert found == {"t": (4, 1, 0, 1, 2), "x": (4, 1, 1, 0, 2)}
    none = {r[0]: tuple(r[1:]) for r in quality.null_profile(rows.limit(0)).collect()}
    assert none == {"t": (0,) * 5, "x": (0,) * 5}


def test_profile_holds_values_of_one_column_at_a_time(spark):
    rows = spark.createDataFrame([("a", 0.0, 1)], "t string, x double, n int")
    plan = quality.null_profile(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and "cast(n" not in plan


def test_matrix_rows_add_up(spark):
    ensure_utc(spark)
    rows = clean.clean_incidents(golden_raw(spark))
    total = sum(sum(r[1:]) for r in summaries.district_hour_matrix(rows).collect())
    assert total == rows.count()


def test_union_parts_keeps_repeats_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, c string")
    b = spark.createDataFrame([(2,)], "id int")
    out = common.union_parts(a, b).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "x"), (1, "x"), (2, None)]


def test_project_and_label(spark):
    df = spark.createDataFrame([(7, 1.5)], "district int, risk double")
    out = common.project_columns(df, ["risk", "district"], {"risk": "risk_score"})
    assert out.columns == ["risk_score", "district"]
    assert out.select(district_label("district")).collect()[0][0] == "7"


two = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
valid_like = st.builds(
    lambda mo, d, y, h, mi, s, ap: f"{mo}/{d}/{y} {h}:{mi}:{s} {ap}",
    two, two, st.integers(min_value=1990, max_value=2030).map(str), two, two, two,
    st.sampled_from(["AM", "PM", "am", "pm", "Am", "pM"]),
)
noise = st.sampled_from(["", " ", "unknown", "N/A", "00/00/0000 00:00:00 AM", "2020-01-05 13:00:00",
                         "1/5/2020 1:00:00 PM", " 01/05/2020 01:00:00 PM", "01/05/2020 01:00:00 PM x"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(valid_like, noise), min_size=1, max_size=60))
def test_parsed_times_format_back_to_their_text(spark, texts):
    ensure_utc(spark)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", parse_incident_time("t").alias("ts")).select(
        "t", "ts", F.date_format("ts", "MM/dd/yyyy hh:mm:ss a").alias("back")
    )
    for r in out.collect():
        if r.ts is None:
            continue
        assert r.back == r.t[:-2] + r.t[-2:].upper()
        hour12 = int(r.t[11:13])
        pm = r.t[-2:].upper() == "PM"
        assert r.ts.hour == (hour12 % 12) + (12 if pm else 0)
