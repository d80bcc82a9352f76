"""Cleaning, features and district ranking on the hand-made rows."""

import pytest

from blotter.operators import clean, districts, features
from blotter.session import ensure_utc
from tests.golden import EXPECTED_FEATURES, EXPECTED_RANKING, golden_raw


@pytest.fixture(scope="module")
def raw(spark):
    ensure_utc(spark)
    return golden_raw(spark)


def test_cleaning_keeps_twelve_rows(raw):
    ids = sorted(r.incident_id for r in clean.clean_incidents(raw).collect())
    assert ids == list(range(1, 13))


def test_quarantine_reasons(raw):
    reasons = {r.incident_id: r.reason for r in clean.quarantine_reports(raw).collect()}
    assert reasons == {13: "missing_point", 14: "missing_point", 15: "bad_time", 16: "bad_time"}


def test_cleaning_counts(raw):
    row = clean.cleaning_counts(raw).collect()[0]
    assert (row.raw_count, row.clean_count) == (16, 12)


def test_flags_and_calendar(raw):
    rows = {r.incident_id: r for r in clean.clean_incidents(raw).collect()}
    assert rows[1].hour == 0 and rows[1].day_of_week == 1 and rows[1].arrest == 1
    assert rows[6].arrest is None and rows[6].domestic == 1
    assert rows[4].hour == 2  # a wall-clock time inside a daylight-saving gap survives
    assert rows[3].month == 2 and rows[3].year == 2020


def test_feature_rows_match_golden_values(raw):
    feats = features.incident_features(clean.clean_incidents(raw))
    got = {r.incident_id: r for r in feats.collect()}
    assert sorted(got) == sorted(EXPECTED_FEATURES)
    for gid, (hour, dow, dens, tr, sev, score, label) in EXPECTED_FEATURES.items():
        r = got[gid]
        assert (r.hour, r.day_of_week) == (hour, dow)
        assert r.density_norm == pytest.approx(dens, abs=1e-12)
        assert (r.time_risk, r.severity) == (tr, sev)
        assert r.risk_score_raw == pytest.approx(score, abs=1e-9)
        assert r.high_risk == label, gid


def test_cut_ties_follow_double_arithmetic(raw):
    feats = {r.incident_id: r for r in features.incident_features(clean.clean_incidents(raw)).collect()}
    assert feats[7].risk_score_raw == 0.6 and feats[7].high_risk == 0
    assert feats[8].risk_score_raw == 0.6000000000000001 and feats[8].high_risk == 1


def test_district_ranking_order_and_values(raw):
    got = districts.district_risk_ranking(clean.clean_incidents(raw)).collect()
    assert [r.district for r in got] == [e[0] for e in EXPECTED_RANKING]
    for r, (_, n, ar, dr, risk) in zip(got, EXPECTED_RANKING):
        assert r.incident_count == n
        assert (r.arrest_rate is None) == (ar is None)
        if ar is not None:
            assert r.arrest_rate == pytest.approx(ar)
        assert r.domestic_rate == pytest.approx(dr)
        if risk is None:
            assert r.district_risk is None
        else:
            assert r.district_risk == pytest.approx(risk, abs=1e-6)


def test_notebook_variant_inner_join(raw):
    joined = features.attach_density_inner(clean.clean_incidents(raw))
    rows = joined.collect()
    assert len(rows) == 11
    assert {r.area_count for r in rows if r.area == 10} == {6}


def test_strict_assembly_fails_on_missing_district(raw):
    joined = features.attach_density_inner(clean.clean_incidents(raw))
    scored = features.with_risk_columns(joined)
    with pytest.raises(Exception):
        features.assemble_features(scored, on_invalid="error").collect()
