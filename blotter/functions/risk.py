"""Column functions of the rule-based risk scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.config import DistrictRiskWeights, RiskWeights, Severity, TimeBands


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_int(flag: Column | str) -> Column:
    """Boolean (or boolean text) flag to 1/0; null stays null."""
    return _col(flag).try_cast("boolean").cast("int")


def time_risk(hour: Column | str, bands: TimeBands = TimeBands()) -> Column:
    """Risk of the hour of day from the time bands; a null hour gets the default."""
    hour = _col(hour)
    expr = None
    for lo, hi, value in bands.bands:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    default = F.lit(float(bands.default))
    return default if expr is None else expr.otherwise(default)


def severity(category: Column | str, table: Severity = Severity()) -> Column:
    """Severity of the exact category text; unknown or null gets the default."""
    category = _col(category)
    expr = None
    for name, value in table.table:
        cond = category == F.lit(name)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    default = F.lit(float(table.default))
    return default if expr is None else expr.otherwise(default)


def composite_risk(
    density_norm: Column | str,
    time_risk_col: Column | str,
    severity_col: Column | str,
    weights: RiskWeights = RiskWeights(),
) -> Column:
    """density * w + time * w + severity * w, added left to right in doubles.

    The order of the additions is part of the result: a score meant to equal
    the cut can land one ulp above it, and that decides the label.
    """
    return (
        _col(density_norm) * F.lit(weights.density)
        + _col(time_risk_col) * F.lit(weights.time)
        + _col(severity_col) * F.lit(weights.severity)
    )


def high_risk_label(score: Column | str, weights: RiskWeights = RiskWeights()) -> Column:
    """1 when the score is strictly above the cut, else 0."""
    return F.when(_col(score) > F.lit(weights.high_risk_cut), F.lit(1)).otherwise(F.lit(0))


def district_risk_score(
    incident_count: Column | str,
    arrest_rate: Column | str,
    domestic_rate: Column | str,
    weights: DistrictRiskWeights = DistrictRiskWeights(),
) -> Column:
    """count * 0.6 + (1 - arrest rate) * 100 * 0.2 + domestic rate * 100 * 0.2.

    Null when either rate is null. Large districts are in effect ranked by
    count, since the two rate terms add at most 40.
    """
    return (
        _col(incident_count) * F.lit(weights.count)
        + (F.lit(1.0) - _col(arrest_rate)) * F.lit(weights.rate_scale) * F.lit(weights.non_arrest)
        + _col(domestic_rate) * F.lit(weights.rate_scale) * F.lit(weights.domestic)
    )


def positive_probability(probability: Column | str) -> Column:
    """Probability of class 1 from an MLlib probability vector (or array).

    A model that saw only label 0 emits a one-element vector; that gives 0.0.
    """
    from pyspark.ml.functions import vector_to_array

    return array_positive_probability(vector_to_array(_col(probability)))


def array_positive_probability(probability: Column | str) -> Column:
    """As :func:`positive_probability`, for a probability already held as an array."""
    return F.coalesce(F.try_element_at(_col(probability), F.lit(2)), F.lit(0.0))


def final_risk_score(p: Column | str, risk_score_raw: Column | str) -> Column:
    """Final incident risk: probability of high risk times the composite score."""
    return _col(p) * _col(risk_score_raw)


def round_half_even(x: Column | str, digits: int = 3) -> Column:
    """Round to ``digits`` decimals with halves to even, as rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def density_norm(area_count: Column | str, max_count: Column | str) -> Column:
    """Area count over the largest area count, in (0, 1]; max scaling, not min-max."""
    return _col(area_count) / _col(max_count)


def district_label(district: Column | str) -> Column:
    """District number as a text label for charts; null stays null."""
    return _col(district).cast("string")
