"""District profiles and the district risk ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.config import DistrictRiskWeights
from blotter.functions.risk import district_risk_score
from blotter.operators.clean import CLEAN_INCIDENTS_CTE


def district_profile(clean: DataFrame, keys: tuple[str, ...] = ("district",)) -> DataFrame:
    """Per key: rows, and the mean of each 0/1 flag over its non-null values."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("arrest").alias("arrest_rate"),
        F.avg("domestic").alias("domestic_rate"),
    )


def with_district_risk(profile: DataFrame, weights: DistrictRiskWeights = DistrictRiskWeights()) -> DataFrame:
    return profile.withColumn(
        "district_risk",
        district_risk_score("incident_count", "arrest_rate", "domestic_rate", weights),
    )


def district_risk_ranking(
    clean: DataFrame, k: int | None = None, weights: DistrictRiskWeights = DistrictRiskWeights()
) -> DataFrame:
    """All districts by district risk, highest first, null scores last."""
    ranked = with_district_risk(district_profile(clean), weights).orderBy(
        F.col("district_risk").desc_nulls_last(), F.col("district").asc_nulls_last()
    )
    return ranked.limit(k) if k is not None else ranked


def district_risk_by_year(clean: DataFrame, weights: DistrictRiskWeights = DistrictRiskWeights()) -> DataFrame:
    prof = district_profile(clean, ("year", "district"))
    return with_district_risk(prof, weights).select(
        "year", "district", "incident_count", "arrest_rate", "domestic_rate", "district_risk"
    )


def district_year_rank(clean: DataFrame) -> DataFrame:
    """Rank of each district by rows within its year; ties share a rank.

    The window runs over the per-(year, district) counts, a few dozen rows per
    year, never over incident rows.
    """
    counts = (
        clean.where(F.col("district").isNotNull())
        .groupBy("year", "district")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("incident_count"))
    return counts.withColumn("year_rank", F.rank().over(w).cast("int"))


DISTRICT_PROFILE_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district, count(*) AS incident_count, avg(arrest) AS arrest_rate,
    avg(domestic) AS domestic_rate
FROM clean GROUP BY district
"""

DISTRICT_RISK_REPORT_SQL = CLEAN_INCIDENTS_CTE + """
SELECT *, incident_count * 0.6e0 + (1e0 - arrest_rate) * 100e0 * 0.2e0
        + domestic_rate * 100e0 * 0.2e0 AS district_risk
FROM (SELECT district, count(*) AS incident_count, avg(arrest) AS arrest_rate,
          avg(domestic) AS domestic_rate
      FROM clean GROUP BY district)
ORDER BY district_risk DESC NULLS LAST, district ASC NULLS LAST
"""

DISTRICT_RISK_BY_YEAR_SQL = CLEAN_INCIDENTS_CTE + """
SELECT *, incident_count * 0.6e0 + (1e0 - arrest_rate) * 100e0 * 0.2e0
        + domestic_rate * 100e0 * 0.2e0 AS district_risk
FROM (SELECT year, district, count(*) AS incident_count, avg(arrest) AS arrest_rate,
          avg(domestic) AS domestic_rate
      FROM clean GROUP BY year, district)
"""

DISTRICT_YEAR_RANK_SQL = CLEAN_INCIDENTS_CTE + """
SELECT year, district, incident_count,
    CAST(rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS INTEGER) AS year_rank
FROM (SELECT year, district, count(*) AS incident_count FROM clean
      WHERE district IS NOT NULL GROUP BY year, district)
"""
