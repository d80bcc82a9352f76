"""Forecasts of incident counts from earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.common import broadcast_if_small, materialize

#: Earlier years that a forecast looks at, and how much less each counts than
#: the one after it.
YEARS, DECAY = 6, 0.6


def forecast_area_months(clean: DataFrame, areas: DataFrame, year: int = 2023) -> DataFrame:
    """Expected and actual incidents of every listed area and month of ``year``.

    An area's level is the mean of its yearly counts, recent years counting more,
    and months share it as they share the incidents of the whole city: a single
    month of one area is too small to tell its own season. Only earlier years
    enter, so later reports change no forecast. Incidents without a listed
    area are left out.
    """
    listed = broadcast_if_small(areas.select(F.col("area").cast("int").alias("area")).distinct())
    rows = clean.where(F.col("year").between(year - YEARS, year)).join(listed, "area", "left_semi")
    counts = materialize(rows.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("n")))
    past = counts.where(F.col("year") < year).withColumn("weight", F.pow(F.lit(DECAY), year - 1 - F.col("year")))
    spanned = past.select("year", "weight").distinct().agg(F.sum("weight").alias("years"))
    levels = past.groupBy("area").agg(F.sum(F.col("n") * F.col("weight")).alias("level"))
    seasons = past.groupBy("month").agg(F.sum(F.col("n") * F.col("weight")).alias("season"))
    seasons = seasons.withColumn("share", F.col("season") / F.sum("season").over(Window.partitionBy())).crossJoin(spanned)
    months = listed.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))

    def counted(of: int, name: str) -> DataFrame:
        return counts.where(F.col("year") == of).select("area", "month", F.col("n").alias(name))

    found = months.join(counted(year, "incident_count"), ["area", "month"], "left").join(counted(year - 1, "prior_year_count"), ["area", "month"], "left")
    found = found.join(F.broadcast(levels), "area", "left").join(F.broadcast(seasons), "month", "left")
    return found.select(
        "area",
        "month",
        F.coalesce("incident_count", F.lit(0)).alias("incident_count"),
        F.coalesce("prior_year_count", F.lit(0)).alias("prior_year_count"),
        F.coalesce(F.col("level") * F.col("share") / F.col("years"), F.lit(0.0)).alias("forecast"),
    )
