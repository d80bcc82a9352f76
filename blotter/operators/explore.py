"""Dashboard figures over a predictions table.

A predictions table has latitude, longitude, risk_score, category, district
and incident_id. The dashboard drops incomplete rows, then filters by a risk
threshold and a category list; every figure here is computed on Spark over
all selected rows, and only the map points are sampled (see ``sampling``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.risk import round_half_even
from blotter.operators.common import materialize, union_parts

REPORT_COLUMNS = ("section", "category", "district", "bin", "incident_id", "incident_count", "avg_risk", "max_risk", "categories")
PREDICTION_COLUMNS = ("incident_id", "latitude", "longitude", "risk_score", "category", "district")


def drop_incomplete_predictions(predictions: DataFrame) -> DataFrame:
    """Rows with no null, and no NaN in a double column, in any column."""
    cond = F.lit(True)
    for f in predictions.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = cond & c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return predictions.where(cond)


def distinct_categories(complete: DataFrame) -> DataFrame:
    """Every distinct category, in binary (code point) order."""
    return complete.select("category").distinct().orderBy(F.col("category").asc_nulls_last())


def default_categories(complete: DataFrame, k: int = 5) -> DataFrame:
    """The first k categories in sorted order (not the most frequent)."""
    return distinct_categories(complete).limit(k)


def filter_predictions(
    complete: DataFrame,
    min_risk: float = 0.3,
    categories: Sequence[str] | None = None,
    k_default: int = 5,
) -> DataFrame:
    """Rows at or above ``min_risk`` whose category is exactly one of the list.

    ``None`` selects the default categories; they are joined back with a
    broadcast semi join (at most ``k_default`` rows), so the list never passes
    through the driver. An empty list selects nothing.
    """
    at_risk = complete.where(F.col("risk_score") >= F.lit(float(min_risk)))
    if categories is None:
        chosen = F.broadcast(default_categories(complete, k_default))
        return at_risk.join(chosen, on="category", how="left_semi").select(*complete.columns)
    if len(categories) == 0:
        return at_risk.where(F.lit(False))
    return at_risk.where(F.col("category").isin(list(categories)))


def risk_kpis(selected: DataFrame, digits: int = 3) -> DataFrame:
    """One row: records, mean and largest risk (rounded half to even) and
    distinct categories; on no rows 0, null, null, 0."""
    agg = selected.agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("risk_score").alias("_avg"),
        F.max("risk_score").alias("_max"),
        F.count_distinct("category").alias("categories"),
    )
    return agg.select(
        "records",
        round_half_even("_avg", digits).alias("avg_risk"),
        round_half_even("_max", digits).alias("max_risk"),
        F.col("categories").cast("bigint").alias("categories"),
    )


def mean_risk_by_category(selected: DataFrame) -> DataFrame:
    return (
        selected.groupBy("category")
        .agg(F.avg("risk_score").alias("avg_risk"))
        .orderBy(F.desc("avg_risk"), F.col("category").asc_nulls_last())
    )


def mean_risk_by_district(selected: DataFrame) -> DataFrame:
    return (
        selected.groupBy("district")
        .agg(F.avg("risk_score").alias("avg_risk"))
        .orderBy(F.col("district").asc_nulls_last())
    )


def risk_histogram(selected: DataFrame, bins: int = 50) -> DataFrame:
    """Per category, rows in each of ``bins`` equal bins over [0, 1]; the last
    bin is closed so a risk of 1.0 falls in it. Empty bins are absent."""
    b = F.least(F.floor(F.col("risk_score") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    counts = selected.select("category", b.alias("bin")).groupBy("category", "bin").agg(
        F.count(F.lit(1)).alias("incident_count")
    )
    return counts.select(
        "category",
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lo"),
        ((F.col("bin") + F.lit(1)) / F.lit(float(bins))).alias("hi"),
        "incident_count",
    )


def top_risk_incidents(selected: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-risk rows (a top-k, not a full sort); repeats not merged."""
    return selected.orderBy(
        F.desc("risk_score"), F.col("incident_id").asc_nulls_last()
    ).limit(k)


def dashboard_report(selected: DataFrame, bins: int = 50, top: int = 20) -> DataFrame:
    """All figures of the dashboard over the ``selected`` predictions, as one table.

    Sections ``category``, ``district`` and ``histogram`` have a row per group,
    ``kpis`` one for all (mean and largest risk rounded), ``top`` the riskiest
    incidents. Columns a section doesn't use are null. The predictions are read
    once and grouped once, by all keys together; each section sums up those groups.
    """
    selected = materialize(selected.select("category", "district", "incident_id", "risk_score"))
    b = F.least(F.floor(F.col("risk_score") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    risk = F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("risk"), F.max("risk_score").alias("max_risk")
    groups = materialize(selected.groupBy("category", "district", b.alias("bin")).agg(*risk))

    def section(name: str, *keys: str) -> DataFrame:
        found = groups.groupBy(*keys).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("incident_count"),
            (F.sum("risk") / F.sum("n")).alias("avg_risk"),
            F.max("max_risk").alias("max_risk"),
            *([] if keys else [F.count_distinct("category").alias("categories")]),
        )
        return found.withColumn("section", F.lit(name))

    kpis = section("kpis").withColumns({name: round_half_even(name) for name in ("avg_risk", "max_risk")})
    riskiest = top_risk_incidents(selected, top).select(
        "category", "district", "incident_id", F.lit(1).cast("long").alias("incident_count"), F.col("risk_score").alias("avg_risk"), F.col("risk_score").alias("max_risk")
    )
    sections = kpis, section("category", "category"), section("district", "district"), section("histogram", "category", "bin"), riskiest.withColumn("section", F.lit("top"))
    return union_parts(*sections).select(*REPORT_COLUMNS)
